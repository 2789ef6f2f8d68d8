"""Restoring a folder as it stood: deletions, late events, replaced and unknown versions, odd keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakegate.plans import incremental, restore
from lakegate.sources import text_files
from lakegate.sources.files import snapshot_rows
from tests.test_refresh import EVENTS, event, hour

FOLDER = "city-data"
# Made-up uploads: (file_id, key, hour, checksum, lines).
UPLOADS = [
    (1, f"{FOLDER}/a.csv", 1, "e", ["id,country,state,city", "1,A,,X", '2,A,S,"Y', 'Z"']),
    (2, f"{FOLDER}/a.csv", 5, "e", ["id,country,state,city", "9,late,S,X"]),
    (3, f"{FOLDER}/b+c d%20.csv", 1, "e", ["\ufeffCity,State,Country,ID,Population\r", "Q,,B,7,12\r"]),
    (4, f"{FOLDER}/gone.csv", 1, "e", ["id,country,state,city", "3,A,S,X"]),
    (5, f"{FOLDER}/notes.txt", 1, "e", ["id,country,state,city", "4,A,S,X"]),
    (6, f"{FOLDER}/_SUCCESS", 1, "e", []),
    (7, f"{FOLDER}/odd.csv", 1, "e", ["id;country", "5;A"]),
    (8, f"{FOLDER}/other.csv", 1, "another checksum", ["id,country,state,city", "6,A,S,X"]),
    (9, f"{FOLDER}/markers/", 1, "e", []),
]


def test_folder_comes_back_as_it_stood(spark, workdir):
    files = spark.createDataFrame(
        [(i, "geo-lake-raw", key, hour(at), tag) for i, key, at, tag, _ in UPLOADS], "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string"
    )
    lines = spark.createDataFrame(
        [(i, key, n, text) for i, key, _, _, rows in UPLOADS for n, text in enumerate(rows, 1)], "file_id bigint, object_key string, line_no int, text string"
    )
    created = [event(f"c{i}", at, 50 - i, key.replace("%", "%25").replace("+", "%2B").replace(" ", "+")) for i, key, at, _, _ in UPLOADS]
    deleted = [(name, hour(at), hour(60), "lake.storage", "Object Deleted", created[i][5]) for name, at, i in (("d1", 2, 3), ("d2", 9, 0))]
    events = spark.createDataFrame(created + deleted, EVENTS)
    moment = hour(3).replace(tzinfo=dt.timezone.utc)
    found = restore.restore_folder(files, lines, events, moment, workdir)
    assert sorted(map(tuple, found.collect())) == [
        (1, f"{FOLDER}/a.csv", "1", "A", "n/a", "X", None), (1, f"{FOLDER}/a.csv", "2", "A", "S", "Y\nZ", None), (3, f"{FOLDER}/b+c d%20.csv", "7", "B", "n/a", "Q", "12")]
    assert [r.object_key for r in snapshot_rows(spark, f"{workdir}/lost").collect()] == [f"{FOLDER}/other.csv"]
    assert [r.object_key for r in snapshot_rows(spark, f"{workdir}/skipped").collect()] == [f"{FOLDER}/odd.csv"]
    assert os.path.getsize(f"{workdir}/files/{FOLDER}/_SUCCESS") == 0 and os.path.isdir(f"{workdir}/files/{FOLDER}/markers")
    assert len([name for name in os.listdir(f"{workdir}/files") if name.startswith("object_key=")]) == 4
    before = restore.restore_folder(files, lines, events, moment - dt.timedelta(days=9), f"{workdir}/before")
    assert before.count() == 0


def test_stored_lines_are_read_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def line(row):
        read.add(1)
        return row

    key, other = f"{FOLDER}/a.csv", f"{FOLDER}/empty.csv"
    files = spark.createDataFrame([(i, "geo-lake-raw", k, hour(1), "e") for i, k in ((1, key), (2, other))], "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string")
    texts = ["id,country,state,city", "1,A,S,X"]
    rows = [(i, key, n, text) for i in (1, 3) for n, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(line), "file_id bigint, object_key string, line_no int, text string")
    events = spark.createDataFrame([event("a", 1, 2, key), event("b", 1, 2, other)], EVENTS)
    found = restore.restore_folder(files, lines, events, hour(3).replace(tzinfo=dt.timezone.utc), workdir)
    assert [tuple(r) for r in found.collect()] == [(1, key, "1", "A", "S", "X", None)]
    assert os.path.getsize(f"{workdir}/files/{other}") == 0 and read.value == len(rows)


def test_a_history_left_unwritten_is_written_by_the_next_run(spark, workdir, monkeypatch):
    files = spark.createDataFrame([(1, "geo-lake-raw", "city-data/a.csv", hour(1), "e")], "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string")
    lines = spark.createDataFrame([(1, "a", 1, "id,country,state,city"), (1, "a", 2, "1,A,S,X")], "file_id bigint, object_key string, line_no int, text string")
    assert incremental.extend_history(files.where(F.lit(False)), lines, workdir).count() == 0
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_snapshot", lambda *_: None)  # Stopped after the upload was marked as handled.
        incremental.extend_history(files, lines, workdir)
    assert incremental.extend_history(files, lines, workdir).count() == 1


def test_lines_of_restored_files_are_kept_as_parquet(spark, workdir):
    uploads = spark.createDataFrame([(1, "a.csv")], "file_id bigint, object_key string")
    lines = spark.createDataFrame([(1, 1, "id,city"), (1, 2, "1,X")], "file_id bigint, line_no int, text string")
    text_files.write_objects(uploads, lines, f"{workdir}/kept")
    read = text_files.read_lines(spark, f"{workdir}/kept")
    assert sorted(map(tuple, read.collect())) == [("a.csv", 1, "id,city"), ("a.csv", 2, "1,X")]
    assert read.inputFiles()
