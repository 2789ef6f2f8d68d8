"""Publishing a folder of real CSV files, each on its own, against plain Python."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakegate.operators.uploads import CITY_COLUMNS
from lakegate.plans import publishing
from lakegate.plans.tables import LandingTables
from lakegate.sources import text_files
from lakegate.sources.file_sets import file_rows, replace_files
from tests.brute import parse_table


def test_each_file_is_published_or_reported(spark, data_root):
    tables = LandingTables(spark, f"{data_root}/odd")
    newest = {}
    for f in tables.files.where("bucket = 'geo-lake-raw' AND object_key LIKE 'city-data/%.csv'").collect():
        newest[f.object_key] = max(newest.get(f.object_key, f), f, key=lambda x: (x.uploaded_at, x.file_id))
    ids = {f.file_id: key for key, f in newest.items()}
    records = defaultdict(list)
    lines = tables.lines.where(F.col("file_id").isin(list(ids))).select("file_id", "line_no", "text").collect()
    for (file_id, _), values in sorted(parse_table(lines).items()):
        records[ids[file_id]].append(values)
    expected = Counter()
    for key, (header, *rows) in records.items():
        names = [n and n.lower() for n in header]
        named = [n for n in names if n]
        if "state" not in named or len(set(named)) < len(named):
            continue
        rows = [[r[i] if i < len(r) else None for i in range(len(names))] for r in rows]
        rows = [["n/a" if n == "state" and v is None else v for n, v in zip(names, r)] for r in rows]
        if rows and all(v is not None for r in rows for v in r):
            expected.update((key, *(r[names.index(c)] if c in names else None for c in CITY_COLUMNS)) for r in rows)
    got = publishing.publish_folder_job(spark, f"{data_root}/odd")
    assert Counter(tuple(r) for r in got.collect()) == expected and expected


def _write(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(text)


def test_a_failing_file_keeps_its_earlier_snapshot_and_stops_no_other(spark, workdir):
    raw, processed, curated = (f"{workdir}/{x}" for x in ("raw", "processed", "curated"))
    # Made-up files: other orders and columns, a quoted line break, CRLF, and headers that can't be used.
    _write(raw, {
        "a.csv": 'ID,City,State\r\n1,"X\nY",\r\n2,Z,S\r\n',
        "more/b + é.csv": "state,id,code\nT,3,9",
        "c.csv": "id,city\n1,X\n",
        "d.csv": "id,state,ID\n1,S,2\n",
        "e.csv": "id,state\n",
        "f.csv": "id,state\n,S\n5,S\n",
    })
    failed = {r.object_key: (r.problem, r.row_count, [tuple(v) for v in r.violations]) for r in publishing.publish_folder(spark, raw, processed, curated).collect()}
    assert failed == {
        "c.csv": ("header lacks the column to fill", 0, []),
        "d.csv": ("header repeats a name", 0, []),
        "e.csv": ("no data records", 0, []),
        "f.csv": ("columns with NULLs", 2, [("id", 1)]),
    }
    rows = lambda path: sorted(((r.object_key, r.id, r.city, r.state, r.code) for r in file_rows(spark, path).collect()), key=str)
    first = [("a.csv", "1", "X\nY", "n/a", None), ("a.csv", "2", "Z", "S", None), ("more/b + é.csv", "3", None, "T", "9")]
    assert rows(curated) == first and len(rows(processed)) == 5
    _write(raw, {"a.csv": "id,city,state\n,X,S\n", "f.csv": "id,state\n6,S\n"})
    assert {r.object_key for r in publishing.publish_folder(spark, raw, processed, curated).collect()} == {"a.csv", "c.csv", "d.csv", "e.csv"}
    assert rows(curated) == [*first[:2], ("f.csv", "6", None, "S", None), first[2]]
    assert [r for r in rows(processed) if r[0] == "a.csv"] == [("a.csv", None, "X", "S", None)]


def test_lines_are_numbered_across_blocks_and_parts(spark, workdir):
    text = {f"{name}.txt": "".join(f"{name} {i} \r\n" for i in range(n)) for name, n in (("a", 5000), ("b", 1), ("long", 20_000))}
    _write(f"{workdir}/plain", text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = text_files.read_lines(spark, f"{workdir}/plain")
        assert spark.read.text(f"{workdir}/plain").rdd.getNumPartitions() > 3
        expected = {(name, i + 1, line) for name, x in text.items() for i, line in enumerate(x.split("\n")[:-1])}
        assert {tuple(r) for r in found.collect()} == expected
        uploads = found.select("file_id", F.concat(F.lit("k=%/ +"), "file_id").alias("object_key")).distinct()
        text_files.write_objects(uploads, found, f"{workdir}/objects")
        again = text_files.read_lines(spark, f"{workdir}/objects")
        assert {tuple(r) for r in again.collect()} == {(f"k=%/ +{name}", *rest) for name, *rest in expected}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_small_files_share_parquet_files(spark, workdir):
    rows = spark.range(300).selectExpr("concat('k=/', id % 100, '.csv') AS object_key", "CAST(id AS int) AS line_no", "string(id) AS v")
    replace_files(rows, rows.select("object_key"), f"{workdir}/set")
    assert {tuple(r) for r in file_rows(spark, f"{workdir}/set").select(*rows.columns).collect()} == {tuple(r) for r in rows.collect()}
    assert len([f for _, _, names in os.walk(f"{workdir}/set/rows") for f in names if f.endswith(".parquet")]) < 50


def test_rows_are_computed_once_for_a_write(spark, workdir):
    computed = spark.sparkContext.accumulator(0)

    def row(i):
        computed.add(1)
        return f"{i % 7}.csv", i

    replace_files(spark.createDataFrame(spark.sparkContext.range(300).map(row), "object_key string, line_no int"), spark.createDataFrame([("0.csv",)], "object_key string"), f"{workdir}/set")
    assert computed.value == 300 and file_rows(spark, f"{workdir}/set").count() == 43
