"""The workflow's stages on small built landing tables: clean, register, gate, publish, bookmarks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakegate.functions import expressions
from lakegate.operators import quality, uploads
from lakegate.plans import incremental, workflow
from lakegate.sources import files as fsrc
from lakegate.sources import landed

T0 = dt.datetime(2026, 3, 1, 12, 0)
KEY = "city-data/CityData.csv"

# Made-up uploads: the fixed file twice (a clean and a dirty version), a batch
# file with reordered columns and population, and one with a bad header.
UPLOADS = [
    (1, "geo-lake-raw", KEY, T0, "e1", ["\ufeffID,Country,State,City\r", "007,A,,X\r", '2,A,"",Y\r', "3,B, ,Z\r", "3,B, ,Z\r"]),
    (2, "geo-lake-raw", KEY, T0 + dt.timedelta(days=1), "e2", ["id,country,state,city", "1,,S,X", "2,A,S"]),
    (3, "geo-lake-raw", "city-data/batch/b1.csv", T0, "e3", ["ID,City,State,Country,Population", "9,Q,,R,1200"]),
    (4, "geo-lake-raw", "city-data/batch/b2.csv", T0, "e4", ["ID;Country;State;City", "1;A;B;C"]),
    (5, "geo-lake-raw", "city-data/batch/_SUCCESS", T0, "e5", []),
]


@pytest.fixture()
def landing(spark):
    files = spark.createDataFrame(
        [u[:5] for u in UPLOADS], "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string"
    )
    lines = spark.createDataFrame(
        [(u[0], u[2], i + 1, t) for u in UPLOADS for i, t in enumerate(u[5])],
        "file_id bigint, object_key string, line_no int, text string",
    )
    return files, lines


def _files_at(files, day):
    return files.where(F.col("uploaded_at") <= F.lit(T0 + dt.timedelta(days=day)))


def test_csv_scan_reads_current_version_as_strings(landing):
    files, lines = landing
    first = workflow.csv_scan(_files_at(files, 0), lines, "geo-lake-raw", KEY)
    assert first.columns == ["id", "country", "state", "city"]
    assert sorted(tuple(r) for r in first.collect()) == [
        ("007", "A", None, "X"), ("2", "A", None, "Y"), ("3", "B", " ", "Z"), ("3", "B", " ", "Z")]
    second = workflow.csv_scan(files, lines, "geo-lake-raw", KEY)
    assert sorted(tuple(r) for r in second.collect()) == [("1", None, "S", "X"), ("2", "A", "S", None)]


def test_full_refresh_publishes_only_on_pass_and_keeps_earlier_snapshot(spark, landing, workdir):
    files, lines = landing
    cfg = workflow.WorkflowConfig(zone_root=workdir)
    ok = workflow.full_refresh(_files_at(files, 0), lines, cfg)
    assert ok.succeeded and ok.report.row_count == 4
    expected = [("007", "A", "n/a", "X"), ("2", "A", "n/a", "Y"), ("3", "B", " ", "Z"), ("3", "B", " ", "Z")]
    assert sorted(tuple(r) for r in workflow.curated_rows(spark, cfg).collect()) == expected
    again = workflow.full_refresh(_files_at(files, 0), lines, cfg)
    assert again.succeeded
    assert sorted(tuple(r) for r in workflow.curated_rows(spark, cfg).collect()) == expected
    bad = workflow.full_refresh(files, lines, cfg)
    assert bad.failed_stage == "quality_job" and bad.report.failed_columns == ["country", "city"]
    # The processed table already shows the new rows; curated keeps the earlier ones.
    view = workflow.register_processed(spark, cfg)
    assert spark.table(view).count() == 2
    assert sorted(tuple(r) for r in workflow.curated_rows(spark, cfg).collect()) == expected


def test_failed_write_keeps_the_earlier_snapshot(spark, workdir):
    target = f"{workdir}/snap"
    fsrc.write_snapshot(spark.createDataFrame([("a",)], "v string"), target)
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        fsrc.write_snapshot(bad, target)
    assert [r.v for r in fsrc.snapshot_rows(spark, target).collect()] == ["a"]


def test_quality_job_refuses_empty_input(spark, workdir):
    empty = spark.createDataFrame([], "v string")
    with pytest.raises(quality.EmptyInputError):
        workflow.quality_job(empty, "x", f"{workdir}/curated")
    assert not fsrc.path_exists(spark, f"{workdir}/curated")


def test_dialect_rows_align_by_name_and_skip_bad_headers(landing):
    files, lines = landing
    current = landed.current_uploads(files, prefix="city-data/batch/", suffix=".csv")
    rows, skipped = uploads.dialect_rows(current, lines)
    got = [tuple(r) for r in rows.select("object_key", *uploads.CITY_COLUMNS).collect()]
    assert got == [("city-data/batch/b1.csv", "9", "R", None, "Q", "1200")]
    assert [r.object_key for r in skipped.collect()] == ["city-data/batch/b2.csv"]


def test_bookmark_runs_handle_each_upload_once(spark, landing, workdir):
    files, lines = landing
    split = f"{workdir}/split"
    assert incremental.bookmark_clean(files, lines, split, until=T0) == 3
    assert incremental.bookmark_clean(files, lines, split) == 1
    assert incremental.bookmark_clean(files, lines, split) == 0
    whole = f"{workdir}/whole"
    incremental.bookmark_clean(files, lines, whole)
    a = sorted(tuple(r) for r in incremental.bookmark_output(spark, split).collect())
    b = sorted(tuple(r) for r in incremental.bookmark_output(spark, whole).collect())
    assert a == b and len(a) == 7


def test_gate_by_file_reports_fill_and_failures(landing):
    files, lines = landing
    got = {r.file_id: (r.record_count, r.filled_count, list(r.failed_columns), r.passed)
           for r in uploads.quality_gate_by_file(files, lines).collect()}
    assert got[1] == (4, 2, [], True)
    assert got[2] == (2, 0, ["country", "city"], False)
    assert got[4] == (1, 0, [], True)


def test_malformed_records_and_schema_discovery(landing):
    files, lines = landing
    bad = [tuple(r) for r in uploads.malformed_records(files, lines).collect()]
    assert bad == [(2, 3, 3, 4)]
    fixed = landed.current_uploads(_files_at(files, 0), key=KEY)
    schema = [tuple(r) for r in uploads.schema_discovery(landed.lines_of(lines, fixed)).orderBy("position").collect()]
    assert schema == [(1, "id", "bigint"), (2, "country", "string"), (3, "state", "string"), (4, "city", "string")]


def test_arrival_runs_read_the_version_current_at_event_time(spark, landing):
    files, lines = landing
    first = spark.createDataFrame(
        [("e-before", T0 - dt.timedelta(hours=1), T0), ("e-same", T0, T0), ("e-later", T0 + dt.timedelta(days=2), T0)],
        "event_id string, event_time timestamp, received_at timestamp",
    )
    runs = {r.event_id: (r.file_id, r.record_count, r.passed)
            for r in incremental.runs_for_arrivals(first, files, lines, "geo-lake-raw", KEY).collect()}
    assert runs == {"e-before": (None, None, False), "e-same": (1, 4, True), "e-later": (2, 2, False)}


def test_quarantine_separates_sound_records_from_bad_ones(landing, workdir):
    cfg = workflow.WorkflowConfig(zone_root=workdir)
    for _ in range(2):  # A rerun replaces the snapshots.
        sound, bad, skipped = workflow.quarantine_job(*landing, cfg, f"{workdir}/quarantine/records")
    assert [(r.line_no, r.id, r.state, r.city, r.problems) for r in sound.collect()] == [(2, "9", "n/a", "Q", [])]
    assert sorted((r.line_no, r.id, r.problems) for r in bad.collect()) == [
        (2, "1", ["country"]), (3, "2", ["city", "field_count"]),
    ]
    assert [r.object_key for r in skipped.collect()] == ["city-data/batch/b2.csv"]


def test_failed_runs_name_the_stage_and_the_columns(spark, landing):
    files, lines = landing
    # Made-up uploads and events: a version with a header only, and arrivals before, at and after it.
    empty = spark.createDataFrame(
        [(9, "geo-lake-raw", KEY, T0 + dt.timedelta(days=5), "none")],
        "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string",
    )
    header = spark.createDataFrame([(9, KEY, 1, "id,state")], "file_id bigint, object_key string, line_no int, text string")
    detail = {"bucket": {"name": "geo-lake-raw"}, "object": {"key": KEY, "size": 1, "etag": "x"}, "reason": "PutObject"}
    events = spark.createDataFrame(
        [(name, T0 + after, T0 + dt.timedelta(days=9), "lake.storage", "Object Created", detail)
         for name, after in (("none", -dt.timedelta(1)), ("good", dt.timedelta(0)),
                             ("nulls", dt.timedelta(2)), ("empty", dt.timedelta(6)))],
        "event_id string, event_time timestamp, received_at timestamp, source string, detail_type string, "
        "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, etag: string>, reason: string>",
    )
    both = files.unionByName(empty, allowMissingColumns=True), lines.unionByName(header, allowMissingColumns=True)
    got = {r.event_id: (r.file_id, r.failed_stage, r.row_count, [tuple(v) for v in r.violations])
           for r in incremental.failed_runs(*both, events).collect()}
    assert got == {
        "none": (None, "clean_job", None, []),
        "nulls": (2, "quality_job", 2, [("country", 1), ("city", 1)]),
        "empty": (9, "quality_job", 0, []),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_previous_versions_follow_upload_order(spark, data_root, folder):
    files = spark.read.parquet(f"{data_root}/{folder}/landed_files.parquet")
    got = {r.file_id: r.previous_file_id for r in uploads.previous_versions(files).collect()}
    by_key = {}
    for r in files.collect():
        by_key.setdefault((r.bucket, r.object_key), []).append((r.uploaded_at, r.file_id))
    want = {}
    for versions in by_key.values():
        versions.sort()
        for i, (_, fid) in enumerate(versions):
            want[fid] = versions[i - 1][1] if i else None
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dialect_rows_match_python_alignment(spark, data_root, folder):
    from tests.brute import parse_upload

    files = spark.read.parquet(f"{data_root}/{folder}/landed_files.parquet")
    lines = spark.read.parquet(f"{data_root}/{folder}/landed_lines.parquet")
    current = landed.current_uploads(files, bucket="geo-lake-raw", prefix="city-data/", suffix=".csv")
    rows, _ = uploads.dialect_rows(current, lines)
    got = sorted(tuple(r) for r in rows.select("file_id", "line_no", *uploads.CITY_COLUMNS).collect())
    ids = {r.file_id for r in current.collect()}
    by_file = {}
    for r in lines.where(F.col("file_id").isin(list(ids))).collect():
        by_file.setdefault(r.file_id, []).append((r.line_no, r.text))
    want = []
    for fid, ls in by_file.items():
        recs = parse_upload([t for _, t in sorted(ls)])
        if not recs:
            continue
        names = [None if n is None else n.lower().strip() for n in recs[0][1]]
        present = [n for n in names if n is not None]
        if not all(c in names for c in uploads.REQUIRED_COLUMNS) or len(set(present)) != len(present):
            continue
        for start, values in recs[1:]:
            pick = [values[names.index(c)] if c in names and names.index(c) < len(values) else None
                    for c in uploads.CITY_COLUMNS]
            want.append((fid, start, *pick))
    assert got == sorted(want)


def test_crawl_keeps_every_record_and_follows_schema_changes(spark, landing, workdir):
    files, lines = landing
    cfg = workflow.WorkflowConfig(zone_root=workdir, database="crawl-test")
    query, changes = workflow.crawl_raw_folder(_files_at(files, 0), lines, cfg)
    assert changes == dict.fromkeys(["id", "country", "state", "city", "population"], "added")
    # The upload with ';' can't be read by name, so both its lines are rows.
    rows = [tuple(r) for r in spark.table(query).select("id", "country", "state", "city", "population").collect()]
    assert len(rows) == 7 and ("ID;Country;State;City", None, None, None, None) in rows
    assert ("007", "A", None, "X", None) in rows and ("9", "R", None, "Q", 1200) in rows
    fewer = files.where("file_id = 2")
    query, changes = workflow.crawl_raw_folder(fewer, lines, cfg)
    assert changes == {"id": "retyped", "population": "dropped"}
    assert [tuple(r) for r in spark.table(query).orderBy("id").collect()] == [(1, None, "S", "X"), (2, "A", "S", None)]


def test_jobs_run_on_paths(spark, workdir):
    # Made-up file.
    with open(f"{workdir}/cities.csv", "w") as file:
        file.write('ID,Country,State,City\n01,A,,"X, Y"\n2,B, ,Z\n')
    for _ in range(2):
        workflow.clean_file(spark, f"{workdir}/cities.csv", f"{workdir}/zone/processed")
        report = workflow.publish_file(spark, f"{workdir}/zone/processed", f"{workdir}/zone/curated")
    assert report.row_count == 2
    published = fsrc.snapshot_rows(spark, f"{workdir}/zone/curated")
    assert published.columns == ["ID", "Country", "State", "City"]
    assert sorted(map(tuple, published.collect())) == [("01", "A", "n/a", "X, Y"), ("2", "B", " ", "Z")]
    with open(f"{workdir}/cities.csv", "a") as file:
        file.write("3,,S,W\n")
    workflow.clean_file(spark, f"{workdir}/cities.csv", f"{workdir}/zone/processed")
    with pytest.raises(quality.DataQualityError, match="Country"):
        workflow.publish_file(spark, f"{workdir}/zone/processed", f"{workdir}/zone/curated")
    assert fsrc.snapshot_rows(spark, f"{workdir}/zone/curated").count() == 2


def test_city_history_is_the_same_however_uploads_are_split(spark, workdir):
    # Made-up versions of one file; the second lacks city 1, the last repeats an id.
    said = [["1,A,,X", "2,B,S,Y"], ["2,B,S,Y"], ["1,A,n/a,X", "2,,S,Y", ",Q,Q,Q"], ["1,A,S,Z", "1,A,S,X", "2,,S,Y"]]
    days = [T0 + dt.timedelta(days=i) for i in range(len(said))]
    files = spark.createDataFrame(
        [(i, "geo-lake-raw", KEY, day, "e") for i, day in enumerate(days)],
        "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string",
    )
    lines = spark.createDataFrame(
        [(i, KEY, n + 1, t) for i, rows in enumerate(said) for n, t in enumerate(["id,country,state,city", *rows])],
        "file_id bigint, object_key string, line_no int, text string",
    )
    want = [
        ("1", 0, "A", "n/a", "X", days[0], days[3]),
        ("1", 3, "A", "S", "X", days[3], None),
        ("2", 0, "B", "S", "Y", days[0], days[2]),
        ("2", 2, None, "S", "Y", days[2], None),
    ]
    rows = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[:2])
    assert rows(incremental.extend_history(files, lines, f"{workdir}/whole")) == want
    # Uploads 1 and 3 first, the others late.
    incremental.extend_history(files.where("file_id % 2 = 1"), lines, f"{workdir}/split")
    for _ in range(2):
        assert rows(incremental.extend_history(files, lines, f"{workdir}/split")) == want


def test_a_writer_stopped_at_any_step_leaves_a_whole_snapshot(spark, workdir, monkeypatch):
    target = f"{workdir}/snap"
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v string")
    read = lambda: sorted(r.v for r in fsrc.snapshot_rows(spark, target, "v string").collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # After the rows are written and before they are committed.
        patch.setattr(fsrc, "commit_snapshot", stop)
        with pytest.raises(KeyboardInterrupt):
            fsrc.write_snapshot(rows("lost"), target)
        assert read() == []
    fsrc.write_snapshot(rows("a", "b"), target)
    opened = fsrc.snapshot_rows(spark, target)
    with monkeypatch.context() as patch:
        patch.setattr(fsrc, "commit_snapshot", stop)
        with pytest.raises(KeyboardInterrupt):
            fsrc.write_snapshot(rows("c"), target)
    assert read() == ["a", "b"]
    fsrc.write_snapshot(rows("d"), target)
    assert read() == ["d"] and opened.count() == 2  # Who reads the earlier snapshot can go on.


def test_a_missing_data_file_fails_the_clean_job_and_changes_nothing(spark, landing, workdir):
    files, lines = landing
    cfg = workflow.WorkflowConfig(zone_root=workdir)
    assert workflow.full_refresh(_files_at(files, 0), lines, cfg).succeeded
    before = fsrc.snapshot_folder(spark, cfg.processed_path), fsrc.snapshot_folder(spark, cfg.curated_path)
    gone = workflow.full_refresh(files.where(F.col("object_key") != KEY), lines, cfg)
    assert gone.failed_stage == "clean_job" and gone.stages == ["crawl_raw_folder"]
    assert before == (fsrc.snapshot_folder(spark, cfg.processed_path), fsrc.snapshot_folder(spark, cfg.curated_path))
    assert spark.table("city_data_db.city_data_processed").count() == 4


def test_a_lost_or_changed_row_stops_the_publish_and_is_reported(spark, workdir):
    processed, curated = f"{workdir}/processed", f"{workdir}/curated"
    schema = "v string, w string, m map<string, int>, s struct<a: string, b: string>, l array<string>"
    rows = [("a", "b", {"k": 1}, ("x", None), ["y", None]), ("b", "a", {}, (None, "x"), []), ("b", "a", {}, (None, "x"), [])]
    table = lambda data: spark.createDataFrame(data, schema)
    content = lambda data: table(data).agg(expressions.content_sum(table([]).schema)).first()[0]
    assert content(rows) == content(rows[::-1]) and content([]) == "0:0"
    variants = [rows[:2], [rows[0], rows[0], rows[1]], [("b", "b", *rows[0][2:]), *rows[1:]], [(*rows[0][:3], (None, "x"), rows[0][4]), *rows[1:]]]
    assert len({content(v) for v in (rows, *variants)}) == 5

    flat = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "a")], "v string, w string")
    folder = fsrc.write_snapshot(flat, processed)
    assert workflow.publish_file(spark, processed, curated).content == fsrc.recorded_content(spark, folder)
    with pytest.raises(fsrc.ContentChangedError):  # A row went missing after the clean job wrote it.
        workflow.quality_job(flat.distinct(), "x", curated, content=fsrc.recorded_content(spark, folder))
    with pytest.raises(fsrc.ContentChangedError):
        fsrc.write_snapshot(flat.distinct(), curated, fsrc.recorded_content(spark, folder))
    assert workflow.zone_differences(spark, processed, curated).isEmpty()
    fsrc.write_snapshot(flat.distinct(), curated)
    assert [tuple(r) for r in workflow.zone_differences(spark, processed, curated).collect()] == [("b", "a", 2, 1)]
