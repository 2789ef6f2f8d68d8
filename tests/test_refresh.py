"""The workflow per arrival: several runs in a batch, a failing version, redeliveries, and stops between stages."""

import datetime as dt

import pytest

from lakegate.plans import workflow
from lakegate.sources.files import snapshot_rows
from lakegate.streaming import refresh

T0 = dt.datetime(2026, 3, 1)
KEY = "city-data/CityData.csv"
EVENTS = (
    "event_id string, event_time timestamp, received_at timestamp, source string, detail_type string, "
    "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, etag: string>, reason: string>"
)


def hour(n):
    return T0 + dt.timedelta(hours=n)


def event(name, happened, received, key=KEY):
    return name, hour(happened), hour(received), "lake.storage", "Object Created", (("geo-lake-raw",), (key, 1, "e"), "PutObject")


# Made-up uploads: two sound versions of the data file with a bad one between, and another file beside it.
UPLOADS = [
    (1, KEY, hour(1), ["id,country,state,city", "1,A,,X", "2,A,S,Y"]),
    (2, KEY, hour(3), ["id,country,state,city", "1,,S,X"]),
    (3, "city-data/more.csv", hour(4), ["City,ID,Country", "Q,7,B", "R,8,B", "S,9,B"]),
    (4, KEY, hour(5), ["id,country,state,city,code", "5,B,T,Z,k"]),
    (5, "city-data/more.csv", hour(6), ["nothing;to;read"]),
]


@pytest.fixture()
def tables(spark):
    files = [(i, "geo-lake-raw", key, at, "e") for i, key, at, _ in UPLOADS]
    lines = [(i, key, n, text) for i, key, _, rows in UPLOADS for n, text in enumerate(rows, 1)]
    return (
        spark.createDataFrame(files, "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string"),
        spark.createDataFrame(lines, "file_id bigint, object_key string, line_no int, text string"),
    )


def test_every_arrival_runs_all_stages_once_over_stops_and_restarts(spark, tables, workdir, monkeypatch):
    cfg, state = workflow.WorkflowConfig(zone_root=f"{workdir}/zone"), f"{workdir}/state"
    crawls = []
    crawl = refresh._Batch.crawl_raw_folder
    monkeypatch.setattr(refresh._Batch, "crawl_raw_folder", lambda self: crawls.append(1) or crawl(self))

    def run(*events):
        if events:
            spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(f"{workdir}/events")
        stream = spark.readStream.schema(EVENTS).parquet(f"{workdir}/events")
        refresh.start_refresh_on_arrival(stream, lambda: tables, cfg, state, f"{workdir}/checkpoint", {"availableNow": True}).awaitTermination()

    def ledger():
        rows = refresh.run_ledger(spark, state).collect()
        assert len(rows) == len({(r.event_id, r.stage_no) for r in rows})
        return {name: [(r.status, r.file_id, r.row_count) for r in sorted(rows, key=lambda r: r.stage_no) if r.event_id == name] for name in {r.event_id for r in rows}}

    ok, failed, skipped = "succeeded", "failed", "not_run"
    early, good, bad = event("early", 0, 10), event("good", 2, 11), event("bad", 4, 12)
    first = {
        "early": [(ok, None, 0), (failed, None, None), (skipped, None, None), (skipped, None, None)],
        "good": [(ok, None, 2), (ok, 1, 2), (ok, 1, 2), (ok, 1, 2)],
        "bad": [(ok, None, 4), (ok, 2, 1), (ok, 2, 1), (failed, 2, 1)],
    }
    with monkeypatch.context() as patch:
        patch.setattr(refresh._Batch, "quality_job", lambda self: 1 / 0)
        with pytest.raises(Exception):
            run(early, good, bad, event("good", 2, 13), event("other", 2, 13, "elsewhere/x.csv"))
    assert {name: rows[:3] for name, rows in first.items()} == ledger()
    run()  # The restart goes on with the check.
    assert ledger() == first and len(crawls) == 1
    assert sorted(tuple(r) for r in snapshot_rows(spark, cfg.curated_path).collect()) == [("1", "A", "n/a", "X"), ("2", "A", "S", "Y")]
    assert [tuple(r) for r in snapshot_rows(spark, cfg.processed_path).collect()] == [("1", None, "S", "X")]
    reports = {r.event_id: [tuple(v) for v in r.violations or []] for r in refresh.run_reports(spark, state).collect()}
    assert reports == {"early": [], "good": [], "bad": [("country", 1)]}

    run(event("new", 7, 20), event("bad", 4, 21))
    assert ledger() == first | {"new": [(ok, None, 1), (ok, 4, 1), (ok, 4, 1), (ok, 4, 1)]}
    curated = snapshot_rows(spark, cfg.curated_path)
    assert curated.columns == ["id", "country", "state", "city", "code"] and [tuple(r) for r in curated.collect()] == [("5", "B", "T", "Z", "k")]
    assert {(r.column_name, r.data_type) for r in snapshot_rows(spark, f"{state}/raw_columns").collect()} == {
        ("id", "bigint"), ("country", "string"), ("state", "string"), ("city", "string"), ("code", "string")}
    run()
    assert len(crawls) == 2
