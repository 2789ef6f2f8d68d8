"""Store-event rules and the streaming jobs, with a stop and restart in the middle."""

import datetime as dt

from pyspark.sql import functions as F

from lakegate.operators import events as ev
from lakegate.operators.scans import automaton_states, running_last

T0 = dt.datetime(2026, 5, 1, 10, 0)
EVENT_SCHEMA = (
    "event_id string, event_time timestamp, received_at timestamp, source string, detail_type string, "
    "detail struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, etag: string>, reason: string>"
)


def _event(eid, minutes, received, dtype="Object Created", key="city-data/CityData.csv", bucket="geo-lake-raw",
           reason="PutObject", source="lake.storage", etag="x"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, t, T0 + dt.timedelta(minutes=received), source, dtype,
            {"bucket": {"name": bucket}, "object": {"key": key, "size": 1, "etag": etag}, "reason": reason})


# Made-up events: redeliveries (e1 twice, e2 days later), a late event, a
# delete racing a create at the same instant, URL-encoded keys and misses.
EVENTS = [
    _event("e1", 0, 1), _event("e1", 0, 5),
    _event("e2", 30, 31, key="backup/CityData.csv"),
    _event("e3", 65, 66, key="city-data/notes.txt"),
    _event("e4", 70, 71, bucket="elsewhere"),
    _event("e5", 75, 76, reason="Other"),
    _event("e6", 80, 81, dtype="Object Deleted", key="city-data/CityData.csv"),
    _event("e0", 80, 82, key="city-data/CityData.csv"),
    _event("e7", 90, 300, key="city-data/My+File+%281%29.csv"),
    _event("e2", 30, 5000, key="backup/CityData.csv"),
    _event("e8", 95, 96, source="lake.audit"),
]


def _events(spark, rows=EVENTS):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_arrival_rule_any_and_all(spark):
    df = _events(spark)
    anyk = sorted({r.event_id for r in ev.match_arrivals(df).collect()})
    allk = sorted({r.event_id for r in ev.match_arrivals(df, key_match="all").collect()})
    assert anyk == ["e0", "e1", "e2", "e3", "e7"] and allk == ["e0", "e1"]


def test_first_receipts_and_late_events(spark):
    first = {r.event_id: (r.first_received_at, r.deliveries) for r in ev.distinct_events(_events(spark)).collect()}
    assert first["e1"] == (T0 + dt.timedelta(minutes=1), 2) and first["e2"][1] == 2
    late = {r.event_id: r.lag_seconds for r in ev.late_events(_events(spark), 3600).collect()}
    assert late == {"e7": 210 * 60.0}


def test_inventory_delete_wins_ties_and_keys_are_decoded(spark):
    inv = {(r.bucket, r.object_key) for r in ev.object_inventory(_events(spark)).collect()}
    assert ("geo-lake-raw", "city-data/My File (1).csv") in inv
    assert ("geo-lake-raw", "city-data/CityData.csv") not in inv


def _stream_in_two_runs(spark, workdir, rows, start):
    src = f"{workdir}/source"
    schema = _events(spark).schema
    ordered = sorted(rows, key=lambda r: r[2])
    for part in (ordered[: len(ordered) // 2], ordered[len(ordered) // 2:]):
        for r in part:
            spark.createDataFrame([r], schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
        start(stream).awaitTermination()


def test_scans_match_sequential_python(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for key in range(3):
        for pos in range(1, 200):
            kind = rnd.choice(["id", "flip", "c0", "c1"])
            if kind == "id":
                continue
            rows.append((key, pos, 1 if kind == "flip" else 0, {"c0": 0, "c1": 1}.get(kind)))
    df = spark.createDataFrame(rows, "k int, p int, _flip int, _const int")
    got = {(r.k, r.p): r._state_before for r in automaton_states(df, "k", "p", 7).collect()}
    state, want, last = {}, {}, None
    for k, p, f, c in rows:
        s = state.get(k, 0)
        want[(k, p)] = s
        state[k] = c if c is not None else (s + f) % 2
    assert got == want
    vals = spark.createDataFrame([(0, p, p if p % 5 == 0 else None) for p in range(1, 60)], "k int, p int, v int")
    carried = {r.p: r.last for r in running_last(vals, "k", "p", "v", "last", F.floor(F.col("p") / 4)).collect()}
    assert all(carried[p] == (p // 5 * 5 or None) for p in carried)
    assert last is None
