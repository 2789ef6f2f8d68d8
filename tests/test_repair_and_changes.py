"""The city master, the repair with it and the change feed, against plain-Python versions on built uploads."""

import random
from collections import Counter

import pytest

from lakegate.plans import change_feed, repair
from lakegate.plans.workflow import WorkflowConfig
from lakegate.sources import landed
from lakegate.sources.files import snapshot_rows
from tests.test_refresh import EVENTS, KEY, event, hour

FILES = "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string"
LINES = "file_id bigint, object_key string, line_no int, text string"
VALUES = ("country", "state", "city", "population")


@pytest.fixture(scope="module")
def made_up():
    """Random uploads with gaps, repeated records, ids that look alike, a header in another order and a useless one."""
    rnd = random.Random(3)
    heads = [["id", "country", "state", "city"], ["Population", "City", "State", "Country", "ID"], ["id", "country", "state", "city", "code"]]
    ups = []
    for i in range(1, 13):
        names = rnd.choice(heads)
        rows = [[rnd.choice(["7", "007", "8", "9", ""]) if n.lower() == "id" else rnd.choice(["", "", "n/a", " ", "A", "b"]) for n in names] for _ in range(rnd.randint(0, 5))]
        if i % 3 == 0:
            rows = [[v or "x" for v in row] for row in rows]
        ups.append((i, f"city-data/f{i % 5}.csv", hour(rnd.randint(0, 6)), names, rows + rows[:1]))
    return [*ups, (13, "city-data/odd.csv", hour(1), ["id;country"], [["7;A"]])]


def landing(spark, ups):
    lines = [(i, key, n, ",".join(row)) for i, key, _, names, rows in ups for n, row in enumerate([names, *rows], 1)]
    return spark.createDataFrame([(i, "geo-lake-raw", key, at, "e") for i, key, at, _, _ in ups], FILES), spark.createDataFrame(lines, LINES)


def plain_master(ups):
    master = {}
    for i, _, _, names, rows in sorted((u for u in ups if len(u[3]) > 1), key=lambda u: (u[2], u[0])):
        for row in (dict(zip(map(str.lower, names), r)) for r in rows):
            if row["id"]:
                entry = master.setdefault(row["id"], dict.fromkeys((*VALUES, "from")))
                entry |= {c: row[c] for c in VALUES if row.get(c)} | {"last": i} | ({"from": i} if row["state"] else {})
    return {k: (e["country"], e["state"] or "n/a", e["city"], e["population"], e["last"], e["from"]) for k, e in master.items()}


def test_master_is_the_same_however_uploads_are_split(spark, made_up, workdir):
    files, lines = landing(spark, made_up)
    repair.extend_master(files.where("file_id % 2 = 0"), lines, workdir)
    found = repair.extend_master(files, lines, workdir)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_master(made_up)
    assert sorted(repair.extend_master(files, lines, workdir).collect()) == sorted(found.collect())
    assert repair.extend_master(files.limit(0), lines, f"{workdir}/none").count() == 0


def test_repair_fills_gaps_and_publishes_files_that_pass(spark, made_up, workdir):
    files, lines = landing(spark, made_up)
    cfg = WorkflowConfig(zone_root=workdir)
    master, current, want = plain_master(made_up), {}, []
    for u in sorted(made_up, key=lambda u: (u[2], u[0])):
        current[u[1]] = u
    for _, key, _, names, rows in current.values():
        names = [n.lower() for n in names]
        out, passed = [], True
        for n, row in enumerate(rows if len(names) > 1 else [], 2):
            row, taken = {k: v or None for k, v in zip(names, row)}, []
            for i, c in enumerate(VALUES):
                value = master.get(row["id"], (None,) * 4)[i]
                if not row.get(c) and value and (c, value) != ("state", "n/a"):
                    row[c] = value
                    taken.append(c)
            row["state"] = row["state"] or "n/a"
            passed &= all(row[c] for c in names)
            out.append((key, n, row["id"], *[row.get(c) for c in VALUES], taken))
        want += [(*r, passed) for r in out]
    master = repair.extend_master(files, lines, f"{workdir}/cities")
    order = lambda rows: sorted(rows, key=lambda r: r[:2])
    columns = ["object_key", "line_no", "id", *VALUES, "repaired"]
    found = repair.repair_folder(files, lines, master, cfg).select(*columns, "passed").collect()
    assert order(map(tuple, found)) == order(want) and {r[-1] for r in want} == {True, False}
    published = snapshot_rows(spark, cfg.curated_path).select(*columns).collect()
    assert order(map(tuple, published)) == order(r[:-1] for r in want if r[-1])
    assert {r.object_key for r in snapshot_rows(spark, f"{cfg.curated_path}_failed").collect()} == {r[0] for r in want if not r[-1]}
    assert [r.object_key for r in snapshot_rows(spark, f"{cfg.curated_path}_skipped").collect()] == ["city-data/odd.csv"]


def test_repaired_records_are_kept_as_parquet(spark, made_up, workdir):
    files, lines = landing(spark, made_up)
    repaired = repair.repair_folder(files, lines, repair.extend_master(files, lines, f"{workdir}/cities"), WorkflowConfig(zone_root=workdir))
    assert repaired.inputFiles()


def test_job_parses_the_uploads_once(spark, made_up, workdir, monkeypatch):
    files, lines = landing(spark, made_up)
    files.write.parquet(f"{workdir}/landed_files.parquet")
    lines.write.parquet(f"{workdir}/landed_lines.parquet")
    apart = repair.repair_folder(files, lines, repair.extend_master(files, lines, f"{workdir}/cities"), WorkflowConfig(zone_root=workdir)).collect()
    parse, calls = landed.parse_records, []
    monkeypatch.setattr(landed, "parse_records", lambda *args: calls.append(args) or parse(*args))
    assert sorted(map(repr, repair.gap_repair_job(spark, workdir).collect())) == sorted(map(repr, apart)) and apart
    assert len(calls) == 1


def test_changes_applied_in_order_give_the_last_snapshot(spark, workdir, monkeypatch):
    head = ["id", "country", "state", "city"]
    x, y, z = ["1", "A", "", "X"], ["2", "A", "S", "Y"], ["2", "A", "s", "Y"]
    ups = [(1, KEY, hour(1), head, [x, x, y]), (2, KEY, hour(3), head, [["1", "", "S", "X"]]), (3, KEY, hour(5), head, [x, z, z]), (4, KEY, hour(7), head[:3], [["5", "B", "T"]])]
    files, lines = landing(spark, ups)
    events = [event("a", 2, 10), event("a", 2, 11), event("same", 2, 12), event("bad", 4, 13), event("b", 6, 14), event("late", 2, 15), event("c", 8, 16), event("none", 0, 17)]
    read = lambda n: spark.createDataFrame(events[:n], EVENTS)
    versions = {1: Counter([("1", "A", "n/a", "X")] * 2 + [("2", "A", "S", "Y")]), 3: Counter([("1", "A", "n/a", "X")] + [("2", "A", "s", "Y")] * 2), 4: Counter([("5", "B", "T", None)])}
    want, table = [], Counter()
    for name, version in (("a", 1), ("b", 3), ("late", 1), ("c", 4)):
        new = versions[version]
        want += [(name, version, *r, table[r], new[r]) for r in {*table, *new} if table[r] != new[r]]
        table = Counter(new)
    change_feed.extend_change_feed(files, lines, read(3), workdir)
    with monkeypatch.context() as patch:  # Stopped after the runs were recorded and before their changes were.
        patch.setattr(change_feed, "changed_copies", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            change_feed.extend_change_feed(files, lines, read(5), workdir)
    change_feed.extend_change_feed(files, lines, read(5), workdir)
    for _ in range(2):
        feed = change_feed.extend_change_feed(files, lines, read(8), workdir)
        assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in feed.drop("received_at").collect())
    assert feed.where("received_at IS NULL").isEmpty()
    assert change_feed.extend_change_feed(files, lines, read(8).limit(0), f"{workdir}/none").count() == 0
