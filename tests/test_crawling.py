"""Catalog crawls against plain Python, on the small tables with odd rows, and their state over several runs."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakegate.operators import crawl
from lakegate.plans import crawling
from lakegate.plans.tables import LandingTables
from lakegate.session import shared_root
from lakegate.sources import landed
from lakegate.sources.files import _fs, snapshot_rows
from tests.brute import parse_table


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return LandingTables(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def plain(odd):
    """Uploads by id, their values by column (None: can't be read by name), and the uploads of every CSV table."""
    files = {r.file_id: r for r in odd.files.collect()}
    lines = odd.lines.where(F.col("object_key").endswith(".csv")).select("file_id", "line_no", "text").collect()
    records = defaultdict(list)
    for (file_id, _), values in sorted(parse_table(lines).items()):
        records[file_id].append(values)
    values = {}
    for file_id, (header, *rows) in records.items():
        names = [None if n is None else n.lower().strip() for n in header]
        named = [n for n in names if n is not None]
        usable = {"id", "country", "city"} <= set(named) and len(set(named)) == len(named)
        values[file_id] = {n: [r[i] for r in rows if i < len(r) and r[i] is not None] for i, n in enumerate(names) if n is not None} if usable else None
    tables = {}
    for t in odd.catalog.where("format = 'csv' AND location IS NOT NULL").collect():
        bucket, _, prefix = t.location.removeprefix("s3://").partition("/")
        inside = [f for f in files.values() if f.bucket == bucket and f.object_key.startswith(prefix) and f.object_key.endswith(".csv")]
        tables[t.database_name, t.table_name] = sorted(inside, key=lambda f: (f.uploaded_at, f.file_id))
    return values, tables


def type_of(values):
    if values and all(re.fullmatch(r"-?[0-9]{1,18}", v) for v in values):
        return "bigint"
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return "double" if values and all(re.fullmatch(number, v) for v in values) else "string"


def test_crawl_gives_tables_the_columns_of_their_files(spark, odd, plain, workdir):
    values, tables = plain
    declared = {(t.database_name, t.table_name): [(c.name, c.type) for c in t.columns or []] for t in odd.catalog.collect()}
    expected = set()
    for table, columns in declared.items():
        current = {f.object_key: f.file_id for f in tables.get(table, [])}.values()
        read = [values[i] for i in current if values.get(i)]
        if read:
            names = {n for v in read for n in v}
            found = {n: type_of([x for v in read for x in v.get(n, [])]) for n in names}
            expected |= {(*table, n, kind, (n, kind) not in columns) for n, kind in found.items()}
        else:
            expected |= {(*table, n, kind, False) for n, kind in columns}
    result = crawling.crawl_catalog(odd.catalog, odd.files, odd.lines, workdir)
    assert {tuple(r) for r in result.columns.collect()} == expected and result.columns.count() == len(expected)
    unread = {(*t, f.file_id) for t, fs in tables.items() for f in {f.object_key: f for f in fs}.values() if f.file_id in values and values[f.file_id] is None}
    assert {(r.database_name, r.table_name, r.file_id) for r in result.left_out.collect()} == unread
    # The next query sees the new columns, and a second crawl changes none.
    after = snapshot_rows(spark, f"{workdir}/catalog")
    assert after.columns == odd.catalog.columns and after.count() == odd.catalog.count()
    again = crawling.crawl_catalog(after, odd.files, odd.lines, workdir)
    assert again.columns.where("changed").count() == 0 and again.columns.count() == len(expected)


def test_schema_history_follows_uploads_in_order_however_runs_split_them(odd, plain, workdir):
    values, tables = plain
    expected = set()
    for table, uploads in tables.items():
        seen, types = defaultdict(list), {}
        for f in uploads:
            for name, found in (values.get(f.file_id) or {}).items():
                seen[name] += found
                kind = type_of(seen[name])
                if types.get(name) != kind:
                    expected.add((*table, f.file_id, name, "retyped" if name in types else "added", types.get(name), kind))
                types[name] = kind
    early = odd.files.where("file_id % 2 = 0")
    crawling.extend_schema_history(odd.catalog, early, odd.lines, workdir)
    # Lines of uploads that were read before are not needed again.
    later = landed.lines_of(odd.lines, odd.files.where("file_id % 2 = 1"))
    history = crawling.extend_schema_history(odd.catalog, odd.files, later, workdir)
    got = [tuple(r) for r in history.select("database_name", "table_name", "file_id", "column_name", "change", "old_type", "new_type").collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_objects_are_found_under_nested_whole_and_empty_prefixes(spark):
    catalog = spark.createDataFrame(
        [("d", name, location, "csv") for name, location in
         [("all", "s3://b"), ("a", "s3://b/a/"), ("nested", "s3://b/a/b"), ("case", "s3://b/A/"), ("other", "s3://c/a/"), ("view", None)]],
        "database_name string, table_name string, location string, format string",
    )
    objects = spark.createDataFrame([("b", "a/x"), ("b", "a/b1"), ("b", "é"), ("b", "")], "bucket string, object_key string")
    found = crawl.objects_of_tables(objects, crawl.table_locations(catalog))
    assert {(r.table_name, r.object_key) for r in found.collect()} == {
        ("all", "a/x"), ("all", "a/b1"), ("all", "é"), ("all", ""), ("a", "a/x"), ("a", "a/b1"), ("nested", "a/b1")}
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_tables_without_objects_are_neither_fresh_nor_listed_as_held(spark, data_root):
    from lakegate.plans import store

    folder = f"{data_root}/sf0.001"
    fresh = crawling.table_freshness(spark, folder).collect()
    missing = {(r.database_name, r.table_name) for r in store.missing_source_report(spark, folder).collect()}
    assert {(r.database_name, r.table_name) for r in fresh if r.object_count == 0} == missing
    assert all(r.total_bytes == 0 for r in fresh if r.object_count == 0) and any(r.object_count for r in fresh)


def test_column_facts_shuffle_no_records(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = crawl.column_facts(odd.files.where("object_key LIKE '%.csv'"), odd.lines)
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = facts._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert shuffled and not [names for names in shuffled if re.search(r"\bfields#", names)]


def test_column_facts_store_no_record(spark):
    files = spark.createDataFrame([(1, "city-data/a.csv"), (2, "city-data/b.csv")], "file_id bigint, object_key string")
    texts = {1: ["", "id,country,city,n", *[f'{i},A,"x, y",{i}.5' for i in range(500)]], 2: ["id,country,city", '1,"A', 'B",']}
    lines = spark.createDataFrame([(f, n, t) for f, rows in texts.items() for n, t in enumerate(rows, 1)], "file_id bigint, line_no int, text string")
    stored = f"{shared_root(spark)}/lakegate"
    fs, folder = _fs(spark, stored)
    listed = lambda: {s.getPath().toString() for s in fs.listStatus(folder)} if fs.exists(folder) else set()
    before = listed()
    facts = {(r.file_id, r.column_name): (r.n_values, r.all_bigint, r.all_double) for r in crawl.column_facts(files, lines).collect()}
    assert facts == {
        (1, None): (500, None, None), (1, "id"): (500, True, True), (1, "country"): (500, False, False), (1, "city"): (500, False, False), (1, "n"): (500, False, True),
        (2, None): (1, None, None), (2, "id"): (1, True, True), (2, "country"): (1, False, False), (2, "city"): (0, None, None),
    }
    # Places of quotes may be kept for every line, the records' values may not.
    kept = [spark.read.parquet(path) for path in listed() - before]
    assert kept and all(table.count() < 10 for table in kept if "fields" in table.columns or "kinds" in table.columns)
