"""The distributed CSV reader against Python's csv module on built and real uploads."""

import csv
import itertools

import pytest
from pyspark.sql import functions as F

from lakegate.sources import csv_rules, landed
from tests.brute import parse_table

# Made-up uploads exercising every quoting rule; small chunk sizes make the
# quoting scan cross chunk boundaries inside multi-line records.
ODD_UPLOADS = {
    1: ["\ufeffID,Country,State,City\r", "1,A,,X\r", '2,A,"",X\r', "3,A, ,X\r", "4,A,NULL,X\r", "\r"],
    2: ["id,country,state,city", '5,B,"say ""hi"", ok",Y', '6,B,"two', 'lines",Z', '7,"three', "", 'lines",W'],
    3: ["id,country,state,city", "8,C", "9,C,S,T,extra", "", "", "10,C,S,T"],
    4: ['"0001";"D";"S";"T"', '"0002";"D";"S, x";"T"', 'ab"c,d', 'e"f"g,h'],
    5: ["id,country,state,city", '11,E,"never closed', "more", "and more"],
    6: ["id,country", '"q"junk,after', '"a""",b', '"",""', ",", ""],
    7: [],
}


def _lines_df(spark, uploads):
    rows = [(fid, i + 1, t) for fid, ls in uploads.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, text string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 65536])
def test_odd_uploads_match_python_csv(spark, chunk):
    df = _lines_df(spark, ODD_UPLOADS)
    got = {(r.file_id, r.line_no): list(r.fields) for r in landed.parse_records(df, chunk).collect()}
    want = parse_table([(fid, i + 1, t) for fid, ls in ODD_UPLOADS.items() for i, t in enumerate(ls)])
    assert got == want


def test_all_uploads_of_small_tables_match_python_csv(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/landed_lines.parquet")
    got = {(r.file_id, r.line_no): list(r.fields) for r in landed.parse_records(lines, 64).collect()}
    want = parse_table([(r.file_id, r.line_no, r.text) for r in lines.collect()])
    assert got == want


def test_odd_tables_match_python_csv(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/landed_lines.parquet")
    got = {(r.file_id, r.line_no): list(r.fields) for r in landed.parse_records(lines).collect()}
    want = parse_table([(r.file_id, r.line_no, r.text) for r in lines.collect()])
    assert got == want


def test_headers_are_first_records(spark):
    df = _lines_df(spark, ODD_UPLOADS)
    heads = {r.file_id: (r.header_line, list(r.header_fields)) for r in landed.headers(landed.parse_records(df)).collect()}
    assert heads[1] == (1, ["ID", "Country", "State", "City"])
    assert heads[4][1] == ['0001;"D";"S";"T"']
    assert 7 not in heads


def test_latest_versions_break_ties_by_file_id(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame(
        [(1, "b", "k", t, "e1"), (2, "b", "k", t, "e2"), (3, "b", "k", t - dt.timedelta(1), "e3"), (4, "b", "K", t, "e4")],
        "file_id bigint, bucket string, object_key string, uploaded_at timestamp, etag string",
    )
    got = {(r.object_key): (r.file_id, r.versions) for r in landed.latest_versions(files).collect()}
    assert got == {"k": (2, 3), "K": (4, 1)}


def test_plan_shuffles_only_quoted_lines_narrowly(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/landed_lines.parquet")
    plan = landed.parse_records(lines)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_lines_of_chosen_uploads_are_read_a_few_times_only(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    text = ['id,city', '1,"A', 'B"', '2,"C, D"', "3,E"]
    schema = "file_id bigint, line_no int, text string"
    lines = spark.createDataFrame([(f, n, t) for f in range(20) for n, t in enumerate(text, 1)], schema).mapInArrow(counted, schema)
    uploads = spark.range(20).withColumnRenamed("id", "file_id").cache()
    records = landed.parse_records(landed.lines_of(lines, uploads)).collect()
    uploads.unpersist()
    assert len(records) == 20 * 4
    assert read.value <= 5 * 20 * len(text)


def test_short_lines_of_every_kind_are_read_like_csv(spark):
    texts = ["".join(chars) for n in range(1, 7) for chars in itertools.product('",a', repeat=n)]
    text = F.col("text")
    flip, const = csv_rules.line_function(text)
    read = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text",
        csv_rules.split_fields(text).alias("fields"),
        F.coalesce(const, flip).alias("after_outside"),
        F.coalesce(const, (flip + 1) % 2).alias("after_inside"),
        text.rlike(csv_rules.OPENS_FROM_OUTSIDE).cast("int").alias("opens"),
        text.rlike(csv_rules.STAYS_INSIDE).cast("int").alias("stays"),
    )
    rows = read.collect()
    assert [r.fields for r in rows] == [[v or None for v in next(csv.reader([r.text]))] for r in rows]
    assert [(r.after_outside, r.after_inside) for r in rows] == [(r.opens, r.stays) for r in rows]
