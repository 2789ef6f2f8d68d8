"""Missing-value rules, the NULL profile and the not-null gate on small built tables."""

import math

import pytest
from pyspark.sql import functions as F

from lakegate.operators import clean, quality

ROWS = [
    ("1", "A", None, "X"),
    ("2", "A", "", "X"),
    ("3", "A", " ", "X"),
    ("4", "A", "NULL", "X"),
    ("5", None, "n/a", None),
    ("5", None, "n/a", None),
]
SCHEMA = "id string, country string, state string, city string"


@pytest.fixture()
def places(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_missing_is_null_or_empty_only(places):
    flags = {r.id + ("<null>" if r.state is None else r.state): r.state_missing for r in clean.missing_flags(places).collect()}
    assert flags == {"1<null>": True, "2": True, "3 ": False, "4NULL": False, "5n/a": False}


def test_fill_keeps_rows_columns_and_is_idempotent(places):
    once = clean.fill_missing(places, ["State"], "n/a")
    twice = clean.fill_missing(once, ["state"], "n/a")
    assert once.columns == places.columns
    assert sorted(once.collect()) == sorted(twice.collect())
    assert [r.state for r in once.orderBy("id").collect()][:4] == ["n/a", "n/a", " ", "NULL"]
    assert once.count() == len(ROWS)


def test_fill_rejects_non_string_column(spark):
    df = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(TypeError):
        clean.fill_missing(df, ["n"])


def test_null_profile_counts_repeats_and_is_zero_on_empty(spark, places):
    prof = quality.null_profile(places).first().asDict()
    assert prof == {"id": 0, "country": 2, "state": 1, "city": 2}
    empty = quality.null_profile(places.limit(0)).first().asDict()
    assert empty == {"id": 0, "country": 0, "state": 0, "city": 0}


def test_violations_in_schema_order(places):
    got = [tuple(r) for r in quality.null_violations(places).collect()]
    assert got == [("country", 2, 2), ("state", 3, 1), ("city", 4, 2)]


def test_gate_fails_on_one_null_and_reports_every_column(spark, places):
    report = quality.check_not_null(places, "places")
    assert not report.passed and report.failed_columns == ["country", "state", "city"]
    with pytest.raises(quality.DataQualityError, match="country: 2 NULL values"):
        report.raise_if_failed()
    row = quality.quality_gate(places, "places").first()
    assert (row.row_count, row.failed_columns, row.passed) == (6, ["country", "state", "city"], False)


def test_gate_passes_empty_string_nan_and_nested_nulls(spark):
    df = spark.createDataFrame([("", float("nan"), [None])], "s string, d double, a array<string>")
    assert quality.check_not_null(df, "x").passed
    assert quality.quality_gate(df, "x").first().passed


def test_dotted_column_names_are_profiled(spark):
    df = spark.createDataFrame([("1", None)], "`id` string, `a.b` string")
    assert quality.null_profile(df).first().asDict() == {"id": 0, "a.b": 1}


def test_missing_value_profile_separates_forms(spark):
    # Made-up values: NO-BREAK SPACE and an ideographic space are Unicode white space.
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\u00a0\u3000",), ("x ",), ("NULL",)], "v string")
    row = quality.missing_value_profile(df).first()
    assert (row.null_count, row.empty_count, row.blank_count) == (1, 1, 2)


def test_preview_orders_with_nulls_last(spark):
    df = spark.createDataFrame([("b", None), (None, "x"), ("a", "z"), ("a", None)], "id string, c string")
    got = [tuple(r) for r in quality.preview(df, 3, order_by=["id"]).collect()]
    assert got == [("a", "z"), ("a", None), ("b", None)]


def test_plans_have_one_scan_and_no_python(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/processed_cities.parquet")
    plan = quality.quality_gate(df, "p")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert math.isfinite(1.0) and F is not None
