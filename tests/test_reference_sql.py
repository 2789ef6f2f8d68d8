"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from lakegate.plans import processed, sql, store

TABLES = ["landed_files", "landed_lines", "object_events", "processed_cities", "catalog_tables"]

CASES = {
    "arrivals_any": (store.arrival_filter, sql.ARRIVALS_PREFIX_OR_SUFFIX),
    "arrivals_all": (store.arrival_filter_both, sql.ARRIVALS_PREFIX_AND_SUFFIX),
    "first_receipts": (store.distinct_events, sql.FIRST_RECEIPT_PER_EVENT),
    "late": (store.late_events, sql.LATE_FIRST_RECEIPTS),
    "inventory": (store.object_inventory, sql.CURRENT_OBJECTS),
    "history": (store.inventory_history, sql.OBJECT_EVENTS_IN_ORDER),
    "reconcile": (store.upload_event_reconcile, sql.UNMATCHED_UPLOADS_AND_EVENTS),
    "versions": (store.latest_file_versions, sql.NEWEST_VERSION_PER_OBJECT),
    "names": (store.normalized_table_names, sql.SPARK_SAFE_CATALOG_NAMES),
    "missing_sources": (store.missing_source_report, sql.TABLES_WITHOUT_OBJECTS),
    "row_count": (processed.row_count, sql.PROCESSED_ROW_COUNT),
    "null_profile": (processed.null_profile, sql.PROCESSED_NULL_COUNTS),
    "null_violations": (processed.null_violations, sql.PROCESSED_NULL_VIOLATIONS),
    "gate": (processed.quality_gate, sql.PROCESSED_GATE_VERDICT),
    "preview": (processed.preview, sql.PROCESSED_FIRST_FIVE),
    "fill": (processed.fill_missing_state, sql.PROCESSED_STATE_FILLED),
    "flags": (processed.missing_state_flags, sql.PROCESSED_STATE_MISSING),
    "missing_forms": (processed.missing_value_profile, sql.PROCESSED_MISSING_FORMS),
    "quality_job": (processed.quality_job, sql.PROCESSED_NULL_COLUMNS),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, case):
    folder, con = tables
    job, statement = CASES[case]
    df = job(spark, folder)
    rel = con.sql(statement)
    assert df.columns == rel.columns
    assert _bag(df.collect()) == _bag(rel.fetchall())


def test_distinct_estimates_are_within_five_percent(spark, tables):
    folder, con = tables
    got = {r.column_name: r.estimated_distinct for r in processed.approx_distinct_profile(spark, folder).collect()}
    exact = dict(con.sql(sql.PROCESSED_DISTINCT_COUNTS).fetchall())
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_length_quantiles_are_within_one_percent_of_rank(spark, tables):
    folder, con = tables
    got = {r.column_name: (r.p50, r.p99) for r in processed.value_length_quantiles(spark, folder).collect()}
    for c, (p50, p99) in got.items():
        lengths = sorted(x[0] for x in con.sql(f"SELECT length({c}) FROM processed_cities WHERE {c} IS NOT NULL").fetchall())
        n = len(lengths)
        for q, v in ((0.5, p50), (0.99, p99)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert lengths[lo - 1] <= v <= lengths[hi - 1]
