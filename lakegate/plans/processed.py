"""Jobs over the processed snapshot (``processed_cities``): profiles, gate, fill and publish.

Each function takes the session and the folder holding the tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators import clean, quality
from lakegate.plans.tables import LandingTables
from lakegate.session import run_folder

log = logging.getLogger(__name__)

DATASET = "processed_cities"


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LandingTables(spark, tables_dir).processed


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of processed rows, repeats and all-NULL rows included."""
    return quality.row_count(_processed(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the NULL count of every processed column, in one pass."""
    return quality.null_profile(_processed(spark, tables_dir))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed columns holding NULLs, with position and count, in schema order."""
    return quality.null_violations(_processed(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The not-null gate's verdict on the processed snapshot, naming every failing column.

    A failure is logged as the error the gate raises, with each column's count.
    """
    report = quality.check_not_null(_processed(spark, tables_dir), DATASET)
    try:
        report.raise_if_failed()
    except quality.DataQualityError as exc:
        log.error("%s", exc)
    return report.to_df(spark)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five processed rows in a repeatable order (by id, then the other columns)."""
    return quality.preview(_processed(spark, tables_dir), 5, order_by=["id"])


def fill_missing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed rows with missing State (NULL or '') replaced by 'n/a'."""
    return clean.fill_missing(_processed(spark, tables_dir), ["state"], "n/a")


def missing_state_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, state and whether state is missing in the clean job's sense."""
    return clean.missing_flags(_processed(spark, tables_dir), "state", keep=["id"])


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: NULL, empty and white-space-only counts."""
    return quality.missing_value_profile(_processed(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: estimated distinct non-NULL values, in one pass."""
    return quality.approx_distinct_profile(_processed(spark, tables_dir))


def value_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: approximate median and 99th percentile of value length."""
    return quality.value_length_quantiles(_processed(spark, tables_dir))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the processed snapshot and publish it to a curated folder only on a pass.

    Returns the violations (no rows when the check passed). A failed check is
    logged as the error the job raises; the curated folder is left untouched.
    """
    from lakegate.plans.workflow import quality_job as run

    curated = f"{run_folder(spark, 'quality_job')}/curated/output"
    df = _processed(spark, tables_dir)
    try:
        report = run(df, DATASET, curated)
    except quality.DataQualityError as exc:
        log.error("%s", exc)
        report = exc.report
    except quality.EmptyInputError as exc:
        log.error("%s", exc)
        return spark.createDataFrame([], "column_name string, null_count bigint")
    return report.violations_df(spark)
