"""Data-quality operators: row counts, NULL profiles, the not-null gate and column profiles.

Every profile is one global aggregate over the data, so a check costs one
pass: partial aggregates in each task, then one tiny final merge. Only the
one-row result ever reaches the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.expressions import col, content_sum, is_blank

log = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised when a dataset fails the not-null gate; carries the report."""

    def __init__(self, report: "QualityReport"):
        self.report = report
        detail = ", ".join(f"{c}: {n} NULL values" for c, n in report.violations)
        super().__init__(f"data quality check failed for {report.dataset}: {detail}")


class EmptyInputError(Exception):
    """Raised when an empty dataset would be published."""


def _columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    return list(df.columns) if columns is None else list(columns)


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count, the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with one NULL count per column, same names and order; 0 on empty input."""
    cols = _columns(df, columns)
    return df.agg(*[F.count_if(col(c).isNull()).alias(c) for c in cols])


def _long_profile(profile: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, position, null_count) from a one-row profile, in schema order."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), col(c).alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return profile.select(F.inline(F.array(*entries)))


def null_violations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding NULLs: column_name, position (1-based) and null_count, in schema order."""
    cols = _columns(df, columns)
    return (
        _long_profile(null_profile(df, cols), cols)
        .where(F.col("null_count") > 0)
        .orderBy("position")
    )


@dataclass
class QualityReport:
    """Outcome of the not-null gate on one dataset."""

    dataset: str
    row_count: int
    null_counts: dict[str, int] = field(default_factory=dict)
    #: The checked columns' row count and checksum, see ``content_sum``.
    content: str | None = None

    @property
    def violations(self) -> list[tuple[str, int]]:
        return [(c, n) for c, n in self.null_counts.items() if n > 0]

    @property
    def failed_columns(self) -> list[str]:
        return [c for c, _ in self.violations]

    @property
    def passed(self) -> bool:
        return not self.violations

    def to_df(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("dataset", T.StringType()),
                T.StructField("row_count", T.LongType()),
                T.StructField("failed_columns", T.ArrayType(T.StringType(), False)),
                T.StructField("passed", T.BooleanType()),
            ]
        )
        return spark.createDataFrame([(self.dataset, self.row_count, self.failed_columns, self.passed)], schema)

    def violations_df(self, spark: SparkSession) -> DataFrame:
        schema = "column_name string, null_count bigint"
        return spark.createDataFrame(self.violations, schema)

    def log(self) -> None:
        log.info("%s: %d rows", self.dataset, self.row_count)
        for c, n in self.violations:
            log.error("%s: %s: %d NULL values", self.dataset, c, n)

    def raise_if_failed(self) -> "QualityReport":
        if not self.passed:
            raise DataQualityError(self)
        return self


def check_not_null(df: DataFrame, dataset: str, columns: Sequence[str] | None = None) -> QualityReport:
    """Row count, every NULL count and the content's checksum in one pass; the one-row result is collected."""
    cols = _columns(df, columns)
    checked = T.StructType([df.schema[c] for c in cols])
    aggs = [F.count(F.lit(1)).alias("__rows"), content_sum(checked).alias("__content")] + [
        F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)
    ]
    row: Row = df.agg(*aggs).first()
    report = QualityReport(dataset, int(row["__rows"]), {c: int(row[f"__n{i}"]) for i, c in enumerate(cols)}, row["__content"])
    report.log()
    return report


def quality_gate(df: DataFrame, dataset: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: dataset, row_count, failed_columns (schema order, [] when none), passed.

    Lazy: the gate is one aggregate; nothing is collected.
    """
    cols = _columns(df, columns)
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)
    ]
    failed = F.filter(
        F.array(*[F.when(F.col(f"__n{i}") > 0, F.lit(c)) for i, c in enumerate(cols)]),
        lambda x: x.isNotNull(),
    ) if cols else F.array().cast("array<string>")
    return df.agg(*aggs).select(
        F.lit(dataset).alias("dataset"),
        "row_count",
        failed.alias("failed_columns"),
        (F.size(failed) == 0).alias("passed"),
    )


def missing_value_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: position, null_count, empty_count ('' exactly) and blank_count (white space only)."""
    cols = _columns(df, columns)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(col(c).isNull()).alias(f"__n{i}"),
            F.count_if(col(c) == F.lit("")).alias(f"__e{i}"),
            F.count_if(is_blank(col(c))).alias(f"__b{i}"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"__n{i}").alias("null_count"),
            F.col(f"__e{i}").alias("empty_count"),
            F.col(f"__b{i}").alias("blank_count"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: estimated number of distinct non-NULL values (HyperLogLog++), one pass."""
    cols = _columns(df, columns)
    aggs = [F.approx_count_distinct(col(c), rsd).alias(f"__d{i}") for i, c in enumerate(cols)]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("double").alias("estimated_distinct"))
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def value_length_quantiles(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Per column: approximate median and 99th percentile of value length in code points."""
    cols = _columns(df, columns)
    aggs = [
        F.percentile_approx(F.length(col(c)), [0.5, 0.99], accuracy).alias(f"__q{i}") for i, c in enumerate(cols)
    ]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__q{i}")[0].cast("int").alias("p50"),
            F.col(f"__q{i}")[1].cast("int").alias("p99"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order_by`` the first ``n`` in ascending order, NULLs last."""
    if order_by is None:
        return df.limit(n)
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[col(c).asc_nulls_last() for c in keys]).limit(n)


def log_preview(df: DataFrame, n: int = 5) -> None:
    """Log up to ``n`` rows, as a job does after transforming its input."""
    for r in df.take(n):
        log.info("%s", r)
