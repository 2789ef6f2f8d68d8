"""What changed between two versions of a table, counting repeated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions.expressions import col


def count_copies(rows: DataFrame) -> DataFrame:
    """Each distinct record once, with the number of its ``copies``."""
    return rows.groupBy(*[col(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("copies"))


def changed_copies(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records whose number of copies differs: ``keys``, copies_before and copies_after (0 where there is none).

    Both tables hold ``keys`` and ``copies``. Values are compared exactly, and NULL equals NULL.
    """
    names = [col(c) for c in keys]
    none = F.lit(0).cast("long")
    both = before.select(*names, F.col("copies").alias("copies_before"), none.alias("copies_after")).unionByName(
        after.select(*names, none.alias("copies_before"), F.col("copies").alias("copies_after"))
    )
    sums = both.groupBy(*names).agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
    return sums.where("copies_before <> copies_after")
