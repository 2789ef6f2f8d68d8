"""Ordered scans that stay balanced when one group holds a large share of the rows.

A plain window partitioned by a key sends the whole key to one task. Both
scans here split each key into chunks, scan inside the chunks in parallel,
then scan the (few) chunk summaries and join the carry back on
``(key, chunk)``. The join reuses the chunk partitioning of the first window,
so rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.session import run_folder, shared_root

# Two-state automaton functions. A state is 0 or 1. A function is stored as
# (_flip, _const): when _const is NULL it maps s to s XOR _flip, otherwise
# every state to _const.


def apply_function(flip: Column, const: Column, state: Column) -> Column:
    """The state reached from ``state`` through the function (flip, const)."""
    return F.when(const.isNull(), (state + flip) % 2).otherwise(const)


def _exclusive_prefix(df: DataFrame, part: Sequence[str], order: str) -> DataFrame:
    """Adds _pre_flip/_pre_const: the composition of all earlier rows of the group."""
    w_incl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_cum", F.sum("_flip").over(w_incl))
    last_const = F.last(
        F.when(F.col("_const").isNotNull(), F.struct(F.col("_const").alias("v"), F.col("_cum").alias("c"))),
        ignorenulls=True,
    ).over(w_excl)
    # Flips since the last constant (or since the start when there is none).
    flips = ((F.col("_cum") - F.col("_flip") - F.coalesce(F.col("_lc.c"), F.lit(0))) % 2).cast("int")
    return (
        df.withColumn("_lc", last_const)
        .withColumn(
            "_pre_const",
            F.when(F.col("_lc.v").isNotNull(), ((F.col("_lc.v") + flips) % 2).cast("int")),
        )
        .withColumn("_pre_flip", F.when(F.col("_lc.v").isNull(), flips).otherwise(F.lit(0)))
        .drop("_lc")
    )


def _group_composition(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The composition of all rows of each group, in order (rows carry _cum)."""
    lc = F.max_by(
        F.struct(F.col("_const").alias("v"), F.col("_cum").alias("c")),
        F.when(F.col("_const").isNotNull(), F.col(order)),
    )
    summary = df.groupBy(*keys).agg(F.max("_cum").alias("_total"), lc.alias("_lc"))
    return summary.select(
        *keys,
        F.when(F.col("_lc.v").isNull(), (F.col("_total") % 2).cast("int"))
        .otherwise(F.lit(0))
        .alias("_flip"),
        F.when(F.col("_lc.v").isNull(), F.lit(None).cast("int"))
        .otherwise(((F.col("_lc.v") + F.col("_total") - F.col("_lc.c")) % 2).cast("int"))
        .alias("_const"),
    )


def automaton_states(
    df: DataFrame, key: str, pos: str, chunk_size: int, start_state: int = 0
) -> DataFrame:
    """State before each row of a two-state automaton run over each key in pos order.

    ``df`` has columns ``key``, ``pos``, ``_flip`` (int) and ``_const`` (int or
    NULL). Rows whose function is the identity may be left out. Returns ``df``
    with ``_state_before`` and ``_state_after``.
    """
    # The join below implies this filter for one of its sides only; stated here, both sides read the same shuffled rows.
    chunked = df.withColumn("_chunk", F.floor(F.col(pos) / F.lit(chunk_size))).where(F.col("_chunk").isNotNull())
    inner = _exclusive_prefix(chunked, [key, "_chunk"], pos)
    chunks = _group_composition(inner, [key, "_chunk"], pos)
    carry = _exclusive_prefix(chunks, [key], "_chunk").select(
        key,
        "_chunk",
        apply_function(F.col("_pre_flip"), F.col("_pre_const"), F.lit(start_state)).alias("_carry"),
    )
    out = inner.join(carry, [key, "_chunk"], "inner")
    before = apply_function(F.col("_pre_flip"), F.col("_pre_const"), F.col("_carry"))
    return (
        out.withColumn("_state_before", before.cast("int"))
        .withColumn(
            "_state_after", apply_function(F.col("_flip"), F.col("_const"), F.col("_state_before")).cast("int")
        )
        .drop("_chunk", "_cum", "_pre_flip", "_pre_const", "_carry")
    )


def running_last(
    df: DataFrame, key: str, pos: str, value: str, out: str, chunk: Column
) -> DataFrame:
    """``out`` = the last non-NULL ``value`` at or before each row of its key, by ``pos``.

    ``chunk`` groups consecutive positions of a key (for example a line number
    divided by a constant, or the day of a timestamp); chunks must follow the
    order of ``pos``.
    """
    chunked = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(key, "_chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    inner = chunked.withColumn("_in", F.last(value, ignorenulls=True).over(w_in))
    summary = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos))).alias("_last")
    )
    w_ch = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.last("_last", ignorenulls=True).over(w_ch).alias("_carry"))
    return (
        inner.join(carry, [key, "_chunk"], "inner")
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_chunk", "_in", "_carry")
    )


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` dealt into consecutive ranges of ``order`` with about equal row counts, numbered in ``_range`` and stored."""
    return stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def previous_in_order(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = the ``value`` of the row just before each row of ``df`` by ``order``; NULL for the first."""
    ranged = in_ranges(df, *order)
    ends = ranged.groupBy("_range").agg(F.max_by(F.struct(value), F.struct(*order)).alias("_end"))
    carry = ends.select("_range", F.lag("_end").over(Window.orderBy("_range")).alias("_carry"))  # One row per range.
    before = F.lag(F.struct(value)).over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_before", before).join(carry, "_range").withColumn(out, F.coalesce("_before", "_carry")[value]).drop("_range", "_before", "_carry")


def total_at(changes: DataFrame, probes: DataFrame) -> DataFrame:
    """(probe, total): the sum of ``amount`` over all ``changes`` at or before the ``at`` of each probe."""
    both = in_ranges(
        changes.select("at", F.lit(0).alias("kind"), "amount", F.lit(None).cast("string").alias("probe")).unionByName(
            probes.select("at", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("amount"), "probe")
        ),
        "at",
        "kind",
    )
    within = Window.partitionBy("_range").orderBy("at", "kind")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # One row per range.
    before = both.groupBy("_range").agg(F.sum("amount").alias("sum")).select("_range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    sums = both.withColumn("sum", F.sum("amount").over(within)).join(before, "_range")
    return sums.where("probe IS NOT NULL").select("probe", (F.col("sum") + F.col("before")).alias("total"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for tables that several joins read.

    Every call reads its sources anew, unlike a cached table, which Spark would
    also use for later reads of the same folder.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, for large tables that are read several times.

    It takes a fraction of the space of a :func:`stored` table, readers get only the
    columns they need, and joins are planned by its real size.
    """
    path = run_folder(df.sparkSession, "written")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
