"""Benchmark passages in training documents, found by normalised word n-grams.

A document word is hit if it lies in an occurrence of a benchmark window: 10
consecutive words of an item, or all words of a shorter item. The scan looks at
every other stretch only: a window of 10 words contains a whole block of 5 words
that starts at a multiple of 5, wherever the window lies. Those blocks are held
against the hash set of all 5-word runs of the benchmark; the few that match are
verified word for word with the words around them.

Results for odd input: null and empty texts have no words and are clean; items
without words match nothing; repeated items count once by their id, and an item
without an id is not counted. Documents are told apart by doc_id; their other
columns are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmark tables of up to this many distinct word runs are broadcast (at about 200 bytes
#: each, some 200 MB); larger ones are joined by shuffle.
BROADCAST_RUNS = 1_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(_WORD), F.lit(0))


def _run(words: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def _starts(words: Column, size: int, step: int) -> Column:
    """Starts 0, step, 2 * step ... of the runs of ``size`` words that fit."""
    last = F.size(words) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _held(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_RUNS else table


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, place, size, items): each benchmark window found, by its first word, with the items it is from."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    sizes = [r.size for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("size")).distinct().collect()]
    found = None
    for size in sorted(sizes):
        own = items.where(F.least(F.size("words"), F.lit(WINDOW)) == size)
        block = (size + 1) // 2
        # Hash set of every run of ``block`` words, and the windows themselves.
        runs = own.select(F.explode(F.transform(_starts(F.col("words"), block, 1), lambda i: F.xxhash64(_run(F.col("words"), i, block)))).alias("run")).distinct()
        windows = (
            own.select("item_id", F.explode(F.transform(_starts(F.col("words"), size, 1), lambda i: _run(F.col("words"), i, size))).alias("window"))
            .groupBy("window")
            .agg(F.collect_set("item_id").alias("items"))
        )
        around = size - block
        words = F.col("words")
        blocks = documents.select("doc_id", words_of(F.col("text")).alias("words")).select(
            "doc_id",
            F.explode(
                F.transform(
                    _starts(words, block, block),
                    lambda i: F.struct(
                        F.xxhash64(_run(words, i, block)).alias("run"),
                        F.greatest(i - around, F.lit(0)).alias("first"),
                        F.array_join(
                            F.slice(words, F.greatest(i - around, F.lit(0)) + 1, F.least(i, F.lit(around)) + size), " "
                        ).alias("near"),
                    ),
                )
            ).alias("block"),
        )
        near = F.split("near", " ")
        hits = (
            blocks.select("doc_id", "block.*")
            .join(_held(runs), "run", "left_semi")
            .select("doc_id", F.explode(F.transform(_starts(near, size, 1), lambda i: F.struct((F.col("first") + i).alias("place"), _run(near, i, size).alias("window")))).alias("hit"))
            .select("doc_id", "hit.*")
            .join(_held(windows), "window")
            .select("doc_id", "place", F.lit(size).alias("size"), "items")
        )
        found = hits if found is None else found.union(hits)
    if found is None:
        found = documents.select("doc_id", F.lit(0).alias("place"), F.lit(0).alias("size"), F.array("doc_id").alias("items")).where("false")
    return found


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_hit (words hit) and items (ids, sorted as strings) of the documents with a benchmark window."""
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["place"], w["place"] + w["size"] - 1)))
    return (
        benchmark_hits(documents, benchmark)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "size")).alias("windows"), F.collect_set("items").alias("items"))
        .select(
            "doc_id",
            F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items").cast("array<string>"))).alias("items"),
        )
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items and contaminated of every document."""
    found = contaminated_documents(documents, benchmark)
    return (
        documents.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return documents.join(contaminated_documents(documents, benchmark).select("doc_id"), "doc_id", "left_anti").select(documents.columns)
