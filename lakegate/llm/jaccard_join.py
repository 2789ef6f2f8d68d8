"""Near-duplicate groups by the Jaccard similarity of word n-gram sets, exact at any threshold.

1. Shingle frequencies are summed over all documents in a table of fixed size;
   they fix one order of shingles, rare ones first.
2. Documents with equal sets are one node. Each node is indexed under the
   shingles of its prefix: two sets that are similar enough share one of them.
3. Each indexed shingle first pairs its nodes with two of them, its leaders.
   Length and suffix filters drop hopeless pairs; the rest are verified. This
   joins most of a large group without looking at all its pairs.
4. Shingles whose nodes are by now in one component are done. For the others,
   all pairs across components pass the length, positional and suffix filters
   and are verified, so no link that joins two components is missed.

The suffix filter bounds an intersection by comparing how many shingles both
sets have in each of 64 ranges of hash values.

Results for odd input: a document without words has no shingles and is its own
component; one with fewer words than a shingle has its whole word sequence as
one shingle. Repeated rows are linked to one another. ``documents`` needs doc_id
and text; its other columns are passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams
from lakegate.llm.components import connected_components
from lakegate.session import shared_root

#: Slots of the frequency table, and how many lie in one of its rows.
_SLOTS, _ROW = 1 << 20, 1 << 6
_RANGES = 64
#: Up to this many document ids are broadcast (some 50 MB); more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _shingle_sets(batch: pa.RecordBatch, width: int):
    """The distinct shingle hashes of each row."""
    texts = grams.texts_of(batch.column("text"))
    words = grams.spans_of(texts, grams.WHITE_SPACE)
    hashes = grams.span_hashes(texts, words, grams.LOWER)
    first, value = grams.windows(words, hashes, width)
    cut = np.searchsorted(words.row[first], np.arange(texts.rows + 1))
    of_row = np.searchsorted(words.row, np.arange(texts.rows + 1))
    for i in range(texts.rows):
        own = value[cut[i] : cut[i + 1]]
        if not len(own) and of_row[i] < of_row[i + 1]:
            short = hashes[of_row[i] : of_row[i + 1]]
            _, own = grams.windows(grams.Spans(np.zeros(len(short), int), short, short), short, len(short))
        yield np.unique(own)


def _frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle in each slot; the result has a fixed size."""

    def count(batches):
        total = np.zeros(_SLOTS, dtype=np.int64)
        for batch in grams.sliced(batches, "text"):
            found = np.concatenate([np.zeros(0, np.uint64), *_shingle_sets(batch, width)])
            total += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=_SLOTS)
        rows = total.astype(np.int32).reshape(-1, _ROW)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.FixedSizeListArray.from_arrays(rows[used].ravel(), _ROW).cast(pa.list_(pa.int32()))],
            names=["row", "counts"],
        )

    def add(batches):
        total = np.zeros((_SLOTS // _ROW, _ROW), dtype=np.int64)
        for batch in batches:
            np.add.at(total, batch.column("row").to_numpy(), batch.column("counts").flatten().to_numpy().reshape(-1, _ROW))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["row", "counts"])

    summed = (
        documents.select("text")
        .mapInArrow(count, "row long, counts array<int>")
        .repartition("row")
        .mapInArrow(add, "row long, counts array<long>")
        .toArrow()
    )
    total = np.zeros((_SLOTS // _ROW, _ROW), dtype=np.float32)
    if summed.num_rows:
        total[summed.column("row").to_numpy()] = np.array(summed.column("counts").to_pylist())
    return total.ravel()


def _index(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n, node (a hash of the set), ranges (shingles by hash range) and prefix (by rarity) of each document."""
    # A float's leading bits keep the order of frequencies in two bytes.
    rarity = (_frequencies(documents, width).view(np.uint32) >> 16).astype(np.uint64)

    def index(batches):
        for batch in grams.sliced(batches, "text"):
            size, key, ranges, prefix = [], [], [], []
            for own in _shingle_sets(batch, width):
                n = len(own)
                order = rarity[(own >> np.uint64(44)).astype(np.int64)] << np.uint64(48) | own >> np.uint64(16)
                keep = n - (n * percent + 99) // 100 + 1 if n else 0
                first = np.argpartition(order, keep - 1)[:keep] if keep < n else np.arange(n)
                size.append(n)
                key.append(np.bitwise_xor.reduce(grams.mixed(own)) ^ np.uint64(n) if n else np.uint64(0))
                ranges.append(np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=_RANGES).astype(np.int32))
                prefix.append(own[first[np.argsort(order[first])]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(key, dtype=np.uint64).view(np.int64)),
                    pa.array(ranges, pa.list_(pa.int32())),
                    pa.array(prefix, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n", "node", "ranges", "prefix"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n long, node long, ranges array<int>, prefix array<long>"
    )


def _sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the documents in ``wanted`` (doc_id, node)."""

    def collect(batches):
        for batch in grams.sliced(batches, "text"):
            found = [own.view(np.int64) for own in _shingle_sets(batch, width)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.list_(pa.int64()))], names=["node", "shingles"])

    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return (
        documents.select("doc_id", "text")
        .join(wanted, "doc_id")
        .select("node", "text")
        .mapInArrow(collect, "node long, shingles array<long>")
    )


def _similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _named(table: DataFrame, side: str) -> DataFrame:
    return table.select(*(F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in table.columns))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document.

    Two documents link when their sets of ``width``-word shingles, with A-Z in
    lower case, have a Jaccard similarity of at least ``percent`` percent.
    """
    shared_root(documents.sparkSession)
    indexed = _index(documents, width, percent).checkpoint()
    nodes = indexed.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")).checkpoint()
    ranges = indexed.select("doc_id", "ranges").join(nodes, "doc_id").select("node", "ranges")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, n_a, n_b) with similar sets, each checked once, after the suffix filter."""
        bound = F.aggregate(
            F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x
        )
        hopeful = (
            pairs.join(_named(ranges, "a"), "a")
            .join(_named(ranges, "b"), "b")
            .where(_similar(bound, F.col("n_a"), F.col("n_b"), percent))
            .select("a", "b", "n_a", "n_b")
            .checkpoint()
        )
        ends = hopeful.select(F.col("a").alias("node")).union(hopeful.select("b")).distinct()
        sets = _sets(documents, nodes.join(ends, "node").select("doc_id", "node").checkpoint(), width).checkpoint()
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (
            hopeful.join(_named(sets, "b"), "b")
            .join(_named(sets, "a"), "a")
            .where(_similar(common, F.col("n_a"), F.col("n_b"), percent))
            .select("a", "b")
            .checkpoint()
        )

    # Edits bring rare shingles that come first, so a shingle has its earliest place in the text
    # that the others were copied from. That node leads, with the one at the other end.
    entries = indexed.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    order = F.shiftleft(F.col("place").cast("long"), 38) + F.shiftrightunsigned(F.xxhash64("node"), 26)
    leaders = (
        entries.groupBy("shingle")
        .agg(F.min_by("node", order).alias("first"), F.max_by("node", order).alias("last"))
        .where("first <> last")
    )
    shared = entries.join(leaders, "shingle").distinct().checkpoint()
    size = nodes.select(F.col("node").alias("leader"), F.col("n").alias("leader_n"))
    to_leaders = (
        shared.select("node", "n", F.explode(F.array("first", "last")).alias("leader"))
        .where("node <> leader")
        .distinct()
        .join(size, "leader")
        .where(100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n"))
        .select(_pair("node", "n", "leader", "leader_n").alias("pair"))
        .select("pair.*")
        .distinct()
    )
    found = connected_components(verified(to_leaders))

    # Whatever is still in different components is compared in full.
    labelled = shared.join(found, "node", "left").select(
        "shingle", "node", "n", "place", F.coalesce("component", "node").alias("component")
    )
    open_shingles = (
        labelled.groupBy("shingle", "component").agg(F.count("*").alias("members"))
        .groupBy("shingle").agg(F.count("*").alias("components"), F.max_by("component", "members").alias("main"))
        .where("components > 1")
        .select("shingle", "main")
    )
    open_entries = labelled.join(open_shingles, "shingle").checkpoint()
    one, other = open_entries.where("component <> main").alias("x"), open_entries.alias("y")
    # The earliest common shingle bounds how much two sets can share from there on.
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    across = (
        one.join(
            other,
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component"))
            & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & ((100 + percent) * rest >= percent * (F.col("x.n") + F.col("y.n"))),
        )
        .select(_pair("x.node", "x.n", "y.node", "y.n").alias("pair"))
        .select("pair.*")
        .distinct()
    )
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(verified(across))
    labels = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(smallest, "component").select("node", "component_id")
    grouped = indexed.where("n > 0").join(named, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return grouped.union(indexed.where("n = 0").select("doc_id", "n", "doc_id"))


def _pair(node: str, n: str, other: str, other_n: str) -> Column:
    """Two nodes with their sizes, the smaller node first."""
    a, b = F.struct(F.col(node).alias("a"), F.col(n).alias("n")), F.struct(F.col(other).alias("a"), F.col(other_n).alias("n"))
    low, high = F.least(a, b), F.greatest(a, b)
    return F.struct(low["a"].alias("a"), high["a"].alias("b"), low["n"].alias("n_a"), high["n"].alias("n_b"))
