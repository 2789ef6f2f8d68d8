"""Phrases whose words keep company: the best-scoring ones of each language.

A phrase of two or more words is a candidate when it occurs often enough. Cut in
two, it scores twice its count over the sum of its parts' counts, in millionths; the
worst cut decides. A candidate that nearly always occurs within a longer one is
left out.

The search grows phrases word by word, best first. No phrase that begins (ends)
with ``p`` can score more than ``p``'s count allows against its first (last) word's
count, so only phrases whose bound reaches a floor are grown. The floor starts at a score that
twice as many pairs as wanted reach, and falls until every language's last wanted
phrase, ties included, lies above it or nothing is left to grow. Each step counts
one length over all documents; a bit filter of fixed greatest size tells which
phrases to grow, and what it lets through by mistake only costs time.

Results for odd input: a null language is ``und``, a null text is empty; texts
without a frequent phrase give no rows; repeated documents count each.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm import grams
from lakegate.operators.scans import stored

#: Scores are in these parts, with the factor two of the score in it.
SCALE = 2_000_000
#: Bits of the largest phrase filter, as a power of two (32 MB for each of its three parts).
LARGEST_FILTER = 28

_ENDS = grams.table(".,;:!?\n\v\f\r")
_SPLIT = _ENDS | grams.table(" \t")


class Words(NamedTuple):
    """The words of a slice of texts: their lower-cased bytes, one space after each, and where each lies in them."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: grams.Spans
    hashes: np.ndarray
    language: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and code of every phrase of ``width`` words that no mark interrupts."""
        first, value = grams.windows(self.piece, self.hashes, width)
        return first, grams.mixed(value ^ self.language[self.row[first]])

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        start = self.start[first]
        size = self.end[first + width - 1] - start
        offsets = np.concatenate([[0], np.cumsum(size)])
        picked = self.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


@lru_cache(maxsize=1 << 16)
def _language_code(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")


def words_of(column: pa.Array, languages: pa.Array) -> Words:
    texts = grams.texts_of(column)
    texts = texts._replace(data=grams.LOWER[texts.data])
    spans = grams.spans_of(texts, _SPLIT)
    size = spans.end - spans.start
    end = np.cumsum(size + 1) - 1
    data = np.full(int(size.sum()) + len(size), 0x20, dtype=np.uint8)
    data[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = texts.data[~_SPLIT[texts.data]]
    piece = spans._replace(row=spans.row + np.cumsum(_ENDS[texts.data])[spans.start])
    codes = np.array([_language_code(x) for x in languages.to_pylist()], dtype=np.uint64)
    return Words(data, end - size, end, spans.row, piece, grams.span_hashes(texts, spans), codes)


class Frontier(NamedTuple):
    """Bit filters over phrases of one length: all frequent ones, and those to grow at their end and at their start."""

    known: np.ndarray
    onward: np.ndarray
    backward: np.ndarray


def _has(bits: np.ndarray, code: np.ndarray) -> np.ndarray:
    place = code >> np.uint64(65 - (len(bits) * 64).bit_length())
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _grown(words: Words, width: int, growing: Frontier, known: np.ndarray, inner: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and code of the phrases that grow out of ``growing`` and whose parts of ``inner`` words are all ``known``."""

    def flags(bits: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(words.start), dtype=bool)
        first, code = words.windows(size)
        out[first] = _has(bits, code)
        return out

    first, code = words.windows(width)
    frequent, onward, backward = flags(known, inner), flags(growing.onward, width - 1), flags(growing.backward, width - 1)
    kept = onward[first] | backward[first + 1]
    for k in range(width - inner + 1):
        kept &= frequent[first + k]
    return first[kept], code[kept]


def frontier(phrases: DataFrame, width: int) -> Frontier:
    """Filters from rows of lang, phrase and whether to grow it ``onward`` and ``backward``."""
    power = min(max(int(phrases.count() * 16).bit_length(), 16), LARGEST_FILTER)

    def place(batches):
        for batch in grams.sliced(batches, "phrase"):
            _, code = words_of(batch.column("phrase"), batch.column("lang")).windows(width)
            at = code >> np.uint64(64 - power)
            bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            flags = [np.where(batch.column(x).to_numpy(zero_copy_only=False), bit, 0) for x in ("onward", "backward")]
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)), *map(pa.array, (bit, *flags))], names=["slot", *Frontier._fields]
            )

    places = phrases.mapInArrow(place, "slot long, known long, onward long, backward long")
    merged = places.groupBy("slot").agg(*[F.bit_or(x).alias(x) for x in Frontier._fields]).toArrow()
    filters = [np.zeros(1 << power - 6, dtype=np.uint64) for _ in Frontier._fields]
    for bits, name in zip(filters, Frontier._fields):
        bits[merged["slot"].to_numpy()] = merged[name].to_numpy().view(np.uint64)
    return Frontier(*filters)


def count_phrases(documents: DataFrame, width: int, *grown_from) -> DataFrame:
    """(lang, phrase, f): occurrences of every phrase of ``width`` words, or of those that :func:`_grown` gives."""

    def count(batches):
        for batch in grams.sliced(batches, "text"):
            words = words_of(batch.column("text"), batch.column("lang"))
            first, code = _grown(words, width, *grown_from) if grown_from else words.windows(width)
            _, index, times = np.unique(code, return_index=True, return_counts=True)
            first = first[index]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(words.row[first])), words.phrases(first, width), pa.array(times)],
                names=["lang", "phrase", "f"],
            )

    counted = documents.mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _score(together: Column, apart: Column) -> Column:
    """``SCALE * together / apart`` rounded down, exact for any counts."""
    wide = [F.lit(SCALE).cast("decimal(7,0)") * together.cast("decimal(20,0)"), apart.cast("decimal(20,0)")]
    return F.call_function("div", *wide)


def _some_words(n: Column | int) -> Column:
    """The first ``n`` words of a phrase, or its last ``-n``."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(n))


def _length() -> Column:
    return F.size(F.split("phrase", " "))


def scored(candidates: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Candidates with a, l, r and score of their worst cut; those with an uncounted part are left out.

    A part goes uncounted only where the bounds rule the phrase out.
    """
    cuts = [
        F.struct(F.lit(k).alias("cut"), _some_words(k).alias("left"), _some_words(k - _length()).alias("right"))
        for k in range(1, longest)
    ]
    each = candidates.select(
        "lang", "phrase", F.col("f").alias("a"), _length().alias("length"), F.inline(F.filter(F.array(*cuts), lambda c: c["cut"] < _length()))
    )
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    whole = each.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    worst = F.min(F.struct(_score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r"))
    return (
        whole.groupBy("lang", "phrase", "a", "length")
        .agg(worst.alias("worst"), F.count("*").alias("cuts"))
        .where("cuts = length - 1")
        .select("lang", "phrase", "a", "length", "worst.l", "worst.r", "worst.score")
    )


def _floors(scores: DataFrame, wanted: int) -> DataFrame:
    """(lang, floor): the score that ``wanted`` rows of each language reach, 0 where there are fewer."""
    downward = Window.partitionBy("lang").orderBy(F.desc("score"))
    return (
        scores.groupBy("lang", "score")
        .agg(F.count("*").alias("n"))
        .withColumn("reached", F.sum("n").over(downward))
        .groupBy("lang")
        .agg(F.coalesce(F.max(F.when(F.col("reached") >= wanted, F.col("score"))), F.lit(0)).alias("floor"))
    )


def _to_grow(phrases: DataFrame, words: DataFrame, floors: DataFrame) -> DataFrame:
    """Phrases with whether one that begins (``onward``) or ends (``backward``) with them can reach its language's floor."""
    word = lambda side, name: words.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    bound = lambda n: _score(F.col("f"), F.col("f") + F.col(n)) >= F.col("floor")
    return (
        phrases.withColumns({"head": _some_words(1), "tail": _some_words(-1)})
        .join(word("head", "n_head"), ["lang", "head"])
        .join(word("tail", "n_tail"), ["lang", "tail"])
        .join(floors, "lang")
        .select("lang", "phrase", bound("n_head").alias("onward"), bound("n_tail").alias("backward"))
    )


def _outgrown(candidates: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) of phrases that a candidate one word longer contains nearly as often as they occur.

    Where any longer candidate does, one of those does too, as a part is at least as frequent.
    """
    longer = candidates.where(_length() > 2)
    inner = F.explode(F.array(_some_words(_length() - 1), _some_words(1 - _length())))
    most = longer.select("lang", inner.alias("phrase"), F.col("f").alias("within")).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    often = F.lit(100).cast("decimal(3,0)") * F.col("within").cast("decimal(20,0)") >= F.lit(percent).cast("decimal(3,0)") * F.col("f").cast("decimal(20,0)")
    return candidates.join(most, ["lang", "phrase"]).where(often).select("lang", "phrase")


def mine_phrases(documents: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then byte order, with their rank from 1.

    Candidates have up to ``longest`` words and ``least`` occurrences; one that
    lies in a longer candidate in ``percent`` of its occurrences is left out.
    Columns: lang, rank, phrase, a (its count), l and r (those of its parts), n (all words of the language), score.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = stored(count_phrases(documents, 1))
    totals = all_words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = all_words.where(F.col("f") >= least)

    def grown(width: int, *grown_from) -> DataFrame:
        return stored(count_phrases(documents, width, *grown_from).where(F.col("f") >= least))

    every = lambda phrases: phrases.select("lang", "phrase", F.lit(True).alias("onward"), F.lit(True).alias("backward"))
    frequent_words = frontier(every(words), 1)
    pairs = grown(2, frequent_words, frequent_words.known, 1)
    frequent_pairs = frontier(every(pairs), 2).known
    pair_scores = stored(scored(pairs, words, 2))
    wanted = 2 * top
    while True:
        floors = stored(_floors(pair_scores, wanted))
        candidates = last = pairs
        for width in range(3, longest + 1):
            last = grown(width, frontier(_to_grow(last, words, floors), width - 1), frequent_pairs, 2)
            candidates = candidates.union(last)
        settled = stored(
            scored(candidates, words.union(candidates), longest)
            .join(_outgrown(candidates, percent), ["lang", "phrase"], "left_anti")
            .join(floors, "lang")
            .where(F.col("score") >= F.col("floor"))
        )
        found = settled.groupBy("lang").agg(F.count("*").alias("found"))
        open_languages = floors.where("floor > 0").join(found, "lang", "left").where(F.coalesce("found", F.lit(0)) < top)
        if open_languages.isEmpty():
            break
        wanted *= 4
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = settled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
