"""Language prediction with n-gram filters that answer for all languages at once.

The n-grams typical of each language are stored in one bit-sliced Bloom filter:
every slot holds one bit per language, so a lookup returns the set of languages
that contain an n-gram. A text's lookups are counted per language, the count
expected from false positives is taken off, and the largest rest decides.

Results for odd input: a null text, or one without a letter, is ``und`` with
score 0; letters unknown to every language give the most frequent language with
score 0; with no labelled text at all every row is ``und``. Ties go to the
language with more training text. Repeated rows are each predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams

UNKNOWN = "und"
#: Bytes in an n-gram of lower-cased letters and single spaces.
WIDTH = 4
#: About how many labelled documents of each language the filters are built from, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
#: Smallest share of a language's n-grams for one to enter its filter, so at most 50,000 enter.
LEAST_SHARE = 2e-5
#: An n-gram enters only the languages where its share is at least this part of its largest.
TYPICAL = 0.25

_SLOT_BITS = 21
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def letters_only(text: Column) -> Column:
    """Lower case, with every run of other characters than letters as one space."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "), F.lit(" "))


def _codes(texts: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram as an integer) for every n-gram that lies within a row."""
    n = len(texts.data) - WIDTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(WIDTH):
        code = code << np.uint64(8) | texts.data[k : k + n]
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    inside = row[:n] == row[WIDTH - 1 :]
    return row[:n][inside], code[inside]


def _slots(code: np.ndarray):
    for factor in _FACTORS:
        yield (code * np.uint64(factor)) >> np.uint64(64 - _SLOT_BITS)


@dataclass(frozen=True)
class LanguageFilters:
    """``bits[b, slot]`` has the slot's bits of languages 8b to 8b + 7; languages by falling training text."""

    languages: tuple[str, ...]
    bits: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: tuple[str, ...], members: list[np.ndarray]) -> LanguageFilters:
        bits = np.zeros((-(-max(len(languages), 1) // 8), 1 << _SLOT_BITS), dtype=np.uint8)
        false_rate = np.zeros(len(languages))
        for i, codes in enumerate(members):
            flag = np.uint8(1 << i % 8)
            for slot in _slots(codes):
                bits[i // 8][slot] |= flag
            false_rate[i] = np.mean(bits[i // 8] & flag > 0) ** len(_FACTORS)
        return cls(languages, bits, false_rate)

    def counts(self, texts: grams.Texts) -> np.ndarray:
        """Per row and language, how many n-grams the language holds beyond those expected by chance."""
        row, code = _codes(texts)
        slots = list(_slots(code))
        total = np.bincount(row, minlength=texts.rows)[:, None]
        unpack = (np.arange(256)[:, None] >> np.arange(8)) & 1
        found = []
        for part in self.bits:
            mask = part[slots[0]]
            for slot in slots[1:]:
                mask = mask & part[slot]
            found.append(np.bincount(row * 256 + mask, minlength=texts.rows * 256).reshape(-1, 256) @ unpack)
        hits = np.concatenate(found, axis=1)[:, : len(self.languages)]
        return np.maximum((hits - total * self.false_rate) / (1 - self.false_rate), 0)


def train(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Build the filters from ``text`` and non-null ``lang`` of about ``sample_rows`` documents a language.

    A language with no more documents than that is learned from all of them.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").alias("label"))
    rates = labelled.groupBy("label").agg((sample_rows / F.count("*")).alias("rate"))
    chosen = labelled.join(F.broadcast(rates), "label").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("rate"))

    def count(batches):
        for batch in grams.sliced(batches, "letters"):
            row, code = _codes(grams.texts_of(batch.column("letters")))
            names, of_row = np.unique(batch.column("label").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            pair, n = np.unique(of_row[row].astype(np.uint64) << np.uint64(32) | code, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[(pair >> np.uint64(32)).astype(int)].astype(object), pa.string()),
                    pa.array((pair & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                    pa.array(n.astype(np.int64)),
                ],
                names=["lang", "gram", "n"],
            )

    counts = (
        chosen.select("label", letters_only(F.col("text")).alias("letters"))
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    found = shares.toPandas().sort_values(["total", "lang", "gram"], ascending=[False, True, True])
    found["share"] = found["n"] / found["total"]
    found = found[found["share"] >= TYPICAL * found.groupby("gram")["share"].transform("max")]
    languages = tuple(dict.fromkeys(found["lang"]))
    members = [found.loc[found["lang"] == x, "gram"].to_numpy().astype(np.uint64) for x in languages]
    return LanguageFilters.build(languages, members)


def predict_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (the winner's share of all languages' n-grams) of every whole text."""

    def predict(batches):
        for batch in grams.sliced(batches, "letters"):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if filters.languages:
                counts = filters.counts(grams.texts_of(batch.column("letters")))
                best = counts.argmax(axis=1)
                names[known] = np.array(filters.languages, dtype=object)[best[known]]
                score = np.where(known, counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select(
        "doc_id",
        letters_only(F.col("text")).alias("letters"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    ).mapInArrow(predict, "doc_id long, lang_pred string, score double")
