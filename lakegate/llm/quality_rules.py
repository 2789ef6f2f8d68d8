"""Keep or reject documents by text statistics and a calibrated quality model.

A document fails the plain rules if it has too few words or repeats itself too
much. Documents that pass are judged by a logistic regression on hashed word and
character n-grams, trained on labelled rows, whose probability is held against a
fixed threshold.

Results for odd input: a null or empty text has no words and fails; without
labels of both classes the model is the smoothed share of good labels, so it
rejects nothing unless bad labels prevail. Repeated rows are each judged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakegate.llm import features, grams

#: Fewest words of a kept document.
MIN_WORDS = 50
#: Largest share, in percent, of words in repeated 3-word windows.
MAX_REPEATED_PERCENT = 50
#: Documents less likely good than this are rejected.
KEEP_FROM = 0.5
#: Width in bytes of the character n-grams.
CHARACTERS = 3

_SYMBOLS = grams.table("#*$%&|<>")
_LINE_FEED = grams.table("\n")
_CODE_POINT = np.ones(256, dtype=bool)
_CODE_POINT[0x80:0xC0] = False
_CODE_POINT &= ~grams.WHITE_SPACE


def text_statistics(texts: grams.Texts, words: features.Words) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each row."""
    spans, rows = words.spans, texts.rows
    lines = grams.spans_of(texts, _LINE_FEED)
    first_word = np.searchsorted(spans.start, lines.start)
    has_word = first_word < np.searchsorted(spans.start, lines.end)
    of_row = lines.row[has_word]
    _, kept = np.unique(
        grams.mixed(grams.span_hashes(texts, lines)[has_word] + of_row.astype(np.uint64)), return_index=True
    )
    return {
        "n_words": np.bincount(spans.row, minlength=rows),
        "word_chars": grams.per_row(texts, _CODE_POINT[texts.data]),
        "n_symbols": grams.per_row(texts, _SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(of_row, minlength=rows) - np.bincount(of_row[kept], minlength=rows),
        "n_repeat_words": np.bincount(spans.row[words.repeated], minlength=rows),
    }


@dataclass(frozen=True)
class RuleModel:
    weight: np.ndarray
    intercept: float
    slope: float
    offset: float

    def probability(self, buckets: np.ndarray) -> float:
        margin = self.weight[buckets].sum() / np.sqrt(max(len(buckets), 1)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def logistic_regression(sample: features.Sample, rows: np.ndarray, decay: float = 1e-4, steps: int = 100):
    """Weights and intercept for rows of unit length, by gradient descent with momentum."""
    size = np.diff(sample.bounds)[rows]
    index = np.concatenate([np.zeros(0, np.int32), *(sample.index[sample.bounds[i] : sample.bounds[i + 1]] for i in rows)])
    of_row = np.repeat(np.arange(len(rows)), size)
    unit = 1 / np.sqrt(np.maximum(size, 1))
    label = sample.label[rows]
    weight, intercept = np.zeros(features.BUCKETS), 0.0
    speed, speed_0 = np.zeros(features.BUCKETS), 0.0
    rate = 4.0
    for _ in range(steps):
        margin = np.bincount(of_row, weight[index], len(rows)) * unit + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(rows)
        slope = np.bincount(index, (error * unit)[of_row], features.BUCKETS) + decay * weight
        speed, speed_0 = 0.9 * speed - rate * slope, 0.9 * speed_0 - rate * error.sum()
        weight, intercept = weight + speed, intercept + speed_0
    return weight, intercept


def fit(sample: features.Sample, held: int = 5) -> RuleModel:
    """Fit on all sample rows but every ``held``-th, which calibrate the probability."""
    if len(set(sample.label.tolist())) < 2:
        share = (sample.label.sum() + 1) / (len(sample.label) + 2)
        return RuleModel(np.zeros(features.BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    kept_out = np.arange(len(sample.label)) % held == 0
    if len(set(sample.label[kept_out].tolist())) < 2 or len(set(sample.label[~kept_out].tolist())) < 2:
        kept_out[:] = False
    weight, intercept = logistic_regression(sample, np.flatnonzero(~kept_out))
    model = RuleModel(weight.astype(np.float32), intercept, 1.0, 0.0)
    curve = np.flatnonzero(kept_out) if kept_out.any() else np.arange(len(sample.label))
    margin = np.array(
        [
            model.weight[x].sum() / np.sqrt(max(len(x), 1)) + intercept
            for x in (sample.index[sample.bounds[i] : sample.bounds[i + 1]] for i in curve)
        ]
    )
    return RuleModel(model.weight, intercept, *features.logistic_scale(margin, sample.label[curve]))


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judged(batch: pa.RecordBatch, model: RuleModel) -> dict[str, np.ndarray]:
    """The statistics, base_failed, probability and kept of each row of a slice."""
    texts = grams.texts_of(batch.column(batch.schema.get_field_index("text")))
    words = features.words_of(texts)
    found = text_statistics(texts, words)
    n = found["n_words"]
    found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    found["probability"] = np.array([model.probability(x) for x in features.indicators(texts, words, CHARACTERS)])
    found["kept"] = ~found["base_failed"] & (found["probability"] >= KEEP_FROM)
    return found


def judge_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Statistics, base_failed, probability and kept for every document's whole text.

    ``documents`` needs doc_id and text; its other columns are passed over.
    """
    names = (*_COUNTS, "base_failed", "probability", "kept")

    def judge(batches):
        for batch in grams.sliced(batches, "text"):
            found = _judged(batch, model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[name]) for name in names)], names=["doc_id", *names]
            )

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"doc_id long, {counts}, base_failed boolean, probability double, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)


def kept_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """The documents that the rules keep, with all their columns."""

    def keep(batches):
        for batch in grams.sliced(batches, "text"):
            yield batch.filter(pa.array(_judged(batch, model)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def train_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = features.SAMPLE_ROWS) -> RuleModel:
    """The model of ``judge_documents``, from at most ``sample_rows`` labelled rows."""
    return fit(features.labelled_sample(documents, labels, "quality", CHARACTERS, sample_rows))
