"""Quality scores from a linear classifier on naive Bayes scaled n-gram indicators.

Each n-gram indicator is scaled by the log ratio of its smoothed rates in good
and bad documents; a linear hinge-loss model is fitted to the scaled rows by
dual coordinate descent, and a logistic curve over margins of rows kept out of
the fit turns its margin into a score.

Results for odd input: a null or empty text has no n-grams and gets the score of
the intercept alone; with no labels, or labels of one class only, every score is
the smoothed share of good labels. Every row is scored, repeated rows too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import features, grams

#: Scores from here on are predicted good.
GOOD_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    weight: np.ndarray
    intercept: float
    slope: float
    offset: float

    def score(self, buckets: np.ndarray) -> float:
        margin = self.weight[buckets].sum() / np.sqrt(max(len(buckets), 1)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratio(sample: features.Sample, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of its smoothed share of features in class 1 over that in class 0."""
    of_row = np.repeat(sample.label, np.diff(sample.bounds))
    share = []
    for label in (1, 0):
        count = np.bincount(sample.index[of_row == label], minlength=features.BUCKETS) + smoothing
        share.append(count / count.sum())
    return np.log(share[0] / share[1])


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], label: np.ndarray, penalty: float = 1.0, passes: int = 12
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + penalty * sum(hinge)`` over sparse rows; the intercept is a feature that is always 1."""
    sign = np.where(label == 1, 1.0, -1.0)
    norm = np.array([1.0 + float(v @ v) for v in values])
    weight, intercept, alpha = np.zeros(features.BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(11)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            margin = sign[i] * (weight[rows[i]] @ values[i] + intercept)
            new = min(max(alpha[i] - (margin - 1) / norm[i], 0.0), penalty)
            step = (new - alpha[i]) * sign[i]
            if step:
                alpha[i] = new
                weight[rows[i]] += step * values[i]
                intercept += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weight, intercept


def fit(sample: features.Sample, held: int = 5) -> QualityModel:
    """Fit on all sample rows but every ``held``-th, which set the score curve."""
    if len(set(sample.label.tolist())) < 2:
        share = (sample.label.sum() + 1) / (len(sample.label) + 2)
        return QualityModel(np.zeros(features.BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    ratio = log_count_ratio(sample)
    rows = [sample.index[a:b] for a, b in zip(sample.bounds, sample.bounds[1:])]
    values = [ratio[x] / np.sqrt(max(len(x), 1)) for x in rows]
    kept_out = np.arange(len(rows)) % held == 0
    if len(set(sample.label[kept_out].tolist())) < 2 or len(set(sample.label[~kept_out].tolist())) < 2:
        kept_out[:] = False
    train = np.flatnonzero(~kept_out)
    weight, intercept = dual_coordinate_descent([rows[i] for i in train], [values[i] for i in train], sample.label[train])
    curve = np.flatnonzero(kept_out) if kept_out.any() else train
    margin = np.array([weight[rows[i]] @ values[i] + intercept for i in curve])
    slope, offset = features.logistic_scale(margin, sample.label[curve])
    return QualityModel((weight * ratio).astype(np.float32), intercept, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) of every document's whole text."""

    def score(batches):
        for batch in grams.sliced(batches, "text"):
            texts = grams.texts_of(batch.column("text"))
            found = [model.score(x) for x in features.indicators(texts, features.words_of(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"]
            )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def classify_quality(documents: DataFrame, labels: DataFrame, held_out, sample_rows: int = features.SAMPLE_ROWS) -> DataFrame:
    """Train on labelled documents outside ``held_out`` (a condition on doc_id) and score all documents.

    The fit reads at most ``sample_rows`` labelled rows. Returns doc_id,
    held_out, score and predicted (1 from a score of ``GOOD_FROM``).
    """
    model = fit(features.labelled_sample(documents, labels.where(~held_out), "quality", rows=sample_rows))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
