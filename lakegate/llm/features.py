"""Hashed n-gram indicators of whole texts, and the bounded labelled sample that trains on them.

A text's features are the distinct buckets of its n-grams over three streams:
its words, the shapes of its words (case, last character, length,
and whether the word continues a passage seen earlier in the text), and,
where asked for, its characters. Labels, ids and other columns never enter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams

BITS = 18
BUCKETS = 1 << BITS

#: Labelled rows that a classifier is fitted on at most: the first by a hash of their id.
SAMPLE_ROWS = 4_000

_BYTE_CLASS = np.zeros(256, dtype=np.uint64)
_BYTE_CLASS[0x30:0x3A] = 1
_BYTE_CLASS[0x41:0x5B] = 2
_BYTE_CLASS[0x61:0x7B] = 3
_BYTE_CLASS[0x80:] = 4
for _byte in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
    _BYTE_CLASS[_byte] = _byte


class Sample(NamedTuple):
    """Training rows: row ``i`` has the buckets ``index[bounds[i]:bounds[i + 1]]``."""

    index: np.ndarray
    bounds: np.ndarray
    label: np.ndarray


class Words(NamedTuple):
    """The words of a slice of texts, their hashes, and which lie in a 3-word window that occurs again in the text."""

    spans: grams.Spans
    hashes: np.ndarray
    repeated: np.ndarray


def words_of(texts: grams.Texts) -> Words:
    spans = grams.spans_of(texts, grams.WHITE_SPACE)
    hashes = grams.span_hashes(texts, spans)
    first, value = grams.windows(spans, hashes, 3)
    first = first[grams.repeated(spans.row[first], value)]
    again = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        again[first + k] = True
    return Words(spans, hashes, again)


def _shapes(texts: grams.Texts, words: Words) -> np.ndarray:
    spans, hashes, again = words
    same = np.zeros(len(hashes), dtype=np.uint64)
    same[1:] = (hashes[1:] == hashes[:-1]) & (spans.row[1:] == spans.row[:-1])
    length = np.log2(np.minimum(spans.end - spans.start + 1, 255)).astype(np.uint64)
    shape = _BYTE_CLASS[texts.data[spans.start]]
    for part in (_BYTE_CLASS[texts.data[spans.end - 1]], length, again.astype(np.uint64), same):
        shape = shape * np.uint64(131) + part
    return grams.mixed(shape + np.uint64(1))


def indicators(texts: grams.Texts, words: Words, characters: int = 0) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each row; ``characters`` is the byte n-gram width, 0 for none."""
    shapes, row_of = _shapes(texts, words), words.spans.row
    streams = [(row_of, words.hashes), (row_of, shapes)]
    for tokens in (words.hashes, shapes):
        first, value = grams.windows(words.spans, tokens, 2)
        streams.append((row_of[first], value))
    if characters and len(texts.data) >= characters:
        n = len(texts.data) - characters + 1
        code = np.zeros(n, dtype=np.uint64)
        for k in range(characters):
            code = code << np.uint64(8) | texts.data[k : k + n]
        row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
        inside = row[:n] == row[characters - 1 :]
        streams.append((row[:n][inside], grams.mixed(code[inside])))
    cut = [np.searchsorted(row, np.arange(texts.rows + 1)) for row, _ in streams]
    buckets = [(value >> np.uint64(64 - BITS)).astype(np.int32) for _, value in streams]
    last_use = np.zeros(BUCKETS, dtype=np.int32)
    for i in range(texts.rows):
        found = np.concatenate([b[c[i] : c[i + 1]] for b, c in zip(buckets, cut)])
        order = np.arange(len(found), dtype=np.int32)
        last_use[found] = order
        yield found[last_use[found] == order]


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, characters: int = 0, rows: int = SAMPLE_ROWS
) -> Sample:
    """Features of at most ``rows`` labelled documents, on the driver.

    ``labels`` has doc_id and a 0/1 column ``label``; rows without a label are
    left out. The chosen ids are few by construction, so they are broadcast and
    the documents are filtered where they lie.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )

    def encode(batches):
        for batch in grams.sliced(batches, "text"):
            texts = grams.texts_of(batch.column("text"))
            found = list(indicators(texts, words_of(texts), characters))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([x.tobytes() for x in found], pa.binary())],
                names=["doc_id", "label", "features"],
            )

    taken = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(encode, "doc_id long, label int, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    index = [np.frombuffer(x, dtype=np.int32) for x in taken.column("features").to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in index], dtype=np.int64)]).astype(np.int64)
    return Sample(
        np.concatenate([np.zeros(0, np.int32), *index]), bounds, taken.column("label").to_numpy().astype(np.int64)
    )


def logistic_scale(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (a two-parameter logistic fit).

    Targets are drawn in from 0 and 1 by the class sizes, so separable margins
    still give a finite fit.
    """
    ones, zeros = int(label.sum()), int((1 - label).sum())
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * fit)
        fit -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(fit[0]), 1e-3), float(fit[1])
