"""Personal data in texts: fixed patterns, and what a random field over each document adds.

Four patterns find e-mail addresses, network addresses, payment cards and phone
numbers. They miss what is written unusually: a phone number without its plus
sign, two card numbers with only a space between them. A skip-chain conditional random field finds those.
Its nodes are the chunks of a text that hold a digit or an at sign; neighbours are linked, and so
is each chunk with the next one that shares its digits or name, however far away. Loopy
message passing then lets a clear mention decide an unclear one.

The field learns from what the patterns find in a sample of documents. Chunks within
a pattern's match keep that label while messages pass.

Spans are in code points with an exclusive end. Results for odd input: a null or
empty text has no spans; without any match to learn from only the patterns count;
spans of different kinds may overlap; repeated rows are each scanned.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams

#: Kinds that patterns find, in the order of their spans.
PATTERN_KINDS = ("email", "ip", "card", "phone")
#: All kinds: those that only the field finds are named apart.
KINDS = PATTERN_KINDS + tuple(f"likely_{kind}" for kind in PATTERN_KINDS)
#: The field learns from about this many documents with a digit or an at sign.
SAMPLE_ROWS = 20_000
#: Probability from which a chunk takes a label other than none.
CERTAIN = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit comes before, as any match ends after all of its digits.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CHUNK = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_LABELS = len(PATTERN_KINDS) + 1
_BUCKETS = 1 << 12
_ROUNDS = 10


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> list[tuple[int, int]]:
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(place in PATTERN_KINDS, start, end) of every match, in that order."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _ADDRESS.finditer(text) if _is_address(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and _is_card(_digits(m[0]))]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class Chunks(NamedTuple):
    """The nodes of some documents: place, features, pattern label (0: none) and links of two sorts between nodes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    label: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(text: str, start: int, end: int) -> list[int]:
    """Buckets of what a chunk looks like; always as many."""
    chunk = text[start:end]
    digits = _digits(chunk)
    before = text[max(start - 24, 0) : start].split()
    shape = re.sub(r"(.)\1+", r"\1+", re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "0", chunk[:80])))
    size = min(len(digits), 20)
    numeric = not re.search(r"[^0-9().+ -]", chunk)
    seen = (
        "any",
        f"shape {shape}",
        f"digits {size} {numeric} {_is_card(digits)}",
        f"dots {min(chunk.count('.'), 4)} {numeric} {bool(_ADDRESS.fullmatch(chunk)) and _is_address(chunk)}",
        f"at {bool(_DOMAIN.search(chunk))} {chunk[:1] == '@'}",
        f"lead {text[start - 1 : start] if start else ''} {size}",
        f"after {before[-1].lower() if before else ''}",
    )
    return [zlib.crc32(x.encode("utf-8", "replace")) % _BUCKETS for x in seen]


_WIDTH = len(_features("1", 0, 1))


def _keys(chunk: str) -> list[str]:
    """What a chunk shares with other mentions of the same thing: its last digits, its name before an at sign."""
    digits, name = _digits(chunk), chunk.partition("@")[0].lower()
    return [*([digits[-7:]] if len(digits) >= 7 else []), *([name] if len(name) >= 5 and not name.isdigit() else [])]


def chunks_of(texts: list[str | None]) -> tuple[Chunks, list[list[tuple[int, int, int]]]]:
    """The field's nodes and links over some texts, and the pattern spans of each text."""
    place, features, label, chain, skip, spans = [], [], [], [], [], []
    for row, text in enumerate(texts):
        text = text or ""
        found = pattern_spans(text)
        spans.append(found)
        labelled = sorted((start, end, kind + 1) for kind, start, end in found)
        at, last_with, last_end = 0, {}, None
        for match in _CHUNK.finditer(text):
            start, end = match.span()
            while start < end and not (text[start].isalnum() or text[start] == "@"):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start == end:
                continue
            node = len(place)
            while at < len(labelled) and labelled[at][1] <= start:
                at += 1
            place.append((row, start, end))
            features.append(_features(text, start, end))
            label.append(labelled[at][2] if at < len(labelled) and labelled[at][0] < end else 0)
            if last_end is not None and start - last_end <= 3:
                chain.append((node - 1, node))
            last_end = end
            for key in _keys(text[start:end]):
                if key in last_with:
                    skip.append((last_with[key], node))
                last_with[key] = node
    row, start, end = np.array(place, dtype=np.int64).reshape(-1, 3).T
    pairs = lambda links: np.array(sorted(set(links)), dtype=np.int64).reshape(-1, 2)
    features = np.array(features, dtype=np.int64).reshape(-1, _WIDTH)
    return Chunks(row, start, end, features, np.array(label, dtype=np.int64), pairs(chain), pairs(skip)), spans


def _sum_into(size: int, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class Field(NamedTuple):
    """Potentials: of each feature, of neighbours (before, after) and of linked mentions (symmetric)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, chunks: Chunks) -> np.ndarray:
        """Probability of every label of each node, after a fixed number of message rounds."""
        own = self.unary[chunks.features].sum(axis=1)
        known = chunks.label > 0
        own[known] = np.where(np.arange(_LABELS) == chunks.label[known, None], 0.0, -50.0)
        # Every link carries a message each way; the one back is half a list further on.
        links = np.concatenate([chunks.chain, chunks.skip])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        if not len(source):
            return _softmax(own)
        many, back = len(chunks.chain), np.roll(np.arange(len(source)), len(links))
        table = np.concatenate(
            [np.broadcast_to(x, (n, _LABELS, _LABELS)) for x, n in ((self.chain, many), (self.skip, len(links) - many), (self.chain.T, many), (self.skip.T, len(links) - many))]
        )
        message = np.zeros((len(source), _LABELS))
        for _ in range(_ROUNDS):
            belief = own + _sum_into(len(own), target, message)
            sent = (belief[source] - message[back])[:, :, None] + table
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
        return _softmax(own + _sum_into(len(own), target, message))


def fit(chunks: Chunks, steps: int = 300) -> Field:
    """Potentials that best explain each node's label by its features and the labels linked to it.

    In every second step chunks with another mention are explained without their own
    features, so that a mention can decide a chunk that looks like none seen before.
    Chunks that no pattern finds although one finds another mention teach nothing.
    """
    field = Field(np.zeros((_BUCKETS, _LABELS)), np.zeros((_LABELS, _LABELS)), np.zeros((_LABELS, _LABELS)))
    if not chunks.label.any():
        return field
    n = len(chunks.label)
    one = np.eye(_LABELS)[chunks.label]
    (before, after), (left, right) = chunks.chain.T, chunks.skip.T
    ends, starts = _sum_into(n, after, one[before]), _sum_into(n, before, one[after])
    mentions = _sum_into(n, np.concatenate([left, right]), one[np.concatenate([right, left])])
    taught = ((chunks.label > 0) | (mentions[:, 1:].sum(axis=1) == 0))[:, None] / n
    flat, seen = chunks.features.ravel(), [np.full_like(x, 1e-8) for x in field]
    alone = np.maximum(1 - mentions.sum(axis=1), 0)[:, None]
    for step in range(steps):
        looks = alone if step % 2 else np.ones_like(alone)
        score = looks * field.unary[chunks.features].sum(axis=1) + ends @ field.chain + starts @ field.chain.T + mentions @ field.skip
        wrong = (_softmax(score) - one) * taught
        skip = mentions.T @ wrong
        slopes = _sum_into(_BUCKETS, flat, np.repeat(looks * wrong, _WIDTH, axis=0)), ends.T @ wrong + wrong.T @ starts, (skip + skip.T) / 2
        for weight, slope, total in zip(field, slopes, seen):
            slope = slope + 1e-5 * weight
            total += slope**2
            weight -= 0.5 * slope / np.sqrt(total)
    return field


def train(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field:
    """Fit the field on about ``sample_rows`` documents that may hold personal data, chosen by a hash of their id."""
    hopeful = documents.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    rate = sample_rows / max(hopeful.count(), 1)

    def encode(batches):
        for batch in grams.sliced(batches, "text"):
            chunks, _ = chunks_of(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in chunks], names=Chunks._fields)

    taken = hopeful.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= rate).mapInArrow(encode, ", ".join(f"{x} binary" for x in Chunks._fields)).toArrow()
    parts = [Chunks(*(np.frombuffer(x, dtype=np.int64) for x in row.values())) for row in taken.to_pylist()]
    sizes = np.cumsum([0, *(len(p.row) for p in parts)])
    joined = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 7
    whole = Chunks(*joined)
    links = [np.concatenate([np.zeros(0, np.int64), *(x + n for x, n in zip(column, sizes))]).reshape(-1, 2) for column in ([p.chain for p in parts], [p.skip for p in parts])]
    return fit(whole._replace(features=whole.features.reshape(-1, _WIDTH), chain=links[0], skip=links[1]))


def likely_spans(texts: list[str | None], field: Field) -> list[list[tuple[int, int, int]]]:
    """(place in KINDS, start, end) of all spans of each text: the patterns' by kind, then those that only the field finds."""
    chunks, spans = chunks_of(texts)
    if len(chunks.row):
        chance = field.marginals(chunks)
        kind = np.where(1 - chance[:, 0] >= CERTAIN, 1 + chance[:, 1:].argmax(axis=1), 0)
        added = np.flatnonzero((kind > 0) & (chunks.label == 0))
        joined = {int(b) for a, b in chunks.chain if kind[a] == kind[b] and chunks.label[a] == 0}
        for node in added.tolist():
            found = spans[chunks.row[node]]
            if node in joined and kind[node] != PATTERN_KINDS.index("card") + 1:
                found[-1] = (*found[-1][:2], int(chunks.end[node]))
            else:
                start = int(chunks.start[node])
                while start and texts[chunks.row[node]][start - 1] in "+(":
                    start -= 1
                found.append((len(PATTERN_KINDS) - 1 + int(kind[node]), start, int(chunks.end[node])))
    return [sorted(x) for x in spans]


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """doc_id and found: array of (kind, start, end) for every whole text, by kind and then start."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in grams.sliced(batches, "text"):
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in spans]
                for spans in likely_spans(batch.column("text").to_pylist(), field)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, found array<struct<kind: string, start: long, end: long>>")
