"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled into three machines: the normaliser (a leading space,
and spaces written as ``▁``), the lexicon (every piece, and single unknown
characters as their byte pieces at a high cost) and, for models made by merging,
a pair machine whose state is the last piece. A text's encoding is the cheapest
path through their composition, where costs along a path add up.

The pair machine lets one piece follow another only if merging their joint text
gives back exactly these two. Merges never look beyond the two pieces around a
boundary, so a path of such pairs is the merge result, and there is one only.

Results for odd input: a null text encodes to null and an empty one to no
pieces. Decoding gives back every text without ``▁`` and without invalid code
points. Repeated rows are each encoded.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams

SPACE = "▁"
#: Kinds of piece in a model file that stand for text.
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _MERGES = 1, 2
#: Distinct parts that one Python worker remembers; it then starts anew, which costs time only.
REMEMBERED = 1_000_000
#: Rows that are decoded at a time.
SLICE_ROWS = 128


def _fields(message: bytes) -> Iterator[tuple[int, bytes | int]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + size]
        at += size


class KnownParts:
    """Piece ids of parts seen before, by the part's hash, in flat arrays."""

    def __init__(self):
        self.key = np.zeros(0, np.uint64)
        self.start = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.key, keys), max(len(self.key) - 1, 0))
        return self.key[place] == keys if len(self.key) else np.zeros(len(keys), dtype=bool)

    def add(self, keys: np.ndarray, encoded: list[list[int]]) -> None:
        size = np.array([len(x) for x in encoded], dtype=np.int64)
        key = np.concatenate([self.key, keys])
        order = np.argsort(key, kind="stable")
        self.key = key[order]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, np.array([i for x in encoded for i in x], dtype=np.int32)])


class PieceTransducer:
    """Encodes and decodes text with a compiled SentencePiece model."""

    def __init__(self, model: bytes):
        self.cost: dict[str, float] = {}
        self.piece_id: dict[str, int] = {}
        self.byte_id = [0] * 256
        self.unknown_id, kind_of_model, prefix = 0, _UNIGRAM, True
        surfaces: list[bytes] = []
        for number, value in _fields(model):
            if number == 1:
                piece = {1: b"", 2: b"\0\0\0\0", 3: _NORMAL, **dict(_fields(value))}
                text, kind = piece[1].decode(), piece[3]
                surface = b""
                if kind in (_NORMAL, _USER_DEFINED):
                    self.cost[text] = -struct.unpack("<f", piece[2])[0]
                    self.piece_id[text] = len(surfaces)
                    surface = text.replace(SPACE, " ").encode()
                elif kind == _BYTE:
                    self.byte_id[int(text[1:-1], 16)] = len(surfaces)
                    surface = bytes([int(text[1:-1], 16)])
                elif kind == 2:
                    self.unknown_id = len(surfaces)
                surfaces.append(surface)
            elif number == 2:
                kind_of_model = dict(_fields(value)).get(3, _UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                prefix = bool(rules.get(3, 1))
                if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
                    raise ValueError("only models that keep the text's characters and spaces are supported")
        self.prefix = " " if prefix else ""
        self.by_merges = kind_of_model == _MERGES
        self.longest = max(map(len, self.cost), default=1)
        self.unknown_cost = max(self.cost.values(), default=0.0) + 10
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.surface_end = np.cumsum([len(s) for s in surfaces])
        self.surface_size = np.array([len(s) for s in surfaces])
        self.separator, self.marks = self._cuts()
        self.follows: dict[tuple[str, str], bool] = {}
        self.known = KnownParts()

    def _cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """The white space, and the marks after letters, before which a text can be cut.

        These are the characters that no piece joins to such a character before them.
        """
        pairs = {pair for text in self.cost for pair in zip(text, text[1:])}
        blank = set("\t\n\v\f\r" + SPACE)
        while spanned := {b for a, b in pairs if b in blank and a not in blank}:
            blank -= spanned
        letter = lambda c: c.isalnum() or ord(c) > 127 and not ("\x80" <= c < "\xc0" or "\u1000" <= c < "\u4000")
        marks = set(punctuation) - {b for a, b in pairs if letter(a)}
        return grams.table("".join(blank).replace(SPACE, " ")), grams.table("".join(marks))

    def merged(self, text: str) -> list[str]:
        """Join neighbours whose joint text is the cheapest piece, leftmost first, until none are left."""
        parts, cost = list(text), self.cost
        while len(parts) > 1:
            costs = [cost.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            least = min(costs)
            if least == float("inf"):
                break
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        pair = before, piece
        known = self.follows.get(pair)
        if known is None:
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            if len(self.follows) >= REMEMBERED // 4:
                self.follows.clear()
            self.follows[pair] = known
        return known

    def only_path(self, text: str) -> list[str]:
        """The one path of a merge model through ``text``, tried longest piece first.

        The pieces up to a position are themselves a merge result and so the only
        ones, which is why a position that once led nowhere never needs a second try.
        """
        size, cost = len(text), self.cost
        pieces, at, length, dead = [], 0, min(self.longest, size), bytearray(size + 1)
        while at < size:
            before = pieces[-1] if pieces else ""
            while length:
                piece = text[at : at + length]
                if (piece in cost or length == 1) and not dead[at + length] and self.may_follow(before, piece):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                length = min(self.longest, size - at)
            else:
                dead[at] = 1
                length = len(pieces.pop())
                at -= length
                length -= 1
        return pieces

    def shortest_path(self, text: str) -> list[str]:
        """The pieces of normalised ``text`` on the cheapest path; unknown characters stand for themselves."""
        if self.by_merges:
            return self.only_path(text)
        size, cost = len(text), self.cost
        total = [0.0] + [float("inf")] * size
        last = [""] * (size + 1)
        for end in range(1, size + 1):
            for start in range(max(end - self.longest, 0), end):
                piece = text[start:end]
                weight = cost.get(piece, self.unknown_cost if end - start == 1 else float("inf"))
                if total[start] + weight < total[end]:
                    total[end], last[end] = total[start] + weight, piece
        pieces, at = [], size
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def encode_part(self, text: str) -> list[int]:
        ids = []
        for piece in self.shortest_path(text.replace(" ", SPACE)):
            if piece in self.piece_id:
                ids.append(self.piece_id[piece])
            elif any(self.byte_id):
                ids += [self.byte_id[b] for b in piece.encode()]
            else:
                ids.append(self.unknown_id)
        return ids

    def encode(self, texts: grams.Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows, offsets of each row) for texts that already start with the model's prefix."""
        parts = grams.units(texts, grams.spans_of(texts, self.separator), self.marks)
        keys, example, part_key = np.unique(grams.span_hashes(texts, parts), return_index=True, return_inverse=True)
        if len(self.known.key) + len(keys) > REMEMBERED:
            self.known = KnownParts()
        new = ~self.known.holds(keys)
        raw = texts.data.tobytes()
        strings = [raw[parts.start[i] : parts.end[i]].decode() for i in example[new].tolist()]
        self.known.add(keys[new], [self.encode_part(text) for text in strings])
        place = np.searchsorted(self.known.key, keys)
        size = self.known.size[place]
        ids = _gathered(self.known.ids, self.known.start[place], size, part_key)
        per_row = np.bincount(parts.row, size[part_key], texts.rows).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_row)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of rows of ids, without the model's prefix."""
        data = _gathered(self.surface, self.surface_end - self.surface_size, self.surface_size, ids)
        ends = np.concatenate([[0], np.cumsum(self.surface_size[ids])])[offsets]
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return pa.array([t.removeprefix(self.prefix) for t in texts], pa.string())


def _gathered(values: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The ranges ``values[start[i]:start[i] + size[i]]`` for each i in ``which``, one after another."""
    length = size[which]
    shift = start[which] - (np.cumsum(length) - length)
    return values[np.repeat(shift, length) + np.arange(length.sum())]


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model_path: str, column: str = "piece_ids") -> DataFrame:
    """Add the piece ids of every whole text; the model is read on the driver and sent with the tasks.

    A column of that name is replaced.
    """
    model = _model_bytes(model_path)
    documents = documents.drop(column)
    schema = documents.select("*", F.lit(None).cast("array<int>").alias(column)).schema
    place = documents.columns.index("text")

    def encode(batches):
        machine = transducer(model)
        for batch in grams.sliced(batches, "text"):
            texts = batch.column(place).cast(pa.string())
            prefixed = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(machine.prefix, texts, ""))
            ids, offsets = machine.encode(grams.texts_of(prefixed))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=pc.is_null(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, column])

    return documents.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """Add the text that the ids in column ``ids`` stand for; a column of that name is replaced."""
    model = _model_bytes(model_path)
    encoded = encoded.drop(column)
    schema = encoded.select("*", F.lit(None).cast("string").alias(column)).schema
    place = encoded.columns.index(ids)

    def decode(batches):
        machine = transducer(model)
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                lists = part.column(place)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                texts = machine.decode(flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
                texts = pc.if_else(pc.is_null(lists), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, column])

    return encoded.mapInArrow(decode, schema)
