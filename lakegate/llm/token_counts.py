"""Token counts of whole texts, as a public tokenizer library gives them.

Only lengths leave the tokenizer. Long texts are cut where no token can span the
cut: before white space that follows a word. Equal parts have equal counts, so
each distinct part is encoded once for a slice of rows of about equal bytes and
remembered for later slices; a text's count is the sum over its parts.

Results for odd input: a null or empty text has 0 tokens. Strings of special
tokens inside a text count as the library counts them by default. Repeated rows
are each counted.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams

#: Distinct parts that one Python worker remembers; it then starts anew, which costs time only.
REMEMBERED = 1_500_000


class PartCounter:
    """Counts the tokens of texts with a tokenizer given as its JSON definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # An added token that takes in white space could span a cut.
        self.can_cut = not any(
            t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
            for t in json.loads(definition).get("added_tokens") or ()
        )
        self.known: dict[int, int] = {}

    def lengths(self, texts: grams.Texts) -> np.ndarray:
        if not self.can_cut:
            whole = [texts.data[a:b].tobytes().decode() for a, b in zip(texts.offsets, texts.offsets[1:])]
            return np.array([len(x) for x in self._encode(whole)], dtype=np.int64)
        parts = grams.units(texts, grams.spans_of(texts, grams.WHITE_SPACE))
        keys, example, part_key = np.unique(
            grams.span_hashes(texts, parts), return_index=True, return_inverse=True
        )
        names = keys.tolist()
        new = [i for i, name in enumerate(names) if name not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = range(len(names))
        raw = texts.data.tobytes()
        strings = [raw[parts.start[i] : parts.end[i]].decode() for i in example[list(new)].tolist()]
        for i, encoding in zip(new, self._encode(strings)):
            self.known[names[i]] = len(encoding)
        count = np.array([self.known[name] for name in names], dtype=np.int64)
        return np.bincount(parts.row, count[part_key], texts.rows).astype(np.int64)

    def _encode(self, texts: list[str]):
        for low in range(0, len(texts), 4096):
            yield from self.tokenizer.encode_batch_fast(texts[low : low + 4096], add_special_tokens=False)


@lru_cache(maxsize=1)
def part_counter(definition: str) -> PartCounter:
    return PartCounter(definition)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text.

    The tokenizer's JSON file is read once on the driver and sent with the
    tasks, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches):
        counter = part_counter(definition)
        for batch in grams.sliced(batches, "text"):
            texts = grams.texts_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(counter.lengths(texts))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
