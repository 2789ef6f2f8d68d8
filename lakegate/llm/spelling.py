"""Spelling variants: words one edit apart, and the form that each rare spelling stands for.

The vocabulary is read as a finite-state acceptor and composed with a transducer
that inserts, deletes or replaces one character, and with the acceptor again; what
the whole accepts are the pairs of near words. Two near words share their first or
last half up to the edit, so the work is split by the state that this half leads to:
each part composes the minimised acceptors of the rests of its words. The last halves are
read backwards.

Results for odd input: a null text has no words; words without a near word have no
form and are their own root; repeated documents count each. Very long words are
words like others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams
from lakegate.operators.scans import stored

_RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
_HELD = 200_000


def word_counts(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of all texts' words with ``shortest`` characters and ``least`` occurrences or more.

    Words are runs of Latin letters with A-Z in lower case.
    """

    def handed_on(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        counts: Counter[str] = Counter()
        for batch in grams.sliced(batches, "text"):
            for text in batch.column("text").to_pylist():
                # Bytes know only A-Z as capitals.
                counts.update(_RUN.findall((text or "").encode().lower().decode()))
            if len(counts) > _HELD:
                yield handed_on(counts)
                counts.clear()
        yield handed_on(counts)

    counted = documents.select("text").mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class State(NamedTuple):
    """A state of a minimised acceptor: where each character leads, with how many words come before, and whether a word ends here."""

    steps: dict[str, tuple[State, int]]
    final: bool


def acceptor(words: list[str]) -> State:
    """The minimised acceptor of sorted distinct words; words are numbered by their order.

    States with equal rests are one state. Built word by word, without recursion,
    so that words may be of any length.
    """
    known: dict[tuple, tuple[State, int]] = {}
    path: list[tuple[dict, list]] = [({}, [False, 0])]  # Steps, and whether a word ends here and how many have so far.

    def close(depth: int, before: str) -> None:
        while len(path) > depth + 1:
            steps, (final, size) = path.pop()
            key = (final, *((c, id(state)) for c, (state, _) in steps.items()))
            made = known.setdefault(key, (State(steps, final), size))
            above, ends = path[-1]
            above[before[len(path) - 1]] = (made[0], ends[1])
            ends[1] += made[1]

    last = ""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared, last)
        path.extend(({}, [False, 0]) for _ in word[shared:])
        path[-1][1][:] = [True, 1]
        last = word
    close(0, last)
    return State(path[0][0], path[0][1][0])


def _common(left: State, right: State, i: int, j: int, unlike: str = "") -> Iterator[tuple[int, int]]:
    """Numbers of the words that both states accept, those that start with ``unlike`` left out."""
    waiting = [(left, right, i, j)]
    while waiting:
        left, right, i, j = waiting.pop()
        if left.final and right.final:
            yield i, j
        for character, (state, before) in left.steps.items():
            if character in right.steps and character != unlike:
                other, skipped = right.steps[character]
                waiting.append((state, other, i + before, j + skipped))
        unlike = ""


def one_edit_pairs(words: State, others: State) -> Iterator[tuple[int, int]]:
    """Pairs (number in ``words``, number in ``others``) that one edit turns into each other.

    With the same acceptor twice the edit is a replacement, and each pair comes
    once; otherwise ``others`` are shorter by a character, which is deleted.
    """
    waiting = [(words, others, 0, 0)]
    while waiting:
        left, right, i, j = waiting.pop()
        steps = list(left.steps.items())
        for place, (character, (state, before)) in enumerate(steps):
            if words is others:
                for _, (other, skipped) in steps[place + 1 :]:
                    yield from _common(state, other, i + before, j + skipped)
            else:
                # In a run of equal characters the last one is deleted, so that each pair comes once.
                yield from _common(state, right, i + before, j, unlike=character)
            if character in right.steps:
                other, skipped = right.steps[character]
                waiting.append((state, other, i + before, j + skipped))


def _parts(word: Column) -> Column:
    """The parts of the work that a word belongs to: one direction, greater length and first half each."""
    return F.array(
        *[
            F.struct(F.concat_ws(":", F.lit(side), size.cast("string"), F.substring(text, F.lit(1), F.floor(size / 2).cast("int"))).alias("part"), text.alias("spelled"))
            for side, text in (("forward", word), ("backward", F.reverse(word)))
            for size in (F.length(word), F.length(word) + 1)
        ]
    )


def _near_in_part(part: str, rows: list[tuple[str, int]]) -> dict[str, list]:
    """For words with a near word in this part: how many, and the most frequent one with its count."""
    side, size, half = part.split(":")
    size, shared, backward = int(size), len(half), side == "backward"
    counts = dict(rows)
    by_size = [sorted(w[shared:] for w in counts if len(w) == n) for n in (size, size - 1)]
    found: dict[str, list] = {}

    def note(word: str, near: str, n: int) -> None:
        best = found.setdefault(word, [0, 0, ""])
        best[0] += 1
        if n > best[1] or n == best[1] and near < best[2]:
            best[1:] = n, near

    if not by_size[0]:
        return found
    longer = acceptor(by_size[0])
    for others, rests in ((longer, by_size[0]), (acceptor(by_size[1]), by_size[1])):
        for i, j in one_edit_pairs(longer, others):
            a, b = half + by_size[0][i], half + rests[j]
            n_a, n_b = counts[a], counts[b]
            if backward:
                a, b = a[::-1], b[::-1]
                if a[:shared] == b[:shared]:  # The forward part has this pair.
                    continue
            note(a, b, n_b)
            note(b, a, n_a)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one edit away, and the most frequent of them."""

    def compose(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(x).to_pylist() for x in ("part", "spelled", "n"))))
        out: list[tuple] = []

        def handed_on() -> pa.RecordBatch:
            columns = zip(*out) if out else ((),) * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "near_n", "near"])

        for part, members in groupby(rows, key=lambda row: row[0]):
            members = [row[1:] for row in members]
            if len(members) > 1:
                out.extend((word, *best) for word, best in _near_in_part(part, members).items())
            if len(out) > _HELD:
                yield handed_on()
                out.clear()
        yield handed_on()

    parts = words.select("n", F.inline(_parts(F.col("word"))))
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(compose, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n")
    )


def spelling_variants(words: DataFrame) -> DataFrame:
    """Add to each (word, n) its form, root, n_near and form_n.

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least twice as frequent, else null. The root is the last
    form reached from the word; counts double with every step, so few steps are needed.
    """
    words = stored(words)
    joined = words.join(near_words(words), "word", "left")
    has_form = F.coalesce(F.col("near_n") >= 2 * F.col("n"), F.lit(False))
    forms = stored(
        joined.select(
            "word",
            "n",
            F.when(has_form, F.col("near")).alias("form"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("near_n")).alias("form_n"),
        )
    )
    # Each round doubles the distance that a link spans.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = longer.drop("next")
        if longer.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
