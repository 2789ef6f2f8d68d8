"""Secrets in texts: fixed patterns, and passwords judged by how costly they are to guess.

Three patterns find assigned credentials, cloud access keys and long hexadecimal
strings. Beyond them, the value in any wider credential context is cut into
words, dates, repeats, keyboard walks and brute-force parts so that the total
guessing cost is least; a value that stays costly is a secret (``guess``). Words
are those of all documents, each the cheaper the more documents have it.

Spans are in code points with an exclusive end. Results for odd input: a null or
empty text has no spans; spans of different kinds may overlap, but a ``guess``
span never lies within another; repeated rows are each scanned.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import inf, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm import grams
from lakegate.session import shared_root

#: Kinds of span, in the order that decides between spans with one start.
KINDS = ("assign", "access", "hex", "guess")
#: Cost in bits from which a value in a credential context is a secret.
SECRET_BITS = 40.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# Runs are matched whole, so the least length can stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Names such as DB_PASSWORD or clientSecret end in a keyword; only the short ones that also end
# other words (compass) need a start of their own. A quoted value ends at its closing quote, any other at white space.
_CONTEXT = re.compile(
    r"""(?:pwd|pass(?:word|wd|phrase|code)|credentials?|secret|token|(?:api|auth|private|access|secret)[_-]?key|(?<![a-z0-9])(?:pass|auth))["']?(?:\x20*[:=]|\x20is)\x20*
    (?:"((?:\\[!-~]|[!\#-\[\]-~]){8,})"|'((?:\\[!-~]|[!-&(-\[\]-~]){8,})'|(?!"[^"\s]{0,7}"|'[^'\s]{0,7}')["']?([!-~]{8,}))""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_HINTS = ("pass", "secret", "token", "api", "pwd", "credential", "auth", "private", "access")

#: Common parts of passwords, most common first; a word costs the logarithm of its place.
COMMON_WORDS = """
password qwerty admin welcome letmein monkey dragon football iloveyou master sunshine princess login
shadow baseball superman batman trustno hello freedom whatever flower secret summer winter spring autumn
charlie michael jordan thomas jessica ashley daniel computer internet server database system access
default guest root user test demo example change temp user123 love money angel orange banana cheese
""".split()

_PASSWORDS = {word: log2(i + 2) for i, word in enumerate(COMMON_WORDS)}
#: A natural word makes up at least this share of all words, so there are at most as many as its inverse.
WORD_SHARE = 2.0**-20
_LONGEST = 32
_WORD = re.compile(rf"\b[a-z]{{3,{_LONGEST}}}\b", re.ASCII)
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,4}?)\1+", re.DOTALL)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_LEET = str.maketrans("013457@$", "oieastas")


#: What a brute-force search goes through: one of these alphabets, chosen for a whole part.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.ascii_letters,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.punctuation,
    "".join(map(chr, range(0x20, 0x7F))),
)
_CHOICE = log2(len(_ALPHABETS))
#: Bits of a character in each alphabet; characters not listed cost as much as a space.
_BRUTE = {c: [log2(len(a)) if c in a else inf for a in _ALPHABETS] for c in _ALPHABETS[-1]}


# Names as code writes them, and a whole value made of them with brackets or a link: a call, a lookup, a placeholder.
_NAME = r"_*(?:[a-z]{2,}|[A-Z]{2,}|[A-Z][a-z]{2,})(?:_?(?:[a-z]{2,}|[A-Z]{2,}|[A-Z][a-z]{2,}))*+[0-9]{0,2}"
_CODE = re.compile(rf"(?=[^(\[{{<:\s]*+(?:[(\[{{<]|://))[^\w\s]{{0,3}}{_NAME}(?:[^\w\s]{{1,5}}{_NAME})*+[^\w\s]*+(?!\S)", re.ASCII)
#: Bits of a value that is code: it can be read in the program, not guessed.
CODE_BITS = 12.0


def _brute_bits(part: str) -> float:
    """Cost of a part in the smallest alphabet that has all its characters."""
    return _CHOICE + min(map(sum, zip(*(_BRUTE.get(c, _BRUTE[" "]) for c in part))))


def _spelling_bits(part: str, word: str) -> float:
    """Cost of how a word is written: its capitals and the letters replaced by digits or marks."""
    lower = part.lower()
    capitals = 0 if part == lower else 1 if part in (part.upper(), part.capitalize()) else len(part)
    return capitals + (0 if lower == word else 1 + sum(a != b for a, b in zip(lower, word)))


def guess_bits(value: str, words: dict[str, float] = _PASSWORDS, limit: float = inf) -> float:
    """Least total cost, in bits, over all ways to cut ``value`` into guessable parts.

    ``words`` has the cost of each known word. Every part but the first adds one
    bit for the choice of its kind. Costs from ``limit`` on may be given as infinite.
    Work grows in proportion to the length of the value.
    """
    if _CODE.match(value):
        return CODE_BITS
    lower = value.lower()
    plain = lower.translate(_LEET)
    best = [0.0] + [inf] * len(value)
    brute = never = [inf] * len(_ALPHABETS)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    walk_end = 0
    repeat_end = 0
    for i, character in enumerate(value):
        if best[i] >= limit:
            brute = never
            continue
        here = best[i] + (1.0 if i else 0.0)
        brute = [min(cost, here + _CHOICE) + bits for cost, bits in zip(brute, _BRUTE.get(character, _BRUTE[" "]))]
        reach(i + 1, min(brute))
        for end in range(i + 3, min(i + _LONGEST, len(value)) + 1):
            for word in {lower[i:end], plain[i:end]}:
                if word in words:
                    reach(end, here + words[word] + _spelling_bits(value[i:end], word))
        if found := _DATE.match(value, i):
            reach(found.end(), here + (log2(365 * 130) if found.end() - i > 4 else log2(130)))
        if i >= repeat_end and (found := _REPEAT.match(value, i)) and found.end() - i >= 3:
            repeat_end = found.end()
            reach(repeat_end, here + _brute_bits(found[1]) + log2(repeat_end - i))
        if i >= walk_end:
            walk_end = i + 1
            while walk_end < len(value) and (lower[walk_end - 1], lower[walk_end]) in _STEPS:
                walk_end += 1
            if walk_end - i >= 4:
                reach(walk_end, here + log2(47 * 2) + log2(walk_end - i))
            else:
                walk_end = i + 1
    return best[-1]


def _hinted(text: str) -> bool:
    lower = text.lower()
    return any(hint in lower for hint in _HINTS)


def word_costs(documents: DataFrame) -> dict[str, float]:
    """Guessing cost, in bits, of common passwords and of the natural words of all documents.

    A word counts once a document, and not where it is the value in a credential
    context, so a secret doesn't make itself cheap.
    """

    def count(batches):
        for batch in grams.sliced(batches, "text"):
            seen: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                if text:
                    seen.update(set(_WORD.findall((_CONTEXT.sub(" ", text) if _hinted(text) else text).lower())))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    shared_root(documents.sparkSession)
    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    natural = counts.where(F.col("n") >= max(2.0, total * WORD_SHARE)).toArrow()
    costs = {word: log2(total / n) for word, n in zip(natural["word"].to_pylist(), natural["n"].to_pylist())}
    return costs | {word: min(bits, costs.get(word, inf)) for word, bits in _PASSWORDS.items()}


def secret_spans(text: str, words: dict[str, float] = _PASSWORDS) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every secret, in order."""
    found = []
    hinted = _hinted(text)
    if hinted:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if hinted:
        found.sort()
        starts = [start for start, _, _ in found]
        covered = [0, *accumulate((end for _, _, end in found), max)]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            # A pattern may stop within a password; the rest of it is secret too.
            if covered[bisect_right(starts, start)] < end and guess_bits(text[start:end], words, SECRET_BITS) >= SECRET_BITS:
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and secrets: array of (kind, start, end) for every whole text."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    words = word_costs(documents)

    def scan(batches):
        for batch in grams.sliced(batches, "text"):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text or "", words)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "secrets"]
            )

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    )


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(text: str, mark: str = "[SECRET]", words: dict[str, float] = _PASSWORDS) -> str:
    """The text with every secret, overlapping ones together, replaced by ``mark``.

    An assignment whose value is code, such as a call, stays.
    """
    out, at = [], 0
    for start, kind, end in secret_spans(text, words):
        if kind == 0 and _CODE.match(text, _ASSIGN.match(text, start).start(2)):
            continue
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_column(documents: DataFrame) -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced; null texts stay null."""
    place = documents.columns.index("text")
    words = word_costs(documents)

    def clean(batches):
        for batch in grams.sliced(batches, "text"):
            texts = [None if x is None else redact(x, words=words) for x in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(clean, documents.schema)
