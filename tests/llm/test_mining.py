"""Phrases, spelling variants and personal data against plain versions, on small made-up rows with odd cases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lakegate.llm import collocations, personal_data, spelling

LONG = "a" * 3000
COLUMNS = "doc_id long, text string, lang string, phrase string, word string, f long, n long, part string"


def rows_of(spark, texts, langs=None):
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "x", "x", 1, 1, "x") for i, (t, lang) in enumerate(zip(texts, langs))], COLUMNS)


@pytest.fixture(scope="module")
def prose():
    """Made-up texts over few words, so that phrases repeat; with nulls, marks, a repeated text and a very long one."""
    pick = random.Random(5)
    words = "the Old mill of stone runs by river and a town".split()
    texts = [" ".join(pick.choices(words, range(1, 12), k=pick.randint(0, 60))).replace("town ", "town, ") for _ in range(150)]
    texts += [None, "", " \t\n", "The old  mill\tof stone. " * 40, "alone", texts[0], texts[0], " ".join(pick.choices(words, k=20_000))]
    return texts, [pick.choice(["en", "en", "de", None]) for _ in texts]


def best_phrases(rows, top, longest, least, percent):
    count, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            count.update((lang or "und", tuple(w[i : i + m])) for m in range(1, longest + 1) for i in range(len(w) - m + 1))
    candidates = {key for key, n in count.items() if len(key[1]) > 1 and n >= least}
    inside = {
        (lang, p[i : i + m])
        for lang, p in candidates
        for m in range(2, len(p))
        for i in range(len(p) - m + 1)
        if 100 * count[lang, p] >= percent * count[lang, p[i : i + m]]
    }
    ranked = defaultdict(list)
    for lang, p in candidates - inside:
        a = count[lang, p]
        parts = [(count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        ranked[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("top, longest, least, percent", [(2000, 4, 30, 80), (5, 4, 4, 80), (12, 3, 6, 50)])
def test_phrases_match_a_full_count(spark, prose, top, longest, least, percent):
    found = collocations.mine_phrases(rows_of(spark, *prose), top, longest, least, percent)
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(zip(*prose), top, longest, least, percent)


def test_no_texts_have_no_phrases(spark):
    assert collocations.mine_phrases(rows_of(spark, [])).collect() == []
    assert collocations.mine_phrases(rows_of(spark, [None, "one"])).collect() == []


def test_spellings_match_all_pairs(spark):
    pick = random.Random(8)
    # Made-up words over few letters, so that many are near; some in capitals, with accents, or very long.
    words = ["".join(pick.choices("abé", k=pick.randint(3, 8))) for _ in range(400)] + [LONG, LONG + "b", "RIVER", "river", "rivér"]
    often = [1 / (1 + i) for i in range(len(words))]
    texts = [" ".join(pick.choices(words, often, k=120)) for _ in range(200)] + [None, "", " ".join([LONG, LONG + "b", LONG] * 3)]
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts if t for w in t.split() if len(w) >= 5)
    n = {w: count for w, count in n.items() if count >= 3}
    near = {w: set() for w in n}
    edits = defaultdict(set)
    for w in n:
        for i in range(len(w) + 1):
            edits[w[:i], w[i + 1 :]].add(w)
            edits[w[:i], w[i:]].add(w)
    for group in edits.values():
        for w in group:
            near[w] |= group - {w}
    expected = []
    form = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        expected.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    found = spelling.spelling_variants(spelling.word_counts(rows_of(spark, texts)))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert any(e[2] not in (e[0], e[1]) for e in expected)
    assert spelling.spelling_variants(spelling.word_counts(rows_of(spark, [None, "few"]))).collect() == []


# Made-up personal data: numbers of the 555 range, test card numbers and example addresses.
CONTACTS = [
    "call +1 (743) 555-3824 today",
    "mail jane.doe7@example.com please",
    "the host 10.0.0.7 answered",
    "card 4111 1111 1111 1111 was used",
    "version 2.0.1 of 2019 has 555 files and 300.1.2.3",
]


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m)]


def test_pattern_spans_match_the_plain_rules():
    pick = random.Random(2)
    odd = ["a@b.co_x@d.com", "1.2.3.4.5.6.7.8 007.1.1.1", "+++49 30 1234567-", "@a.b x@y z@y.", "é" * 9 + "x@y.z"]
    mixed = ["".join(pick.choices("01299.@+-( )ab", k=60)) for _ in range(3000)]
    for text in [*CONTACTS, *odd, *mixed]:
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_clear_mentions_decide_unclear_ones(spark):
    pick = random.Random(1)
    number = lambda: f"{pick.randint(200, 999)}) 555-{pick.randint(1000, 9999)}"
    texts = [" ".join(pick.sample(CONTACTS, 3) * pick.randint(1, 3)).replace("743) 555-3824", number()) for _ in range(300)]
    unclear = "call +1 (743) 555-3824 now. " + "The river runs on. " * 200 + "Later 743-555-3824 rang in room 555."
    texts += [None, "", unclear, unclear, "no data here, 12 files", "9" * 50_000]
    documents = rows_of(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in personal_data.find_personal_data(documents, personal_data.train(documents)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        patterns = [(personal_data.KINDS[kind], a, b) for kind, a, b in plain_spans(text or "")] if len(text or "") < 9999 else []
        assert [s for s in found[i] if s[0] in personal_data.PATTERN_KINDS] == patterns
    at = unclear.index("743-555")
    assert found[302][-1] == ("likely_phone", at, at + 12) and found[302] == found[303]
    assert found[300] == found[301] == found[304] == found[305] == []
    nothing = rows_of(spark, [])
    assert personal_data.find_personal_data(nothing, personal_data.train(nothing)).collect() == []
