"""Text operators against plain-Python versions, on random made-up texts full of what they look for."""

import hashlib
import random
import re
from collections import Counter

from lakegate.llm import chat, decontamination, quality_rules, secret_scan


def made_up(parts, count, size, seed=5):
    rnd = random.Random(seed)
    return [None, "", *("".join(rnd.choices(parts, k=rnd.randint(1, size))) for _ in range(count))]


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_benchmark_hits_match_every_window(spark):
    texts = made_up(["a ", "B ", "b, ", "é-", "\n", "7 "], 150, 40)
    items = [*made_up(["a ", "b ", "é ", "7 "], 12, 14, seed=6), "a b", texts[20], texts[20]]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for i, item in enumerate(items):
        w = words(item)
        for at in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(str(i))
    found = decontamination.contamination_report(rows_of(spark, texts), rows_of(spark, items).withColumnRenamed("doc_id", "item_id"))
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    for i, text in enumerate(texts):
        w, hit, by = words(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    by |= ids
        assert found[i] == (len(w), len(hit), sorted(by), bool(hit)), text


def test_text_statistics_match_plain_counts(spark):
    texts = made_up(["a ", "b ", " c ", "#*\n", "a\n", "\t\n", "<|>\r\n", "😀 "], 300, 90)
    docs = rows_of(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, quality_rules.train_rules(docs, labels)).collect()}
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = split(text), Counter(line for line in text.split("\n") if split(line))
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, three in enumerate(zip(words, words[1:], words[2:])) if threes[three] > 1 for k in range(3)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


LETTERS = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def plain_secrets(text):
    """Spans of the three patterns, read character by character."""
    run = lambda at, chars: next((i for i in range(at, len(text)) if text[i] not in chars), len(text))
    spans, at = [], 0
    while at < len(text):
        end = None
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            lower = "".join(c.lower() if c.isascii() else c for c in text[at : at + len(name)])
            if lower == name:
                i = at + len(name)
                i += text[i : i + 1] in ('"', "'") and i < len(text)
                i = run(i, " ")
                if text[i : i + 1] in (":", "=") and i < len(text):
                    signs = i + 1
                    i = run(signs, " ")
                    i += text[i : i + 1] in ('"', "'") and i < len(text)
                    if run(i, LETTERS) > i:
                        end = run(i, LETTERS)
                        if end - i >= 8:
                            spans.append((at, 0, end))
                break
        at = end or at + 1
    for kind, start, chars, least in ((1, "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 16), (2, "", set("0123456789abcdef"), 32)):
        at = 0
        while at < len(text):
            end = run(at + len(start), chars) if text.startswith(start, at) else at
            if end > at + len(start):
                if end - at >= least:
                    spans.append((at, kind, end))
                at = end
            else:
                at += 1
    return sorted(spans)


def test_pattern_secrets_match_a_plain_reader():
    # Made-up credentials and things that look like them.
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", '"', "'", " ", "  ", ":", "=", ": ", "AKIA", "ABCDEFGH2345", "0af9" * 5, "x1", "é", "\n", "ſ", "hunter2.", "#"]
    for text in made_up(parts, 3000, 14)[2:]:
        spans = [s for s in secret_scan.secret_spans(text) if secret_scan.KINDS[s[1]] != "guess"]
        assert sorted(spans) == plain_secrets(text), text


def test_chat_digests_match_the_turns(spark):
    texts = made_up(["<|end|>", "<|text|>", "<\\", "\\", "</s>", "[INST]", "[\\/INST]", "<|", "|>", "hi ", "\n", "é", "<|turn|>user"], 300, 6)
    rows = [(i // 4, i % 4, ("user", "assistant", None, "system")[i * 7 % 4], t) for i, t in enumerate(texts)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(given).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in range(len(texts) // 4):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert found[conv] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained)), turns
    assert chat.conversation_digests(given.limit(0)).count() == 0
