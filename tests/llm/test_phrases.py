"""Phrase mining against a count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clickwise.llm import phrases
from clickwise.llm.phrases import collocations

SCHEMA = "text string, lang string, n int, words string, run int"


def plain(rows, least, top, most=5):
    counts, total, kept = Counter(), Counter(), defaultdict(list)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inner = {(p[0], *p[i:j]) for p, n in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and n >= counts[(p[0], *p[i:j])]}
    for p, a in found.items():
        if p not in inner:
            lang = p[0]
            score, cut = min((1000 * a * total[lang] // (counts[p[:k]] * counts[(lang, *p[k:])]), k) for k in range(2, len(p)))
            phrase = " ".join(p[1:])
            kept[lang].append((-score, -a, phrase.encode(), phrase, counts[p[:cut]], counts[(lang, *p[cut:])]))
    return {(lang, i, x[3], -x[1], x[4], x[5], total[lang], -x[0])
            for lang, own in kept.items() for i, x in enumerate(sorted(own)[:top], 1)}


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    """Several blocks and tasks, few filter bits, and many ties."""
    rng = random.Random(8)  # made-up words
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(phrases, "HELD_RUNS", 300)
    words = ["a", "A", "É", "é", "bb", "new", "york", "c-d", "ß", "e\xa0f", "一二", "b" * 50]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "!", "\x1f"]
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None, ""]))
            for _ in range(400)]
    rows += [("one two three four five six. " * 30, "en"), ("x " * 20_000, "en"), (None, "en"), ("", None), (" . ", "fr")]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(6)
    expected = plain([(t, "\0" if lang == "" else lang) for t, lang in rows], 10, 40)
    expected = {(r[0].replace("\0", ""), *r[1:]) for r in expected}
    got = collocations(docs, least=10, top=40).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {"one two three four five", "x x x x x"} <= {r.phrase for r in collocations(docs, least=10).collect()}


def test_tables_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([("a b", "en", 1, "x", 2), (None, None, 1, "x", 2)], SCHEMA)).count() == 0
