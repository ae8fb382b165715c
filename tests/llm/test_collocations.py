"""Phrase mining against plain counting over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tokenscope.llm import collocations

LOWER = {i: i + 32 for i in range(65, 91)}


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if a >= least and len(p) > 1]
        covered = {p[i:i + size] for p in candidates for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * f[p] >= 80 * f[p[i:i + size]]}
        scored = []
        for p in set(candidates) - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return result


def test_collocations_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_PART_BYTES", 3000)
    monkeypatch.setattr(collocations, "_COUNTED", 5000)
    pick, words = random.Random(4), ["the", "The", "north", "wind", "é", "Été", "x1", "go", "#", "a", "b c", "of the sea", "one\ttwo  three four"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?"]
    rows = [("".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(60))), pick.choice(["en", "fr", None])) for _ in range(500)]
    rows += [(None, "en"), ("", "de"), (" .. ", None), ("go go go go go go " * 9, "fr"), ("x" * 5000, "en"), ("rare words", "de")]
    docs = spark.createDataFrame([(text, lang, 1, "x") for text, lang in rows], "text string, lang string, n long, phrase string")
    for least, top in ((30, 2000), (5, 20)):
        assert {tuple(r) for r in collocations.collocations(docs, top, least).collect()} == expected(rows, least, top)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_a_full_bitmap_changes_no_count(spark, monkeypatch):
    rows = [(f"w{i % 7} w{i % 5} w{i} w{i % 3}", "en") for i in range(400)]
    monkeypatch.setattr(collocations, "FILTER_BITS", 7)
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), 2000, 3).collect()
    assert {tuple(r) for r in found} == expected(rows, 3, 2000)
