"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermogrid.llm import phrases


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    scored = []
    for p, a in found.items():
        if p not in inner:
            lang, n = p[0], totals[p[0]]
            cuts = [(counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p))]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((lang, -score, -a, " ".join(p[1:]).encode(), left, right, n))
    best = []
    for lang in totals:
        ranked = sorted(s for s in scored if s[0] == lang)[:top]
        best += [(lang, i + 1, s[3].decode(), -s[2], s[4], s[5], s[6], -s[1]) for i, s in enumerate(ranked)]
    return sorted(best)


def test_collocations_equal_counting_everything(spark):
    rng = random.Random(7)
    words = ["The", "the", "old", "house", "Élan", "élan", "x y", "of", "a", "b\x1cc"]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("one,two;three", "de")]
    for i in range(400):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\n", "\t"]) for _ in range(rng.randrange(30)))
        rows.append((text + " new york city hall" * (i % 3), rng.choice(["en", "en", "fr", None])))
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(7)
    for least, top in ((20, 40), (3, 1000)):
        assert sorted(map(tuple, phrases.collocations(docs, least, top).collect())) == plain_collocations(rows, least, top)
    assert phrases.collocations(docs.where("false")).count() == 0


def test_scores_pass_64_bits(spark):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "", 0, big), ("en", "a b", 2, big // 3), ("en", "a", 1, big // 2), ("en", "b", 1, big // 2 + 1)],
                                   "lang string, phrase string, length int, n long")
    assert phrases.scored_phrases(counts).first().score == 1000 * (big // 3) * big // ((big // 2) * (big // 2 + 1))
