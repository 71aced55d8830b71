"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tacfreq.llm import phrases


def plain_collocations(rows, least, most):
    """By definition, from (lang, text) pairs."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        whole = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in whole.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    covered[p[i : i + m]] = max(covered[p[i : i + m]], a)
        found = []
        for p, a in whole.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least,most", [(3, 2000), (8, 5)])
def test_collocations_match_a_plain_count(spark, odd_rows, prose, least, most):
    r = random.Random(2)
    words = prose(1, 25).split()
    texts = [" ".join(r.choices(words, k=60)) + r.choice([". ", "\n", "!? "]) + "New\tYork  city, " * r.randint(0, 3) for _ in range(90)]
    rows = [(r.choice(["en", "fr", None]), text) for text in [*texts, *texts[:9], *(t for _, t in odd_rows)]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs, least, most).collect())) == plain_collocations(rows, least, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_with_one_fingerprint_are_told_apart():
    data = np.frombuffer(b"a b a b c d a b", np.uint8)
    found = phrases.Grams(data, np.array([0, len(data)]), ["en"])
    starts = found.runs(2)
    same = np.zeros(len(starts), np.uint64)  # as if all fingerprints met
    counts = {int(s): int(n) for shown, times in found.told_apart(starts, same, 2) for s, n in zip(shown, times)}
    assert counts == {0: 3, 1: 1, 3: 1, 4: 1, 5: 1}
