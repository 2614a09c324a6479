"""Collocations against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cairn.llm import phrases
from cairn.llm.phrases import collocations, pair_counts

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and
                   any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_counted_phrases(spark, monkeypatch):
    draw = random.Random(5)
    words = ["Old", "old", "tea", "é", "the", "of", "New", "york", "\x1c", "x" * 50, "en", "de", "und"]
    fixed = ["the new york tea", "New York", "of the old tea,", "old. tea"]
    rows = [("".join(draw.choice([*words, *fixed]) + draw.choice([" ", " ", "\t", "  ", ", ", "\n"]) for _ in range(60)),
             draw.choice(["en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "en"), ("word", "fr"), (" \n,", None), rows[0], rows[0], ("the new york tea " * 3000, "en")]
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "text string, lang string, n int, key int, phrase int")
    want = expected(rows, 12, 80, 25)
    assert len({r[0] for r in want}) == 3
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    for ranked in (phrases.RANKED, 5):  # with five ranks, most phrases are counted by key
        got = sorted(tuple(r) for r in collocations(table, least=12, top=25, ranked=ranked).collect())
        assert got == want
    assert collocations(table.where("false")).count() == 0


def test_pairs_are_counted_alike_in_full_and_thin_tiles():
    draw = np.random.default_rng(1)
    a, b = (np.concatenate([draw.integers(0, 40, 200_000), draw.integers(0, 90_000, 5000),
                            draw.integers(0, 9, 500) | phrases.UNRANKED]) for _ in range(2))
    got = {(int(x), int(y)): int(n) for x, y, n in zip(*pair_counts(a, b))}
    assert got == Counter(zip(a.tolist(), b.tolist()))
