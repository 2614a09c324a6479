"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random

from cairn.llm.spelling import letter_runs, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], factor: int) -> dict[str, tuple]:
    out = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= factor * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        roots[w] = root
    return {w: (form, roots[w], *rest) for w, (form, *rest) in out.items()}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.choice([1, 2, 30, 400, 5000]) for _ in range(600)}
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaaaaa": 500, "aaaaaaaaaaa": 5000, "aaaaaaaaaaaa": 50_000,
               "\U0001f600bcdefg": 3, "￿bcdefg": 40, "x" * 4000: 2, "x" * 4001: 2, "x" * 2000 + "y" + "x" * 1999: 1}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n int")
    want = expected(counts, 10)
    assert len({r[1] for r in want.values()}) > 20 and want["aaaaaaaa"][1] == "aaaaaaaaaaaa"
    for block in (8192, 60):  # the second spreads the groups over several blocks
        got = {r.word: tuple(r)[1:] for r in spelling_variants(table, block_rows=block).collect()}
        assert got == want
    assert spelling_variants(table.where("false")).count() == 0


def test_letter_runs_and_counts(spark):
    table = spark.createDataFrame([(1, "Ab cÀd-ab 1", 0), (2, None, 0), (3, "", 0), (None, "AB" + "z" * 90_000, 0)],
                                  "doc_id long, text string, word int")
    got = [(r.id, r.word) for r in letter_runs(table).collect()]
    assert got == [(1, "ab"), (1, "cÀd"), (1, "ab"), (None, "ab" + "z" * 90_000)]
    assert [tuple(r) for r in word_counts(letter_runs(table), 2, 2).collect()] == [("ab", 2)]
    assert letter_runs(table, least=3).count() == 2
