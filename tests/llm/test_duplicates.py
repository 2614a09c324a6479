"""Deduplication operators against brute force over small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cairn.llm import repeated_text
from cairn.llm.components import components
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.repeated_text import without_repeats
from cairn.llm.vectors import near_vectors


def reachable(ids, linked):
    """Smallest id reachable from each id over the linked pairs."""
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


def test_components_follow_long_chains(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = reachable(sets, linked)
    assert len(linked) >= 4
    for block in (1024, 2):  # the second makes every group span several blocks
        got = {r.doc_id: r for r in near_duplicates(documents, words=2, block_rows=block).collect()}
        assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
            k: (len(s), groups[k], groups[k] == k) for k, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages_equal_counted_strings(documents, texts, nothing):
    length = 200
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[i:i + length] for t in data.values() for i in range(len(t) - length + 1))
    rows = {r.doc_id: r for r in without_repeats(documents, length).collect()}
    assert rows.keys() == data.keys()
    for k, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        assert bytes(rows[k].kept) == bytes(c for c, g in zip(t, gone) if not g), k
        assert (rows[k].n_bytes, rows[k].n_removed) == (len(t), sum(gone))
        assert len(rows[k].spans) == len(re.findall(b"\1+", bytes(gone)))
    assert rows[23].n_removed >= 400 and rows[0].n_removed == 0
    assert without_repeats(nothing, length).count() == 0


def test_large_groups_give_the_same_repeats(documents, monkeypatch):
    spans = lambda: {r.doc_id: r.spans for r in repeated_text.without_repeats(documents, 200).collect()}
    sorted_ = spans()
    monkeypatch.setattr(repeated_text, "LARGEST_GROUP", 0)  # now the strings of every group are counted
    assert spans() == sorted_ and any(sorted_.values())


def test_vectors_link_exactly_where_the_cosine_allows(spark):
    draw = random.Random(5)
    rows = []
    for group in range(30):
        centre = [draw.gauss(0, 1) for _ in range(24)]
        rows += [(10 * group + k, [x + draw.gauss(0, 0.22) for x in centre], group % 3) for k in range(6)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 0), (902, rows[0][1], None), (903, None, 0), (904, [0.0] * 24, 0),
             (905, [], 0), (906, [None] * 24, 0), (907, [math.nan] * 24, 0), (908, [math.inf] * 24, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = [r for r in rows if r[0] < 902]
    linked = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    counts = Counter(i for pair in linked for i in pair)
    got = {r.vec_id: r for r in near_vectors(frame, block_rows=16).collect()}
    assert len(got) == len(rows) and len(linked) > 100
    assert all(r.n_links <= counts[i] for i, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.95 * 2 * len(linked)
    groups = reachable([r[0] for r in rows], linked)
    assert sum(r.component_id == groups[i] for i, r in got.items()) >= 0.95 * len(rows)
    assert near_vectors(frame.where("false")).count() == 0
