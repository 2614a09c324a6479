"""Influence scores against a direct solution of their equations."""

import re

import numpy as np
import pandas as pd
import pytest

from cairn.operators.influence import influence


def solved(names, links):
    """Scores from the full equations, dangling accounts included."""
    at, n = {a: k for k, a in enumerate(names)}, len(names)
    share = np.full((n, n), 1 / n)
    for source in {s for s, _ in links}:
        targets = [at[t] for s, t in links if s == source]
        share[:, at[source]] = 0
        share[targets, at[source]] = 1 / len(targets)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))))


def test_passes_leave_out_accounts_that_refer_to_none(spark, tmp_path):
    links = spark.createDataFrame([("n", "a", "b"), ("n", "b", "a"), ("n", "a", "c"), ("n", "b", "d")],
                                  "network string, source string, target string")
    nodes = spark.createDataFrame([("n", x) for x in "abcde"], "network string, node string")
    got = {r.node: r.score for r in influence(spark, nodes, links, str(tmp_path)).collect()}
    want = solved(list("abcde"), [("a", "b"), ("b", "a"), ("a", "c"), ("b", "d")])
    assert got == pytest.approx(want, rel=1e-7)
    assert {r.target for r in spark.read.parquet(f"{tmp_path}/inner_links").collect()} == {"a", "b"}
