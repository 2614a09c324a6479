"""Results that must not depend on partitioning, and plans without single-task windows over raw rows."""

import math
import re

import pytest
from pyspark.sql import functions as F

from cairn.operators.metrics import auc, roc_points
from cairn.operators.ordering import ranked, running_totals
from cairn.operators.quantiles import exact_quantiles
from cairn.operators.sampling import (exact_holdout, ordered_folds, sample_fraction, sample_per_class,
                                      stratified_folds)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up keys with a hot class holding most rows and a few null classes.
    data = [(i, "hot" if i % 3 else ("a" if i % 2 else None), float((i * 37) % 101)) for i in range(3000)]
    return spark.createDataFrame(data, "id long, cls string, v double")


def _as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("op", ["fraction", "holdout", "strat", "ordered", "per_class"])
def test_same_rows_after_repartition(rows, op):
    labelled = rows.where("cls is not null")

    def run(df):
        if op == "fraction":
            return sample_fraction(df, "id", 0.5, 9).select("id")
        if op == "holdout":
            return exact_holdout(df, "id", 0.2, 9).select("id", "role")
        if op == "strat":
            return stratified_folds(df, "id", "cls", 3, 9).select("id", "fold")
        if op == "ordered":
            return ordered_folds(df, "id", "cls", 10).select("id", "fold")
        return sample_per_class(df, "id", "cls", 5, 9).select("cls", "draw", "id")

    a, b = run(labelled), run(labelled.repartition(7, "v"))
    assert _as_set(a, *a.columns) == _as_set(b, *b.columns)


def test_ranks_and_sizes(rows):
    labelled = rows.where("cls is not null")
    n = labelled.count()
    split = exact_holdout(labelled, "id", 0.2, 3)
    assert split.where("role = 'test'").count() == math.ceil(0.2 * n)
    r = ranked(labelled, "v", ["id"], by=["cls"], rank_col="r").collect()
    for cls in ("hot", "a"):
        mine = sorted((x.v, x.id, x.r) for x in r if x.cls == cls)
        assert [x[2] for x in mine] == list(range(len(mine)))
    per = sample_per_class(labelled, "id", "cls", 5, 1).groupBy("cls").count().collect()
    assert {p.cls: p["count"] for p in per} == {"hot": 5, "a": 5}


def test_running_totals_and_auc_match_direct_counts(spark, rows):
    scored = rows.select(F.when(F.col("id") % 5 == 0, 1).otherwise(0).alias("label"),
                         (F.col("v") / 100).alias("score"))
    local = [(r.label, r.score) for r in scored.collect()]
    pos = [s for l, s in local if l == 1]
    neg = [s for l, s in local if l == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc(scored).first().auc == pytest.approx(want, rel=1e-12)
    pts = {r.threshold: r for r in roc_points(scored).collect()}
    for t in (0.0, 0.5, 1.0):
        if t in pts:
            assert pts[t].tpr == pytest.approx(sum(p >= t for p in pos) / len(pos))
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("c"))
    cum = {r.score: r.cum_c for r in running_totals(counts, "score", ["c"]).collect()}
    assert max(cum.values()) == len(local)


def test_exact_quantiles_match_interpolation(spark, rows):
    got = {(r.cls, r.prob): r.value for r in exact_quantiles(rows, "v", [0.25, 0.5, 0.9], by=["cls"],
                                                               max_window_rows=50, fanout=4).collect()}
    local = {}
    for r in rows.collect():
        local.setdefault(r.cls, []).append(r.v)
    for cls, vs in local.items():
        vs.sort()
        for p in (0.25, 0.5, 0.9):
            pos = p * (len(vs) - 1)
            lo = math.floor(pos)
            hi = min(lo + 1, len(vs) - 1)
            assert got[(cls, p)] == pytest.approx(vs[lo] + (pos - lo) * (vs[hi] - vs[lo]))


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            out.append(lines[i + 1])
    return out


def test_no_single_task_window_over_raw_rows(spark, sf_dir):
    from cairn.plans import passengers, survival
    from tests._plan_text import physical_plan
    for df in (passengers.train_test_split(spark, sf_dir), passengers.stratified_folds(spark, sf_dir),
               survival.residual_series(spark, sf_dir)):
        plan = physical_plan(df)
        for child in _single_partition_children(plan):
            assert re.search(r"HashAggregate|LocalTableScan|TakeOrdered", child), child
