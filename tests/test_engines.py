"""Engine lifetimes, summaries and smoothing."""

import os

import numpy as np
import pandas as pd
import pytest

from cairn.operators.series import savgol_smooth
from cairn.plans import engines as E
from cairn.sources.tables import ENGINE_SENSORS, ENGINE_SETTINGS
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (E.unit_lifetimes, E.UNIT_LIFETIMES_SQL, ["unit_num"]),
    (E.lifetime_histogram, E.LIFETIME_HISTOGRAM_SQL, ["bin"]),
    (E.engine_condition_job, E.ENGINE_CONDITION_JOB_SQL, ["source_file", "sensor"]),
    (E.box_smooth, E.BOX_SMOOTH_SQL, ["unit_num", "cycle", "sensor"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, key, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(query(spark, base), base, sql, key)


def test_approx_describe_within_rank_error(spark, sf_dir):
    df = pd.read_parquet(f"{sf_dir}/engine_cycles.parquet")
    got = {r.column: r for r in E.approx_describe(spark, sf_dir).collect()}
    for c in ENGINE_SETTINGS + ENGINE_SENSORS:
        v = np.sort(df[c].dropna().to_numpy())
        n = len(v)
        r = got[c]
        assert r["count"] == n and r["min"] == v[0] and r["max"] == v[-1]
        assert r["mean"] == pytest.approx(v.mean(), rel=1e-9)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            ranks = np.nonzero(v == q)[0]
            target = int(np.ceil(p * n))
            assert len(ranks) and min(abs(ranks + 1 - target)) <= 0.01 * n + 1


def _numpy_savgol(x, window=51, degree=3):
    n, half = len(x), window // 2
    if n < window:
        return [None] * n
    t = np.arange(window) - half
    v = np.vander(t, degree + 1, increasing=True)
    out = []
    for i in range(n):
        start = min(max(i - half, 0), n - window)
        coef, *_ = np.linalg.lstsq(v, x[start:start + window], rcond=None)
        out.append(float(np.polyval(coef[::-1], i - start - half)))
    return out


def test_savgol_keeps_null_readings_in_place(spark):
    values = [float(i * i) for i in range(20)]
    rows = [(1, i, None if i == 12 else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "unit_num long, cycle int, value double")
    got = {r.cycle: r.smoothed for r in savgol_smooth(df, ["unit_num"], "cycle", window=5, degree=2).collect()}
    assert sorted(i for i, g in got.items() if g is None) == [10, 11, 12, 13, 14]
    assert all(g == pytest.approx(values[i], abs=1e-6) for i, g in got.items() if g is not None)


def test_savgol_matches_least_squares_and_keeps_cubics(spark):
    rng = np.random.default_rng(3)
    rows = []
    series = {1: rng.normal(size=80), 2: np.array([0.5 * i ** 3 - 2 * i ** 2 + i - 7 for i in range(60)], float),
              3: rng.normal(size=30)}
    for unit, xs in series.items():
        for i, x in enumerate(xs):
            rows.append((unit, "s", i + 1, float(x)))
    df = spark.createDataFrame(rows, "unit_num long, sensor string, cycle int, value double").repartition(5)
    got = {(r.unit_num, r.cycle): r.smoothed for r in savgol_smooth(df, ["unit_num", "sensor"], "cycle").collect()}
    for unit, xs in series.items():
        want = _numpy_savgol(xs)
        for i, w in enumerate(want):
            g = got[(unit, i + 1)]
            if w is None:
                assert g is None
            else:
                assert g == pytest.approx(w, rel=1e-7, abs=1e-7)
    for i, x in enumerate(series[2]):
        assert got[(2, i + 1)] == pytest.approx(x, rel=1e-8, abs=1e-6)


def test_savgol_sorts_each_series_once(spark):
    """A second sort would carry the readings around every point, fifty times the table."""
    df = spark.createDataFrame([(1, c, float(c)) for c in range(9)], "unit_num int, cycle int, value double")
    plan = savgol_smooth(df, ["unit_num"], "cycle", window=5, degree=2)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1
