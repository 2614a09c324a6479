"""Hand-offs that lose nothing, and operators on heavy or missing values."""

from __future__ import annotations

import datetime as dt

import pytest

from cairn.operators.ordering import ranked
from cairn.operators.quantiles import exact_quantiles
from cairn.sources.post_archive import read_post_lines


def test_json_lines_without_a_post_id_are_quarantined(spark, tmp_path):
    # Made-up lines: a good one, one without an id, one that is cut off.
    (tmp_path / "folder=a").mkdir()
    (tmp_path / "folder=a" / "x.json").write_text('{"id": 1, "content": "hi"}\n{"content": "no id"}\n{"id": 2, "con\n')
    good, bad = read_post_lines(spark, str(tmp_path))
    assert [r.post_id for r in good.collect()] == [1]
    lines = sorted(r.line for r in bad.collect())
    assert len(lines) == 2 and "no id" in lines[0]


def test_quantiles_between_two_heavy_values(spark):
    frame = spark.range(200).selectExpr("cast(id % 2 as double) as x")
    rows = exact_quantiles(frame, "x", [0.25, 0.5, 0.75], max_window_rows=50).collect()
    assert {r.prob: r.value for r in rows} == {0.25: 0.0, 0.5: 0.5, 0.75: 1.0}


def test_ranks_of_no_rows(spark):
    assert ranked(spark.range(5).where("id > 9").selectExpr("id", "cast(id as double) as x"), "x").count() == 0


def test_quantiles_of_infinite_values(spark):
    inf = float("inf")
    for values in ([*range(200), inf], [-inf, -inf, *range(100), 1e300, inf, inf], [inf] * 30, [-inf, 1.0, 2.0, 3.0]):
        table = spark.createDataFrame([(float(v),) for v in values], "x double")
        ordered = sorted(map(float, values))
        want = {}
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            at = p * (len(values) - 1)
            low, high = ordered[int(at)], ordered[min(int(at) + 1, len(values) - 1)]
            want[p] = low if at == int(at) or low == high else (low + (at - int(at)) * (high - low)
                                                                if abs(low) < inf else low)
        for most in (20, 2_000_000):
            got = {r.prob: r.value for r in exact_quantiles(table, "x", list(want), max_window_rows=most).collect()}
            assert got == pytest.approx(want)
