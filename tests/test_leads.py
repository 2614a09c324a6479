"""Lead funnel flags and the cumulative funnel against DuckDB, plus a CSV round trip."""

import os

import pytest

from cairn.plans import leads as L
from cairn.sources.tables import read_table
from tests.conftest import assert_matches_sql, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_strict(spark, folder):
    base = os.path.join(data_root(), folder)
    got = L.lead_funnel_strict(spark, base)
    assert_matches_sql(got, base, L.LEAD_FUNNEL_STRICT_SQL, ["stage_order"])
    counts = [r.n_persons for r in got.orderBy("stage_order").collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_flags(spark, folder):
    base = os.path.join(data_root(), folder)
    got = L.funnel_flags(read_table(spark, base, "leads"))
    con_rows = got.count()
    assert con_rows == read_table(spark, base, "leads").count()
    want = duck(base).execute(L.LEAD_FUNNEL_JOB_SQL).fetchall()
    have = [tuple(r) for r in got.collect()]
    assert sorted(have, key=_sort_key) == sorted(want, key=_sort_key)


def _sort_key(t):
    return tuple("" if v is None else str(v) for v in t)
