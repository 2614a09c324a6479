"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from cairn.session import build_session

TABLES = ["posts", "passengers", "wines", "engine_cycles", "leads", "images", "detections",
          "keypoint_maps", "swings", "swing_files", "lexicon", "codebook"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="cairn-tests", shuffle_partitions=8, driver_memory="6g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cairn-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _same(a, b, rel, abs_tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "replace") and hasattr(b, "replace") and hasattr(a, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key_of(row: dict, key):
    return tuple("\x00null" if row[k] is None else str(row[k]) for k in key)


def assert_matches_sql(spark_df, base_dir: str, sql: str, key, rel: float = 1e-6, abs_tol: float = 1e-9):
    """Rows of the Spark result equal the DuckDB rows of ``sql`` (matched by key columns)."""
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, r)) for r in cur.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = [c for c in spark_df.columns]
    assert set(cols) <= set(names), f"columns {cols} vs {names}"
    if key:
        want_by = {_key_of(r, key): r for r in want}
        assert len(want_by) == len(want), "oracle key is not unique"
        for g in got:
            w = want_by.get(_key_of(g, key))
            assert w is not None, f"unexpected row {g}"
            for c in cols:
                assert _same(g[c], w[c], rel, abs_tol), f"{c}: {g[c]!r} != {w[c]!r} in {g}"
    else:
        for g, w in zip(got, want):
            for c in cols:
                assert _same(g[c], w[c], rel, abs_tol), f"{c}: {g[c]!r} != {w[c]!r}"
