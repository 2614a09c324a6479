"""Passenger profiling and features against DuckDB, including the odd-rows copy."""

import math

import pytest

from cairn.plans import passengers as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.table_info, P.TABLE_INFO_SQL, ["column"]),
    (P.missing_profile, P.MISSING_PROFILE_SQL, ["column"]),
    (P.group_means, P.GROUP_MEANS_SQL, ["Survived"]),
    (P.crosstab, P.CROSSTAB_SQL, ["title", "Survived"]),
    (P.histogram, P.HISTOGRAM_SQL, ["bin"]),
    (P.passenger_features, P.PASSENGER_FEATURES_SQL, ["PassengerId"]),
    (P.title_pattern_means, P.TITLE_PATTERN_MEANS_SQL, ["pattern", "word"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql, key):
    assert_matches_sql(query(spark, sf_dir), sf_dir, sql, key)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql, key):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql, key)


def test_train_test_split_exact_size(spark, sf_dir):
    roles = P.train_test_split(spark, sf_dir)
    rows = roles.collect()
    n = len(rows)
    assert len({r.PassengerId for r in rows}) == n
    assert sum(r.role == "test" for r in rows) == math.ceil(0.2 * n)
    again = {r.PassengerId: r.role for r in P.train_test_split(spark, sf_dir).repartition(7).collect()}
    assert again == {r.PassengerId: r.role for r in rows}


def test_stratified_folds_balanced(spark, sf_dir):
    from cairn.plans.common import labelled_passengers
    folds = P.stratified_folds(spark, sf_dir)
    joined = folds.join(labelled_passengers(spark, sf_dir).select("PassengerId", "Survived"), "PassengerId")
    counts = {}
    for r in joined.groupBy("Survived", "fold").count().collect():
        counts.setdefault(r.Survived, []).append(r["count"])
    for sizes in counts.values():
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
