"""Survival models: distributed Newton fits against numpy, diagnostics, folds and planted signal."""

import math
import re

import numpy as np
import pytest

from cairn.operators.features import PASSENGER_DESIGN
from cairn.operators.logit import FitError, fit_logit, fit_logit_models
from cairn.plans import passengers as P
from cairn.plans import survival as S
from tests.conftest import duck


def numpy_design(base):
    df = duck(base).execute(P.PASSENGER_FEATURES_SQL).df()
    df = df[df.Survived.notna()].sort_values("PassengerId")
    x = np.column_stack([np.ones(len(df))] + [df[c].to_numpy(float) for c in PASSENGER_DESIGN])
    return df, x, df.Survived.to_numpy(float)


def newton(x, y, penalty=0.0):
    b = np.zeros(x.shape[1])
    pen = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(h, x.T @ (y - p) - pen @ b)
        b += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ b))
    return b, np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]) + pen), p


def test_glm_summary_matches_numpy(spark, sf_dir):
    _, x, y = numpy_design(sf_dir)
    b, cov, _ = newton(x, y)
    got = {r.term: r for r in S.glm_summary(spark, sf_dir).collect()}
    for i, term in enumerate(["const"] + PASSENGER_DESIGN):
        se = math.sqrt(cov[i, i])
        assert got[term].coef == pytest.approx(b[i], rel=1e-6, abs=1e-8)
        assert got[term].std_err == pytest.approx(se, rel=1e-6)
        assert got[term].p_value == pytest.approx(math.erfc(abs(b[i] / se) / math.sqrt(2)), rel=1e-5, abs=1e-12)
        assert got[term].ci_low == pytest.approx(b[i] - 1.959964 * se, rel=1e-6, abs=1e-8)


def test_model_stats_and_influence(spark, sf_dir):
    df, x, y = numpy_design(sf_dir)
    b, cov, p = newton(x, y)
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    stats = S.glm_model_stats(spark, sf_dir).first()
    assert stats.n == len(y) and stats.df_model == 12 and stats.df_resid == len(y) - 13
    assert stats.log_likelihood == pytest.approx(ll, rel=1e-9)
    assert stats.aic == pytest.approx(-2 * ll + 26, rel=1e-9)
    w = p * (1 - p)
    h = w * np.einsum("ij,jk,ik->i", x, cov, x)
    r = (y - p) / np.sqrt(w)
    d = r ** 2 * h / (13 * (1 - h) ** 2)
    got = {row.PassengerId: row for row in S.cooks_distance(spark, sf_dir).collect()}
    assert sum(g.leverage for g in got.values()) == pytest.approx(13, rel=1e-6)
    for pid, hh, dd in zip(df.PassengerId, h, d):
        assert got[pid].leverage == pytest.approx(hh, rel=1e-5, abs=1e-10)
        assert got[pid].cooks_d == pytest.approx(dd, rel=1e-5, abs=1e-12)
    out = S.influential_outliers(spark, sf_dir).first()
    assert out.share_influential == pytest.approx(np.mean(d > 4 / len(y)))
    z = np.abs((r - r.mean()) / r.std())
    flagged = df[(d > 4 / len(y)) & (z > 3)]
    rows = {row.PassengerId: row for row in S.outlier_passengers(spark, sf_dir).collect()}
    assert set(rows) == set(flagged.PassengerId) and rows
    for _, want in flagged.iterrows():
        assert [rows[want.PassengerId][c] for c in PASSENGER_DESIGN] == [want[c] for c in PASSENGER_DESIGN]
    order = sorted(zip(-d, df.PassengerId))[:5]
    assert out.top5 == [int(pid) for _, pid in order]


def test_penalised_fit_and_odds_ratios(spark, sf_dir):
    _, x, y = numpy_design(sf_dir)
    b, _, _ = newton(x, y, penalty=1.0)
    got = {r.term: r.coef for r in S.logistic_fit(spark, sf_dir).collect()}
    for i, term in enumerate(["const"] + PASSENGER_DESIGN):
        assert got[term] == pytest.approx(b[i], rel=1e-6, abs=1e-8)
    odds = {r.feature: r.odds_ratio for r in S.odds_ratios(spark, sf_dir).collect()}
    assert set(odds) == set(PASSENGER_DESIGN)
    assert odds["Sex_male"] == pytest.approx(math.exp(got["Sex_male"]), rel=1e-9)


def test_residual_series_positions(spark, sf_dir):
    rows = sorted(S.residual_series(spark, sf_dir).collect(), key=lambda r: r.PassengerId)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    z = np.array([r.z for r in rows])
    assert abs(z.mean()) < 1e-9 and z.std() == pytest.approx(1.0, rel=1e-9)


def test_cross_validation_folds(spark, sf_dir):
    rows = S.cross_validate(spark, sf_dir).collect()
    assert sorted(r.fold for r in rows) == list(range(10))
    n = sum(r.n_test for r in rows)
    assert n == len(numpy_design(sf_dir)[2])
    assert all(0.6 < r.accuracy <= 1 and 0.6 < r.auc <= 1 for r in rows)


def test_separated_classes_are_an_error(spark):
    rows = [(float(i), 1 if i > 10 else 0) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, y int")
    with pytest.raises(FitError):
        fit_logit(df, ["x"], "y")


def test_models_that_leave_out_a_fold(spark):
    rows = [(float(i % 7), float(i % 5), int((i * 37 % 11) > 4 + i % 3), i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, y int, fold int")
    fits = fit_logit_models(df, ["a", "b"], "y", model_col="fold", penalty=1.0, left_out={10: 0, 11: 1, 12: 2})
    for m, fit in fits.items():
        alone = fit_logit(df.where(df.fold != m - 10), ["a", "b"], "y", penalty=1.0)
        assert fit.n == alone.n and fit.coef == pytest.approx(alone.coef, abs=1e-9)


def test_planted_signal_forest_and_boosting(spark, sf_dir):
    rows = S.forest_fit(spark, sf_dir).collect()
    test = [r for r in rows if r.role == "test"]
    assert abs(len(test) - 0.2 * len(rows)) <= 1
    labels = {r.PassengerId: r.Survived for r in P.labelled_design(spark, sf_dir).select("PassengerId", "Survived").collect()}
    acc = np.mean([r.prediction == labels[r.PassengerId] for r in test])
    share = np.mean([labels[r.PassengerId] for r in test])
    assert acc >= max(share, 1 - share) + 0.08
    imp = {r.feature: r.importance for r in S.feature_importance(spark, sf_dir).collect()}
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert "Sex_male" in sorted(imp, key=imp.get)[-2:]


def test_box_tidwell_and_logit_profile_match_numpy(spark, sf_dir):
    df, x, _ = numpy_design(sf_dir)
    b = newton(x, df.Survived.to_numpy(float))[0]
    profile = S.logit_profile(spark, sf_dir).collect()
    for name in ("Age", "Fare"):
        rows = [r for r in profile if r.predictor == name]
        assert sum(r.n for r in rows) == len(df)
        assert sum(r.n * r.logit_mean for r in rows) == pytest.approx((x @ b).sum(), rel=1e-6)
        low, high = df[name].min(), df[name].max()
        bins = np.minimum((df[name] - low) / (high - low) * 10, 9).astype(int)
        assert {r.bin: r.n for r in rows} == bins.value_counts().to_dict()
    used = df[(df.Age > 0) & (df.Fare > 0)]
    design = np.column_stack([np.ones(len(used)), *[used[c].to_numpy(float) for c in PASSENGER_DESIGN],
                              *[used[c] * np.log(used[c]) for c in ("Age", "Fare")]])
    b, cov, _ = newton(design, used.Survived.to_numpy(float))
    got = {r.variable: r for r in S.box_tidwell(spark, sf_dir).collect()}
    for i, name in ((-2, "Age"), (-1, "Fare")):
        p = math.erfc(abs(b[i] / math.sqrt(cov[i, i])) / math.sqrt(2))
        assert got[name].coef == pytest.approx(b[i], rel=1e-4, abs=1e-8)
        assert got[name].p_value == pytest.approx(p, rel=1e-3, abs=1e-9) and got[name].nonlinear == (p < 0.05)


def test_feature_elimination_drops_the_smallest(spark, sf_dir):
    rows = {r.n_features: r for r in S.rfe_cv(spark, sf_dir, k=3).collect()}
    assert sorted(rows) == list(range(1, 13)) and sum(r.best for r in rows.values()) == 1
    assert len({r.dropped for r in rows.values()}) == 12 and rows[1].dropped is None
    coef = {r.term: abs(r.coef) for r in S.logistic_fit(spark, sf_dir).collect() if r.term != "const"}
    assert rows[12].dropped == min(coef, key=coef.get)
    top = max(r.cv_accuracy for r in rows.values())
    assert min(n for n, r in rows.items() if r.cv_accuracy == top) == next(n for n, r in rows.items() if r.best)


def test_title_terms_enter_the_table(spark, sf_dir):
    rows = {r.term: r for r in S.passenger_title_logit(spark, sf_dir).collect()}
    assert set(rows) == {"const", *S.TITLE_TERMS} and rows["Sex_male"].coef < 0
    assert all(r.ci_low <= r.coef <= r.ci_high for r in rows.values())


def test_survival_job_reports_every_model(spark, sf_dir):
    labels = [r.Survived for r in P.labelled_design(spark, sf_dir).select("Survived").collect()]
    rows = {r.model: r for r in S.passenger_survival_job(spark, sf_dir).collect()}
    assert set(rows) == {"forest", "logistic", "boosted"}
    share = max(np.mean(labels), 1 - np.mean(labels))
    for r in rows.values():
        assert r.n_train + r.n_holdout == len(labels) and r.n_holdout == math.ceil(0.2 * len(labels))
        assert r.accuracy >= share + (0.06 if r.model == "boosted" else 0.08) and r.auc >= 0.72


def test_cross_validation_keeps_its_scores_for_the_metrics(spark, sf_dir):
    plan = S.cross_validate(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"InMemoryRelation \[[^\]]*score", plan)
