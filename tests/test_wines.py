"""Wine profiles, collinearity and components: DuckDB and numpy checks."""

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.feature import PCAModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cairn.operators.moments import gaussian_nb_predict
from cairn.operators.sampling import exact_holdout
from cairn.plans import wines as W
from cairn.session import checkpoint_root
from cairn.sources.tables import WINE_MEASUREMENTS
from tests.conftest import assert_matches_sql

CASES = [
    (W.describe_numeric, W.DESCRIBE_NUMERIC_SQL, ["column"]),
    (W.group_mean_ci, W.GROUP_MEAN_CI_SQL, ["quality"]),
    (W.box_stats, W.BOX_STATS_SQL, ["quality"]),
    (W.correlation_matrix, W.CORRELATION_MATRIX_SQL, ["x", "y"]),
    (W.pair_density, W.PAIR_DENSITY_SQL, ["x_bin", "y_bin"]),
    (W.standardize, W.STANDARDIZE_SQL, ["wine_id"]),
    (W.gaussian_nb, W.GAUSSIAN_NB_SQL, ["wine_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, key, folder):
    from tests.conftest import data_root
    import os
    base = os.path.join(data_root(), folder)
    assert_matches_sql(query(spark, base), base, sql, key)


def _complete(sf_dir):
    df = pd.read_parquet(f"{sf_dir}/wines.parquet")
    return df.dropna(subset=WINE_MEASUREMENTS)


def test_vif_matches_numpy(spark, sf_dir):
    df = _complete(sf_dir)
    corr = np.corrcoef(df[WINE_MEASUREMENTS].to_numpy().T)
    want = np.diag(np.linalg.inv(corr))
    got = {r.column: r for r in W.vif(spark, sf_dir).collect()}
    for c, v in zip(WINE_MEASUREMENTS, want):
        assert got[c].vif == pytest.approx(v, rel=1e-6)
        assert got[c].high == (v > 5)


def test_pca_variance_matches_numpy(spark, sf_dir):
    x = _complete(sf_dir)[WINE_MEASUREMENTS].to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    ev = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1]
    ratios = ev / ev.sum()
    rows = sorted(W.pca_variance(spark, sf_dir).collect(), key=lambda r: r.component)
    assert [r.explained_ratio for r in rows] == pytest.approx(list(ratios), rel=1e-6, abs=1e-9)
    assert sum(r.reaches_90 for r in rows) == 1
    first = next(r for r in rows if r.reaches_90)
    assert first.cumulative >= 0.9 and all(r.cumulative < 0.9 for r in rows if r.component < first.component)


def test_wine_models_reach_their_accuracy_and_score_again_from_disk(spark, sf_dir):
    got = {r.model: r for r in W.wine_quality_job(spark, sf_dir).collect()}
    rows = exact_holdout(W.classed_wines(spark, sf_dir), "wine_id", 0.25, W.SEED).where("role = 'test'")
    share = rows.groupBy("quality_class").count().agg(F.max("count")).first()[0] / rows.count()
    for model, margin in (("logistic", 0.02), ("forest", 0.02), ("naive_bayes", -0.02), ("svm", -0.02)):
        assert got[model].accuracy >= share + margin, model
    root = checkpoint_root(spark).removeprefix("file:")
    saved = max(glob.glob(f"{root}/cairn-runs/wine_quality_job/*/models"))
    scaled = W.apply_scaling(rows, spark.read.parquet(f"{saved}/scaling"))
    vectors = VectorAssembler(inputCols=[f"z_{c}" for c in WINE_MEASUREMENTS], outputCol="z").transform(scaled)
    names = [f"pc{i}" for i in range(8)]
    data = PCAModel.load(f"{saved}/pca").transform(vectors).withColumn("pc", vector_to_array("features")).select(
        "quality_class", *[F.get("pc", F.lit(i)).alias(n) for i, n in enumerate(names)])
    kept = spark.read.parquet(f"{saved}/naive_bayes").orderBy("label").collect()
    bayes = [r.label for r in kept], *[np.array([r[c] for r in kept]) for c in ("log_prior", "means", "variances")]
    width = spark.read.parquet(f"{saved}/svm_features").first()
    features = W.random_fourier_features(names, width.gamma, width.n_features, width.seed)
    expanded = VectorAssembler(inputCols=[f"rff{k}" for k in range(width.n_features)], outputCol="features").transform(
        data.select("*", *features))
    again = OneVsRestModel.load(f"{saved}/svm").transform(expanded)
    right = [F.avg((c + 1 == F.col("quality_class").cast("double")).cast("double"))
             for c in (gaussian_nb_predict(names, bayes).cast("double"), F.col("prediction"))]
    assert list(again.agg(*right).first()) == pytest.approx([got["naive_bayes"].accuracy, got["svm"].accuracy])


def test_fourier_array_follows_the_radial_kernel(spark):
    points = spark.createDataFrame([(0.0, 0.0), (0.5, -0.5), (1.0, 2.0)], "a double, b double")
    found = np.array([r[0] for r in points.select(W.fourier_array(["a", "b"], 0.5, n_features=20_000)).collect()])
    x = np.array([(r.a, r.b) for r in points.collect()])
    kernel = np.exp(-0.5 * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    assert found @ found.T == pytest.approx(kernel, abs=0.05)
