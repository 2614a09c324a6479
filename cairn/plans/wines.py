"""Wine lab table jobs: profiles, collinearity, components and naive Bayes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators import profile
from cairn.operators.features import quality_class
from cairn.operators.moments import (all_present, covariance_matrix, gaussian_nb_fit, gaussian_nb_predict,
                                     variance_inflation)
from cairn.sources.tables import WINE_MEASUREMENTS, read_table

NUMERIC = WINE_MEASUREMENTS + ["quality"]


def _wines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wines")


def complete_wines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wines with all 11 measurements present."""
    return _wines(spark, base_dir).where(all_present(WINE_MEASUREMENTS))


def classed_wines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete wines with quality 1-10 and their class '1', '2' or '3'."""
    return (complete_wines(spark, base_dir).where(F.col("quality").between(1, 10))
            .withColumn("quality_class", quality_class(F.col("quality"))))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric wine column."""
    return profile.describe_numeric(_wines(spark, base_dir), NUMERIC)


def group_mean_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean alcohol per quality score with a 95% normal interval."""
    return profile.group_mean_ci(_wines(spark, base_dir), "quality", "alcohol")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of alcohol per quality score."""
    return profile.box_stats(_wines(spark, base_dir), "quality", "alcohol")


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric wine columns."""
    return profile.correlation_matrix(_wines(spark, base_dir), NUMERIC)


def pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alcohol by volatile acidity counts on a 20 × 20 grid."""
    return profile.pair_density(_wines(spark, base_dir), "alcohol", "volatile_acidity", 20)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of the 11 measurements per wine."""
    return profile.standardize(_wines(spark, base_dir), WINE_MEASUREMENTS, keep=["wine_id"])


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor of each measurement over complete rows; above 5 is flagged."""
    cov, _, _ = covariance_matrix(complete_wines(spark, base_dir), WINE_MEASUREMENTS)
    values = variance_inflation(cov)
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("vif", T.DoubleType()),
                           T.StructField("high", T.BooleanType())])
    rows = [(c, v, None if v is None else v > 5) for c, v in zip(WINE_MEASUREMENTS, values)]
    return spark.createDataFrame(rows, schema)


def standardized_vectors(df: DataFrame, columns, stats: DataFrame | None = None):
    """Assemble population-standardised columns into a vector; ``stats`` fitted elsewhere if given."""
    source = stats if stats is not None else df
    r = source.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    for i, c in enumerate(columns):
        if not r[f"s{i}"]:
            raise ValueError(f"column {c} is constant; it cannot be standardised")
    scaled = df.select("*", *[((F.col(c) - r[f"m{i}"]) / r[f"s{i}"]).alias(f"z_{c}") for i, c in enumerate(columns)])
    return VectorAssembler(inputCols=[f"z_{c}" for c in columns], outputCol="z").transform(scaled)


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance share, running share and the 90% component of the standardised measurements."""
    vectors = standardized_vectors(complete_wines(spark, base_dir), WINE_MEASUREMENTS)
    model = PCA(k=len(WINE_MEASUREMENTS), inputCol="z", outputCol="pc").fit(vectors)
    ratios = np.array(model.explainedVariance.toArray(), dtype=float)
    ratios = ratios / ratios.sum()
    cumulative = np.cumsum(ratios)
    reach = int(np.argmax(cumulative >= 0.90 - 1e-12)) + 1
    rows = [(i + 1, float(r), float(c), i + 1 == reach) for i, (r, c) in enumerate(zip(ratios, cumulative))]
    schema = T.StructType([T.StructField("component", T.IntegerType()), T.StructField("explained_ratio", T.DoubleType()),
                           T.StructField("cumulative", T.DoubleType()), T.StructField("reaches_90", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes over the 11 measurements: the predicted quality class of every wine."""
    rows = classed_wines(spark, base_dir)
    model = gaussian_nb_fit(rows, "quality_class", WINE_MEASUREMENTS)
    return rows.select("wine_id", gaussian_nb_predict(WINE_MEASUREMENTS, model).alias("predicted"))


# ---- expected results as SQL (DuckDB) -------------------------------------------------

_UNPIVOT = " UNION ALL ".join(f"SELECT '{c}' AS col, {c}::DOUBLE AS v FROM wines" for c in NUMERIC)

DESCRIBE_NUMERIC_SQL = f"""
SELECT col AS "column", count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM ({_UNPIVOT}) GROUP BY col
"""

GROUP_MEAN_CI_SQL = """
SELECT quality, count(*) AS n, avg(alcohol) AS mean,
       avg(alcohol) - CASE WHEN count(*) >= 2 THEN 1.959964 * stddev_samp(alcohol) / sqrt(count(*)) END AS ci_low,
       avg(alcohol) + CASE WHEN count(*) >= 2 THEN 1.959964 * stddev_samp(alcohol) / sqrt(count(*)) END AS ci_high
FROM wines WHERE alcohol IS NOT NULL GROUP BY quality
"""

BOX_STATS_SQL = """
WITH w AS (SELECT quality, alcohol AS x FROM wines WHERE alcohol IS NOT NULL),
q AS (SELECT quality, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM w GROUP BY quality)
SELECT q.quality, count(*) AS n, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM w JOIN q ON w.quality IS NOT DISTINCT FROM q.quality GROUP BY q.quality, q1, median, q3
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
    f"AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
    f"THEN corr({x}, {y}) END AS r FROM wines"
    for i, x in enumerate(NUMERIC) for y in NUMERIC[i + 1:])

PAIR_DENSITY_SQL = """
WITH w AS (SELECT alcohol AS x, volatile_acidity AS y FROM wines
           WHERE alcohol IS NOT NULL AND volatile_acidity IS NOT NULL),
s AS (SELECT min(x) AS xlo, (max(x) - min(x)) / 20 AS xw, min(y) AS ylo, (max(y) - min(y)) / 20 AS yw FROM w)
SELECT CASE WHEN xw = 0 THEN 0 ELSE least(floor((x - xlo) / xw), 19) END::INTEGER AS x_bin,
       CASE WHEN yw = 0 THEN 0 ELSE least(floor((y - ylo) / yw), 19) END::INTEGER AS y_bin, count(*) AS n
FROM w, s GROUP BY 1, 2
"""

STANDARDIZE_SQL = "SELECT wine_id, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in WINE_MEASUREMENTS) + " FROM wines"

_NB_LONG = " UNION ALL ".join(f"SELECT wine_id, cls, '{c}' AS f, {c} AS v FROM k" for c in WINE_MEASUREMENTS)

GAUSSIAN_NB_SQL = f"""
WITH k AS (SELECT *, CASE WHEN quality BETWEEN 1 AND 3 THEN '1' WHEN quality BETWEEN 4 AND 6 THEN '2'
                          ELSE '3' END AS cls
           FROM wines WHERE quality BETWEEN 1 AND 10 AND {' AND '.join(f'{c} IS NOT NULL' for c in WINE_MEASUREMENTS)}),
long AS ({_NB_LONG}),
eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT f, var_pop(v) AS vp FROM long GROUP BY f)),
stats AS (SELECT cls, f, avg(v) AS m, var_pop(v) + (SELECT e FROM eps) AS var FROM long GROUP BY cls, f),
prior AS (SELECT cls, ln(count(*) / (SELECT count(*) FROM k)) AS lp FROM k GROUP BY cls),
score AS (SELECT l.wine_id, s.cls,
                 sum(-0.5 * ln(2 * pi() * s.var) - (l.v - s.m) * (l.v - s.m) / (2 * s.var)) AS ll
          FROM long l JOIN stats s ON l.f = s.f GROUP BY l.wine_id, s.cls)
SELECT wine_id, arg_max(cls, ll + lp) AS predicted FROM (
  SELECT score.*, prior.lp FROM score JOIN prior USING (cls))
GROUP BY wine_id
"""


# ---- classifiers ----------------------------------------------------------------------

SEED = 42
RFF_FEATURES = 100


def fit_scaling(spark: SparkSession, train: DataFrame, columns) -> DataFrame:
    """Mean and population deviation of each column on the training rows: (column, mean, deviation)."""
    r = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    for i, c in enumerate(columns):
        if not r[f"s{i}"]:
            raise ValueError(f"column {c} is constant on the training rows")
    return spark.createDataFrame([(c, r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(columns)],
                                 "column string, mean double, deviation double")


def apply_scaling(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Add ``z_<column>``, centred and scaled, for every column of a fitted scaling."""
    return df.select("*", *[((F.col(c) - m) / s).alias(f"z_{c}") for c, m, s in scaling.collect()])


def fourier_array(columns, gamma: float, n_features: int = RFF_FEATURES, seed: int = SEED) -> Column:
    """Array of cos(w·x + b)·√(2/D), which approximates the radial kernel exp(-γ‖x - y‖²) (Rahimi and Recht, 2007)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(scale=np.sqrt(2 * gamma), size=(n_features, len(columns)))
    b = rng.uniform(0, 2 * np.pi, size=n_features)
    scale = float(np.sqrt(2.0 / n_features))

    @F.pandas_udf("array<double>")
    def project(*values: pd.Series) -> pd.Series:
        x = np.column_stack([v.to_numpy(float) for v in values])
        return pd.Series(list(np.cos(x @ w.T + b) * scale))

    return project(*[F.col(c).cast("double") for c in columns])


def random_fourier_features(columns, gamma: float, n_features: int = RFF_FEATURES, seed: int = SEED):
    """The values of ``fourier_array`` as columns ``rff0``, ``rff1`` and so on."""
    values = fourier_array(columns, gamma, n_features, seed)
    return [F.get(values, k).alias(f"rff{k}") for k in range(n_features)]


def kernel_width(train: DataFrame, features) -> float:
    """γ = 1 / (d · variance) of a radial kernel over the given columns."""
    var = train.select(F.explode(F.array(*[F.col(f) for f in features])).alias("v")).agg(F.var_pop("v")).first()[0]
    return 1.0 / (len(features) * var)


def radial_svm(train: DataFrame, test: DataFrame, features, gamma: float, label: str = "label", c: float = 1.0):
    """One-vs-rest linear SVMs on random Fourier features of a radial kernel of width ``gamma``.

    Returns the model and the scored test frame (``prediction`` as class index).
    """
    from pyspark.ml.classification import LinearSVC, OneVsRest
    def expand(df):
        return df.drop("features").withColumn("features", array_to_vector(fourier_array(features, gamma)))

    # Only what the solver reads is kept, in memory: it passes over the rows about a hundred times.
    fitted = expand(train).select(label, "features").cache()
    svc = LinearSVC(labelCol=label, regParam=1.0 / (c * fitted.count()), maxIter=40, tol=1e-4, standardization=False)
    model = OneVsRest(classifier=svc, labelCol=label, parallelism=3).fit(fitted)
    fitted.unpersist()
    return model, model.transform(expand(test))


def _class_index(col_name: str = "quality_class"):
    return (F.col(col_name).cast("int") - 1).cast("double")


def svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radial-kernel SVM of quality class on standardised measurements, 25% seeded holdout."""
    from cairn.operators.sampling import exact_holdout
    rows = exact_holdout(classed_wines(spark, base_dir), "wine_id", 0.25, SEED).withColumn("label", _class_index())
    train = rows.where(F.col("role") == "train")
    scaled = apply_scaling(rows, fit_scaling(spark, train, WINE_MEASUREMENTS)).cache()
    fitted, names = scaled.where(F.col("role") == "train"), [f"z_{c}" for c in WINE_MEASUREMENTS]
    _, out = radial_svm(fitted, scaled, names, kernel_width(fitted, names))
    return out.select("wine_id", "role", (F.col("prediction").cast("int") + 1).cast("string").alias("predicted"))


def wine_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket, standardise, project on 8 components (fitted on training rows), fit four classifiers, report.

    The confusion matrices are written, and below ``models`` all that new wines need to be scored: the scaling, the
    projection, the four models, and the kernel width and seed of the SVM's random features.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    from cairn.operators.metrics import macro_f1
    from cairn.operators.sampling import exact_holdout
    from cairn.session import run_dir

    work = run_dir(spark, "wine_quality_job")
    rows = exact_holdout(classed_wines(spark, base_dir), "wine_id", 0.25, SEED).withColumn("label", _class_index())
    train = rows.where(F.col("role") == "train")
    fit_scaling(spark, train, WINE_MEASUREMENTS).write.parquet(f"{work}/models/scaling")
    scaled = apply_scaling(rows, spark.read.parquet(f"{work}/models/scaling"))
    vectors = VectorAssembler(inputCols=[f"z_{c}" for c in WINE_MEASUREMENTS], outputCol="z").transform(scaled)
    pca = PCA(k=8, inputCol="z", outputCol="features").fit(vectors.where(F.col("role") == "train"))
    pca.write().save(f"{work}/models/pca")
    projected = pca.transform(vectors).withColumn("pc", vector_to_array("features"))
    pcs = [F.get("pc", i).alias(f"pc{i}") for i in range(8)]
    data = projected.select("wine_id", "role", "label", "features", *pcs).cache()
    tr, te = data.where(F.col("role") == "train"), data.where(F.col("role") == "test")
    n = tr.count()
    predictions = {}
    lr = LogisticRegression(family="multinomial", regParam=1.0 / n, standardization=False, maxIter=300).fit(tr)
    lr.write().save(f"{work}/models/logistic")
    predictions["logistic"] = lr.transform(te)
    rf = RandomForestClassifier(numTrees=100, maxDepth=8, seed=SEED).fit(tr)
    rf.write().save(f"{work}/models/forest")
    predictions["forest"] = rf.transform(te)
    pc_names = [f"pc{i}" for i in range(8)]
    nb = gaussian_nb_fit(tr, "label", pc_names)
    spark.createDataFrame([(c, float(p), m.tolist(), v.tolist()) for c, p, m, v in zip(*nb)],
                          "label double, log_prior double, means array<double>, variances array<double>").write.parquet(
        f"{work}/models/naive_bayes")
    predictions["naive_bayes"] = te.withColumn("prediction", gaussian_nb_predict(pc_names, nb).cast("double"))
    gamma = kernel_width(tr, pc_names)
    svm, predictions["svm"] = radial_svm(tr, te, pc_names, gamma)
    svm.write().save(f"{work}/models/svm")
    spark.createDataFrame([(gamma, RFF_FEATURES, SEED)], "gamma double, n_features int, seed int").write.parquet(
        f"{work}/models/svm_features")
    frames = [p.select(F.lit(m).alias("model"), F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction")) for m, p in predictions.items()]
    scored = frames[0]
    for f in frames[1:]:
        scored = scored.unionByName(f)
    scored = scored.cache()
    (scored.groupBy("model", (F.col("label") + 1).alias("class"), (F.col("prediction") + 1).alias("predicted_class"))
     .count().write.parquet(f"{work}/confusion"))
    acc = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n_test"),
                                      F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return acc.join(macro_f1(scored, ["model"]), "model").select("model", "n_test", "accuracy", "macro_f1")
