"""Passenger survival models: regression diagnostics, penalised fits, trees and selection.

The design is ``passenger_features`` restricted to labelled passengers: 12
numeric features plus a constant. Logistic fits use the distributed Newton
solver of ``operators.logit``; forests grow from counts of the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.names import col
from cairn.operators import metrics as M
from cairn.operators.boosting import boosted_score
from cairn.operators.features import (MILITARY_PATTERN, PASSENGER_DESIGN, PROFESSIONAL_PATTERN, ROYALTY_PATTERN,
                                      exact_median, extract_title, fit_levels, fit_passenger_imputation, indicator,
                                      passenger_design, x_log_x)
from cairn.operators.forests import fit_forest, forest_score, importances
from cairn.operators.logit import (fit_logit, fit_logit_models, leverage, linear_predictor,
                                   normal_p_value, null_log_likelihood, probability)
from cairn.operators.profile import equal_width_bins, missing_profile
from cairn.operators.sampling import exact_holdout, ordered_folds, row_position
from cairn.plans.boosted import stopped_early
from cairn.plans.common import labelled_passengers, passengers_once
from cairn.plans.passengers import labelled_design
from cairn.session import run_dir

SEED = 42
Z95 = 1.959964
FOREST_TREES = 1000
FOREST_DEPTH = 6

COEF_SCHEMA = T.StructType([T.StructField(n, T.StringType() if n == "term" else T.DoubleType())
                            for n in ("term", "coef", "std_err", "z", "p_value", "ci_low", "ci_high")])


def coefficient_table(spark: SparkSession, fit) -> DataFrame:
    rows = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_err):
        z = float(b / se)
        rows.append((term, float(b), float(se), z, normal_p_value(z), float(b - Z95 * se), float(b + Z95 * se)))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def _design(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_design(spark, base_dir).cache()


def _unpenalised(spark: SparkSession, base_dir: str):
    design = _design(spark, base_dir)
    return design, fit_logit(design, PASSENGER_DESIGN, "Survived")


# ---- regression diagnostics -----------------------------------------------------------

def glm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients with standard errors, z, p-values and 95% intervals."""
    _, fit = _unpenalised(spark, base_dir)
    return coefficient_table(spark, fit)


def glm_model_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood, deviances, AIC and pseudo R² of the unpenalised survival model."""
    design, fit = _unpenalised(spark, base_dir)
    ll0, n = null_log_likelihood(design, "Survived")
    k = len(fit.terms)
    schema = ("n bigint, df_model int, df_resid bigint, log_likelihood double, deviance double, "
              "null_deviance double, aic double, pseudo_r2 double")
    return spark.createDataFrame([(n, k - 1, n - k, fit.log_likelihood, -2 * fit.log_likelihood, -2 * ll0,
                                   -2 * fit.log_likelihood + 2 * k, 1 - fit.log_likelihood / ll0 if ll0 else None)],
                                 schema)


def box_tidwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """x·ln x terms for Age and Fare added to the design: a significant term means a non-linear logit."""
    design = (labelled_design(spark, base_dir).where((F.col("Age") > 0) & (F.col("Fare") > 0))
              .withColumn("Age_log_Age", x_log_x(F.col("Age"))).withColumn("Fare_log_Fare", x_log_x(F.col("Fare")))
              .cache())
    fit = fit_logit(design, PASSENGER_DESIGN + ["Age_log_Age", "Fare_log_Fare"], "Survived")
    rows = []
    for var, term in (("Age", "Age_log_Age"), ("Fare", "Fare_log_Fare")):
        i = fit.terms.index(term)
        p = normal_p_value(float(fit.coef[i] / fit.std_err[i]))
        rows.append((var, float(fit.coef[i]), p, p < 0.05))
    return spark.createDataFrame(rows, "variable string, coef double, p_value double, nonlinear boolean")


def logit_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fitted log-odds per equal-width bin of Age and of Fare."""
    design, fit = _unpenalised(spark, base_dir)
    scored = design.withColumn("_eta", linear_predictor(PASSENGER_DESIGN, fit.coef))
    parts = []
    for name in ("Age", "Fare"):
        binned, _, _ = equal_width_bins(scored, name, 10)
        parts.append(binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg(name).alias("x_mean"),
                                               F.avg("_eta").alias("logit_mean"))
                     .select(F.lit(name).alias("predictor"), "bin", "n", "x_mean", "logit_mean"))
    return parts[0].unionByName(parts[1])


def cooks_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leverage, Pearson residual and Cook's distance of every design row."""
    design, fit = _unpenalised(spark, base_dir)
    return influence(design, fit)


def influence(design: DataFrame, fit) -> DataFrame:
    k = len(fit.terms)
    p = probability(linear_predictor(PASSENGER_DESIGN, fit.coef))
    staged = design.withColumn("_p", p)
    h = leverage(PASSENGER_DESIGN, fit, F.col("_p"))
    w = F.col("_p") * (1 - F.col("_p"))
    r = (F.col("Survived") - F.col("_p")) / F.sqrt(w)
    staged = staged.withColumn("leverage", h).withColumn("pearson_resid", r)
    d = F.pow(F.col("pearson_resid"), 2) * F.col("leverage") / (k * F.pow(1 - F.col("leverage"), 2))
    return staged.select("PassengerId", "leverage", "pearson_resid", d.alias("cooks_d"))


def influential_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of influential (Cook's D > 4/n) and extreme-residual rows, and the five most influential."""
    rows = cooks_distance(spark, base_dir).cache()
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("pearson_resid").alias("m"),
                 F.stddev_pop("pearson_resid").alias("sd")).first()
    n = s["n"]
    shares = rows.agg(F.avg((F.col("cooks_d") > 4.0 / n).cast("double")).alias("a"),
                      F.avg((F.abs((F.col("pearson_resid") - s["m"]) / s["sd"]) > 3).cast("double")).alias("b")).first()
    top = [r.PassengerId for r in rows.orderBy(F.desc("cooks_d"), F.asc("PassengerId")).limit(5).collect()]
    return spark.createDataFrame([(n, shares["a"], shares["b"], top)],
                                 "n bigint, share_influential double, share_extreme double, top5 array<bigint>")


def outlier_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers with an influential (Cook's D > 4/n) and extreme (standardised residual > 3) row, and their features."""
    design, fit = _unpenalised(spark, base_dir)
    rows = influence(design, fit)
    s = rows.agg(F.count("*").alias("n"), F.avg("pearson_resid").alias("m"),
                 F.stddev_pop("pearson_resid").alias("sd")).first()
    resid = F.abs(F.try_divide(F.col("pearson_resid") - s["m"], F.lit(s["sd"])))
    flagged = rows.select("PassengerId", "cooks_d", resid.alias("std_resid")).where(
        (F.col("cooks_d") > 4.0 / max(s["n"], 1)) & (F.col("std_resid") > 3))
    return flagged.join(design, "PassengerId").select("PassengerId", "cooks_d", "std_resid", "Survived", *PASSENGER_DESIGN)


def residual_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised deviance residuals in PassengerId order."""
    design, fit = _unpenalised(spark, base_dir)
    p = probability(linear_predictor(PASSENGER_DESIGN, fit.coef))
    y = F.col("Survived").cast("double")
    dev = F.signum(y - F.col("_p")) * F.sqrt(-2 * (y * F.log(F.col("_p")) + (1 - y) * F.log(1 - F.col("_p"))))
    res = design.withColumn("_p", p).select("PassengerId", dev.alias("deviance_resid")).cache()
    s = res.agg(F.avg("deviance_resid").alias("m"), F.stddev_pop("deviance_resid").alias("sd")).first()
    out = row_position(res, "PassengerId")
    return out.select("PassengerId", "position", "deviance_resid",
                      ((F.col("deviance_resid") - s["m"]) / s["sd"]).alias("z"))


TITLE_TERMS = ["Pclass_2", "Pclass_3", "Sex_male", "Age", "SibSp", "Parch", "Fare", "Embarked_Q", "Embarked_S",
               "professional", "military", "royalty"]


def title_design(rows: DataFrame) -> DataFrame:
    """Design with pattern-based title flags (searched anywhere in the title, case-sensitive)."""
    title = extract_title(F.col("Name"), stop_at_comma=False)
    age_m, fare_m = exact_median(rows, "Age"), exact_median(rows, "Fare")

    def flag(pattern):
        return indicator(F.coalesce(title.rlike(pattern), F.lit(False)))

    return rows.select("PassengerId", "Survived",
                       indicator(F.col("Pclass") == 2).alias("Pclass_2"), indicator(F.col("Pclass") == 3).alias("Pclass_3"),
                       indicator(F.col("Sex") == "male").alias("Sex_male"),
                       F.coalesce("Age", F.lit(age_m)).alias("Age"), "SibSp", "Parch",
                       F.coalesce("Fare", F.lit(fare_m)).alias("Fare"),
                       indicator(F.col("Embarked") == "Q").alias("Embarked_Q"),
                       indicator(F.col("Embarked") == "S").alias("Embarked_S"),
                       flag(PROFESSIONAL_PATTERN).alias("professional"), flag(MILITARY_PATTERN).alias("military"),
                       flag(ROYALTY_PATTERN).alias("royalty"))


def passenger_title_logit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logistic regression with pattern-based title groups: the full coefficient table."""
    design = title_design(labelled_passengers(spark, base_dir)).cache()
    return coefficient_table(spark, fit_logit(design, TITLE_TERMS, "Survived"))


# ---- penalised logistic model, cross-validation and feature elimination ---------------

C = 1.0


def penalised_fit(spark: SparkSession, base_dir: str):
    design = _design(spark, base_dir)
    return design, fit_logit(design, PASSENGER_DESIGN, "Survived", penalty=1.0 / C)


def logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-penalised (C = 1) logistic coefficients; the model and the scored rows are written."""
    design, fit = penalised_fit(spark, base_dir)
    work = run_dir(spark, "logistic_fit")
    coefs = spark.createDataFrame([(t, float(b)) for t, b in zip(fit.terms, fit.coef)], "term string, coef double")
    coefs.write.parquet(f"{work}/model")
    score = probability(linear_predictor(PASSENGER_DESIGN, fit.coef))
    (design.select("PassengerId", score.alias("score")).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
     .write.parquet(f"{work}/scored"))
    return coefs


def odds_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """exp(coefficient) of each design feature of the penalised fit."""
    _, fit = penalised_fit(spark, base_dir)
    return spark.createDataFrame([(t, float(np.exp(b))) for t, b in zip(fit.terms[1:], fit.coef[1:])],
                                 "feature string, odds_ratio double")


def cross_validate(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten-fold (class-balanced, unshuffled) accuracy, log loss and AUC of the penalised model."""
    design = ordered_folds(_design(spark, base_dir), "PassengerId", "Survived", k).cache()
    fits = fit_logit_models(design, PASSENGER_DESIGN, "Survived", model_col="fold", penalty=1.0 / C,
                            left_out={f: f for f in range(k)})
    scored = fold_scores(design, fits, PASSENGER_DESIGN).cache()  # the metrics read the scores several times
    metrics = M.accuracy_log_loss(scored, ["fold"]).join(M.auc(scored, ["fold"]), "fold")
    return metrics.select(F.col("fold").cast("int"), F.col("n").alias("n_test"), "accuracy", "log_loss", "auc")


def fold_score(fits: dict, features, fold_col: str = "fold") -> Column:
    """Score of every row by the model of its own fold (coefficients as a small literal array)."""
    ids = sorted(fits)
    betas = F.array(*[F.array(*[F.lit(float(v)) for v in fits[m].coef]) for m in ids])
    pos = F.array_position(F.array(*[F.lit(m) for m in ids]), F.col(fold_col))
    beta = F.element_at(betas, pos.cast("int"))
    x = F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features])
    return probability(F.aggregate(F.zip_with(beta, x, lambda b, v: b * v), F.lit(0.0), lambda a, v: a + v))


def fold_scores(design: DataFrame, fits: dict, features, fold_col: str = "fold") -> DataFrame:
    """Label, score and prediction of every row by the model of its own fold."""
    return design.select(fold_col, F.col("Survived").alias("label"), fold_score(fits, features, fold_col).alias("score")) \
        .withColumn("prediction", (F.col("score") >= 0.5).cast("int"))


def rfe_cv(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Recursive feature elimination (smallest |coef| out, later feature on ties) scored by ten-fold accuracy."""
    design = ordered_folds(_design(spark, base_dir), "PassengerId", "Survived", k).cache()
    active, start = list(PASSENGER_DESIGN), None
    subsets, dropped = [], []
    while True:
        subsets.append(list(active))
        if len(active) == 1:
            dropped.append(None)
            break
        fit = fit_logit(design, active, "Survived", penalty=1.0 / C, start=start)
        mags = np.abs(fit.coef[1:])
        smallest = min(range(len(active)), key=lambda i: (mags[i], -i))
        dropped.append(active[smallest])
        active = [f for i, f in enumerate(active) if i != smallest]
        start = np.delete(fit.coef, smallest + 1)
    masks = {}
    for s, subset in enumerate(subsets):
        for f in range(k):
            masks[s * k + f] = [1.0 if c in subset else 0.0 for c in PASSENGER_DESIGN]
    fits = fit_logit_models(design, PASSENGER_DESIGN, "Survived", model_col="fold", penalty=1.0 / C, masks=masks,
                            left_out={m: m % k for m in masks})
    right = [((fold_score({f: fits[s * k + f] for f in range(k)}, PASSENGER_DESIGN) >= 0.5).cast("int")
              == F.col("Survived")).cast("double") for s in range(len(subsets))]
    by_fold = design.groupBy("fold").agg(*[F.avg(r).alias(f"a{s}") for s, r in enumerate(right)])
    means = by_fold.agg(*[F.avg(f"a{s}") for s in range(len(subsets))]).first()
    rows = [(len(subset), dropped[s], float(means[s])) for s, subset in enumerate(subsets)]
    best = max(rows, key=lambda r: (r[2], -r[0]))
    return spark.createDataFrame([(n, d, a, (n, d, a) == best) for n, d, a in rows],
                                 "n_features int, dropped string, cv_accuracy double, best boolean")


# ---- trees ----------------------------------------------------------------------------

def assembled(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def forest(train: DataFrame, features, path: str) -> DataFrame:
    """A forest of 1,000 trees for ``label``, written to and read from ``path``."""
    fit_forest(train, features, "label", FOREST_TREES, FOREST_DEPTH, SEED).write.parquet(path)
    return train.sparkSession.read.parquet(path)


def _split_design(spark: SparkSession, base_dir: str, share: float, names=("train", "test")) -> DataFrame:
    d = labelled_design(spark, base_dir).withColumn("label", F.col("Survived").cast("double")).cache()
    return exact_holdout(d, "PassengerId", share, SEED, names=names).cache()


def positive_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", F.get(vector_to_array("probability"), 1))


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """1,000-tree forest on an 80/20 split: role, prediction and survival probability per passenger."""
    data = _split_design(spark, base_dir, 0.2)
    model = forest(data.where(F.col("role") == "train"), PASSENGER_DESIGN, f"{run_dir(spark, 'forest_fit')}/model")
    scored = data.withColumn("score", forest_score(model))
    return scored.select("PassengerId", "role", (F.col("score") >= 0.5).cast("int").alias("prediction"), "score")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each design feature in the survival forest."""
    data = _split_design(spark, base_dir, 0.2)
    model = forest(data.where(F.col("role") == "train"), PASSENGER_DESIGN, f"{run_dir(spark, 'feature_importance')}/model")
    return spark.createDataFrame(list(importances(model, PASSENGER_DESIGN).items()), "feature string, importance double")


# ---- end-to-end jobs --------------------------------------------------------------------

def passenger_survival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineer, hold out 20%, fit forest, logistic and boosted models, score and report per model."""
    work = run_dir(spark, "passenger_survival_job")
    people = passengers_once(spark, base_dir)
    labelled = people.where(F.col("Survived").isNotNull())
    split = exact_holdout(labelled.select("PassengerId"), "PassengerId", 0.2, SEED, names=("train", "holdout"))
    roles = people.join(split, "PassengerId", "left").withColumn("role", F.coalesce("role", F.lit("unlabelled")))
    fit = fit_passenger_imputation(roles.where(F.col("role") == "train"))
    design = assembled(passenger_design(roles, fit, keep=("PassengerId", "Survived", "role")), PASSENGER_DESIGN)
    design = design.withColumn("label", F.col("Survived").cast("double")).cache()
    train = design.where(F.col("role") == "train")
    n_train = train.count()
    scored = []
    rf = forest(train, PASSENGER_DESIGN, f"{work}/models/forest")
    scored.append(design.withColumn("score", forest_score(rf)).withColumn("model", F.lit("forest")))
    lr = LogisticRegression(labelCol="label", regParam=1.0 / (C * n_train), standardization=False,
                            elasticNetParam=0.0, maxIter=500, tol=1e-10).fit(train)
    lr.write().save(f"{work}/models/logistic")
    scored.append(positive_score(lr.transform(design)).withColumn("model", F.lit("logistic")))
    trees = stopped_early(spark, train.select("PassengerId", "label", *PASSENGER_DESIGN), "label", f"{work}/models/boosted")
    scored.append(design.withColumn("score", boosted_score(trees)).withColumn("model", F.lit("boosted")))
    cols = ["PassengerId", "model", "role", "label", "score"]
    every = scored[0].select(*cols)
    for s in scored[1:]:
        every = every.unionByName(s.select(*cols))
    every = every.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    every = every.where(F.col("role") != "train").cache()  # the report reads the scores several times
    every.select("PassengerId", "model", "role", "prediction", "score").write.partitionBy("model").parquet(f"{work}/scored")
    hold = every.where(F.col("role") == "holdout")
    report = M.accuracy_log_loss(hold, ["model"]).join(M.auc(hold, ["model"]), "model")
    return report.select("model", F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_holdout"),
                         "accuracy", "log_loss", "auc")


def passenger_baseline_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline forest: zero-filled Age and Fare, 'NA' port, sex and port indicators, 25% holdout."""
    work = run_dir(spark, "passenger_baseline_forest")
    labelled = labelled_passengers(spark, base_dir)
    missing_profile(labelled).write.parquet(f"{work}/missing_before")
    filled = labelled.fillna({"Age": 0.0, "Fare": 0.0, "Embarked": "NA"})
    missing_profile(filled).write.parquet(f"{work}/missing_after")
    split = exact_holdout(filled, "PassengerId", 0.25, SEED)
    train = split.where(F.col("role") == "train")
    sexes, ports = fit_levels(train, "Sex"), fit_levels(train, "Embarked")
    feats = ["Pclass", "Age", "SibSp", "Parch", "Fare"] + [f"Sex_{v}" for v in sexes] + [f"Embarked_{v}" for v in ports]
    coded = split.select("*", *[indicator(F.col("Sex") == v).alias(f"Sex_{v}") for v in sexes],
                         *[indicator(F.col("Embarked") == v).alias(f"Embarked_{v}") for v in ports])
    data = coded.select("role", F.col("Survived").cast("double").alias("label"), *[col(f) for f in feats]).cache()
    model = forest(data.where(F.col("role") == "train"), feats, f"{work}/model")
    test = data.where(F.col("role") == "test").withColumn("score", forest_score(model))
    test = test.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    r = M.accuracy_log_loss(test).first()
    n_train = data.where(F.col("role") == "train").count()
    return spark.createDataFrame([(n_train, r["n"], r["accuracy"], r["log_loss"])],
                                 "n_train bigint, n_holdout bigint, accuracy double, log_loss double")
