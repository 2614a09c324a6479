"""Passenger table jobs: profiling, engineered features, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import profile
from cairn.operators.features import (MILITARY_PATTERN, PASSENGER_DESIGN, PROFESSIONAL_PATTERN, ROYALTY_PATTERN,
                                      extract_title, fit_passenger_imputation, passenger_design)
from cairn.operators.sampling import exact_holdout, stratified_folds as fold_rows
from cairn.plans.common import labelled_passengers, passengers_once
from cairn.sources.tables import SCHEMAS, read_table

SEED = 42

PASSENGER_NUMERIC = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each passenger column's position, type and non-null count, with the row count."""
    return profile.table_info(read_table(spark, base_dir, "passengers"))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and percentage per passenger column (every stored row)."""
    return profile.missing_profile(read_table(spark, base_dir, "passengers"))


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each numeric attribute for survivors and non-survivors."""
    return profile.group_means(passengers_once(spark, base_dir), "Survived", PASSENGER_NUMERIC)


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled passengers by name title and outcome, zero-filled."""
    titled = labelled_passengers(spark, base_dir).withColumn("title", extract_title(F.col("Name")))
    return profile.crosstab(titled, "title", "Survived", [0, 1])


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare distribution in 50 equal-width bins, empty bins included."""
    return profile.histogram(passengers_once(spark, base_dir), "Fare", 50)


def passenger_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineered passenger frame; medians and mode fitted over all passengers."""
    rows = passengers_once(spark, base_dir)
    return passenger_design(rows, fit_passenger_imputation(rows))


def labelled_design(spark: SparkSession, base_dir: str) -> DataFrame:
    """The design rows used by the survival models: engineered features, Survived not null."""
    return passenger_features(spark, base_dir).where(F.col("Survived").isNotNull())


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly ceil(0.2·n) labelled passengers held out by a seeded draw."""
    return exact_holdout(labelled_passengers(spark, base_dir).select("PassengerId"), "PassengerId", 0.2, SEED)


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three shuffled folds balanced by survival class."""
    rows = labelled_passengers(spark, base_dir).select("PassengerId", "Survived")
    return fold_rows(rows, "PassengerId", "Survived", 3, SEED).select("PassengerId", "fold")


OUTCOME_MEANS = ["Survived", *PASSENGER_NUMERIC]
# Title words searched for in names; where two fit at one place, the one written first counts.
TITLE_WORDS = {"working": "Mr|Mrs|Miss|Mlle|Ms", "professional": PROFESSIONAL_PATTERN, "military": MILITARY_PATTERN,
               "royalty": ROYALTY_PATTERN}


def title_pattern_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers and mean survival, class, age, family and fare per title word that each pattern finds."""
    title = extract_title(F.col("Name"))
    words = F.array(*[F.struct(F.lit(name).alias("pattern"), F.regexp_substr(title, F.lit(pattern)).alias("word"))
                      for name, pattern in TITLE_WORDS.items()])
    found = labelled_passengers(spark, base_dir).select(F.inline(words), *OUTCOME_MEANS).where("word is not null")
    return found.groupBy("pattern", "word").agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in OUTCOME_MEANS])


# ---- expected results as SQL over the raw tables (DuckDB dialect) ---------------------

_PASSENGER_TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS["passengers"].fields}

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{t}' AS type, count(\"{c}\") AS non_null, "
    f"count(*) AS rows FROM passengers" for i, (c, t) in enumerate(_PASSENGER_TYPES.items()))

MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if t == "double" else "")
    + f") AS missing, 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if t == "double" else "")
    + ") / count(*) AS pct FROM passengers" for c, t in _PASSENGER_TYPES.items())

_TITLE_SQL = ("CASE WHEN strpos(Name, ',') > 0 THEN "
              "trim(regexp_extract(Name, '^[^,]*,([^.,]*)', 1)) END")

TITLE_PATTERN_MEANS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS pattern, regexp_extract({_TITLE_SQL}, '{pattern}') AS word, count(*) AS n,
       avg(Survived) AS Survived, avg(Pclass) AS Pclass, avg(Age) AS Age, avg(SibSp) AS SibSp, avg(Parch) AS Parch,
       avg(Fare) AS Fare
FROM (SELECT DISTINCT * FROM passengers) WHERE Survived IS NOT NULL AND regexp_matches({_TITLE_SQL}, '{pattern}')
GROUP BY 2""" for name, pattern in TITLE_WORDS.items())

GROUP_MEANS_SQL = """
SELECT Survived, count(*) AS n, avg(Pclass) AS Pclass, avg(Age) AS Age, avg(SibSp) AS SibSp,
       avg(Parch) AS Parch, avg(Fare) AS Fare
FROM (SELECT DISTINCT * FROM passengers) WHERE Survived IS NOT NULL GROUP BY Survived
"""

CROSSTAB_SQL = f"""
WITH t AS (SELECT {_TITLE_SQL} AS title, Survived FROM (SELECT DISTINCT * FROM passengers)
           WHERE Survived IS NOT NULL),
titles AS (SELECT DISTINCT title FROM t),
levels AS (SELECT * FROM (VALUES (0), (1)) v(Survived))
SELECT titles.title, levels.Survived,
       (SELECT count(*) FROM t WHERE t.title IS NOT DISTINCT FROM titles.title
                               AND t.Survived = levels.Survived) AS n
FROM titles, levels
"""

HISTOGRAM_SQL = """
WITH f AS (SELECT Fare FROM (SELECT DISTINCT * FROM passengers) WHERE Fare IS NOT NULL),
s AS (SELECT min(Fare) AS lo, (max(Fare) - min(Fare)) / 50 AS w FROM f),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(floor((Fare - s.lo) / s.w), 49) END AS bin FROM f, s)
SELECT g.i::INTEGER AS bin, s.lo + g.i * s.w AS lo, s.lo + (g.i + 1) * s.w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.i) AS n
FROM range(50) g(i), s
"""

PASSENGER_FEATURES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT quantile_cont(Age, 0.5) AS age_m, quantile_cont(Fare, 0.5) AS fare_m FROM p),
port AS (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked
         ORDER BY count(*) DESC, Embarked LIMIT 1),
t AS (SELECT p.*, {_TITLE_SQL} AS title, coalesce(p.Embarked, (SELECT Embarked FROM port)) AS port FROM p),
g AS (SELECT t.*, CASE WHEN title IN ('Dr', 'Rev') THEN 'professional'
                       WHEN title IN ('Col', 'Major', 'Capt') THEN 'military'
                       WHEN title IN ('Master', 'Sir', 'Lady', 'Mme', 'Don', 'Jonkheer', 'the Countess', 'Countess')
                       THEN 'royalty' ELSE 'working' END AS grp FROM t)
SELECT PassengerId, Survived, (Pclass = 2)::INTEGER AS Pclass_2, (Pclass = 3)::INTEGER AS Pclass_3,
       (coalesce(Sex = 'male', false))::INTEGER AS Sex_male, coalesce(Age, m.age_m) AS Age, SibSp, Parch,
       coalesce(Fare, m.fare_m) AS Fare, (coalesce(port = 'Q', false))::INTEGER AS Embarked_Q,
       (coalesce(port = 'S', false))::INTEGER AS Embarked_S, (grp = 'military')::INTEGER AS profession_military,
       (grp = 'professional')::INTEGER AS profession_professional, (grp = 'royalty')::INTEGER AS profession_royalty
FROM g, m
"""

__all__ = ["PASSENGER_DESIGN", "table_info", "missing_profile", "group_means", "crosstab", "histogram",
           "passenger_features", "labelled_design", "train_test_split", "stratified_folds"]
