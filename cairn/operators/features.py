"""Feature engineering: imputation, title parsing, category maps, indicators.

Whatever learns from data is split into a fit step (a few numbers or level
lists computed by one aggregation) and a transform step (a projection with
those values as literals), so imputation can be fitted on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.names import col
from cairn.operators.quantiles import exact_quantiles

# Title groups of the passenger model: titles matched exactly and case-sensitively.
PROFESSIONAL_TITLES = ["Dr", "Rev"]
MILITARY_TITLES = ["Col", "Major", "Capt"]
ROYALTY_TITLES = ["Master", "Sir", "Lady", "Mme", "Don", "Jonkheer", "the Countess", "Countess"]

# The same groups as regular expressions searched anywhere in the title.
PROFESSIONAL_PATTERN = "Dr|Rev"
MILITARY_PATTERN = "Col|Major|Capt"
ROYALTY_PATTERN = "Master|Sir|Lady|Mme|Don|Jonkheer|the Countess"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract_title(name: Column, stop_at_comma: bool = True) -> Column:
    """Text between the first comma and the next dot (or comma), trimmed; null without a comma."""
    stop = "[^.,]*" if stop_at_comma else "[^.]*"
    return F.when(F.instr(name, ",") > 0, strip_space(F.regexp_extract(name, f"^[^,]*,({stop})", 1)))


def title_group(title: Column) -> Column:
    """Map a title to professional, military, royalty or working."""
    return (F.when(title.isin(PROFESSIONAL_TITLES), "professional")
            .when(title.isin(MILITARY_TITLES), "military")
            .when(title.isin(ROYALTY_TITLES), "royalty")
            .otherwise("working"))


def indicator(cond: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as false)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Interpolated median of the non-null values of one column."""
    row = exact_quantiles(df, column, [0.5]).first()
    return None if row is None else row["value"]


def mode_value(df: DataFrame, column: str):
    """Most frequent non-null value, smallest on ties."""
    row = (df.where(col(column).isNotNull()).groupBy(col(column).alias("v"))
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("v")).first())
    return None if row is None else row["v"]


PASSENGER_DESIGN = ["Pclass_2", "Pclass_3", "Sex_male", "Age", "SibSp", "Parch", "Fare",
                    "Embarked_Q", "Embarked_S", "profession_military", "profession_professional",
                    "profession_royalty"]


@dataclass
class PassengerImputation:
    """Fitted fill values for the passenger design."""
    age_median: float | None
    fare_median: float | None
    port_mode: str | None
    extra: dict = field(default_factory=dict)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    """Interpolated medians of several columns in one quantile computation."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value"))
                                        for c in columns])))
    found = {r["column"]: r["value"] for r in exact_quantiles(long, "value", [0.5], by=["column"]).collect()}
    return {c: found.get(c) for c in columns}


def fit_passenger_imputation(df: DataFrame) -> PassengerImputation:
    """Age and Fare medians and the commonest port of the given rows."""
    medians = exact_medians(df, ["Age", "Fare"])
    return PassengerImputation(medians["Age"], medians["Fare"], mode_value(df, "Embarked"))


def passenger_design(df: DataFrame, fit: PassengerImputation, keep: Sequence[str] = ("PassengerId", "Survived")) -> DataFrame:
    """The engineered passenger frame: title group, imputed values and indicators."""
    group = title_group(extract_title(F.col("Name")))
    port = F.coalesce(F.col("Embarked"), F.lit(fit.port_mode))
    return df.select(
        *[F.col(k) for k in keep],
        indicator(F.col("Pclass") == 2).alias("Pclass_2"),
        indicator(F.col("Pclass") == 3).alias("Pclass_3"),
        indicator(F.col("Sex") == "male").alias("Sex_male"),
        F.coalesce(F.col("Age"), F.lit(fit.age_median).cast("double")).alias("Age"),
        F.col("SibSp"), F.col("Parch"),
        F.coalesce(F.col("Fare"), F.lit(fit.fare_median).cast("double")).alias("Fare"),
        indicator(port == "Q").alias("Embarked_Q"),
        indicator(port == "S").alias("Embarked_S"),
        indicator(group == "military").alias("profession_military"),
        indicator(group == "professional").alias("profession_professional"),
        indicator(group == "royalty").alias("profession_royalty"),
    )


def one_hot(df: DataFrame, column: str, levels: Sequence, drop_first: bool = False,
            prefix: str | None = None) -> DataFrame:
    """``column_level`` indicators over the given sorted levels; null gives all zeros."""
    prefix = prefix or column
    use = list(levels)[1:] if drop_first else list(levels)
    return df.select("*", *[indicator(col(column) == F.lit(v)).alias(f"{prefix}_{v}") for v in use])


def fit_levels(df: DataFrame, column: str, max_levels: int = 1000) -> list:
    """Sorted distinct non-null values of a category column (bounded)."""
    rows = (df.where(col(column).isNotNull()).select(col(column).alias("v")).distinct()
            .orderBy("v").limit(max_levels + 1).collect())
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; index it with StringIndexer instead")
    return [r["v"] for r in rows]


def quality_class(quality: Column) -> Column:
    """Quality score to class: '1' for 1-3, '2' for 4-6, '3' for 7-10, else null."""
    return (F.when(quality.between(1, 3), "1").when(quality.between(4, 6), "2")
            .when(quality.between(7, 10), "3"))


def x_log_x(c: Column) -> Column:
    """x·ln x, the Box-Tidwell interaction term."""
    return c * F.log(c)
