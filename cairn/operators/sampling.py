"""Seeded sampling, holdouts and folds that do not depend on partitioning.

Every draw is a hash of (seed, key), so a task retried on another executor,
or a table repartitioned before the split, gives the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.draws import uniform
from cairn.operators.ordering import ROWS_PER_RANGE, ranked


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row when its own seeded draw falls below ``fraction``."""
    return df.where(uniform(seed, key) < F.lit(fraction))


def holdout_by_draw(df: DataFrame, key: str, test_share: float, seed: int,
                    role_col: str = "role", names=("train", "test")) -> DataFrame:
    """Role per row from a threshold on its seeded draw (size is binomial)."""
    return df.withColumn(role_col, F.when(uniform(seed, key) < F.lit(test_share), names[1]).otherwise(names[0]))


def exact_holdout(df: DataFrame, key: str, test_share: float, seed: int, role_col: str = "role",
                  names=("train", "test"), n: int | None = None) -> DataFrame:
    """Exactly ceil(test_share·n) rows get the test role: those with the smallest draws.

    The rank of each draw comes from the range-partitioned rank, so no single
    task orders the whole table.
    """
    n = df.count() if n is None else n
    k = math.ceil(test_share * n - 1e-9)
    staged = df.withColumn("_u", uniform(seed, key))
    out = ranked(staged, "_u", [key], rank_col="_r", ranges=n // ROWS_PER_RANGE + 8, uniform=True)
    return out.withColumn(role_col, F.when(F.col("_r") < k, names[1]).otherwise(names[0])).drop("_u", "_r")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Shuffled class-balanced folds: within each class, rank by draw, fold = rank mod k."""
    staged = df.withColumn("_u", uniform(seed, key))
    out = ranked(staged, "_u", [key], by=[label], rank_col="_r", uniform=True)
    return out.withColumn(fold_col, (F.col("_r") % k).cast("int")).drop("_u", "_r")


def ordered_folds(df: DataFrame, key: str, label: str, k: int, fold_col: str = "fold") -> DataFrame:
    """Unshuffled class-balanced folds: within each class, rows ordered by key go to fold i mod k."""
    out = ranked(df, key, by=[label], rank_col="_r")
    return out.withColumn(fold_col, (F.col("_r") % k).cast("int")).drop("_r")


def sample_per_class(df: DataFrame, key: str, label: str, n: int, seed: int,
                     draw_col: str = "draw") -> DataFrame:
    """``n`` draws with replacement per class: draw d picks rank floor(u·size) of the class.

    Each class is ranked by a seeded hash (range-partitioned, so a large class
    is not ordered in one task), and each draw is joined to the rank it hit.
    """
    labelled = df.where(F.col(label).isNotNull())
    staged = labelled.withColumn("_u", uniform(seed, key))
    ranks = ranked(staged, "_u", [key], by=[label], rank_col="_r", uniform=True).drop("_u")
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    draws = (sizes.select(label, "_size", F.explode(F.sequence(F.lit(1), F.lit(n))).alias(draw_col))
             .withColumn("_r", F.floor(uniform(seed, label, draw_col) * F.col("_size")).cast("long")))
    return draws.join(ranks, [label, "_r"]).select(label, draw_col, key)


def predefined_folds(df: DataFrame, split_col: str, folds: Sequence[int], fold_col: str = "fold",
                     role_col: str = "role") -> DataFrame:
    """Every row once per fold: 'validation' in the fold named by its split, else 'train'."""
    out = df.withColumn(fold_col, F.explode(F.array(*[F.lit(int(f)) for f in folds])))
    return out.withColumn(role_col, F.when(F.col(split_col) == F.col(fold_col), "validation").otherwise("train"))


def row_position(df: DataFrame, key: str, position_col: str = "position") -> DataFrame:
    """1-based position of each row in key order, without a single-task window."""
    return ranked(df, key, rank_col="_r").withColumn(position_col, F.col("_r") + 1).drop("_r")


def within_group_rank(df: DataFrame, by: Sequence[str], order: Sequence, rank_col: str = "rank") -> DataFrame:
    """1-based rank within small groups (plain window partitioned by the group key)."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
