"""Table profiling: schema, fill, distributions, groups and correlations.

Each profile is one or two passes of partial (map-side) plus final
aggregation. What reaches the driver is bounded by the number of columns or
bins, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.names import col, quote
from cairn.operators.quantiles import exact_quantile_columns


def _inline(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, SQL type and non-null count of every column, with the row count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
            for i, f in enumerate(fields)]
    return agg.select(_inline(rows))


def _is_missing(field: T.StructField) -> Column:
    c = col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing (null, or NaN in floating columns) count and percentage per column."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("missing"),
                     F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")).alias("pct"))
            for i, f in enumerate(fields)]
    return agg.select(_inline(rows))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(_inline([F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value"))
                              for c in columns]))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    moments = df.agg(*[a for c in columns for a in (
        F.count(col(c)).alias(f"{c}__count"), F.avg(col(c)).alias(f"{c}__mean"),
        F.stddev_samp(col(c)).alias(f"{c}__std"), F.min(col(c)).cast("double").alias(f"{c}__min"),
        F.max(col(c)).cast("double").alias(f"{c}__max"))])
    moments = moments.select(_inline([F.struct(
        F.lit(c).alias("column"), F.col(quote(f"{c}__count")).alias("count"),
        F.col(quote(f"{c}__mean")).alias("mean"),
        F.when(F.col(quote(f"{c}__count")) >= 2, F.col(quote(f"{c}__std"))).alias("std"),
        F.col(quote(f"{c}__min")).alias("min"), F.col(quote(f"{c}__max")).alias("max")) for c in columns]))
    quartiles = exact_quantile_columns(_long_values(df, columns), "value",
                                       {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["column"])
    return (moments.join(F.broadcast(quartiles), "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def approx_describe(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles, in one pass.

    ``percentile_approx`` keeps a bounded sketch per column, so this fits tables
    far too large for exact percentiles; its rank error is at most count/accuracy.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(col(c)).alias(f"{c}__count"), F.avg(col(c)).alias(f"{c}__mean"),
                 F.min(col(c)).cast("double").alias(f"{c}__min"), F.max(col(c)).cast("double").alias(f"{c}__max"),
                 F.percentile_approx(col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    return wide.select(_inline([F.struct(
        F.lit(c).alias("column"), F.col(quote(f"{c}__count")).alias("count"),
        F.col(quote(f"{c}__mean")).alias("mean"), F.col(quote(f"{c}__min")).alias("min"),
        F.get(F.col(quote(f"{c}__q")), 0).alias("q25"), F.get(F.col(quote(f"{c}__q")), 1).alias("q50"),
        F.get(F.col(quote(f"{c}__q")), 2).alias("q75"), F.col(quote(f"{c}__max")).alias("max"))
        for c in columns]))


def value_counts(df: DataFrame, key: str, distinct_of: str | None = None, name: str = "n") -> DataFrame:
    """Rows (or distinct ``distinct_of`` values) per non-null key.

    A hot key is cheap here: partial aggregation collapses it on every mapper
    before the shuffle, and the distinct form first shuffles by (key, id) pairs.
    """
    rows = df.where(col(key).isNotNull())
    if distinct_of is None:
        return rows.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias(name))
    pairs = rows.select(col(key).alias(key), col(distinct_of).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def class_balance(df: DataFrame, key: str) -> DataFrame:
    """Rows and percentage of all rows per class value (null is a class)."""
    counts = df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0]
    return counts.select(key, "n", F.try_divide(F.col("n") * 100.0, F.lit(total)).alias("pct"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct count of each column, null counting as one value when present."""
    agg = df.agg(*[a for c in columns for a in (
        F.count_distinct(col(c)).alias(f"{c}__d"), F.max(col(c).isNull().cast("int")).alias(f"{c}__null"))])
    return agg.select(_inline([F.struct(F.lit(c).alias("field"),
                                        (F.col(quote(f"{c}__d")) + F.coalesce(F.col(quote(f"{c}__null")), F.lit(0)))
                                        .cast("long").alias("n_distinct")) for c in columns]))


def group_means(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row count and the mean of each column per non-null key."""
    return (df.where(col(key).isNotNull()).groupBy(col(key).alias(key))
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(col(c)).alias(c) for c in columns]))


def crosstab(df: DataFrame, row_key: str, col_key: str, levels: Sequence, name: str = "n") -> DataFrame:
    """Counts per (row_key, level of col_key) with every level present for every row value."""
    wide = df.groupBy(col(row_key).alias(row_key)).agg(
        *[F.count_if(col(col_key) == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(levels)])
    return wide.select(row_key, _inline([F.struct(F.lit(v).alias(col_key), F.col(f"_c{i}").alias(name))
                                         for i, v in enumerate(levels)]))


def equal_width_bins(df: DataFrame, value_col: str, bins: int, bin_name: str = "bin") -> tuple[DataFrame, float, float]:
    """Attach ``bin = min(floor((x - lo) / w), bins - 1)`` to non-null values.

    ``lo`` and ``hi`` are two numbers, read once and placed in the plan as
    literals. Returns the binned rows and (lo, width).
    """
    values = df.where(col(value_col).isNotNull() & ~F.isnan(col(value_col).cast("double")))
    lo, hi = values.agg(F.min(col(value_col)).cast("double"), F.max(col(value_col)).cast("double")).first()
    if lo is None:
        return values.withColumn(bin_name, F.lit(None).cast("int")), 0.0, 0.0
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((col(value_col).cast("double") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    return values.withColumn(bin_name, b.cast("int")), lo, width


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Equal-width histogram with bounds; empty bins appear with count 0."""
    binned, lo, width = equal_width_bins(df, value_col, bins)
    spark = df.sparkSession
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def group_mean_ci(df: DataFrame, key: str, value_col: str, z: float = 1.959964) -> DataFrame:
    """Mean per group with a normal interval mean ∓ z·s/√n (null for n = 1)."""
    g = (df.where(col(value_col).isNotNull()).groupBy(col(key).alias(key))
         .agg(F.count(F.lit(1)).alias("n"), F.avg(col(value_col)).alias("mean"),
              F.stddev_samp(col(value_col)).alias("_s")))
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_s") / F.sqrt(F.col("n")))
    return g.select(key, "n", "mean", (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def box_stats(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    rows = df.where(col(value_col).isNotNull()).select(col(key).alias(key), col(value_col).cast("double").alias("_x"))
    q = exact_quantile_columns(rows, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[key])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumnRenamed(key, "_key")
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    figures = (rows.join(F.broadcast(q), rows[key].eqNullSafe(q["_key"])).drop("_key")
               .groupBy(key, "q1", "median", "q3", "iqr")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(F.when(F.col("_x") >= low, F.col("_x"))).alias("whisker_low"),
                    F.max(F.when(F.col("_x") <= high, F.col("_x"))).alias("whisker_high"),
                    F.count_if((F.col("_x") < low) | (F.col("_x") > high)).alias("n_outliers")))
    return figures.select(key, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every unordered pair, in one pass.

    Spark's ``corr`` skips rows where either side is null and updates its
    co-moments incrementally, so it is stable for columns with a large mean.
    """
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i + 1:]]
    aggs = []
    for k, (x, y) in enumerate(pairs):
        both = col(x).isNotNull() & col(y).isNotNull()
        aggs += [F.count_if(both).alias(f"_n{k}"), F.corr(col(x), col(y)).alias(f"_r{k}")]
    wide = df.agg(*aggs)

    def r(k):
        return F.col(f"_r{k}")

    return wide.select(_inline([F.struct(
        F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"_n{k}").alias("n"),
        F.when((F.col(f"_n{k}") >= 2) & ~F.isnan(r(k)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r(k))))
        .alias("r")) for k, (x, y) in enumerate(pairs)]))


def pair_density(df: DataFrame, x_col: str, y_col: str, bins: int = 20) -> DataFrame:
    """Counts on a bins × bins grid of equal-width bins (one row per non-empty cell)."""
    both = df.where(col(x_col).isNotNull() & col(y_col).isNotNull())
    xb, _, _ = equal_width_bins(both, x_col, bins, "x_bin")
    xyb, _, _ = equal_width_bins(xb, y_col, bins, "y_bin")
    return xyb.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def standardize(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Population z-scores; a column with zero spread gives nulls."""
    stats = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(col(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None or not s:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(((col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*[col(k) for k in keep], *out)
