"""Distributed ranks and running totals.

A window with no ``partitionBy`` (or one partitioned by a two-valued class)
sends every row to one or two tasks. These helpers cut the ordering column
into value ranges instead: each range is counted, the counts of the earlier
ranges become an offset (a table with one row per range), and the window only
runs inside a range, so the work spreads over as many tasks as there are
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 100_000
_BUCKET, _OFFSET, _SUB = "_range_id", "_range_offset", "_range_sub"


def _with_ranges(df: DataFrame, order_col: str, ranges: int | None, uniform: bool,
                 relative_error: float) -> DataFrame:
    if ranges is None:
        ranges = df.count() // ROWS_PER_RANGE + 8
    if uniform:
        bucket = F.least(F.floor(F.col(order_col) * ranges), F.lit(ranges - 1)).cast("int")
        return df.withColumn(_BUCKET, bucket)
    if ranges == 1:
        return df.withColumn(_BUCKET, F.lit(0))
    relative_error = min(relative_error, 1 / (4 * ranges))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.col(order_col).cast("double").alias("_o")).approxQuantile("_o", probs, relative_error)
    cuts = sorted(set(c for c in cuts if c is not None and abs(c) != float("inf")))
    if not cuts:  # no rows, or none with a finite value
        return df.withColumn(_BUCKET, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    staged = df.withColumn("_order_double", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_double", outputCol=_BUCKET,
                            handleInvalid="keep")
    return (bucketizer.transform(staged).drop("_order_double")
            .withColumn(_BUCKET, F.col(_BUCKET).cast("int")))


def ranked(df: DataFrame, order_col: str, tiebreak: Sequence[str] = (), by: Sequence[str] = (),
           rank_col: str = "rank0", ranges: int | None = None, uniform: bool = False,
           descending: bool = False, relative_error: float = 1e-3, sub_range=None) -> DataFrame:
    """Add the 0-based position of each row in ``(order_col, *tiebreak)`` order within ``by``.

    ``by`` should have few distinct values (classes, folds); the offset table has
    one row per group and range. Set ``uniform`` when ``order_col`` is a draw in
    [0, 1), which makes equal-width ranges balanced without a sampling pass. By
    default there are 8 ranges and one more for every 100,000 rows.
    Rows with a null ``order_col`` get a null rank.

    ``sub_range`` splits each range further, by order value and by an expression
    that sorts like the (ascending) tie-break such as a prefix of a string key,
    so that a value shared by very many rows is still spread over several tasks.
    """
    by = list(by)
    staged = _with_ranges(df.where(F.col(order_col).isNotNull()), order_col, ranges, uniform,
                          relative_error)
    range_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    value_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if sub_range is None:
        parts, part_order = [_BUCKET], [range_order]
    else:
        staged = staged.withColumn(_SUB, sub_range)
        parts, part_order = [_BUCKET, order_col, _SUB], [range_order, value_order, F.col(_SUB).asc()]
    counts = staged.groupBy(*by, *parts).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(*part_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, *parts, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    keys = [value_order] + [F.col(c).asc() for c in tiebreak]
    inside = Window.partitionBy(*by, *parts).orderBy(*keys)
    out = (staged.join(F.broadcast(offsets), [*by, *parts])
           .withColumn(rank_col, F.col(_OFFSET) + F.row_number().over(inside) - 1)
           .drop(_BUCKET, _OFFSET, _SUB))
    nulls = df.where(F.col(order_col).isNull()).withColumn(rank_col, F.lit(None).cast("long"))
    return out.unionByName(nulls)


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   descending: bool = False, ranges: int | None = None, prefix: str = "cum_",
                   relative_error: float = 1e-3, by: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order, within ``by`` groups.

    Meant for a frame with one row per distinct ``order_col`` value per group
    (for example counts per distinct score); ties would share no defined order.
    ``by`` should have few distinct values.
    """
    by = list(by)
    staged = _with_ranges(df, order_col, ranges, False, relative_error)
    range_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    totals = staged.groupBy(*by, _BUCKET).agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*by).orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, _BUCKET, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                            for c in value_cols])
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = (Window.partitionBy(*by, _BUCKET).orderBy(key)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = staged.join(F.broadcast(offsets), [*by, _BUCKET])
    for c in value_cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop(_BUCKET, *[f"_o_{c}" for c in value_cols])
