"""Per-unit series: long form, moving averages and local polynomial smoothing.

Series are shuffled once by (unit, sensor), so a long-lived unit spreads over
as many tasks as it has sensors, and every window frame is bounded (11 or 51
rows), which Spark evaluates in one streaming pass over the sorted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str],
              name_col: str = "sensor", value_col: str = "value") -> DataFrame:
    """One row per id and value column."""
    return df.unpivot(list(ids), list(value_cols), name_col, value_col)


def box_smooth(long: DataFrame, series_keys: Sequence[str], order_col: str, width: int = 11,
               value_col: str = "value", out_col: str = "smoothed") -> DataFrame:
    """Centred moving average of odd ``width``; neighbours beyond the ends count as 0."""
    half = width // 2
    frame = Window.partitionBy(*series_keys).orderBy(order_col).rowsBetween(-half, half)
    return long.withColumn(out_col, F.sum(value_col).over(frame) / F.lit(float(width)))


def savgol_hat(window: int, degree: int) -> np.ndarray:
    """Hat matrix of the least-squares polynomial fit over ``window`` equally spaced points.

    Row i holds the weights that give the fitted value at point i.
    """
    t = np.arange(window, dtype=float) - window // 2
    v = np.vander(t, degree + 1, increasing=True)
    return v @ np.linalg.pinv(v)


def _dot(values: Column, weights: Column) -> Column:
    products = F.zip_with(values, weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def savgol_smooth(long: DataFrame, series_keys: Sequence[str], order_col: str, window: int = 51,
                  degree: int = 3, value_col: str = "value", out_col: str = "smoothed") -> DataFrame:
    """Local polynomial (Savitzky-Golay) smoothing of every series.

    Interior points take the fit over the window centred on them; the first and
    last ``window // 2`` points take the fit over the first or last full window.
    Series shorter than the window get null, and so does every point whose window
    holds a null reading; readings beside it keep their weights.
    """
    half = window // 2
    hat = savgol_hat(window, degree)
    hat_lit = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in hat])
    ordered = Window.partitionBy(*series_keys).orderBy(order_col)
    reach = window - 1  # so far on both sides, every point near an end sees the whole first or last window
    readings = F.collect_list(F.struct(F.col(value_col).alias("value")))  # in structs, as a bare null would be left out
    near = readings.over(ordered.rowsBetween(-reach, reach))["value"]
    staged = long.withColumn("_near", near).withColumn("_before", F.least(F.row_number().over(ordered) - 1, F.lit(reach)))
    before, after = F.col("_before"), F.size("_near") - 1 - F.col("_before")
    first = F.when(before < half, 1).when(after < half, F.size("_near") - reach).otherwise(before - half + 1)
    row = F.when(before < half, before).when(after < half, reach - after).otherwise(F.lit(half))
    smoothed = F.when(F.size("_near") >= window, _dot(F.slice("_near", first, F.lit(window)),
                                                      F.element_at(hat_lit, (row + 1).cast("int"))))
    return staged.withColumn(out_col, smoothed).drop("_near", "_before")
