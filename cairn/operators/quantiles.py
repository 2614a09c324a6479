"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
final task. Here each wanted rank is narrowed instead: rows of the current
value window are cut into equal-width sub-ranges and counted, the sub-ranges
that hold the wanted ranks become the new window, and once a window is small
enough its rows are ranked by a window function. Only per-range counts (a few
thousand rows per target) reach the driver.

Quantile p is the value at position p·(n - 1) of the ascending non-null
values, interpolated linearly between neighbours. Infinite values take their
places at the ends.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_V = "_qv"
# The target table is broadcast to every task; this bounds its size.
MAX_TARGETS = 100_000


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _finite(value: Column) -> Column:
    """A quarter of the value, with infinite ones at the ends of the range, so that differences stay finite."""
    top = sys.float_info.max
    return F.greatest(F.least(value, F.lit(top)), F.lit(-top)) / 4


def _between(low, high, share):
    """The point ``share`` of the way from low to high; infinite ends win over any finite value."""
    if share == 0 or low == high:
        return low
    if math.isinf(low) or math.isinf(high):
        return low * (1 - share) + high * share
    return low + share * (high - low)


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    by: Sequence[str] = (), max_window_rows: int = 2_000_000,
                    fanout: int = 1024) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group of ``by``.

    Returns one row per group and probability: ``by`` columns, ``prob`` and
    ``value``. Groups should be few (columns of a table, classes); each round
    costs one pass over the rows still inside some window.
    """
    by = list(by)
    spark = df.sparkSession
    values = (df.select(*by, F.col(value_col).cast("double").alias(_V))
              .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V))))
    stats = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(_V).alias("a"),
                                    F.max(_V).alias("b")).collect()
    targets = []
    for row in stats:
        n = row["n"]
        for pi, p in enumerate(probs):
            pos = p * (n - 1)
            lo = math.floor(pos)
            targets.append({**{k: row[k] for k in by}, "prob": float(p), "tid": len(targets),
                            "lo": lo, "hi": min(lo + 1, n - 1), "frac": pos - lo,
                            "a": row["a"], "b": row["b"], "off": 0, "cnt": n})
    if len(targets) > MAX_TARGETS:
        raise ValueError(f"{len(targets)} quantile targets; group by fewer values (at most {MAX_TARGETS})")
    key_fields = [f for f in df.schema.fields if f.name in by]
    tschema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                            T.StructField("prob", T.DoubleType()), T.StructField("tid", T.IntegerType()),
                            T.StructField("lo", T.LongType()), T.StructField("hi", T.LongType()),
                            T.StructField("frac", T.DoubleType()), T.StructField("a", T.DoubleType()),
                            T.StructField("b", T.DoubleType()), T.StructField("off", T.LongType()),
                            T.StructField("cnt", T.LongType())])

    def frame(ts):
        return spark.createDataFrame([tuple(t[f.name] for f in tschema.fields) for t in ts], tschema)

    def windowed(ts):
        tdf = F.broadcast(frame(ts))
        joined = values.join(tdf, _null_safe_join_cond(values, tdf, by))
        joined = joined.select(*[values[k] for k in by], *[tdf[c] for c in tschema.names if c not in by],
                               values[_V])
        return joined.where((F.col(_V) >= F.col("a")) & (F.col(_V) <= F.col("b")))

    open_targets = [t for t in targets if t["cnt"] > max_window_rows and t["a"] < t["b"]]
    while open_targets:
        rows = windowed(open_targets)
        start = _finite(F.col("a"))
        place = (_finite(F.col(_V)) - start) / (_finite(F.col("b")) - start)
        bucket = F.least(F.floor(place * fanout), F.lit(fanout - 1)).cast("int")
        hist = (rows.withColumn("bucket", bucket).groupBy("tid", "bucket")
                .agg(F.count(F.lit(1)).alias("c"), F.min(_V).alias("mn"), F.max(_V).alias("mx"))
                .collect())
        per = {}
        for h in hist:
            per.setdefault(h["tid"], []).append(h)
        by_id = {t["tid"]: t for t in targets}
        for tid, hs in per.items():
            t = by_id[tid]
            hs.sort(key=lambda h: h["bucket"])
            seen, lo_b, hi_b, before = 0, None, None, 0
            for h in hs:
                if lo_b is None and t["off"] + seen + h["c"] > t["lo"]:
                    lo_b, before = h, seen
                if t["off"] + seen + h["c"] > t["hi"]:
                    hi_b = h
                    break
                seen += h["c"]
            if lo_b is not hi_b:
                # The two neighbouring ranks lie either side of a gap: its edges are their values.
                value = _between(lo_b["mx"], hi_b["mn"], t["frac"])
                t.update(a=value, b=value, cnt=0)
                continue
            inside = [h for h in hs if lo_b["bucket"] <= h["bucket"] <= hi_b["bucket"]]
            t.update(a=lo_b["mn"], b=hi_b["mx"], off=t["off"] + before, cnt=sum(h["c"] for h in inside))
        open_targets = [t for t in targets if t["cnt"] > max_window_rows and t["a"] < t["b"]]

    # Windows that collapsed to one value need no ranking.
    settled = [t for t in targets if t["a"] == t["b"] or t["cnt"] == 0]
    ranking = [t for t in targets if t["a"] != t["b"] and t["cnt"] > 0]
    parts = []
    if settled:
        parts.append(frame(settled).select(*by, "prob", F.col("a").alias("value")))
    if ranking:
        rows = windowed(ranking)
        pos = F.col("off") + F.row_number().over(Window.partitionBy("tid").orderBy(_V)) - 1
        picked = (rows.withColumn("pos", pos).where((F.col("pos") == F.col("lo")) | (F.col("pos") == F.col("hi")))
                  .groupBy("tid", *by, "prob", "frac")
                  .agg(F.max(F.when(F.col("pos") == F.col("lo"), F.col(_V))).alias("vlo"),
                       F.max(F.when(F.col("pos") == F.col("hi"), F.col(_V))).alias("vhi")))
        low, high, share = F.col("vlo"), F.col("vhi"), F.col("frac")
        infinite = F.greatest(F.abs(low), F.abs(high)) == float("inf")
        value = (F.when((share == 0) | (low == high), low).when(infinite, low * (1 - share) + high * share)
                 .otherwise(low + share * (high - low)))
        parts.append(picked.select(*by, "prob", value.alias("value")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                                                        T.StructField("prob", T.DoubleType()),
                                                        T.StructField("value", T.DoubleType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_quantile_columns(df: DataFrame, value_col: str, named_probs: dict[str, float],
                           by: Sequence[str] = (), **kw) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per name: by + names."""
    long = exact_quantiles(df, value_col, list(named_probs.values()), by, **kw)
    aggs = [F.max(F.when(F.col("prob") == float(p), F.col("value"))).alias(name)
            for name, p in named_probs.items()]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)
