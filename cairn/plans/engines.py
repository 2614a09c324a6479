"""Engine run-to-failure jobs: lifetimes, summaries and sensor smoothing."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import profile
from cairn.operators.sampling import exact_holdout
from cairn.operators.series import box_smooth as smooth_box
from cairn.operators.series import long_form, savgol_smooth
from cairn.session import run_dir
from cairn.sources.files import read_sensor_text
from cairn.sources.tables import ENGINE_SENSORS, ENGINE_SETTINGS, read_table

SEED = 42
SERIES_KEYS = ["unit_num", "sensor"]
CONDITION = "cast(round(op_1) as int)"


def engine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engine cycles with exact repeats (same unit and cycle) kept once."""
    return read_table(spark, base_dir, "engine_cycles").dropDuplicates(["unit_num", "time_cycles"])


def sensor_series(rows: DataFrame, ids=("source_file", "unit_num", "time_cycles")) -> DataFrame:
    """Long form (ids, sensor, value), clustered by (unit, sensor) for the series windows."""
    long = long_form(rows.select(*ids, *ENGINE_SENSORS), list(ids), ENGINE_SENSORS)
    return long.withColumnRenamed("time_cycles", "cycle").repartition(*SERIES_KEYS)


def unit_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cycles recorded and last cycle of every engine, with its data set."""
    rows = read_table(spark, base_dir, "engine_cycles")
    return (rows.groupBy("unit_num")
            .agg(F.min("source_file").alias("source_file"),
                 F.count_distinct("time_cycles").alias("n_cycles"), F.max("time_cycles").alias("last_cycle")))


def lifetime_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engine lifetimes (distinct cycles) in 10 equal-width bins."""
    return profile.histogram(unit_lifetimes(spark, base_dir), "n_cycles", 10)


def approx_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, min, max and approximate quartiles of every setting and sensor."""
    return profile.approx_describe(read_table(spark, base_dir, "engine_cycles"), ENGINE_SETTINGS + ENGINE_SENSORS)


def box_smooth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width-11 zero-padded moving average of every sensor of every engine."""
    long = sensor_series(engine_rows(spark, base_dir), ids=("unit_num", "time_cycles"))
    return smooth_box(long, SERIES_KEYS, "cycle", 11).select("unit_num", "cycle", "sensor", "value", "smoothed")


def smooth_sensor_files(spark: SparkSession, text_paths, out_dir: str | None = None) -> DataFrame:
    """Read the sensor text files, tag rows with their data set, and apply 51-point cubic smoothing.

    With ``out_dir`` the smoothed series are written as Parquet partitioned by
    data set, and the written table is returned.
    """
    rows = read_sensor_text(spark, text_paths).dropDuplicates(["unit_num", "time_cycles"])
    smoothed = (savgol_smooth(sensor_series(rows), SERIES_KEYS, "cycle", 51, 3)
                .select("source_file", "unit_num", "cycle", "sensor", "value", "smoothed"))
    if out_dir is None:
        return smoothed
    smoothed.write.mode("errorifexists").partitionBy("source_file").parquet(out_dir)
    return (spark.read.parquet(out_dir)
            .select("source_file", "unit_num", "cycle", "sensor", "value", "smoothed"))


def sensor_figures(rows: DataFrame) -> DataFrame:
    """Mean and standard deviation of every sensor under each operating condition (the first setting, rounded)."""
    return rows.groupBy(F.expr(CONDITION).alias("condition")).agg(
        *[F.avg(c).alias(f"{c}_mean") for c in ENGINE_SENSORS], *[F.stddev_pop(c).alias(f"{c}_sd") for c in ENGINE_SENSORS])


def wear_features(rows: DataFrame, figures: DataFrame, recent: int = 10) -> DataFrame:
    """Each cycle with its sensors' normalised means over the last ``recent`` cycles and over all cycles so far.

    Only this and earlier cycles of the same engine enter a row. A sensor that never varied, or a condition without
    figures, counts as average.
    """
    normal = rows.withColumn("condition", F.expr(CONDITION)).join(figures, "condition", "left").select(
        "source_file", "unit_num", "time_cycles",
        *[F.coalesce(F.when(F.col(f"{c}_sd") > 1e-9, (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd")),
                     F.lit(0.0)).alias(c) for c in ENGINE_SENSORS])
    past = Window.partitionBy("unit_num").orderBy("time_cycles")
    last, all_ = past.rowsBetween(1 - recent, 0), past.rowsBetween(Window.unboundedPreceding, 0)
    return normal.select("source_file", "unit_num", "time_cycles", *[F.avg(c).over(last).alias(f"{c}_recent") for c in
                                                                     ENGINE_SENSORS],
                         *[F.avg(c).over(all_).alias(f"{c}_so_far") for c in ENGINE_SENSORS])


def remaining_life_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cycles left before failure, predicted at every cycle of a fifth of the engines from the other engines.

    The fitted forest, the sensor figures and the error per data set (beside that of
    predicting the mean) are written.
    """
    work = run_dir(spark, "remaining_life_job")
    rows = engine_rows(spark, base_dir)
    lives = rows.groupBy("unit_num").agg(F.max("time_cycles").alias("last"))
    roles = exact_holdout(lives, "unit_num", 0.2, SEED)
    rows = rows.join(roles, "unit_num")
    sensor_figures(rows.where("role = 'train'")).write.parquet(f"{work}/sensor_figures")
    features = wear_features(rows, spark.read.parquet(f"{work}/sensor_figures")).join(roles, "unit_num")
    features.withColumn("remaining_life", F.col("last") - F.col("time_cycles")).write.parquet(f"{work}/features")
    table = VectorAssembler(inputCols=["time_cycles", *[f"{c}_{w}" for w in ("recent", "so_far") for c in ENGINE_SENSORS]],
                            outputCol="features").transform(spark.read.parquet(f"{work}/features"))
    train = table.where("role = 'train'")
    model = RandomForestRegressor(labelCol="remaining_life", predictionCol="predicted_life", numTrees=40, maxDepth=8,
                                  minInstancesPerNode=5, seed=SEED).fit(train)
    model.write().save(f"{work}/model")
    held_out = model.transform(table.where("role = 'test'")).select(
        "unit_num", "source_file", F.col("time_cycles").alias("cycle"), "remaining_life", "predicted_life")
    held_out.write.parquet(f"{work}/predicted")
    held_out, mean = spark.read.parquet(f"{work}/predicted"), train.agg(F.avg("remaining_life")).first()[0]
    held_out.groupBy("source_file").agg(*[
        F.sqrt(F.avg(F.pow(F.col("remaining_life") - guess, 2))).alias(name)
        for name, guess in (("error", F.col("predicted_life")), ("error_of_mean", F.lit(mean)))]).write.parquet(f"{work}/errors")
    return held_out


def _varies(column: str) -> Column:
    """Whether a group holds different values; rounding can leave equal values a variance just above 0."""
    return F.min(column) < F.max(column)


def normal_readings(rows: DataFrame) -> DataFrame:
    """Every reading beside what its operating condition makes usual, one row per engine, cycle and sensor.

    A condition is the three settings rounded to whole numbers; a cycle that lacks one has no condition and is left
    out. ``expected`` is the sensor's mean in that data set and condition, ``normalised`` the distance from it in
    standard deviations (0 where the reading never varies), ``life_share`` the part of the engine's life that is over.
    """
    settings = [f"{c}_condition" for c in ENGINE_SETTINGS]
    placed = rows.dropna(subset=ENGINE_SETTINGS).select(
        "source_file", "unit_num", "time_cycles", *ENGINE_SENSORS,
        *[F.round(c).cast("long").alias(s) for c, s in zip(ENGINE_SETTINGS, settings)])
    usual = placed.groupBy("source_file", *settings).agg(
        *[F.when(_varies(c), F.avg(c)).otherwise(F.min(c)).alias(f"{c}_mean") for c in ENGINE_SENSORS],
        *[F.when(_varies(c), F.stddev_pop(c)).otherwise(0.0).alias(f"{c}_sd") for c in ENGINE_SENSORS])
    lives = rows.groupBy("unit_num").agg(F.max("time_cycles").alias("last"))
    readings = F.explode(F.array(*[F.struct(
        F.lit(c).alias("sensor"), F.col(c).alias("value"), F.col(f"{c}_mean").alias("expected"),
        F.when(F.col(f"{c}_sd") == 0, 0.0).otherwise(F.try_divide(F.col(c) - F.col(f"{c}_mean"), f"{c}_sd"))
        .alias("normalised")) for c in ENGINE_SENSORS])).alias("r")
    return placed.join(usual, ["source_file", *settings]).join(lives, "unit_num").select(
        "source_file", "unit_num", F.col("time_cycles").alias("cycle"), F.concat_ws("/", *settings).alias("condition"),
        (F.col("time_cycles") / F.col("last")).alias("life_share"), readings).select("*", "r.*").drop("r")


def engine_condition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each sensor follows the operating condition, and how far wear once the condition is taken out.

    The normalised readings are written, and the figures are taken from what was written.
    """
    out = f"{run_dir(spark, 'engine_condition_job')}/readings"
    normal_readings(engine_rows(spark, base_dir)).write.parquet(out)
    wear = F.try_divide(F.covar_pop("normalised", "life_share"), F.stddev_pop("normalised") * F.stddev_pop("life_share"))
    return spark.read.parquet(out).groupBy("source_file", "sensor").agg(
        F.count_distinct("condition").cast("int").alias("n_conditions"),
        F.when(_varies("value"), F.when(_varies("expected"), F.var_pop("expected") / F.var_pop("value")).otherwise(0.0))
        .alias("setting_share"),
        F.when(_varies("normalised") & _varies("life_share"), wear).alias("wear_correlation"))


_CONDITION_READINGS = " UNION ALL ".join(
    f"SELECT source_file, unit_num, time_cycles, condition, '{c}' AS sensor, {c} AS x FROM e" for c in ENGINE_SENSORS)

ENGINE_CONDITION_JOB_SQL = f"""
WITH e AS (SELECT DISTINCT ON (unit_num, time_cycles) *, [round(op_1) + 0, round(op_2) + 0, round(op_3) + 0] AS condition
           FROM engine_cycles),
l AS ({_CONDITION_READINGS}),
f AS (SELECT source_file, condition, sensor, avg(x) AS m, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 0 END AS sd
      FROM l GROUP BY ALL),
t AS (SELECT unit_num, max(time_cycles) AS last FROM e GROUP BY 1),
z AS (SELECT source_file, sensor, condition, x, m, CASE WHEN sd = 0 THEN 0 ELSE (x - m) / sd END AS z, time_cycles / last AS age
      FROM l JOIN f USING (source_file, condition, sensor) JOIN t USING (unit_num))
SELECT source_file, sensor, count(DISTINCT condition)::INTEGER AS n_conditions,
       CASE WHEN min(x) = max(x) THEN NULL WHEN count(DISTINCT condition) = 1 THEN 0 ELSE var_pop(m) / var_pop(x) END AS setting_share,
       CASE WHEN min(z) < max(z) AND min(age) < max(age) THEN covar_pop(z, age) / (stddev_pop(z) * stddev_pop(age)) END
       AS wear_correlation
FROM z GROUP BY 1, 2
"""

UNIT_LIFETIMES_SQL = """
SELECT unit_num, min(source_file) AS source_file, count(DISTINCT time_cycles) AS n_cycles,
       max(time_cycles) AS last_cycle FROM engine_cycles GROUP BY unit_num
"""

LIFETIME_HISTOGRAM_SQL = """
WITH u AS (SELECT unit_num, count(DISTINCT time_cycles) AS x FROM engine_cycles GROUP BY unit_num),
s AS (SELECT min(x)::DOUBLE AS lo, (max(x) - min(x)) / 10.0 AS w FROM u),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(floor((x - s.lo) / s.w), 9) END AS bin FROM u, s)
SELECT g.i::INTEGER AS bin, s.lo + g.i * s.w AS lo, s.lo + (g.i + 1) * s.w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.i) AS n
FROM range(10) g(i), s
"""

_SENSOR_LONG = " UNION ALL ".join(
    f"SELECT unit_num, time_cycles AS cycle, '{c}' AS sensor, {c} AS value FROM e" for c in ENGINE_SENSORS)

BOX_SMOOTH_SQL = f"""
WITH e AS (SELECT DISTINCT ON (unit_num, time_cycles) * FROM engine_cycles),
l AS ({_SENSOR_LONG})
SELECT unit_num, cycle, sensor, value,
       sum(value) OVER (PARTITION BY unit_num, sensor ORDER BY cycle ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 11.0
       AS smoothed
FROM l
"""
