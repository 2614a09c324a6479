"""Golf-swing annotation jobs: unwrap nested fields, attach video files, predefined folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.profile import distinct_counts
from cairn.operators.sampling import predefined_folds
from cairn.session import run_dir
from cairn.sources.tables import read_table

DESCRIPTIVE = ["youtube_id", "player", "sex", "club", "view"]
FOLDS = [1, 2, 3, 4]


def flatten_annotations(swings: DataFrame) -> DataFrame:
    """Unwrap the single-element nested fields to scalars and arrays."""
    def first(c):
        return F.get(F.col(c), 0)

    return swings.select(
        F.get(first("id"), 0).alias("id"), *[first(c).alias(c) for c in DESCRIPTIVE],
        F.get(first("slow"), 0).alias("slow"), first("events").alias("events"), first("bbox").alias("bbox"),
        F.get(first("split"), 0).alias("split"))


def video_files(files: DataFrame) -> DataFrame:
    """Listing entries named '<number>.mp4': (id, path); other entries are skipped."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    stem = F.substring_index(name, ".", 1)
    numbered = files.where(name.endswith(".mp4") & stem.rlike("^[0-9]+$"))
    return numbered.select(stem.try_cast("bigint").alias("id"), "path").where(F.col("id").isNotNull())


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct count of each descriptive annotation field."""
    return distinct_counts(flatten_annotations(read_table(spark, base_dir, "swings")), DESCRIPTIVE)


def swing_folds(swings: DataFrame, files: DataFrame) -> DataFrame:
    joined = flatten_annotations(swings).join(video_files(files), "id")
    return predefined_folds(joined, "split", FOLDS).select(
        "fold", "role", "id", *DESCRIPTIVE, "slow", "events", "bbox", "split", "path")


def swing_folds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten, join to files, and write the joined table and each fold's train and validation sets."""
    work = run_dir(spark, "swing_folds_job")
    joined = flatten_annotations(read_table(spark, base_dir, "swings")).join(
        video_files(read_table(spark, base_dir, "swing_files")), "id")
    joined.write.parquet(f"{work}/joined")
    table = spark.read.parquet(f"{work}/joined")
    folds = predefined_folds(table, "split", FOLDS).select("fold", "role", "id", *DESCRIPTIVE, "slow", "events",
                                                          "bbox", "split", "path")
    folds.write.partitionBy("fold", "role").parquet(f"{work}/folds")
    return folds


# Places of the frames that bound the two halves of a swing, in the ten annotated frames.
ADDRESS, TOP, IMPACT = 1, 4, 6


def swing_tempos(swings: DataFrame) -> DataFrame:
    """Player, club and tempo (backswing time over downswing time) of swings with ten strictly increasing frames."""
    flat = flatten_annotations(swings)
    rising = F.forall(F.sequence(F.lit(1), F.lit(9)), lambda k: F.get("events", k) > F.get("events", k - 1))
    frame = {k: F.get("events", F.lit(k)) for k in (ADDRESS, TOP, IMPACT)}
    return flat.where((F.size("events") == 10) & rising).select(
        F.regexp_replace("player", r"(?U)^\s+|\s+$", "").alias("player"), "club",
        F.try_divide(frame[TOP] - frame[ADDRESS], frame[IMPACT] - frame[TOP]).alias("tempo"))


def swing_tempo_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median tempo and its quartile distance for every player and club; a missing name is a group of its own.

    Tempos are ratios of short frame counts, so even a very large group holds few different ones to keep count of.
    """
    quartiles = F.percentile("tempo", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    found = swing_tempos(read_table(spark, base_dir, "swings")).groupBy("player", "club").agg(
        F.count("*").alias("n_swings"), quartiles.alias("q"))
    return found.select("player", "club", "n_swings", F.get("q", F.lit(1)).alias("median_tempo"),
                        (F.get("q", F.lit(2)) - F.get("q", F.lit(0))).alias("tempo_spread"))


SWING_TEMPO_JOB_SQL = """
WITH s AS (SELECT trim(player[1], chr(9) || chr(10) || chr(13) || ' ') AS player, club[1] AS club, events[1] AS e FROM swings),
t AS (SELECT player, club, (e[5] - e[2]) / (e[7] - e[5]) AS tempo FROM s
      WHERE len(e) = 10 AND list_bool_and([e[k] > e[k - 1] FOR k IN range(2, 11)]))
SELECT player, club, count(*) AS n_swings, quantile_cont(tempo, 0.5) AS median_tempo,
       quantile_cont(tempo, 0.75) - quantile_cont(tempo, 0.25) AS tempo_spread
FROM t GROUP BY player, club
"""

DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(DISTINCT {c}[1]) + max(CASE WHEN {c}[1] IS NULL THEN 1 ELSE 0 END) AS n_distinct "
    f"FROM swings" for c in DESCRIPTIVE)

SWING_FOLDS_JOB_SQL = """
WITH a AS (SELECT id[1][1] AS id, youtube_id[1] AS youtube_id, player[1] AS player, sex[1] AS sex, club[1] AS club,
                  view[1] AS view, slow[1][1] AS slow, events[1] AS events, bbox[1] AS bbox, split[1][1] AS split
           FROM swings),
f AS (SELECT TRY_CAST(split_part(regexp_extract(path, '([^/]+)$', 1), '.', 1) AS BIGINT) AS id, path FROM swing_files
      WHERE regexp_extract(path, '([^/]+)$', 1) LIKE '%.mp4'
        AND regexp_matches(split_part(regexp_extract(path, '([^/]+)$', 1), '.', 1), '^[0-9]+$'))
SELECT k.fold::INTEGER AS fold, CASE WHEN a.split = k.fold THEN 'validation' ELSE 'train' END AS role, a.id,
       youtube_id, player, sex, club, view, slow, events, bbox, split, path
FROM a JOIN f USING (id), (SELECT * FROM range(1, 5) r(fold)) k
"""
