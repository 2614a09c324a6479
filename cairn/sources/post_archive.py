"""JSON-lines post archive: one folder per search term, one row per post.

Lines are read with an explicit nested schema; malformed lines land in a
corrupt-record column, are counted and quarantined. Posts are merged by id
(latest fetch wins, ties to the larger like count). The archive is dealt into parts by
post id. An upsert writes new versions of the parts that its lines touch and leaves
the others as they are; the newest version of each part makes up the archive.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.files import list_files

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"

POST_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.TimestampType()),
    T.StructField("fetchedAt", T.TimestampType()), T.StructField("content", T.StringType()),
    T.StructField("likeCount", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("username", T.StringType()),
                                        T.StructField("displayname", T.StringType())])),
])

ARCHIVE_COLUMNS = ["folder", "post_id", "posted_at", "content", "username", "display_name", "like_count", "fetched_at"]
ARCHIVE_SCHEMA = ("folder string, post_id long, posted_at timestamp, content string, username string, "
                  "display_name string, like_count long, fetched_at timestamp")
PARTS = 64  # of every archive


def folder_name(query) -> F.Column:
    """Search term with each space replaced by '_'."""
    return F.regexp_replace(query, " ", "_")


def post_json(posts: DataFrame) -> DataFrame:
    """Posts as archive JSON objects, with the folder to write them under."""
    return posts.select(folder_name(F.col("query")).alias("folder"), F.col("post_id").alias("id"),
                        F.col("posted_at").alias("date"), F.col("fetched_at").alias("fetchedAt"), "content",
                        F.col("like_count").alias("likeCount"),
                        F.struct(F.col("username"), F.col("display_name").alias("displayname")).alias("user"))


def write_json_lines(df: DataFrame, path: str, by: Sequence[str] = ("folder",)) -> None:
    df.write.mode("errorifexists").partitionBy(*by).option("timestampFormat", TIMESTAMP_FORMAT) \
        .option("ignoreNullFields", "false").json(path)


def read_post_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(good lines as archive rows, malformed lines with their folder).

    A line is malformed when it is no valid JSON or names no post id.
    """
    schema = T.StructType(POST_JSON_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType()),
                                                     T.StructField("folder", T.StringType())])
    reader = spark.read if root is None else spark.read.option("basePath", root)
    raw = (reader.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", TIMESTAMP_FORMAT).json(paths).cache())
    parsed = F.to_json(F.struct(*POST_JSON_SCHEMA.fieldNames()))
    bad = raw.where(F.col(CORRUPT).isNotNull() | F.col("id").isNull()).select(
        "folder", F.coalesce(F.col(CORRUPT), parsed).alias("line"))
    good = raw.where(F.col(CORRUPT).isNull() & F.col("id").isNotNull()).select(
        "folder", F.col("id").alias("post_id"), F.col("date").alias("posted_at"), "content",
        F.col("user.username").alias("username"), F.col("user.displayname").alias("display_name"),
        F.col("likeCount").alias("like_count"), F.col("fetchedAt").alias("fetched_at"))
    return good, bad


def merge_posts(rows: DataFrame) -> DataFrame:
    """One row per post id: the latest fetch, ties to the larger like count."""
    latest = F.max_by(F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS if c != "post_id"]),
                      F.struct(F.col("fetched_at"), F.col("like_count")))
    return rows.groupBy("post_id").agg(latest.alias("_r")).select("post_id", "_r.*").select(*ARCHIVE_COLUMNS)


def newest_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of the newest version of every part; none for a new archive."""
    try:
        files = list_files(spark, root, "*.json")
    except AnalysisException:
        return {}
    place = r"/run=(\d+)/part=(\d+)/"
    runs = files.select(F.regexp_extract("path", place, 1).alias("run"), F.regexp_extract("path", place, 2).alias("part"))
    return {int(r.part): f"{root}/run={r.run}/part={r.part}"
            for r in runs.where("run <> ''").groupBy("part").agg(F.max("run").alias("run")).collect()}


def read_archive(spark: SparkSession, root: str, parts: Sequence[int] | None = None) -> DataFrame:
    """One row per archived post, from all parts or the given ones."""
    newest = newest_parts(spark, root)
    paths = [path for part, path in newest.items() if parts is None or part in parts]
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return read_post_lines(spark, paths, root)[0]


def upsert_posts(spark: SparkSession, lines_root: str, root: str, quarantine_dir: str) -> dict:
    """Merge new lines into the archive below ``root``; malformed lines go to ``quarantine_dir``.

    Returns the number of malformed lines and the parts written. Lines that are merged
    again change no row. Two upserts of one archive must not run at the same time.
    """
    good, bad = read_post_lines(spark, lines_root)
    part = F.pmod(F.xxhash64("post_id"), F.lit(PARTS)).cast("int")
    touched = sorted(r.part for r in good.select(part.alias("part")).distinct().collect())
    if touched:
        merged = merge_posts(read_archive(spark, root, touched).unionByName(good))
        lines = _as_json(merged).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
        write_json_lines(lines.repartition("part"), f"{root}/run={time.time_ns():020d}", ["part", "folder"])
    bad.write.mode("errorifexists").json(quarantine_dir)
    return {"malformed": bad.count(), "parts": touched}


def _as_json(rows: DataFrame) -> DataFrame:
    return rows.select("folder", F.col("post_id").alias("id"), F.col("posted_at").alias("date"),
                       F.col("fetched_at").alias("fetchedAt"), "content", F.col("like_count").alias("likeCount"),
                       F.struct(F.col("username"), F.col("display_name").alias("displayname")).alias("user"))
