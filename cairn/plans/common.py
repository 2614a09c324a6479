"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table


def passengers_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers with repeated rows (exact copies of a PassengerId) kept once."""
    return read_table(spark, base_dir, "passengers").dropDuplicates(["PassengerId"])


def labelled_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return passengers_once(spark, base_dir).where(F.col("Survived").isNotNull())


def posts_once(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """One row per post_id, the latest fetch winning (re-fetches differ only in like counts).

    ``columns`` limits what is read and shuffled to the columns a job uses.
    """
    posts = read_table(spark, base_dir, "posts")
    if columns is not None:
        posts = posts.select(*dict.fromkeys(["post_id", *columns, "fetched_at", "like_count"]))
    return latest_fetch(posts)


def latest_fetch(posts: DataFrame) -> DataFrame:
    """One row per post_id from any selection of fetched rows: the latest fetch, ties to more likes.

    Filters on post fields run after this step: nothing guarantees that two
    fetches of a post agree on its other fields.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in posts.columns if c != "post_id"]),
                      F.struct(F.col("fetched_at"), F.col("like_count")))
    return posts.groupBy("post_id").agg(latest.alias("_p")).select("post_id", "_p.*")


def readable_images(images: DataFrame) -> DataFrame:
    """Images whose byte length matches height·width·channels."""
    return images.where(F.col("data").isNotNull() &
                        (F.length("data") == F.col("height") * F.col("width") * F.col("channels")))


def codebook_map(spark: SparkSession, base_dir: str, scheme: str) -> DataFrame:
    """Codes and names of one scheme of the code book."""
    return (read_table(spark, base_dir, "codebook").where(F.col("scheme") == scheme)
            .select("code", "name").dropDuplicates(["code"]))
