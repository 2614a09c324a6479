"""Post sentiment as a Structured Streaming job.

Posts arrive as files; each post id is kept once with Spark's stateful
``dropDuplicates`` (its state lives in the checkpoint, so a restart does not
count a post twice), is cleaned and scored by per-row expressions, and is
appended to a Parquet sink whose commit log makes every micro-batch
exactly-once. Running counts per search term and label are read from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import text as tx
from cairn.sources.tables import SCHEMAS


def labelled_post_stream(spark: SparkSession, source_dir: str, lexicon: DataFrame,
                         files_per_trigger: int = 1) -> DataFrame:
    """Streaming frame of (query, post_id, label), one row per post id."""
    lex = tx.load_lexicon(lexicon)
    if lex is None:
        raise ValueError("the lexicon is too large to score posts inside a stream")
    posts = (spark.readStream.schema(SCHEMAS["posts"]).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(source_dir))
    once = posts.dropDuplicates(["post_id"])
    cleaned = once.select("query", "post_id", tx.clean_text(F.col("content")).alias("cleaned"))
    attrs = cleaned.withColumn("attrs", F.when(F.col("cleaned").isNotNull(), tx.word_attributes(F.col("cleaned"), lex)))
    scored = tx.add_polarity(attrs)
    return scored.select("query", "post_id", tx.sentiment_label(F.col("polarity")).alias("label"))


def run_sentiment_stream(spark: SparkSession, source_dir: str, lexicon: DataFrame, sink_dir: str,
                         checkpoint_dir: str, files_per_trigger: int = 1) -> None:
    """Process all available posts, then stop (a restart resumes from the checkpoint)."""
    query = (labelled_post_stream(spark, source_dir, lexicon, files_per_trigger).writeStream
             .format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def sentiment_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Distinct posts per (query, label) in the sink (null content counts under a null label)."""
    return spark.read.parquet(sink_dir).groupBy("query", "label").agg(F.count_distinct("post_id").alias("n_posts"))
