"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns every document's tokens and where they are packed.
``docs`` is what the stage before kept, so every decision takes effect downstream.
The first stage lowers the session's limit on Arrow batches, which bounds memory in all of them.

An id names one document. Rows without an id are documents too, told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.contamination import find_contamination
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.packing import pack_documents
from cairn.llm.quality import score_quality
from cairn.llm.queries import WORD_TOKENIZER, quality_model, tokenizer_path
from cairn.llm.repeated_text import without_repeats
from cairn.llm.shared_tables import written
from cairn.llm.worker_memory import small_batches
from cairn.sources.tables import read_table

#: Passages of some fifty words and more are at least this long.
PASSAGE_BYTES = 200


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``key``: their id or, without one, a number from 2**62 up made from their text."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("key", F.coalesce("doc_id", made))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    small_batches(spark)
    model = quality_model(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each document, and of near duplicates only the one with the smallest id; null ids come last."""
    rows = written(keyed(docs).withColumn("row", F.monotonically_increasing_id()), "rows")
    known = rows.select("row", "key", F.isnull("text").alias("empty"))
    groups = near_duplicates(rows, "row").select("row", "component_id").join(known, "row")
    firsts = groups.groupBy("component_id").agg(F.min(F.struct("key", "empty", "row")).alias("first"))
    kept = firsts.groupBy("first.key").agg(F.min(F.struct("first.empty", "first.row")).alias("one")).select("one.row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that repeat across the corpus; emptied documents go."""
    clean = without_repeats(keyed(docs), PASSAGE_BYTES, "key").select("key", F.col("text").alias("clean"), "n_removed")
    merged = keyed(docs).drop("text", "n_chars").join(clean, "key").where("n_removed = 0 or trim(clean) <> ''")
    return merged.withColumns({"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    found = find_contamination(keyed(docs), benchmark, id_col="key").where("n_hit > 0").select("key")
    return keyed(docs).join(found, "key", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids, one row per piece of a document."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated passage removal", distinct_passages),
    ("benchmark decontamination", unseen_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
