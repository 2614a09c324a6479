"""Named jobs over the text tables of a data folder: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.contamination import find_contamination
from cairn.llm.languages import identify_languages, train_languages
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.nearest import largest_products
from cairn.llm.packing import pack_documents
from cairn.llm.phrases import collocations
from cairn.llm.quality import AttentionModel, score_quality, train_quality
from cairn.llm.repeated_text import without_repeats
from cairn.llm.token_counts import count_tokens
from cairn.llm.token_store import read_tokens, write_tokens
from cairn.llm.vectors import near_vectors
from cairn.session import run_dir
from cairn.sources.tables import read_table

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part_of(id_col: str, parts: int):
    """A fold number fixed by the id."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = train_languages(documents.where(_part_of("doc_id", 4) != 2))
    held_out = (_part_of("doc_id", 4) == 2).alias("held_out")
    return identify_languages(documents, model).select("doc_id", held_out, "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents sharing four fifths of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice or more."""
    return without_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))


def quality_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> AttentionModel | None:
    """Quality classifier learnt from four fifths of the labels."""
    return train_quality(documents, read_table(spark, data_dir, "labels").where(_part_of("doc_id", 5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, quality_model(spark, documents, data_dir))
    return scored.select("doc_id", (_part_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in a compressed token store, written and read back."""
    path = run_dir(spark, "token-store")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER))
    return read_tokens(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label at a cosine of 0.93 or more, with their link counts and groups."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
