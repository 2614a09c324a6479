"""Intermediate tables in the folder all executors share, so that no later step depends on one executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.session import run_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, written once as Parquet below the checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = frame.sparkSession
    path = run_dir(spark, f"llm-{name}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
