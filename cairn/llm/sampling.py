"""Labelled training rows of bounded number, the same for every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.functions.draws import uniform


def bounded_sample(rows: DataFrame, id_col: str, most: int, seed: int = 17) -> DataFrame:
    """All rows when there are at most ``most``, else about that many, drawn by a hash of the id."""
    n = rows.count()
    return rows if n <= most else rows.where(uniform(seed, id_col) < most / n)
