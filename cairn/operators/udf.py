"""Caller-supplied functions applied as vectorised pandas UDFs.

Built-in expressions cover every fixed transformation of the library; these
wrappers are for a user's own function, which then runs on Arrow batches
(whole columns per call) instead of one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type,
                 out_col: str | None = None) -> DataFrame:
    """One value in, one value out: ``fn`` maps a pandas Series to a Series of equal length."""
    def run(values: pd.Series) -> pd.Series:
        return fn(values)

    udf = F.pandas_udf(run, returnType=return_type)
    return df.withColumn(out_col or column, udf(F.col(column)))


def apply_rows(df: DataFrame, columns: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               out_schema: T.StructType | str, keep: list[str] | None = None) -> DataFrame:
    """One row in, several columns out: ``fn`` maps a frame of ``columns`` to a frame of ``out_schema``.

    The result columns are added to the kept input columns; rows stay in their
    partitions (no shuffle).
    """
    schema = T._parse_datatype_string(out_schema) if isinstance(out_schema, str) else out_schema
    keep = list(keep if keep is not None else df.columns)

    def per_batch(batches):
        for batch in batches:
            result = fn(batch[columns]).reset_index(drop=True)
            yield pd.concat([batch[keep].reset_index(drop=True), result], axis=1)

    out_fields = [f for f in df.schema.fields if f.name in keep]
    full = T.StructType([*[df.schema[k] for k in keep], *schema.fields]) if out_fields or keep else schema
    return df.mapInPandas(per_batch, full)
