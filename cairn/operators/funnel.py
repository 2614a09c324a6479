"""Admissions funnel flags: one nullable date per stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stage names and their date columns, in funnel order.
STAGES = [("inquiry", "DATE_INQ"), ("created", "APPLICATION_CREATE_DATE"),
          ("submitted", "APPLICATION_SUBMIT_DATE"), ("decided", "APPLICATION_DECISION_DATE"),
          ("enrolled", "ENROLLED_DATE")]


def stage_flags(dates: Sequence[str], strict: bool = False) -> list[Column]:
    """0/1 per stage: its own date is present, or with ``strict`` every earlier date too."""
    flags, reached = [], F.lit(True)
    for d in dates:
        present = F.col(d).isNotNull()
        reached = reached & present
        flags.append(F.when(reached if strict else present, 1).otherwise(0).cast("int"))
    return flags


def funnel_counts(df: DataFrame, person: str, stages=STAGES) -> DataFrame:
    """Rows and persons reaching each stage of the cumulative funnel, with the persons' share.

    Persons are first reduced to their furthest stage (a partial aggregation by
    person), so a person with very many rows costs one row after the map side.
    """
    flags = stage_flags([d for _, d in stages], strict=True)
    per_row = df.select(F.col(person).alias("_p"), *[f.alias(f"_s{i}") for i, f in enumerate(flags)])
    per_person = per_row.groupBy("_p").agg(F.count(F.lit(1)).alias("_rows"),
                                           *[F.sum(f"_s{i}").alias(f"_r{i}") for i in range(len(stages))],
                                           *[F.max(f"_s{i}").alias(f"_q{i}") for i in range(len(stages))])
    totals = per_person.agg(F.count(F.col("_p")).alias("_persons"),
                            *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(stages))],
                            *[F.sum(F.when(F.col("_p").isNotNull(), F.col(f"_q{i}"))).alias(f"_q{i}")
                              for i in range(len(stages))])
    rows = [F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                     F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("long").alias("n_rows"),
                     F.coalesce(F.col(f"_q{i}"), F.lit(0)).cast("long").alias("n_persons"),
                     F.try_divide(F.col(f"_q{i}").cast("double"), F.col("_persons")).alias("share"))
            for i, (name, _) in enumerate(stages)]
    return totals.select(F.inline(F.array(*rows)))
