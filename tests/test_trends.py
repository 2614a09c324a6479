"""Lead cohorts, sentiment trends and remaining engine life."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cairn.plans import engines as E
from cairn.plans import leads as L
from tests.conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_cohorts(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(L.lead_cohort_job(spark, base), base, L.LEAD_COHORT_JOB_SQL, ["month"])


def test_repeated_leads_change_nothing(spark, sf_dir):
    leads = spark.read.parquet(f"{sf_dir}/leads.parquet")
    assert L.lead_cohorts(leads.union(leads)).exceptAll(L.lead_cohorts(leads)).count() == 0


def test_later_cycles_do_not_change_features(spark, sf_dir):
    rows = E.engine_rows(spark, sf_dir)
    figures = E.sensor_figures(rows.where("unit_num % 3 = 0")).cache()
    whole = E.wear_features(rows, figures).where("time_cycles <= 40")
    cut = E.wear_features(rows.where("time_cycles <= 40"), figures)
    assert sorted(whole.collect()) == sorted(cut.collect()) and not cut.isEmpty()


def test_remaining_life_beats_the_mean(spark):
    """On the largest folder, which has a hundred engines or more."""
    base = os.path.join(data_root(), "sf0.1")
    rows = E.remaining_life_job(spark, base).cache()
    engines = E.engine_rows(spark, base).groupBy("unit_num").agg(F.max("time_cycles").alias("last")).cache()
    n, held = engines.count(), rows.select("unit_num").distinct()
    assert n >= 100 and held.count() == -(-n // 5)
    wrong = rows.join(engines, "unit_num").where("remaining_life <> last - cycle or predicted_life < 0 or predicted_life is null")
    assert wrong.count() == 0
    train = E.engine_rows(spark, base).join(held, "unit_num", "left_anti").join(engines, "unit_num")
    mean = train.agg(F.avg(F.col("last") - F.col("time_cycles"))).first()[0]
    error, plain = rows.agg(F.sqrt(F.avg((F.col("remaining_life") - F.col("predicted_life")) ** 2)),
                            F.sqrt(F.avg((F.col("remaining_life") - mean) ** 2))).first()
    assert error <= 0.8 * plain
