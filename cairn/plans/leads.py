"""Admissions lead jobs: funnel flags written as CSV, and the cumulative funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.funnel import STAGES, funnel_counts, stage_flags
from cairn.session import run_dir
from cairn.sources.files import read_csv, write_csv
from cairn.sources.tables import read_table

# Output order of the funnel table: person, class start answer, then the stage dates.
FUNNEL_DATE_ORDER = ["APPLICATION_CREATE_DATE", "APPLICATION_SUBMIT_DATE", "DATE_INQ",
                     "APPLICATION_DECISION_DATE", "ENROLLED_DATE"]
FLAG_NAMES = ["flag_inquiry", "flag_app_create", "flag_app_submit", "flag_app_decided", "flag_enrolled"]


def funnel_flags(leads: DataFrame) -> DataFrame:
    """Drop tracking columns, reorder and rename, and flag each stage whose own date is present."""
    flags = stage_flags([d for _, d in STAGES], strict=False)
    return leads.select("CRM_REFERENCE_ID", leads["STARTED_CLASSES"].alias("CLASS_STARTS"),
                        *FUNNEL_DATE_ORDER, *[f.alias(n) for f, n in zip(flags, FLAG_NAMES)])


def lead_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel flags per lead row, written as a headed CSV in a new run folder and read back."""
    flags = funnel_flags(read_table(spark, base_dir, "leads"))
    out = f"{run_dir(spark, 'lead_funnel_job')}/funnel_csv"
    write_csv(flags, out)
    read_csv(spark, out, flags.schema).count()
    return flags


def lead_funnel_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and persons reaching each stage when every earlier stage date is present."""
    return funnel_counts(read_table(spark, base_dir, "leads"), "CRM_REFERENCE_ID")


# Stages after the inquiry, with the date that marks each.
LATER_STAGES = {"created": "APPLICATION_CREATE_DATE", "submitted": "APPLICATION_SUBMIT_DATE",
                "decided": "APPLICATION_DECISION_DATE", "enrolled": "ENROLLED_DATE"}


def lead_cohorts(leads: DataFrame) -> DataFrame:
    """Persons by the month of their first inquiry: how many reached each stage since, and median days to enrol."""
    persons = leads.groupBy("CRM_REFERENCE_ID").agg(
        F.min("DATE_INQ").alias("inquiry"), *[F.max(d).alias(s) for s, d in LATER_STAGES.items()],
        F.collect_set("ENROLLED_DATE").alias("enrolments")).where("inquiry is not null")
    enrolment = F.array_min(F.filter("enrolments", lambda d: d >= F.col("inquiry")))
    reached = persons.select(F.trunc("inquiry", "month").alias("month"), F.datediff(enrolment, "inquiry").alias("days"),
                             *[(F.col(s) >= F.col("inquiry")).alias(s) for s in LATER_STAGES])
    return reached.groupBy("month").agg(
        F.count("*").alias("persons"), *[F.count_if(s).alias(s) for s in LATER_STAGES],
        (F.count_if("enrolled") / F.count("*")).alias("enrolled_share"), F.percentile("days", 0.5).alias("median_days"))


def lead_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly inquiry cohorts; the number of persons left out for want of an inquiry date is written beside them."""
    leads, work = read_table(spark, base_dir, "leads"), run_dir(spark, "lead_cohort_job")
    inquiries = leads.groupBy("CRM_REFERENCE_ID").agg(F.min("DATE_INQ").alias("inquiry"))
    inquiries.agg(F.count_if(F.col("inquiry").isNull()).alias("without_inquiry")).write.json(f"{work}/left_out")
    lead_cohorts(leads).write.parquet(f"{work}/cohorts")
    return spark.read.parquet(f"{work}/cohorts")


LEAD_COHORT_JOB_SQL = """
WITH i AS (SELECT CRM_REFERENCE_ID AS p, min(DATE_INQ) AS inq FROM leads GROUP BY 1 HAVING min(DATE_INQ) IS NOT NULL),
r AS (SELECT p, inq, bool_or(coalesce(APPLICATION_CREATE_DATE >= inq, false)) AS created,
             bool_or(coalesce(APPLICATION_SUBMIT_DATE >= inq, false)) AS submitted,
             bool_or(coalesce(APPLICATION_DECISION_DATE >= inq, false)) AS decided,
             min(ENROLLED_DATE) FILTER (WHERE ENROLLED_DATE >= inq) AS enrolment
      FROM i JOIN leads ON CRM_REFERENCE_ID = p GROUP BY p, inq)
SELECT date_trunc('month', inq)::DATE AS month, count(*) AS persons, count(*) FILTER (WHERE created) AS created,
       count(*) FILTER (WHERE submitted) AS submitted, count(*) FILTER (WHERE decided) AS decided,
       count(enrolment) AS enrolled, count(enrolment) / count(*) AS enrolled_share,
       quantile_cont(enrolment - inq, 0.5) AS median_days
FROM r GROUP BY 1
"""

LEAD_FUNNEL_JOB_SQL = """
SELECT CRM_REFERENCE_ID, STARTED_CLASSES AS CLASS_STARTS, APPLICATION_CREATE_DATE, APPLICATION_SUBMIT_DATE,
       DATE_INQ, APPLICATION_DECISION_DATE, ENROLLED_DATE,
       (DATE_INQ IS NOT NULL)::INTEGER AS flag_inquiry, (APPLICATION_CREATE_DATE IS NOT NULL)::INTEGER AS flag_app_create,
       (APPLICATION_SUBMIT_DATE IS NOT NULL)::INTEGER AS flag_app_submit,
       (APPLICATION_DECISION_DATE IS NOT NULL)::INTEGER AS flag_app_decided,
       (ENROLLED_DATE IS NOT NULL)::INTEGER AS flag_enrolled
FROM leads
"""

LEAD_FUNNEL_STRICT_SQL = """
WITH r AS (SELECT CRM_REFERENCE_ID AS p,
  (DATE_INQ IS NOT NULL) AS s1,
  (DATE_INQ IS NOT NULL AND APPLICATION_CREATE_DATE IS NOT NULL) AS s2,
  (DATE_INQ IS NOT NULL AND APPLICATION_CREATE_DATE IS NOT NULL AND APPLICATION_SUBMIT_DATE IS NOT NULL) AS s3,
  (DATE_INQ IS NOT NULL AND APPLICATION_CREATE_DATE IS NOT NULL AND APPLICATION_SUBMIT_DATE IS NOT NULL
   AND APPLICATION_DECISION_DATE IS NOT NULL) AS s4,
  (DATE_INQ IS NOT NULL AND APPLICATION_CREATE_DATE IS NOT NULL AND APPLICATION_SUBMIT_DATE IS NOT NULL
   AND APPLICATION_DECISION_DATE IS NOT NULL AND ENROLLED_DATE IS NOT NULL) AS s5 FROM leads),
t AS (SELECT count(DISTINCT p) AS persons FROM r)
SELECT 1 AS stage_order, 'inquiry' AS stage, count(*) FILTER (WHERE s1) AS n_rows,
       count(DISTINCT p) FILTER (WHERE s1) AS n_persons, count(DISTINCT p) FILTER (WHERE s1) / any_value(t.persons) AS share FROM r, t
UNION ALL SELECT 2, 'created', count(*) FILTER (WHERE s2), count(DISTINCT p) FILTER (WHERE s2),
       count(DISTINCT p) FILTER (WHERE s2) / any_value(t.persons) FROM r, t
UNION ALL SELECT 3, 'submitted', count(*) FILTER (WHERE s3), count(DISTINCT p) FILTER (WHERE s3),
       count(DISTINCT p) FILTER (WHERE s3) / any_value(t.persons) FROM r, t
UNION ALL SELECT 4, 'decided', count(*) FILTER (WHERE s4), count(DISTINCT p) FILTER (WHERE s4),
       count(DISTINCT p) FILTER (WHERE s4) / any_value(t.persons) FROM r, t
UNION ALL SELECT 5, 'enrolled', count(*) FILTER (WHERE s5), count(DISTINCT p) FILTER (WHERE s5),
       count(DISTINCT p) FILTER (WHERE s5) / any_value(t.persons) FROM r, t
"""
