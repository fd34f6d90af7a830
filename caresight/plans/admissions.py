"""Admissions: readmissions after a discharge, and the monthly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.sources.reports import report_text, run_sql
from caresight.sources.tables import read_table

READMISSION_DAYS = 30


def monthly_admissions(spark: SparkSession, root: str, date_from: dt.date = dt.date(2023, 1, 1), date_to: dt.date = dt.date(2023, 12, 31),
                       contracts: str = "1, 3,5") -> DataFrame:
    """Admissions of chosen contracts per month, from the report text of that name."""
    return run_sql(spark, root, report_text("monthly_admissions"), {"date_from": date_from, "date_to": date_to, "contracts": contracts})


MONTHLY_ADMISSIONS_SQL = """
SELECT contract_id, CAST(date_trunc('month', date_start) AS DATE) AS month, count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients
FROM encounters WHERE CAST(date_start AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND contract_id IN (1, 3, 5)
GROUP BY ALL
"""


def previous_discharges(encounters: DataFrame) -> DataFrame:
    """Adds ``previous_discharge_at``: the patient's latest discharge from another encounter at or before ``date_start``.

    Admissions and discharges of a patient form one stream, and each admission reads the running maximum of the discharges before it.
    The stream is cut by month, with the maximum of all earlier months handed on, so a patient with a long history
    is spread over tasks.  Open encounters, and those that end before they start, give no discharge.
    """
    ends = F.col("date_discharge") >= F.col("date_start")
    at_once = F.coalesce(F.col("date_discharge") == F.col("date_start"), F.lit(False))
    discharges = encounters.filter(ends).select("patient_id", F.col("date_discharge").alias("_at"), F.lit(1).alias("_turn"), F.col("date_discharge").alias("_end"))
    # an encounter that ends as it starts stands before its own discharge
    admissions = encounters.withColumns({"_at": F.col("date_start"), "_turn": F.when(at_once, 0).otherwise(2)})
    stream = admissions.unionByName(discharges, allowMissingColumns=True).withColumn("_month", F.trunc("_at", "month"))

    months = stream.groupBy("patient_id", "_month").agg(F.max("_end").alias("_last"))
    earlier = Window.partitionBy("patient_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("patient_id", "_month", F.max("_last").over(earlier).alias("_before"))
    so_far = Window.partitionBy("patient_id", "_month").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    same_time = Window.partitionBy("patient_id", "_month", "_at")
    found = (stream.withColumns({"_running": F.max("_end").over(so_far), "_ends": F.count("_end").over(same_time)})
             .filter("_turn != 1").join(months, ["patient_id", "_month"]))
    # another encounter may end at the very time of one that ends as it starts
    previous = F.when((F.col("_turn") == 0) & (F.col("_ends") > 1), F.col("_at")).otherwise(F.coalesce("_running", "_before"))
    return found.select(*encounters.columns, previous.alias("previous_discharge_at"))


def readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Per admission, the days since the patient's previous discharge and whether they are 30 or fewer."""
    found = previous_discharges(read_table(spark, root, "encounters").select("encounter_id", "patient_id", "date_start", "date_discharge"))
    days = F.datediff(F.to_date("date_start"), F.to_date("previous_discharge_at"))
    return found.select("encounter_id", "patient_id", "date_start", "previous_discharge_at", days.alias("days_since"),
                        F.coalesce(days <= READMISSION_DAYS, F.lit(False)).alias("readmitted"))


READMISSIONS_SQL = """
WITH p AS (
  SELECT e.encounter_id, max(o.date_discharge) AS previous_discharge_at
  FROM encounters e JOIN encounters o
    ON o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id AND o.date_discharge <= e.date_start AND o.date_discharge >= o.date_start
  GROUP BY e.encounter_id)
SELECT encounter_id, patient_id, date_start, previous_discharge_at,
       CAST(date_diff('day', CAST(previous_discharge_at AS DATE), CAST(date_start AS DATE)) AS INTEGER) AS days_since,
       coalesce(date_diff('day', CAST(previous_discharge_at AS DATE), CAST(date_start AS DATE)) <= 30, false) AS readmitted
FROM encounters LEFT JOIN p USING (encounter_id)
"""


def daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Patients in care on each day per site and class of care, with admissions and discharges.

    A stay covers its first and its last day, and an open one has no last day.  Counts come from running sums over the days on which
    something changes, so a stay costs the same however long it is.
    """
    pair = ["office_id", "encounter_class"]
    first, last = F.to_date("date_start").alias("first"), F.to_date("date_discharge").alias("last")
    stays = read_table(spark, root, "encounters").select(*pair, "patient_id", first, last).filter("last is null or last >= first")
    bounds = stays.agg(F.min("first"), F.max("first")).first()

    # a patient with several stays on a day counts once: overlapping ones are merged into one presence
    starts = stays.groupBy(*pair, "patient_id", "first").agg(F.max(F.coalesce("last", F.lit(NO_END))).alias("last"))
    before = Window.partitionBy(*pair, "patient_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    merged = (starts.withColumn("_new", F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True)).cast("int"))
              .withColumn("_presence", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*pair, "patient_id", "_presence").agg(F.min("first").alias("first"), F.max("last").alias("last")))

    def changes(rows: DataFrame, day: str, name: str) -> DataFrame:
        return rows.groupBy(*pair, F.col(day).alias("day")).agg(F.count("*").alias(name))

    days = stays.select(*pair).distinct().withColumn("day", F.explode(F.sequence(F.lit(bounds[0]), F.lit(bounds[1]))) if bounds[0] else F.lit(None).cast("date"))
    counts = {"admissions": (stays, "first"), "discharges": (stays, "last"), "_came": (merged, "first"), "_left": (merged, "last")}
    for name, (rows, day) in counts.items():
        days = days.join(changes(rows, day, name), [*pair, "day"], "left")
    days = days.fillna(0, list(counts))
    so_far = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    there = lambda came, left: (F.sum(came).over(so_far) - F.sum(left).over(so_far) + F.col(left)).cast("long")
    return days.select("day", *pair, there("_came", "_left").alias("n_patients"), there("admissions", "discharges").alias("n_stays"), "admissions", "discharges")


NO_END = dt.date(9999, 12, 31)

DAILY_OCCUPANCY_SQL = """
WITH s AS (SELECT office_id, encounter_class, patient_id, CAST(date_start AS DATE) AS first, CAST(date_discharge AS DATE) AS last
           FROM encounters WHERE date_discharge IS NULL OR CAST(date_discharge AS DATE) >= CAST(date_start AS DATE)),
d AS (SELECT CAST(unnest(generate_series((SELECT min(first) FROM s), (SELECT max(first) FROM s), INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT DISTINCT office_id, encounter_class FROM s)
SELECT d.day, p.office_id, p.encounter_class, count(DISTINCT s.patient_id) AS n_patients, count(s.patient_id) AS n_stays,
       count(*) FILTER (s.first = d.day) AS admissions, count(*) FILTER (s.last = d.day) AS discharges
FROM d CROSS JOIN p LEFT JOIN s ON s.office_id = p.office_id AND s.encounter_class = p.encounter_class
     AND s.first <= d.day AND (s.last IS NULL OR s.last >= d.day)
GROUP BY ALL
"""
