"""Appointment jobs: listings, activity checks, rankings and payroll flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.functions.text import clean_label, squish
from caresight.sources import sinks
from caresight.sources.tables import appointments, read_table

_LATEST_APPT = """appt AS (
  SELECT * FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY extracted_at DESC) = 1
)"""


# --------------------------------------------------------------------------- listing

def _day_ts(d: dt.date):
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def appointment_listing(spark: SparkSession, root: str, lo: dt.date | None = None,
                        hi: dt.date | None = None) -> DataFrame:
    """Appointment detail for dates ``lo``..``hi`` (inclusive; None is unbounded)."""
    appt = appointments(spark, root)
    if lo is not None:
        appt = appt.filter(F.col("appointment_at") >= _day_ts(lo))
    if hi is not None:
        appt = appt.filter(F.col("appointment_at") < _day_ts(hi + dt.timedelta(days=1)))
    pro = read_table(spark, root, "professionals").select(
        "professional_id", squish("full_name").alias("professional_name"))
    modality = (F.when(F.col("is_telemedicine"), "TELECONSULTA")
                .when(~F.col("is_telemedicine"), "PRESENCIAL").otherwise("-1"))
    return appt.join(pro, "professional_id", "left").select(
        "appointment_id", "patient_id", "professional_id", "professional_name", "office_id", "state",
        "exam_name", F.to_date("appointment_at").alias("appointment_date"),
        F.date_format("appointment_at", "HH:mm:ss").alias("appointment_time"),
        (F.col("slot_minutes") * F.col("slot_count")).cast("int").alias("booked_minutes"),
        modality.alias("modality"))


def reload_listing(spark: SparkSession, root: str, target: str, lo: dt.date, hi: dt.date,
                   export_path: str | None = None) -> list[str]:
    """Replace the target's rows dated ``lo``..``hi`` and export the period-stamped extract.

    Rows outside the range stay; an empty range clears that range only.  The
    extract is partitioned by appointment month; the months that the range
    touches are written anew from the updated target, with all their rows.
    """
    rows = appointment_listing(spark, root, lo, hi)
    written = sinks.replace_window(target, rows, "appointment_date", lo, hi + dt.timedelta(days=1))
    if export_path:
        months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(lo.year * 12 + lo.month - 1, hi.year * 12 + hi.month)]
        after = (months[-1] + dt.timedelta(days=31)).replace(day=1)
        touched = sinks.read_window(spark, target, "appointment_date", months[0], after)
        sinks.export_report(touched.withColumn("appointment_month", F.trunc("appointment_date", "month")), "appointment_month", export_path, periods=months)
    return written


APPOINTMENT_LISTING_SQL = f"""
WITH {_LATEST_APPT}
SELECT a.appointment_id, a.patient_id, a.professional_id,
       trim(regexp_replace(p.full_name, ' +', ' ', 'g')) AS professional_name, a.office_id, a.state, a.exam_name,
       a.appointment_at::DATE AS appointment_date, strftime(a.appointment_at, '%H:%M:%S') AS appointment_time,
       CAST(a.slot_minutes * a.slot_count AS INTEGER) AS booked_minutes,
       CASE WHEN a.is_telemedicine THEN 'TELECONSULTA' WHEN NOT a.is_telemedicine THEN 'PRESENCIAL' ELSE '-1' END
         AS modality
FROM appt a LEFT JOIN professionals p USING (professional_id)
"""


# --------------------------------------------------------------------------- activity control

ATTENDED = "Asistida"
NOT_ATTENDED = "Inasistida"


def activity_control(spark: SparkSession, root: str) -> DataFrame:
    """Canonical activity per appointment; attended without a clinical event becomes not attended."""
    appt = appointments(spark, root)
    ev = read_table(spark, root, "clinical_events").select("event_id", F.lit(True).alias("_found"), F.lit(0).alias("_spread"))
    # most appointments have no event id; they would all meet in one task
    spread = F.when(F.col("event_id").isNull(), F.pmod(F.hash("appointment_id"), F.lit(4096))).otherwise(0)
    j = appt.withColumn("_spread", spread).join(ev, ["event_id", "_spread"], "left")
    has_event = F.coalesce(F.col("_found"), F.lit(False))
    checked = F.when((F.col("state") == ATTENDED) & ~has_event, NOT_ATTENDED).otherwise(F.col("state"))
    return j.select("appointment_id", "patient_id", clean_label("exam_name", enye="keep").alias("activity"),
                    "state", has_event.alias("has_event"), checked.alias("checked_state"))


ACTIVITY_CONTROL_SQL = f"""
WITH {_LATEST_APPT}
SELECT a.appointment_id, a.patient_id,
       trim(regexp_replace(translate(upper(a.exam_name),
            'ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÇáàâäãéèêëíìîïóòôöõúùûüç',
            'AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc'), ' +', ' ', 'g')) AS activity,
       a.state, e.event_id IS NOT NULL AS has_event,
       CASE WHEN a.state = 'Asistida' AND e.event_id IS NULL THEN 'Inasistida' ELSE a.state END AS checked_state
FROM appt a LEFT JOIN clinical_events e ON e.event_id = a.event_id
"""


# --------------------------------------------------------------------------- ranking

def top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Professionals with the most attended appointments, ties at the boundary kept.

    The ranking window runs over one row per professional (already
    aggregated), so its single partition is bounded by the staff size.
    """
    appt = appointments(spark, root).filter(F.col("state") == ATTENDED)
    counts = appt.groupBy("professional_id").agg(F.count(F.lit(1)).alias("n_attended"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("n_attended").desc())).cast("int"))
    return ranked.filter(F.col("rank") <= n)


TOP_N_SQL = f"""
WITH {_LATEST_APPT},
c AS (SELECT professional_id, CAST(count(*) AS BIGINT) AS n_attended FROM appt WHERE state = 'Asistida'
      GROUP BY professional_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_attended DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


# --------------------------------------------------------------------------- payroll flag

def flag_in_interval(spark: SparkSession, root: str) -> DataFrame:
    """'SI'/'NO' for appointments inside the professional's payroll employment spell."""
    appt = appointments(spark, root).select("appointment_id", "professional_id", "appointment_at")
    pro = read_table(spark, root, "professionals").select("professional_id", "contract_kind", "hire_date",
                                                         "exit_date")
    d = F.to_date("appointment_at")
    inside = (F.col("hire_date") <= d) & (F.col("exit_date").isNull() | (d <= F.col("exit_date")))
    flag = (F.when(F.col("hire_date").isNull(), None)
            .when((F.col("contract_kind") == "NOMINA") & inside, "SI").otherwise("NO"))
    return appt.join(pro, "professional_id", "left").select(
        "appointment_id", "professional_id", "appointment_at", flag.alias("in_spell"))


FLAG_IN_INTERVAL_SQL = f"""
WITH {_LATEST_APPT}
SELECT a.appointment_id, a.professional_id, a.appointment_at,
       CASE WHEN p.hire_date IS NULL THEN NULL
            WHEN p.contract_kind = 'NOMINA' AND p.hire_date <= a.appointment_at::DATE
                 AND (p.exit_date IS NULL OR a.appointment_at::DATE <= p.exit_date) THEN 'SI'
            ELSE 'NO' END AS in_spell
FROM appt a LEFT JOIN professionals p USING (professional_id)
"""


# --------------------------------------------------------------------------- versions

VERSIONED = ["state", "cancel_reason", "appointment_at", "professional_id"]


def versions_of(extracts: DataFrame) -> DataFrame:
    """The successive states of each appointment, each with the time from which and until which it was the known one.

    An extract that differs from the one before it opens a version.  Rows of the same appointment and extract count once.
    """
    rows = extracts.select("appointment_id", "extracted_at", *VERSIONED).dropDuplicates(["appointment_id", "extracted_at"])
    order = Window.partitionBy("appointment_id").orderBy("extracted_at")
    state = F.struct(*VERSIONED)
    opens = F.lag("extracted_at").over(order).isNull() | ~state.eqNullSafe(F.lag(state).over(order))
    first = rows.withColumn("_opens", opens).filter("_opens")
    return first.select("appointment_id", F.row_number().over(order).cast("int").alias("version"), *VERSIONED,
                        F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(order).alias("valid_to"))


def appointment_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state that an appointment has gone through, over all its extracts."""
    return versions_of(read_table(spark, root, "appointments"))


def load_appointment_versions(extracts: DataFrame, target_root: str) -> None:
    """Add extracts to the stored history, in any order.

    All extracts are kept beside the versions, as a late one may split a version between two extracts that were alike.  Only the
    appointments of this load are worked out again, and loading an extract twice changes nothing.
    """
    rows = extracts.select("appointment_id", "extracted_at", *VERSIONED)
    sinks.upsert(f"{target_root}/extracts", rows, ["appointment_id", "extracted_at"], split_by=["extracted_at"])
    loaded = rows.select("appointment_id").distinct()
    known = sinks.read_current(rows.sparkSession, f"{target_root}/extracts").join(loaded, "appointment_id", "left_semi")
    sinks.replace_groups(f"{target_root}/versions", versions_of(known), loaded, split_by=["valid_from"])


APPOINTMENT_VERSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (appointment_id, extracted_at) appointment_id, extracted_at, state, cancel_reason, appointment_at, professional_id FROM appointments),
o AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w OR cancel_reason IS DISTINCT FROM lag(cancel_reason) OVER w
             OR appointment_at IS DISTINCT FROM lag(appointment_at) OVER w OR professional_id IS DISTINCT FROM lag(professional_id) OVER w AS opens
      FROM e WINDOW w AS (PARTITION BY appointment_id ORDER BY extracted_at))
SELECT appointment_id, CAST(row_number() OVER w AS INTEGER) AS version, state, cancel_reason, appointment_at, professional_id,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM o WHERE opens WINDOW w AS (PARTITION BY appointment_id ORDER BY extracted_at)
"""
