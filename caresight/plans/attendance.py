"""Attendance history: each appointment with the patient's previous-visit flags and running rates.

The history is kept in a target that is reloaded by window: the recent
window (15 days back plus every later booking) is recomputed from the source
and continues the running totals stored just before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.dates import calendar_days, time_band
from caresight.operators.windows import carry_history, latest_per_key
from caresight.sources import sinks
from caresight.sources.tables import appointments as read_appointments

ATTENDED = "Asistida"
USER_CANCELLED = "Cancelada por usuario"
CLINIC_CANCELLED = "Cancelada por Clínicos"
# Cancellation reason that marks a cancellation requested by the user.
USER_REQUEST_REASON = "Por Solicitud del Usuario"
RELOAD_DAYS = 15

_ORDER = ["appointment_at", "appointment_id"]
_STATE_COLS = ["patient_id", "status", "cum_attended", "cum_user_cancelled", "n_appointments"]


def appointment_status(state, reason):
    """Cancellations split by who cancelled; other states unchanged."""
    return (F.when(state == "Cancelada",
                   F.when(reason == USER_REQUEST_REASON, USER_CANCELLED).otherwise(CLINIC_CANCELLED))
            .otherwise(state))


def attendance_rows(appts: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """History rows for ``appts`` (one row per appointment).

    ``seed`` holds each patient's last stored row (status and running totals)
    before these appointments; without it every patient starts afresh.
    """
    base = appts.select(
        "appointment_id", "patient_id", "appointment_at",
        appointment_status(F.col("state"), F.col("cancel_reason")).alias("status"),
        time_band("appointment_at").alias("time_band"),
        calendar_days("assigned_at", "appointment_at").alias("lead_days"),
        F.to_date("appointment_at").alias("_day"),
    )
    summed = carry_history(
        base, "patient_id", "_day", _ORDER, "status", "_prev",
        flags={"prev_attended": lambda p: F.when(p.isNull() | (p == ATTENDED), 1).otherwise(0),
               "prev_user_cancelled": lambda p: F.when(p == USER_CANCELLED, 1).otherwise(0)},
        sums={"prev_attended": "cum_attended", "prev_user_cancelled": "cum_user_cancelled"},
        count_out="n_appointments", seed=seed)
    return summed.select(
        "appointment_id", "patient_id", "appointment_at", "status", "time_band",
        F.col("lead_days").cast("int").alias("lead_days"),
        F.col("prev_attended").cast("int").alias("prev_attended"),
        F.col("prev_user_cancelled").cast("int").alias("prev_user_cancelled"),
        "cum_attended", "cum_user_cancelled", "n_appointments",
        (F.col("cum_attended") / F.col("n_appointments")).alias("rate_attended"),
        (F.col("cum_user_cancelled") / F.col("n_appointments")).alias("rate_user_cancelled"),
    )


def attendance_history(spark: SparkSession, root: str) -> DataFrame:
    """The full history, as one load of every appointment would store it."""
    return attendance_rows(read_appointments(spark, root))


def reload_attendance(appts: DataFrame, target: str, run_date: dt.date | None = None) -> list[str]:
    """Recompute the reload window of the stored history and replace it in ``target``.

    The window holds appointments dated from ``run_date`` minus 15 days
    onwards (all later bookings included); ``run_date=None`` reloads all
    history.  Running totals continue from each patient's last stored row
    before the window, so consecutive windows equal one full load and
    reloading the same window twice leaves no duplicates.
    """
    spark = appts.sparkSession
    if run_date is None:
        return sinks.write_version(attendance_rows(appts), target, ["appointment_at"])
    start = run_date - dt.timedelta(days=RELOAD_DAYS)
    start_ts = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    window_rows = appts.filter(F.col("appointment_at") >= start_ts)
    stored = sinks.read_current(spark, target)
    seed = None
    if stored is not None:
        before = stored.filter(F.col("appointment_at") < start_ts)
        seed = latest_per_key(before, "patient_id",
                              [F.col("appointment_at").desc(), F.col("appointment_id").desc()]
                              ).select(*_STATE_COLS)
    rows = attendance_rows(window_rows, seed)
    return sinks.replace_window(target, rows, "appointment_at", start)


# The same history as one SQL statement over the whole table, with plain windows.
ATTENDANCE_HISTORY_SQL = """
WITH appt AS (
  SELECT * FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY extracted_at DESC) = 1
), base AS (
  SELECT appointment_id, patient_id, appointment_at,
         CASE WHEN state = 'Cancelada' THEN
                CASE WHEN cancel_reason = 'Por Solicitud del Usuario' THEN 'Cancelada por usuario'
                     ELSE 'Cancelada por Clínicos' END
              ELSE state END AS status,
         CASE WHEN appointment_at::TIME > TIME '05:59:00' AND appointment_at::TIME < TIME '09:00:00' THEN 'A'
              WHEN appointment_at::TIME < TIME '15:00:00' THEN 'B'
              WHEN appointment_at::TIME < TIME '20:00:00' THEN 'C'
              ELSE '-1' END AS time_band,
         CAST(date_diff('day', assigned_at::DATE, appointment_at::DATE) AS INTEGER) AS lead_days
  FROM appt
), lagged AS (
  SELECT *, lag(status) OVER (PARTITION BY patient_id ORDER BY appointment_at, appointment_id) AS prev
  FROM base
), flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR prev = 'Asistida' THEN 1 ELSE 0 END AS prev_attended,
            CASE WHEN prev = 'Cancelada por usuario' THEN 1 ELSE 0 END AS prev_user_cancelled
  FROM lagged
), summed AS (
  SELECT *, CAST(sum(prev_attended) OVER w AS BIGINT) AS cum_attended,
            CAST(sum(prev_user_cancelled) OVER w AS BIGINT) AS cum_user_cancelled,
            CAST(count(*) OVER w AS BIGINT) AS n_appointments
  FROM flagged
  WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_at, appointment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT appointment_id, patient_id, appointment_at, status, time_band, lead_days,
       prev_attended, prev_user_cancelled, cum_attended, cum_user_cancelled, n_appointments,
       cum_attended / n_appointments AS rate_attended,
       cum_user_cancelled / n_appointments AS rate_user_cancelled
FROM summed
"""
