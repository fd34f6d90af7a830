"""Wide care reports: the per-care-plan patient snapshot and the monthly home-care grid.

Both are built as one driving table (encounters) left-joined to narrow,
already-aggregated side tables -- one per source history -- so each history
is scanned and aggregated once instead of once per report column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.codes import dx_category, dx_code
from caresight.functions.dates import age_years, five_year_band
from caresight.functions.text import null_if_empty, split_once
from caresight.plans.clinical import asof_join
from caresight.plans.observations import BARTHEL_FORM, BARTHEL_ITEMS, BRADEN_FORM, BRADEN_ITEMS, reading_order, scale_totals
from caresight.plans.services import MEASURE_GROUPS, measure_matrix, service_totals
from caresight.sources.tables import read_table

HOME_CARE_CLASS = 1
# Latest readings in the snapshot: (form, attribute, column, whether its day is reported too).
SNAPSHOT_READINGS = [
    (10, 1, "weight", False), (10, 2, "height", False), (10, 3, "systolic", False), (10, 4, "diastolic", False), (10, 5, "heart_rate", False),
    (10, 6, "saturation", False), (10, 7, "temperature", False),
    (20, 21, "oxygen_hours", False), (20, 22, "oxygen_flow", False), (20, 23, "oxygen_device", True),
    (30, 31, "glycated_haemoglobin", True), (30, 32, "hdl", True), (30, 33, "ldl", True), (30, 34, "creatinine", True), (30, 35, "filtration_rate", True),
    (40, 41, "copd_grade", False), (40, 42, "breathlessness", False), (40, 43, "care_plan", False), (40, 44, "caregiver", False), (40, 45, "next_control", False),
    *[(BARTHEL_FORM, item, f"barthel_{name}", False) for item, name in enumerate(
        ["feeding", "bathing", "dressing", "grooming", "bowels", "bladder", "toilet", "transfer", "mobility", "stairs"], 1)],
    *[(BRADEN_FORM, item, f"braden_{name}", False) for item, name in enumerate(["perception", "moisture", "activity", "mobility", "nutrition", "friction"], 1)],
]
NO_DATA = "SIN DATO"


def _patients(spark, root) -> DataFrame:
    pat = read_table(spark, root, "patients")
    parts = [null_if_empty(F.trim(c)) for c in
             ["first_given_name", "second_given_name", "first_family_name", "second_family_name"]]
    return pat.select("patient_id", F.trim("document_number").alias("document_number"), "document_type",
                      F.upper(F.concat_ws(" ", *parts)).alias("full_name"), "birth_date", "sex_id",
                      "home_address", "telecom", "municipality_code", "insurer_code")


# Chronic diseases by diagnosis category: hypertension, diabetes and kidney disease.
CHRONIC = {"_htn": ("I10", "I15"), "_dm": ("E10", "E14"), "_ckd": ("N18", "N18")}


def _encounter_diagnoses(spark, root, events: DataFrame | None = None) -> DataFrame:
    """Per encounter: principal diagnosis (latest), the sorted list of distinct codes, and since when chronic diseases are known."""
    dx = read_table(spark, root, "event_diagnoses").select(
        "event_id", dx_code("diagnosis_code").alias("code"), "is_principal", "recorded_at")
    ev = read_table(spark, root, "clinical_events") if events is None else events
    j = dx.join(ev.select("event_id", "encounter_id"), "event_id")
    return j.groupBy("encounter_id").agg(
        F.max_by("code", F.when(F.col("is_principal"), F.struct("recorded_at", "event_id"))).alias("principal_dx"),
        F.array_join(F.array_sort(F.collect_set("code")), ", ").alias("diagnoses"),
        *[F.bool_or(dx_category("code").between(*codes)).alias(flag) for flag, codes in CHRONIC.items()],
        *[F.min(F.when(dx_category("code").between(*codes), F.col("recorded_at"))).alias(f"{flag}_at") for flag, codes in CHRONIC.items()])


def _mark(c):
    return F.when(F.col(c), F.lit("X"))


def latest_readings(obs: DataFrame, key: str, readings: list[tuple[int, int, str, bool]]) -> DataFrame:
    """The newest value of each listed reading per ``key``, and its day where that is wanted.

    Readings are reduced to the newest of each attribute first, and these few are gathered into one map per key, so the work
    doesn't grow with the number of columns.  A null or a word for it, such as ``nan``, reads as no data.
    """
    place = F.col("form_id") * 1000 + F.col("attribute_id")
    newest = (obs.withColumn("_place", place).filter(F.col("_place").isin([form * 1000 + attribute for form, attribute, *_ in readings]))
              .groupBy(key, "_place").agg(F.max_by(F.struct("value_text", "recorded_at"), reading_order()).alias("_reading")))
    found = newest.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_place", "_reading"))).alias("_found"))
    columns = []
    for form, attribute, name, dated in readings:
        reading = F.try_element_at("_found", F.lit(form * 1000 + attribute))
        text = F.trim(reading["value_text"])
        columns.append(F.when(~F.lower(text).isin("nan", "none", "-", ""), text).alias(name))
        columns += [F.to_date(reading["recorded_at"]).alias(f"{name}_on")] if dated else []
    return found.select(key, *columns)


def patient_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per active (open) home-care plan: the patient, diagnoses, latest readings, scales and service totals.

    The open plans are chosen first, and only their events and observations are looked at.
    """
    enc = read_table(spark, root, "encounters").filter(
        (F.col("encounter_class") == HOME_CARE_CLASS) & F.col("date_discharge").isNull()) \
        .select("encounter_id", "patient_id", "date_start", "contract_id", "plan_id", "office_id")
    plans = enc.select("encounter_id")
    ev = read_table(spark, root, "clinical_events").select("event_id", "encounter_id", "recorded_at").join(plans, "encounter_id", "left_semi")
    obs = read_table(spark, root, "observations").join(ev.select("event_id", "encounter_id"), "event_id")
    latest = latest_readings(obs, "encounter_id", SNAPSHOT_READINGS)
    scales = [scale_totals(obs, form, items).join(ev, "event_id").groupBy("encounter_id").agg(
        F.max_by("strict_total", F.struct("recorded_at", "event_id")).alias(name))
        for form, items, name in ((BARTHEL_FORM, BARTHEL_ITEMS, "barthel"), (BRADEN_FORM, BRADEN_ITEMS, "braden"))]
    last_event = ev.groupBy("encounter_id").agg(F.max("recorded_at").alias("last_event_at"),
                                                F.count(F.lit(1)).alias("n_events"))
    dx = _encounter_diagnoses(spark, root, ev)
    out = enc.join(_patients(spark, root), "patient_id", "left")
    for side in (latest, *scales, last_event, measure_matrix(spark, root), dx):
        out = out.join(side, "encounter_id", "left")
    texts = [c for _, _, name, dated in SNAPSHOT_READINGS for c in [F.coalesce(name, F.lit(NO_DATA)).alias(name), *([F.col(f"{name}_on")] if dated else [])]]
    qty_cols = [f"{k}_{n}" for k in ("ordered", "delivered") for n, _ in MEASURE_GROUPS]
    text = lambda c: F.coalesce(null_if_empty(F.trim(c)), F.lit(NO_DATA)).alias(c)
    return out.select(
        "encounter_id", "patient_id", "document_number", "document_type", "full_name", "sex_id",
        age_years("birth_date", "date_start", "truncate").alias("age"), text("home_address"), text("telecom"), text("municipality_code"),
        text("insurer_code"), "date_start", "contract_id", "plan_id", "office_id", text("principal_dx"), text("diagnoses"),
        *[c for flag, name in (("_htn", "hypertension"), ("_dm", "diabetes"), ("_ckd", "kidney")) for c in (_mark(flag).alias(name), F.to_date(f"{flag}_at").alias(f"{name}_since"))],
        *texts, "barthel", "braden", "last_event_at", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in qty_cols])


def homecare_grid(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 20)) -> DataFrame:
    """Home-care encounters active in the month to date of ``as_of``, with demographics and services.

    Length of stay runs to discharge or to ``as_of``; visits count clinical
    acts of the month to date, and visits after the encounter's latest order.
    Service totals are those recorded in the month to date.
    """
    month = dt.date(as_of.year, as_of.month, 1)
    lo = F.lit(dt.datetime.combine(month, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    enc = read_table(spark, root, "encounters").filter(
        (F.col("encounter_class") == HOME_CARE_CLASS) & (F.col("date_start") < hi)
        & (F.col("date_discharge").isNull() | (F.col("date_discharge") >= lo)))
    ev = read_table(spark, root, "clinical_events").filter(
        F.col("action_id").between(100, 199) & (F.col("recorded_at") >= lo) & (F.col("recorded_at") < hi)) \
        .select("encounter_id", "recorded_at")
    orders = read_table(spark, root, "service_lines").filter(F.col("line_kind") == "ORDENADO") \
        .groupBy("encounter_id").agg(F.max("recorded_at").alias("last_order_at"))
    visits = ev.join(orders, "encounter_id", "left").groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("visits_month"),
        F.count_if(F.col("last_order_at").isNull() | (F.col("recorded_at") > F.col("last_order_at")))
        .alias("visits_after_order"))
    first_visit = asof_join(spark, root).select("encounter_id", F.col("event_recorded_at").alias("initial_assessment_at"))
    dx = _encounter_diagnoses(spark, root)
    measures = service_totals(spark, root, (F.col("recorded_at") >= lo) & (F.col("recorded_at") < hi))
    district = null_if_empty(F.trim("district"))
    locality, hood = split_once(district, "-")
    end = F.coalesce(F.to_date("date_discharge"), F.lit(as_of))
    age = age_years("birth_date", "date_start", "truncate")
    out = (enc.join(_patients(spark, root), "patient_id", "left").join(visits, "encounter_id", "left")
           .join(orders, "encounter_id", "left").join(first_visit, "encounter_id", "left")
           .join(dx, "encounter_id", "left").join(measures, "encounter_id", "left"))
    qty_cols = [f"{k}_{n}" for k in ("ordered", "delivered") for n, _ in MEASURE_GROUPS]
    return out.select(
        "encounter_id", "patient_id", "document_number", "full_name", "sex_id", age.alias("age"),
        five_year_band(age).alias("age_band"), null_if_empty(F.upper(F.trim(locality))).alias("locality"),
        null_if_empty(F.upper(F.trim(hood))).alias("neighbourhood"), "date_start", "date_discharge",
        F.datediff(end, F.to_date("date_start")).alias("length_of_stay_days"), "initial_assessment_at",
        "principal_dx", "diagnoses", _mark("_htn").alias("hypertension"), _mark("_dm").alias("diabetes"),
        _mark("_ckd").alias("kidney"), "last_order_at",
        F.coalesce("visits_month", F.lit(0)).cast("long").alias("visits_month"),
        F.coalesce("visits_after_order", F.lit(0)).cast("long").alias("visits_after_order"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in qty_cols])
