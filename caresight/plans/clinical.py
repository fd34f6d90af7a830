"""Clinical record jobs: encounter and event facts, notes, diagnoses and people dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.codes import dx_code, icd10_chapter, icd10_chapter_sql
from caresight.functions.dates import age_years, five_year_band
from caresight.functions.text import clip_text as clip
from caresight.functions.text import join_text, null_if_empty, try_cast
from caresight.functions.text import split_once as split_first
from caresight.operators.windows import global_row_number, group_min_flag, latest_per_key, running_sums
from caresight.sources import sinks
from caresight.sources.tables import read_table

CLINICAL_ACTIONS = (100, 199)


def _is_clinical(c="action_id"):
    return F.col(c).between(*CLINICAL_ACTIONS)


# --------------------------------------------------------------------------- facts

def clinical_facts(spark: SparkSession, root: str) -> DataFrame:
    """Encounter fact: length of stay, event and diagnosis counts, normalised destination."""
    enc = read_table(spark, root, "encounters")
    ev = read_table(spark, root, "clinical_events").select("event_id", "encounter_id", "action_id", "recorded_at")
    dx = read_table(spark, root, "event_diagnoses").select("event_id", dx_code("diagnosis_code").alias("code"))
    return encounter_facts(enc, ev, dx)


def encounter_facts(enc: DataFrame, ev: DataFrame, dx: DataFrame) -> DataFrame:
    ev_stats = ev.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(_is_clinical()).alias("n_clinical_events"),
        F.max("recorded_at").alias("last_event_at"))
    # Distinct codes per encounter: reduce to distinct (encounter, code) pairs first.
    dx_stats = (dx.join(ev.select("event_id", "encounter_id"), "event_id")
                .select("encounter_id", "code").distinct()
                .groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n_diagnoses")))
    return (enc.join(ev_stats, "encounter_id", "left").join(dx_stats, "encounter_id", "left")
            .select("encounter_id", "patient_id", "date_start", "date_discharge",
                    F.datediff(F.to_date("date_discharge"), F.to_date("date_start")).alias("length_of_stay_days"),
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("n_clinical_events", F.lit(0)).cast("long").alias("n_clinical_events"),
                    F.coalesce("n_diagnoses", F.lit(0)).cast("long").alias("n_diagnoses"),
                    "last_event_at",
                    F.upper(F.trim("destination")).alias("destination")))


def promote_clinical_facts(spark: SparkSession, root: str, target: str, run_date: dt.date,
                           event_target: str | None = None, days: int = 7) -> list[str]:
    """Stage encounters with an event in the ``days`` before ``run_date`` and upsert them by key.

    Rerunning the same stage rewrites the same rows, so it changes nothing.
    With ``event_target`` the staged events are also upserted into an event
    fact split by month of ``recorded_at``.
    """
    lo = F.lit(dt.datetime.combine(run_date - dt.timedelta(days=days), dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(run_date, dt.time())).cast("timestamp_ntz")
    events = read_table(spark, root, "clinical_events")
    recent = events.filter((F.col("recorded_at") >= lo) & (F.col("recorded_at") < hi))
    staged_enc = read_table(spark, root, "encounters").join(
        recent.select("encounter_id").distinct(), "encounter_id", "left_semi")
    dx = read_table(spark, root, "event_diagnoses").select("event_id", dx_code("diagnosis_code").alias("code"))
    ev = events.select("event_id", "encounter_id", "action_id", "recorded_at")
    staged = encounter_facts(staged_enc, ev.join(staged_enc.select("encounter_id"), "encounter_id", "left_semi"), dx)
    if event_target:
        sinks.upsert(event_target, recent, ["event_id"], split_by=["recorded_at"])
    return sinks.upsert(target, staged, ["encounter_id"], split_by=["date_start"])


CLINICAL_FACTS_SQL = """
WITH ev AS (
  SELECT encounter_id, count(*) AS n_events,
         count(*) FILTER (WHERE action_id BETWEEN 100 AND 199) AS n_clinical_events,
         max(recorded_at) AS last_event_at
  FROM clinical_events GROUP BY encounter_id
), dx AS (
  SELECT e.encounter_id, count(DISTINCT replace(upper(trim(d.diagnosis_code)), '.', '')) AS n_diagnoses
  FROM event_diagnoses d JOIN clinical_events e USING (event_id) GROUP BY e.encounter_id
)
SELECT n.encounter_id, n.patient_id, n.date_start, n.date_discharge,
       CAST(date_diff('day', n.date_start::DATE, n.date_discharge::DATE) AS INTEGER) AS length_of_stay_days,
       CAST(coalesce(ev.n_events, 0) AS BIGINT) AS n_events,
       CAST(coalesce(ev.n_clinical_events, 0) AS BIGINT) AS n_clinical_events,
       CAST(coalesce(dx.n_diagnoses, 0) AS BIGINT) AS n_diagnoses,
       ev.last_event_at, upper(trim(n.destination)) AS destination
FROM encounters n LEFT JOIN ev USING (encounter_id) LEFT JOIN dx USING (encounter_id)
"""


# --------------------------------------------------------------------------- notes

NOTE_COLUMNS = ["current_illness", "analysis", "treatment_plan", "recommendations"]


def contracts_table(spark: SparkSession, contracts: str) -> DataFrame:
    """Contract ids from a comma-separated parameter (items trimmed, empty items ignored)."""
    items = spark.range(1).select(F.explode(F.split(F.lit(contracts), ",")).alias("item"))
    return (items.select(try_cast(F.trim("item"), "int").alias("contract_id"))
            .filter(F.col("contract_id").isNotNull()).distinct())


def clinical_notes(spark: SparkSession, root: str, contracts: str = " 1, 3,,5 ,8") -> DataFrame:
    """Clinical consultations with notes, patient document, clinician and specialty, for chosen contracts."""
    ev = read_table(spark, root, "clinical_events").filter(_is_clinical())
    enc = read_table(spark, root, "encounters").select("encounter_id", "contract_id", "plan_id")
    # The parameter list is tiny and bounded by its text, so it is broadcast.
    enc = enc.join(F.broadcast(contracts_table(spark, contracts)), "contract_id", "left_semi")
    pat = read_table(spark, root, "patients").select("patient_id", F.trim("document_number").alias("document_number"))
    pro = read_table(spark, root, "professionals").select(
        "professional_id", F.trim("full_name").alias("professional_name"))
    empty = F.lit(True)
    for c in NOTE_COLUMNS:
        empty = empty & (F.coalesce(F.trim(c), F.lit("")) == "")
    out = (ev.filter(~empty).join(enc, "encounter_id")
           .join(pat, "patient_id", "left").join(pro, "professional_id", "left"))
    return out.select("event_id", "encounter_id", "patient_id", "document_number", "contract_id", "plan_id",
                      "specialty", "professional_name", "recorded_at",
                      *[F.coalesce(c, F.lit("")).alias(c) for c in NOTE_COLUMNS])


CLINICAL_NOTES_SQL = """
SELECT e.event_id, e.encounter_id, e.patient_id, trim(p.document_number) AS document_number,
       n.contract_id, n.plan_id, e.specialty, trim(r.full_name) AS professional_name, e.recorded_at,
       coalesce(e.current_illness, '') AS current_illness, coalesce(e.analysis, '') AS analysis,
       coalesce(e.treatment_plan, '') AS treatment_plan, coalesce(e.recommendations, '') AS recommendations
FROM clinical_events e
JOIN encounters n ON n.encounter_id = e.encounter_id AND n.contract_id IN (1, 3, 5, 8)
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN professionals r ON r.professional_id = e.professional_id
WHERE e.action_id BETWEEN 100 AND 199
  AND NOT (coalesce(trim(e.current_illness), '') = '' AND coalesce(trim(e.analysis), '') = ''
           AND coalesce(trim(e.treatment_plan), '') = '' AND coalesce(trim(e.recommendations), '') = '')
"""


# --------------------------------------------------------------------------- diagnoses

def encounter_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Latest record of each diagnosis per encounter, with the ICD-10 chapter of principal ones."""
    dx = read_table(spark, root, "event_diagnoses")
    ev = read_table(spark, root, "clinical_events").select("event_id", "encounter_id", "patient_id")
    rows = dx.join(ev, "event_id").withColumn("diagnosis_code", dx_code("diagnosis_code"))
    principal_rank = F.when(F.col("is_principal"), 0).when(~F.col("is_principal"), 1).otherwise(2)
    latest = latest_per_key(rows, ["encounter_id", "diagnosis_code"],
                            [F.col("recorded_at").desc(), F.col("event_id").desc(), principal_rank])
    chapter = F.when(F.col("is_principal"), icd10_chapter(F.substring("diagnosis_code", 1, 3))) \
        .otherwise(F.lit("NA"))
    return latest.select("encounter_id", "diagnosis_code", "patient_id", "event_id", "diagnosis_name",
                         "is_principal", "recorded_at", chapter.alias("chapter"))


ENCOUNTER_DIAGNOSES_SQL = f"""
WITH r AS (
  SELECT e.encounter_id, replace(upper(trim(d.diagnosis_code)), '.', '') AS diagnosis_code, e.patient_id,
         d.event_id, d.diagnosis_name, d.is_principal, d.recorded_at
  FROM event_diagnoses d JOIN clinical_events e USING (event_id)
), l AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY encounter_id, diagnosis_code
    ORDER BY recorded_at DESC, event_id DESC,
             CASE WHEN is_principal THEN 0 WHEN NOT is_principal THEN 1 ELSE 2 END) = 1
)
SELECT encounter_id, diagnosis_code, patient_id, event_id, diagnosis_name, is_principal, recorded_at,
       CASE WHEN is_principal THEN {icd10_chapter_sql("substr(diagnosis_code, 1, 3)")} ELSE 'NA' END AS chapter
FROM l
"""


def resolve_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Unique diagnosis rows kept; within repeated keys only rows carrying annotations."""
    dx = read_table(spark, root, "event_diagnoses").withColumn("code", dx_code("diagnosis_code"))
    sizes = dx.groupBy("event_id", "code").agg(F.count(F.lit(1)).alias("_n"))
    out = dx.join(sizes, ["event_id", "code"]).filter((F.col("_n") == 1) | F.col("annotations").isNotNull())
    return out.select("event_id", "code", "diagnosis_code", "diagnosis_name", "is_principal",
                      "recorded_at", "annotations")


RESOLVE_DUPLICATES_SQL = """
WITH d AS (SELECT *, replace(upper(trim(diagnosis_code)), '.', '') AS code FROM event_diagnoses),
     n AS (SELECT event_id, code, count(*) AS c FROM d GROUP BY ALL)
SELECT d.event_id, d.code, d.diagnosis_code, d.diagnosis_name, d.is_principal, d.recorded_at, d.annotations
FROM d JOIN n USING (event_id, code)
WHERE n.c = 1 OR d.annotations IS NOT NULL
"""


# --------------------------------------------------------------------------- observations

def observation_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct reading, with its encounter and trimmed names and values."""
    obs = read_table(spark, root, "observations").dropDuplicates(["observation_id"])
    ev = read_table(spark, root, "clinical_events").select("event_id", "encounter_id")
    value = F.trim("value_text")
    return obs.join(ev, "event_id").select(
        "observation_id", "event_id", "encounter_id", "patient_id", "family", "form_id", "attribute_id",
        F.trim("attribute_name").alias("attribute_name"), "recorded_at", "seq",
        F.when(value != "", value).alias("value_text"), "value_num")


def write_observation_facts(facts: DataFrame, target: str) -> list[str]:
    """Write the facts in one pass, with a part for each family and month of ``recorded_at``."""
    return sinks.write_version(facts, target, ["family", "recorded_at"])


OBSERVATION_FACTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations)
SELECT o.observation_id, o.event_id, e.encounter_id, o.patient_id, o.family, o.form_id, o.attribute_id,
       trim(o.attribute_name) AS attribute_name, o.recorded_at, o.seq,
       nullif(trim(o.value_text), '') AS value_text, o.value_num
FROM o JOIN clinical_events e USING (event_id)
"""


# --------------------------------------------------------------------------- dimensions

def people_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension: one user per document among patients seen in clinical events."""
    pat = read_table(spark, root, "patients")
    ev = read_table(spark, root, "clinical_events")
    seen = pat.join(ev.select("patient_id"), "patient_id", "left_semi")
    return patient_dimension(seen)


def patient_dimension(seen: DataFrame) -> DataFrame:
    parts = [null_if_empty(F.trim(c)) for c in
             ["first_given_name", "second_given_name", "first_family_name", "second_family_name"]]
    rows = seen.select(F.trim("document_number").alias("document_number"), "patient_id", "document_type",
                       F.upper(F.concat_ws(" ", *parts)).alias("full_name"), "birth_date", "sex_id",
                       "registered_at")
    best = F.max_by(F.struct("patient_id", "document_type", "full_name", "birth_date", "sex_id"),
                    F.struct("registered_at", "patient_id"))
    agg = rows.groupBy("document_number").agg(best.alias("b"), F.count(F.lit(1)).alias("n_users"))
    return agg.select("document_number", "b.patient_id", "b.document_type", "b.full_name", "b.birth_date",
                      "b.sex_id", "n_users")


def clinician_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Professionals with at least one clinical event, and their specialty."""
    pro = read_table(spark, root, "professionals")
    ev = read_table(spark, root, "clinical_events").select("professional_id")
    return pro.join(ev, "professional_id", "left_semi").select(
        "professional_id", "document_number", F.trim("full_name").alias("full_name"), "specialty")


def write_people_dimensions(spark: SparkSession, root: str, patient_target: str, clinician_target: str):
    return (sinks.write_replace(people_dimensions(spark, root), patient_target),
            sinks.write_replace(clinician_dimension(spark, root), clinician_target))


PEOPLE_DIMENSIONS_SQL = """
WITH seen AS (SELECT * FROM patients WHERE patient_id IN (SELECT patient_id FROM clinical_events)),
r AS (
  SELECT trim(document_number) AS document_number, patient_id, document_type,
         upper(concat_ws(' ', nullif(trim(first_given_name), ''), nullif(trim(second_given_name), ''),
                              nullif(trim(first_family_name), ''), nullif(trim(second_family_name), ''))) AS full_name,
         birth_date, sex_id, registered_at,
         count(*) OVER (PARTITION BY trim(document_number)) AS n_users
  FROM seen
)
SELECT document_number, patient_id, document_type, full_name, birth_date, sex_id, CAST(n_users AS BIGINT) AS n_users
FROM r QUALIFY row_number() OVER (PARTITION BY document_number ORDER BY registered_at DESC, patient_id DESC) = 1
"""


def catalog_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension from the catalogue, names trimmed with runs of spaces reduced."""
    from caresight.functions.text import squish
    prod = read_table(spark, root, "products")
    return prod.select("product_code", squish("product_name").alias("product_name"),
                       "service_group", "is_active")


def promote_catalog(spark: SparkSession, root: str, target: str) -> list[str]:
    """Upsert the product dimension by code; codes absent from the source stay."""
    return sinks.upsert(target, catalog_dimensions(spark, root), ["product_code"])


CATALOG_DIMENSIONS_SQL = """
SELECT product_code, trim(regexp_replace(product_name, ' +', ' ', 'g')) AS product_name, service_group, is_active
FROM products
"""


def role_join(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its treating professional and its encounter's admitting professional."""
    ev = read_table(spark, root, "clinical_events").select("event_id", "encounter_id", "professional_id",
                                                          "recorded_at")
    admitting = ev.groupBy("encounter_id").agg(
        F.min_by("professional_id", F.struct("recorded_at", "event_id")).alias("admitting_id"))
    pro = read_table(spark, root, "professionals").select("professional_id", F.trim("full_name").alias("name"))
    treating = pro.select(F.col("professional_id").alias("treating_id"), F.col("name").alias("treating_name"))
    admit = pro.select(F.col("professional_id").alias("admitting_id"), F.col("name").alias("admitting_name"))
    out = (ev.withColumnRenamed("professional_id", "treating_id")
           .join(admitting, "encounter_id", "left")
           .join(treating, "treating_id", "left").join(admit, "admitting_id", "left"))
    return out.select("event_id", "encounter_id", "treating_id", "treating_name", "admitting_id", "admitting_name")


ROLE_JOIN_SQL = """
WITH a AS (SELECT encounter_id, professional_id AS admitting_id FROM clinical_events
           QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY recorded_at, event_id) = 1)
SELECT e.event_id, e.encounter_id, e.professional_id AS treating_id, trim(t.full_name) AS treating_name,
       a.admitting_id, trim(p.full_name) AS admitting_name
FROM clinical_events e LEFT JOIN a USING (encounter_id)
LEFT JOIN professionals t ON t.professional_id = e.professional_id
LEFT JOIN professionals p ON p.professional_id = a.admitting_id
"""


# --------------------------------------------------------------------------- temporal joins

def asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Per encounter, the highest-id initial assessment recorded before discharge (left semantics)."""
    enc = read_table(spark, root, "encounters").select("encounter_id", "patient_id", "date_discharge")
    ev = read_table(spark, root, "clinical_events").filter(F.col("action_id") == 101) \
        .select("encounter_id", "event_id", "recorded_at", "professional_id")
    q = ev.join(enc.select("encounter_id", "date_discharge"), "encounter_id") \
        .filter(F.col("date_discharge").isNull() | (F.col("recorded_at") < F.col("date_discharge")))
    best = q.groupBy("encounter_id").agg(
        F.max_by(F.struct("event_id", "recorded_at", "professional_id"), F.col("event_id")).alias("b"))
    return enc.join(best, "encounter_id", "left").select(
        "encounter_id", "patient_id", F.col("b.event_id").alias("event_id"),
        F.col("b.recorded_at").alias("event_recorded_at"), F.col("b.professional_id").alias("professional_id"))


ASOF_JOIN_SQL = """
WITH q AS (
  SELECT e.encounter_id, e.event_id, e.recorded_at, e.professional_id
  FROM clinical_events e JOIN encounters n USING (encounter_id)
  WHERE e.action_id = 101 AND (n.date_discharge IS NULL OR e.recorded_at < n.date_discharge)
  QUALIFY row_number() OVER (PARTITION BY e.encounter_id ORDER BY e.event_id DESC) = 1
)
SELECT n.encounter_id, n.patient_id, q.event_id, q.recorded_at AS event_recorded_at, q.professional_id
FROM encounters n LEFT JOIN q USING (encounter_id)
"""


def count_after(spark: SparkSession, root: str, month: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Per encounter, visits in ``month`` after its latest service order (all visits with no order)."""
    lo = F.lit(dt.datetime.combine(month, dt.time())).cast("timestamp_ntz")
    hi = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    visits = read_table(spark, root, "clinical_events").filter(
        _is_clinical() & (F.col("recorded_at") >= lo) & (F.col("recorded_at") < hi)) \
        .select("encounter_id", "recorded_at")
    orders = read_table(spark, root, "service_lines").filter(F.col("line_kind") == "ORDENADO") \
        .groupBy("encounter_id").agg(F.max("recorded_at").alias("last_order_at"))
    j = visits.join(orders, "encounter_id", "left")
    return j.groupBy("encounter_id").agg(
        F.first("last_order_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if(F.col("last_order_at").isNull() | (F.col("recorded_at") > F.col("last_order_at")))
        .alias("visits_after_order"))


COUNT_AFTER_SQL = """
WITH v AS (SELECT encounter_id, recorded_at FROM clinical_events
           WHERE action_id BETWEEN 100 AND 199
             AND recorded_at >= TIMESTAMP '2024-06-01' AND recorded_at < TIMESTAMP '2024-07-01'),
     o AS (SELECT encounter_id, max(recorded_at) AS last_order_at FROM service_lines
           WHERE line_kind = 'ORDENADO' GROUP BY encounter_id)
SELECT v.encounter_id, o.last_order_at, CAST(count(*) AS BIGINT) AS n_visits,
       CAST(count(*) FILTER (WHERE o.last_order_at IS NULL OR v.recorded_at > o.last_order_at) AS BIGINT)
         AS visits_after_order
FROM v LEFT JOIN o USING (encounter_id) GROUP BY v.encounter_id, o.last_order_at
"""


# --------------------------------------------------------------------------- encounters

def homecare_census(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 10)) -> DataFrame:
    """Previous month's home-care admissions discharged home or to admission."""
    period = dt.date(as_of.year, as_of.month, 1)
    start = (period - dt.timedelta(days=1)).replace(day=1)
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(period, dt.time())).cast("timestamp_ntz")
    enc = read_table(spark, root, "encounters")
    dest = F.lower("destination")
    out = enc.filter((F.col("encounter_class") == 1) & (F.col("date_start") >= lo) & (F.col("date_start") < hi)
                     & (dest.startswith("domicilio") | dest.startswith("ingre")))
    return out.select("encounter_id", "patient_id", "date_start", "date_discharge", "destination",
                      "contract_id", "plan_id", F.lit(start).alias("admission_month"))


HOMECARE_CENSUS_SQL = """
SELECT encounter_id, patient_id, date_start, date_discharge, destination, contract_id, plan_id,
       DATE '2024-06-01' AS admission_month
FROM encounters
WHERE encounter_class = 1 AND date_start >= TIMESTAMP '2024-06-01' AND date_start < TIMESTAMP '2024-07-01'
  AND (starts_with(lower(destination), 'domicilio') OR starts_with(lower(destination), 'ingre'))
"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Closed encounters only: rows lacking discharge time or destination are dropped."""
    enc = read_table(spark, root, "encounters")
    return enc.dropna(subset=["date_discharge", "destination"]).select(
        "encounter_id", "patient_id", "date_start", "date_discharge", "destination")


DROP_INCOMPLETE_SQL = """
SELECT encounter_id, patient_id, date_start, date_discharge, destination FROM encounters
WHERE date_discharge IS NOT NULL AND destination IS NOT NULL
"""


def split_once(spark: SparkSession, root: str) -> DataFrame:
    """District text split into locality and neighbourhood at the first '-'."""
    enc = read_table(spark, root, "encounters")
    d = null_if_empty(F.trim("district"))
    before, after = split_first(d, "-")
    return enc.select("encounter_id", "district",
                      null_if_empty(F.upper(F.trim(before))).alias("locality"),
                      null_if_empty(F.upper(F.trim(after))).alias("neighbourhood"))


SPLIT_ONCE_SQL = """
WITH d AS (SELECT encounter_id, district, nullif(trim(district), '') AS t FROM encounters)
SELECT encounter_id, district,
       nullif(upper(trim(CASE WHEN strpos(t, '-') > 0 THEN substr(t, 1, strpos(t, '-') - 1) ELSE t END)), '') AS locality,
       nullif(upper(trim(CASE WHEN strpos(t, '-') > 0 THEN substr(t, strpos(t, '-') + 1) END)), '') AS neighbourhood
FROM d
"""


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Age in years at admission and its five-year band per encounter."""
    enc = read_table(spark, root, "encounters").select("encounter_id", "patient_id", "date_start")
    pat = read_table(spark, root, "patients").select("patient_id", "birth_date")
    j = enc.join(pat, "patient_id", "left")
    age = age_years("birth_date", "date_start", "truncate")
    return j.select("encounter_id", "patient_id", age.alias("age"), five_year_band(age).alias("age_band"))


AGE_BAND_SQL = """
WITH a AS (
  SELECT n.encounter_id, n.patient_id,
         CAST(trunc(date_diff('hour', date_trunc('hour', p.birth_date), date_trunc('hour', n.date_start)) / 8766.0)
              AS INTEGER) AS age
  FROM encounters n LEFT JOIN patients p USING (patient_id)
)
SELECT encounter_id, patient_id, age,
       CAST(CAST(trunc(age / 5) AS INTEGER) * 5 AS VARCHAR) || '-' || CAST(CAST(trunc(age / 5) AS INTEGER) * 5 + 4 AS VARCHAR)
         AS age_band
FROM a
"""


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Global and per-patient serial numbers of encounters in admission order."""
    enc = read_table(spark, root, "encounters").select("encounter_id", "patient_id", "date_start")
    numbered = global_row_number(enc, [F.col("date_start"), F.col("encounter_id")])
    seq = running_sums(numbered.withColumn("_day", F.to_date("date_start")), "patient_id", "_day",
                       ["date_start", "encounter_id"], {}, count_out="patient_seq")
    return seq.select("encounter_id", "patient_id", "row_no", F.col("patient_seq").cast("int").alias("patient_seq"))


NUMBER_ROWS_SQL = """
SELECT encounter_id, patient_id,
       CAST(row_number() OVER (ORDER BY date_start, encounter_id) AS BIGINT) AS row_no,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY date_start, encounter_id) AS INTEGER) AS patient_seq
FROM encounters
"""


# --------------------------------------------------------------------------- events

def keep_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Rehabilitation admission date kept only on each patient's earliest admission event."""
    ev = read_table(spark, root, "clinical_events").filter(F.col("action_id") == 109) \
        .select("event_id", "patient_id", "recorded_at")
    return group_min_flag(ev, "patient_id", "recorded_at", "first_admission_at") \
        .select("event_id", "patient_id", "recorded_at", "first_admission_at")


KEEP_EARLIEST_SQL = """
SELECT event_id, patient_id, recorded_at,
       CASE WHEN recorded_at = min(recorded_at) OVER (PARTITION BY patient_id) THEN recorded_at END
         AS first_admission_at
FROM clinical_events WHERE action_id = 109
"""


def shift_date(spark: SparkSession, root: str) -> DataFrame:
    """Next-visit date one month after each event, and the end of the event's month."""
    ev = read_table(spark, root, "clinical_events")
    d = F.to_date("recorded_at")
    return ev.select("event_id", d.alias("visit_date"), F.add_months(d, 1).alias("next_visit"),
                     F.last_day(d).alias("month_end"))


SHIFT_DATE_SQL = """
SELECT event_id, recorded_at::DATE AS visit_date,
       CAST(recorded_at::DATE + INTERVAL 1 MONTH AS DATE) AS next_visit,
       last_day(recorded_at::DATE) AS month_end
FROM clinical_events
"""


def clip_text(spark: SparkSession, root: str, width: int = 4000) -> DataFrame:
    """Analysis text truncated to a fixed width, with its original length in characters."""
    ev = read_table(spark, root, "clinical_events")
    return ev.select("event_id", clip("analysis", width).alias("analysis_clip"),
                     F.char_length("analysis").alias("n_chars"))


CLIP_TEXT_SQL = """
SELECT event_id, substr(analysis, 1, 4000) AS analysis_clip, CAST(length(analysis) AS INTEGER) AS n_chars
FROM clinical_events
"""


def join_text_names(spark: SparkSession, root: str) -> DataFrame:
    """Patient full name where a missing part drops with its space; strict name null if any part is."""
    pat = read_table(spark, root, "patients")
    parts = ["first_given_name", "second_given_name", "first_family_name", "second_family_name"]
    lenient = F.concat(F.coalesce(parts[0], F.lit("")),
                       *[F.coalesce(F.concat(F.lit(" "), F.col(p)), F.lit("")) for p in parts[1:]])
    return pat.select("patient_id", lenient.alias("full_name"), join_text(parts, "strict").alias("strict_name"))


JOIN_TEXT_SQL = """
SELECT patient_id,
       coalesce(first_given_name, '') || coalesce(' ' || second_given_name, '') ||
       coalesce(' ' || first_family_name, '') || coalesce(' ' || second_family_name, '') AS full_name,
       first_given_name || ' ' || second_given_name || ' ' || first_family_name || ' ' || second_family_name
         AS strict_name
FROM patients
"""
