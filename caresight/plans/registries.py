"""Disease registries built from the clinical record: typed, one row per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.codes import dx_category
from caresight.functions.text import clean_identifier, try_cast
from caresight.operators.windows import latest_per_key
from caresight.plans.observations import latest_attribute_values
from caresight.sources.tables import read_table

# Measures carried by the cardiovascular registry: (attribute_id, family, column).
CARDIOVASCULAR_MEASURES = [
    (1, "SIGNO_VITAL", "weight_kg"), (2, "SIGNO_VITAL", "height_cm"), (3, "SIGNO_VITAL", "systolic"),
    (4, "SIGNO_VITAL", "diastolic"), (32, "LABORATORIO", "hdl"), (33, "LABORATORIO", "ldl"),
]


def disease_registries(spark: SparkSession, root: str) -> DataFrame:
    """Cardiovascular registry: patients with hypertension or diabetes, with their latest typed measures.

    Membership comes from diagnosis categories (I10-I15 hypertension, E10-E14
    diabetes), reduced per patient with partial aggregates; kidney disease (N18)
    is a column, but no reason to be a member; each measure is the numeric value of the patient's newest
    reading of that attribute (null when that reading is not a number).
    Body-mass index is derived from the latest weight and height.
    """
    dx = read_table(spark, root, "event_diagnoses").select("event_id", dx_category("diagnosis_code").alias("cat"))
    ev = read_table(spark, root, "clinical_events").select("event_id", "patient_id", "recorded_at")
    flags = dx.join(ev, "event_id").groupBy("patient_id").agg(
        F.bool_or(F.col("cat").between("I10", "I15")).alias("hypertension"),
        F.bool_or(F.col("cat").between("E10", "E14")).alias("diabetes"),
        F.bool_or(F.col("cat") == "N18").alias("kidney_disease"),
        F.min("recorded_at").alias("first_diagnosed_at"))
    members = flags.filter(F.col("hypertension") | F.col("diabetes"))
    obs = read_table(spark, root, "observations")
    measures = latest_attribute_values(obs, "patient_id", CARDIOVASCULAR_MEASURES, value="value_num")
    pat = read_table(spark, root, "patients").select("patient_id", F.trim("document_number").alias("document_number"),
                                                    "sex_id", "birth_date")
    out = members.join(pat, "patient_id", "left").join(measures, "patient_id", "left")
    height_m = F.col("height_cm") / 100
    bmi = F.when(height_m > 0, F.round(F.col("weight_kg") / (height_m * height_m), 1))
    return out.select("patient_id", "document_number", "sex_id", "birth_date", "hypertension", "diabetes",
                      "kidney_disease", "first_diagnosed_at", *[c for _, _, c in CARDIOVASCULAR_MEASURES],
                      bmi.alias("bmi"))


DISEASE_REGISTRIES_SQL = """
WITH f AS (
  SELECT e.patient_id,
         bool_or(substr(replace(upper(trim(d.diagnosis_code)), '.', ''), 1, 3) BETWEEN 'I10' AND 'I15') AS hypertension,
         bool_or(substr(replace(upper(trim(d.diagnosis_code)), '.', ''), 1, 3) BETWEEN 'E10' AND 'E14') AS diabetes,
         bool_or(substr(replace(upper(trim(d.diagnosis_code)), '.', ''), 1, 3) = 'N18') AS kidney_disease,
         min(e.recorded_at) AS first_diagnosed_at
  FROM event_diagnoses d JOIN clinical_events e USING (event_id) GROUP BY e.patient_id
), l AS (
  SELECT * FROM observations
  WHERE (attribute_id, family) IN ((1, 'SIGNO_VITAL'), (2, 'SIGNO_VITAL'), (3, 'SIGNO_VITAL'), (4, 'SIGNO_VITAL'),
                                   (32, 'LABORATORIO'), (33, 'LABORATORIO'))
  QUALIFY row_number() OVER (PARTITION BY patient_id, attribute_id, family
                             ORDER BY recorded_at DESC, seq DESC, observation_id DESC) = 1
), m AS (
  SELECT patient_id, max(CASE WHEN attribute_id = 1 THEN value_num END) AS weight_kg,
         max(CASE WHEN attribute_id = 2 THEN value_num END) AS height_cm,
         max(CASE WHEN attribute_id = 3 THEN value_num END) AS systolic,
         max(CASE WHEN attribute_id = 4 THEN value_num END) AS diastolic,
         max(CASE WHEN attribute_id = 32 THEN value_num END) AS hdl,
         max(CASE WHEN attribute_id = 33 THEN value_num END) AS ldl
  FROM l GROUP BY patient_id
)
SELECT f.patient_id, trim(p.document_number) AS document_number, p.sex_id, p.birth_date, f.hypertension, f.diabetes,
       f.kidney_disease, f.first_diagnosed_at, m.weight_kg, m.height_cm, m.systolic, m.diastolic, m.hdl, m.ldl,
       CASE WHEN m.height_cm / 100 > 0 THEN round(m.weight_kg / ((m.height_cm / 100) * (m.height_cm / 100)), 1) END AS bmi
FROM f LEFT JOIN patients p USING (patient_id) LEFT JOIN m USING (patient_id)
WHERE f.hypertension OR f.diabetes
"""


def _typed_date(c: str) -> Column:
    """A real day written as yyyy-MM-dd; else null."""
    text = F.trim(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _score(c: str) -> Column:
    """The number written; 300 stands for no data, as does text that is no number.  Without data the rheumatology registry has 0."""
    text = F.trim(c)
    value = try_cast(F.when(text.rlike(r"^[+-]?\d+(\.\d+)?$"), text), "double")
    return F.coalesce(F.when(value != 300, value), F.when(F.col("registry") == "REUMATOLOGIA", F.lit(0.0)))


def rheumatic_registries(spark: SparkSession, root: str) -> DataFrame:
    """Arthritis and rheumatology registries, typed, with one row per registry, report day and patient (the first report)."""
    label = lambda c: F.upper(F.trim(c))
    biologic = F.when(label("biologic") == "SI", True).when(label("biologic") == "NO", False)
    rows = read_table(spark, root, "registry_reports").select(
        "registry", _typed_date("reported_on").alias("reported_on"), label("document_type").alias("document_type"),
        clean_identifier("document_number").alias("document_number"), "report_id", F.replace(label("diagnosis_code"), F.lit(".")).alias("diagnosis_code"),
        _typed_date("diagnosed_on").alias("diagnosed_on"), _score("das28").alias("das28"), _typed_date("das28_on").alias("das28_on"),
        _score("haq").alias("haq"), _score("rapid3").alias("rapid3"), label("activity").alias("activity"), biologic.alias("biologic"))
    return latest_per_key(rows, ["registry", "reported_on", "document_type", "document_number"], ["report_id"])


RHEUMATIC_REGISTRIES_SQL = """
WITH r AS (
  SELECT report_id, registry, upper(trim(document_type)) AS document_type, upper(trim(activity)) AS activity,
         nullif(regexp_replace(regexp_replace(regexp_replace(trim(document_number), '\\.0+$', ''), '-\\d$', ''), '[^0-9]', '', 'g'), '') AS document_number,
         replace(upper(trim(diagnosis_code)), '.', '') AS diagnosis_code,
         CASE upper(trim(biologic)) WHEN 'SI' THEN true WHEN 'NO' THEN false END AS biologic,
         CASE WHEN regexp_full_match(trim(reported_on), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(reported_on) AS DATE) END AS reported_on,
         CASE WHEN regexp_full_match(trim(diagnosed_on), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(diagnosed_on) AS DATE) END AS diagnosed_on,
         CASE WHEN regexp_full_match(trim(das28_on), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(das28_on) AS DATE) END AS das28_on,
         CASE WHEN regexp_full_match(trim(das28), '[+-]?\\d+(\\.\\d+)?') THEN nullif(CAST(trim(das28) AS DOUBLE), 300) END AS das28,
         CASE WHEN regexp_full_match(trim(haq), '[+-]?\\d+(\\.\\d+)?') THEN nullif(CAST(trim(haq) AS DOUBLE), 300) END AS haq,
         CASE WHEN regexp_full_match(trim(rapid3), '[+-]?\\d+(\\.\\d+)?') THEN nullif(CAST(trim(rapid3) AS DOUBLE), 300) END AS rapid3
  FROM registry_reports
), d AS (
  SELECT *, CASE WHEN registry = 'REUMATOLOGIA' THEN 0.0 END AS missing FROM r
  QUALIFY row_number() OVER (PARTITION BY registry, reported_on, document_type, document_number ORDER BY report_id) = 1)
SELECT registry, reported_on, document_type, document_number, report_id, diagnosis_code, diagnosed_on, coalesce(das28, missing) AS das28, das28_on,
       coalesce(haq, missing) AS haq, coalesce(rapid3, missing) AS rapid3, activity, biologic
FROM d
"""
