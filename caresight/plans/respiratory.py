"""Respiratory programme: activity panel, cohort diagnoses, comorbidity, oxygen and note mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions import notes
from caresight.functions.codes import dx_category, dx_code
from caresight.functions.dates import age_years
from caresight.operators.windows import fill_down, spread
from caresight.plans.observations import first_last_change
from caresight.sources import sinks
from caresight.sources.tables import read_table

# --------------------------------------------------------------------------- activity panel


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Patient x month panel: 1 when a clinical act falls in the month or the two months before.

    Each patient's active months come from exploding every distinct event
    month into the three months it covers (an equi-join, no range join).  The
    month range is a scalar subquery, so the patient list is never crossed
    with another table.
    """
    ev = read_table(spark, root, "clinical_events").select("patient_id", "action_id", "recorded_at")
    bounds = ev.agg(F.trunc(F.min("recorded_at"), "month").alias("lo"),
                    F.trunc(F.max("recorded_at"), "month").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    spine = ev.select("patient_id").distinct().select(
        "patient_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    act_months = (ev.filter(F.col("action_id").between(100, 199))
                  .select("patient_id", F.trunc("recorded_at", "month").alias("m")).distinct())
    covered = act_months.select("patient_id", F.explode(F.array(
        F.col("m"), F.add_months("m", 1), F.add_months("m", 2))).alias("month")).distinct() \
        .withColumn("_hit", F.lit(1))
    return spine.join(covered, ["patient_id", "month"], "left").select(
        "patient_id", "month", F.coalesce("_hit", F.lit(0)).cast("int").alias("active"))


MONTHLY_ACTIVITY_SQL = """
WITH b AS (SELECT date_trunc('month', min(recorded_at))::DATE AS lo, date_trunc('month', max(recorded_at))::DATE AS hi
           FROM clinical_events),
m AS (SELECT CAST(g AS DATE) AS month FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)),
p AS (SELECT DISTINCT patient_id FROM clinical_events)
SELECT p.patient_id, m.month,
       CASE WHEN EXISTS (SELECT 1 FROM clinical_events e WHERE e.patient_id = p.patient_id
                         AND e.action_id BETWEEN 100 AND 199
                         AND e.recorded_at >= m.month - INTERVAL 2 MONTH
                         AND e.recorded_at < m.month + INTERVAL 1 MONTH) THEN 1 ELSE 0 END AS active
FROM p CROSS JOIN m
"""


# --------------------------------------------------------------------------- diagnoses

# Respiratory cohort diagnosis codes (normalised, without dots).
COHORT_CODES = ["J449", "J441", "J440", "J459", "J450", "J841", "I110", "I500", "R060"]


def monthly_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Per patient-month: main cohort diagnosis, number of distinct cohort diagnoses and their list."""
    dx = read_table(spark, root, "event_diagnoses").select(
        "event_id", dx_code("diagnosis_code").alias("code"), "diagnosis_name", "is_principal") \
        .filter(F.col("code").isin(COHORT_CODES))
    ev = read_table(spark, root, "clinical_events").select("event_id", "patient_id", "recorded_at")
    rows = dx.join(ev, "event_id").select(
        "patient_id", F.trunc("recorded_at", "month").alias("month"), "code", "diagnosis_name", "is_principal")
    agg = rows.groupBy("patient_id", "month").agg(
        F.max(F.when(F.col("is_principal"), F.col("code"))).alias("_main_principal"),
        F.max("code").alias("_main_any"),
        F.array_sort(F.collect_set("diagnosis_name")).alias("_names"))
    return agg.select("patient_id", "month",
                      F.coalesce("_main_principal", "_main_any").alias("main_code"),
                      F.size("_names").cast("long").alias("n_diagnoses"),
                      F.array_join("_names", "~").alias("diagnoses"))


MONTHLY_DIAGNOSES_SQL = """
WITH r AS (
  SELECT e.patient_id, date_trunc('month', e.recorded_at)::DATE AS month,
         replace(upper(trim(d.diagnosis_code)), '.', '') AS code, d.diagnosis_name, d.is_principal
  FROM event_diagnoses d JOIN clinical_events e USING (event_id)
  WHERE replace(upper(trim(d.diagnosis_code)), '.', '') IN ('J449','J441','J440','J459','J450','J841','I110','I500','R060')
)
SELECT patient_id, month, coalesce(max(code) FILTER (WHERE is_principal), max(code)) AS main_code,
       CAST(count(DISTINCT diagnosis_name) AS BIGINT) AS n_diagnoses,
       string_agg(DISTINCT diagnosis_name, '~' ORDER BY diagnosis_name) AS diagnoses
FROM r GROUP BY patient_id, month
"""


# --------------------------------------------------------------------------- comorbidity

# Comorbidity weights by ICD-10 category; other categories weigh 0.
COMORBIDITY_WEIGHTS = {"J44": 1, "J45": 1, "I50": 1, "I63": 1, "G30": 1, "E11": 1, "M06": 1, "N18": 2,
                       "C34": 2}


def age_points(age) -> F.Column:
    """0 under 50, then one point per decade up to 5 from 90; 0 when the age is unknown."""
    return (F.when(age.isNull() | (age < 50), 0).when(age < 60, 1).when(age < 70, 2)
            .when(age < 80, 3).when(age < 90, 4).otherwise(5))


def comorbidity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosed event: patient, month and score (weights of distinct categories plus age points)."""
    weights = F.create_map(*[x for k, v in COMORBIDITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    cats = read_table(spark, root, "event_diagnoses").select(
        "event_id", dx_category("diagnosis_code").alias("cat")).distinct()
    per_event = cats.groupBy("event_id").agg(
        F.sum(F.coalesce(F.try_element_at(weights, F.col("cat")), F.lit(0))).alias("w"))
    ev = read_table(spark, root, "clinical_events").select("event_id", "patient_id", "recorded_at")
    pat = read_table(spark, root, "patients").select("patient_id", "birth_date")
    j = per_event.join(ev, "event_id").join(pat, "patient_id", "left")
    age = age_years("birth_date", "recorded_at", "round")
    return j.select("event_id", "patient_id", F.trunc("recorded_at", "month").alias("month"),
                    (F.col("w") + age_points(age)).cast("int").alias("score"))


def comorbidity_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly comorbidity index per patient: the greatest event score of the month."""
    return comorbidity_scores(spark, root).groupBy("patient_id", "month").agg(
        F.max("score").alias("comorbidity_index"))


COMORBIDITY_INDEX_SQL = """
WITH c AS (SELECT DISTINCT event_id, substr(replace(upper(trim(diagnosis_code)), '.', ''), 1, 3) AS cat
           FROM event_diagnoses),
w AS (SELECT event_id, sum(CASE cat WHEN 'J44' THEN 1 WHEN 'J45' THEN 1 WHEN 'I50' THEN 1 WHEN 'I63' THEN 1
                                   WHEN 'G30' THEN 1 WHEN 'E11' THEN 1 WHEN 'M06' THEN 1 WHEN 'N18' THEN 2
                                   WHEN 'C34' THEN 2 ELSE 0 END) AS w FROM c GROUP BY event_id),
s AS (
  SELECT e.patient_id, date_trunc('month', e.recorded_at)::DATE AS month, w.w,
         CAST(round(date_diff('hour', date_trunc('hour', p.birth_date), date_trunc('hour', e.recorded_at)) / 8766.0)
              AS INTEGER) AS age
  FROM w JOIN clinical_events e USING (event_id) LEFT JOIN patients p ON p.patient_id = e.patient_id
)
SELECT patient_id, month,
       CAST(max(w + CASE WHEN age IS NULL OR age < 50 THEN 0 WHEN age < 60 THEN 1 WHEN age < 70 THEN 2
                         WHEN age < 80 THEN 3 WHEN age < 90 THEN 4 ELSE 5 END) AS INTEGER) AS comorbidity_index
FROM s GROUP BY patient_id, month
"""


# --------------------------------------------------------------------------- note extraction

def _events(spark, root):
    """Clinical events for note extraction, spread over the cores when the scan is narrow."""
    return spread(read_table(spark, root, "clinical_events"))


def extract_oxygen_hours(spark: SparkSession, root: str) -> DataFrame:
    """Prescribed oxygen hours mentioned in each event's recommendations."""
    return _events(spark, root).select("event_id", notes.oxygen_hours("recommendations").alias("oxygen_hours"))


def extract_device(spark: SparkSession, root: str) -> DataFrame:
    """Oxygen device and ventilation support mentioned in each event's plan and recommendations."""
    t = notes.device_text("treatment_plan", "recommendations")
    return _events(spark, root).select("event_id", notes.oxygen_device(t).alias("device"),
                                       notes.ventilation_support(t).alias("support"))


def extract_grades(spark: SparkSession, root: str) -> DataFrame:
    """COPD GOLD letter and mMRC breathlessness score written in each event's notes."""
    t = notes.notes_text()
    return _events(spark, root).select("event_id", notes.gold_grade(t).alias("gold"),
                                       notes.mmrc_score(t).alias("mmrc"))


def flag_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Oxygen suspension, exacerbation (negations excluded) and controlled asthma flags per event."""
    t = notes.notes_text()
    return _events(spark, root).select(
        "event_id", notes.oxygen_stopped(t).alias("oxygen_stopped"), notes.exacerbation(t).alias("exacerbation"),
        notes.asthma_controlled(t).alias("asthma_controlled"))


GRADE_FORM, GRADE_ATTRIBUTE = 40, 41
# Note fields searched for a grade when the form has none, in priority order.
GRADE_FIELDS = [("analysis", "ANALYSIS"), ("current_illness", "CURRENT_ILLNESS"),
                ("treatment_plan", "TREATMENT_PLAN")]


def extract_across(spark: SparkSession, root: str) -> DataFrame:
    """COPD grade from the structured form, else the first note field with a hit; flags over fields."""
    obs = read_table(spark, root, "observations").filter(
        (F.col("form_id") == GRADE_FORM) & (F.col("attribute_id") == GRADE_ATTRIBUTE)) \
        .withColumn("_g", notes.gold_grade("value_text")).filter(F.col("_g").isNotNull())
    form = obs.groupBy("event_id").agg(
        F.max_by("_g", F.struct("recorded_at", "seq", "observation_id")).alias("_form"))
    ev = _events(spark, root).join(form, "event_id", "left")
    gold = F.coalesce(F.col("_form"), *[notes.gold_grade(f) for f, _ in GRADE_FIELDS])
    source = F.when(F.col("_form").isNotNull(), "FORM")
    for f, label in GRADE_FIELDS:
        source = source.when(notes.gold_grade(f).isNotNull(), label)
    exac = F.lit(False)
    for f in notes.NOTE_FIELDS:
        exac = exac | notes.exacerbation(f)
    return ev.select("event_id", gold.alias("gold"), source.alias("source"), exac.alias("exacerbation"))


# --------------------------------------------------------------------------- oxygen panel

OXYGEN_HOURS_ATTRIBUTE, OXYGEN_DEVICE_ATTRIBUTE = 21, 23


def oxygen_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly oxygen hours and device per patient: measured first, then notes, gaps filled."""
    order = F.struct("recorded_at", "seq", "observation_id")
    obs = read_table(spark, root, "observations").filter(
        F.col("attribute_id").isin(OXYGEN_HOURS_ATTRIBUTE, OXYGEN_DEVICE_ATTRIBUTE))
    month = F.trunc("recorded_at", "month").alias("month")
    hours_ok = (F.col("attribute_id") == OXYGEN_HOURS_ATTRIBUTE) & F.col("value_num").isNotNull()
    device_ok = (F.col("attribute_id") == OXYGEN_DEVICE_ATTRIBUTE) & F.col("value_text").isNotNull()
    measured = obs.groupBy("patient_id", month).agg(
        F.max_by("value_num", F.when(hours_ok, order)).alias("m_hours"),
        F.max_by("value_text", F.when(device_ok, order)).alias("m_device"))
    ev = _events(spark, root)
    ev_order = F.struct("recorded_at", "event_id")
    hrs = notes.oxygen_hours("recommendations")
    dev = notes.oxygen_device(notes.device_text("treatment_plan", "recommendations"))
    noted = ev.select("patient_id", F.trunc("recorded_at", "month").alias("month"), "recorded_at", "event_id",
                      hrs.alias("h"), dev.alias("d")).filter(F.col("h").isNotNull() | F.col("d").isNotNull())
    from_notes = noted.groupBy("patient_id", "month").agg(
        F.max_by("h", F.when(F.col("h").isNotNull(), ev_order)).alias("n_hours"),
        F.max_by("d", F.when(F.col("d").isNotNull(), ev_order)).alias("n_device"))
    j = measured.join(from_notes, ["patient_id", "month"], "full")
    hours_text = F.coalesce(F.concat(F.col("m_hours").cast("long").cast("string"), F.lit(" horas")), "n_hours")
    device = F.coalesce(notes.map_device_label("m_device"), "n_device")
    vals = j.select("patient_id", "month", hours_text.alias("hours_text"), device.alias("device")) \
        .filter(F.col("hours_text").isNotNull() | F.col("device").isNotNull())
    return densify_months(vals, "patient_id", "month", ["hours_text", "device"])


def densify_months(df: DataFrame, key: str, month: str, cols: list[str]) -> DataFrame:
    """Every month between each entity's first and last, gaps filled forward then backward.

    The month range is per entity (bounded by the span of its history), so
    the sequence and the fill window stay small even for a hot entity.
    """
    span = df.groupBy(key).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    spine = span.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month))
    full = spine.join(df, [key, month], "left")
    return fill_down(full, key, [month], cols, back=True).select(key, month, *cols)


def update_oxygen_panel(spark: SparkSession, root: str, target: str) -> list[str]:
    """Update hours and device of the stored panel for matching patient and month only."""
    return sinks.update_by_key(target, oxygen_panel(spark, root), ["patient_id", "month"],
                               ["hours_text", "device"], split_by=["month"])


# --------------------------------------------------------------------------- cohort

def respiratory_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Active patient-months with comorbidity, COPD grade, mMRC score, mention flags and oxygen change.

    Grades and flags are monthly: the latest event of the month with a value
    (for grades) and any event of the month (for flags).  The oxygen change
    is the patient's first-to-last-month change.
    """
    active = monthly_activity(spark, root).filter(F.col("active") == 1).select("patient_id", "month")
    como = comorbidity_index(spark, root)
    ev = _events(spark, root).select("event_id", "patient_id", "recorded_at")
    across = extract_across(spark, root)
    grades = extract_grades(spark, root).select("event_id", "mmrc")
    mentions = flag_mentions(spark, root)
    per_event = (ev.join(across.drop("exacerbation"), "event_id").join(grades, "event_id")
                 .join(mentions, "event_id").withColumn("month", F.trunc("recorded_at", "month")))
    order = F.struct("recorded_at", "event_id")
    monthly = per_event.groupBy("patient_id", "month").agg(
        F.max_by("gold", F.when(F.col("gold").isNotNull(), order)).alias("copd_gold"),
        F.max_by("mmrc", F.when(F.col("mmrc").isNotNull(), order)).alias("mmrc"),
        F.bool_or("exacerbation").alias("exacerbation"),
        F.bool_or("oxygen_stopped").alias("oxygen_stopped"),
        F.bool_or("asthma_controlled").alias("asthma_controlled"))
    change = first_last_change(spark, root).select("patient_id", F.col("change").alias("oxygen_change"),
                                                  F.col("label").alias("oxygen_label"))
    return (active.join(como, ["patient_id", "month"], "left").join(monthly, ["patient_id", "month"], "left")
            .join(change, "patient_id", "left")
            .select("patient_id", "month", "comorbidity_index", "copd_gold", "mmrc",
                    F.coalesce("exacerbation", F.lit(False)).alias("exacerbation"),
                    F.coalesce("oxygen_stopped", F.lit(False)).alias("oxygen_stopped"),
                    F.coalesce("asthma_controlled", F.lit(False)).alias("asthma_controlled"),
                    "oxygen_change", "oxygen_label"))
