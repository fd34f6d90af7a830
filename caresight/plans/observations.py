"""Jobs over the entity-attribute-value observation history (vitals, scales, labs, forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.dates import iso_or_dmy_date
from caresight.operators.windows import global_row_number
from caresight.sources.tables import read_table

# Newest-first order of readings: instant, then position within the event, then id.
READING_ORDER = ["recorded_at", "seq", "observation_id"]


def reading_order():
    """Sorts readings of one attribute by age; the greatest is the newest."""
    return F.struct(*READING_ORDER)


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations with exact repeats removed (rows sharing an id are copies)."""
    return observations(spark, root).dropDuplicates(["observation_id"])


# --------------------------------------------------------------------------- latest attributes

# Attributes reported as columns: (attribute_id, family, column name).
SNAPSHOT_ATTRIBUTES = [
    (1, "SIGNO_VITAL", "weight"), (3, "SIGNO_VITAL", "systolic"), (6, "SIGNO_VITAL", "saturation"),
    (32, "LABORATORIO", "hdl"), (33, "LABORATORIO", "ldl"),
]


def latest_attribute_values(obs: DataFrame, key: str, specs, value: str = "value_text") -> DataFrame:
    """Newest value of each spec'd attribute per ``key``, one column each; a newest null wins.

    One aggregation: for each column, ``max_by(value, order)`` over the rows of
    that attribute only (rows of other attributes have a null order and are
    skipped), so there is no pivot shuffle and no join per attribute.
    """
    match = F.lit(False)
    for attr, fam, _ in specs:
        match = match | ((F.col("attribute_id") == attr) & (F.col("family") == fam))
    rows = obs.filter(match)
    aggs = []
    for attr, fam, name in specs:
        hit = (F.col("attribute_id") == attr) & (F.col("family") == fam)
        aggs.append(F.max_by(F.col(value), F.when(hit, reading_order())).alias(name))
    return rows.groupBy(key).agg(*aggs)


def latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Newest value of each chosen attribute per patient as one column each."""
    return latest_attribute_values(observations(spark, root), "patient_id", SNAPSHOT_ATTRIBUTES)


def _latest_attributes_sql() -> str:
    cond = " OR ".join(f"(attribute_id = {a} AND family = '{f}')" for a, f, _ in SNAPSHOT_ATTRIBUTES)
    cols = ",\n       ".join(
        f"max(CASE WHEN attribute_id = {a} AND family = '{f}' THEN value_text END) AS {n}"
        for a, f, n in SNAPSHOT_ATTRIBUTES)
    return f"""
WITH l AS (
  SELECT * FROM observations WHERE {cond}
  QUALIFY row_number() OVER (PARTITION BY patient_id, attribute_id, family
                             ORDER BY recorded_at DESC, seq DESC, observation_id DESC) = 1
)
SELECT patient_id,
       {cols}
FROM l GROUP BY patient_id
"""


LATEST_ATTRIBUTES_SQL = _latest_attributes_sql()


# --------------------------------------------------------------------------- scale score

BARTHEL_FORM = 50
BARTHEL_ITEMS = 10
BRADEN_FORM = 51
BRADEN_ITEMS = 6


def scale_totals(obs: DataFrame, form_id: int, n_items: int) -> DataFrame:
    """Per event: items answered (latest answer per item), loose total and strict total."""
    items = obs.filter((F.col("form_id") == form_id) & F.col("attribute_id").between(1, n_items))
    latest = items.groupBy("event_id", "attribute_id").agg(
        F.max_by("value_num", reading_order()).alias("v"), F.first("patient_id").alias("patient_id"))
    per_event = latest.groupBy("event_id").agg(
        F.first("patient_id").alias("patient_id"),
        F.count("v").cast("int").alias("n_items"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("loose_total"))
    return per_event.withColumn(
        "strict_total", F.when(F.col("n_items") == n_items, F.col("loose_total").cast("int")))


def scale_score(spark: SparkSession, root: str) -> DataFrame:
    """Barthel total per event from each item's latest answer, null unless all ten are answered."""
    return scale_totals(observations(spark, root), BARTHEL_FORM, BARTHEL_ITEMS)


SCALE_SCORE_SQL = """
WITH l AS (
  SELECT * FROM observations WHERE form_id = 50 AND attribute_id BETWEEN 1 AND 10
  QUALIFY row_number() OVER (PARTITION BY event_id, attribute_id
                             ORDER BY recorded_at DESC, seq DESC, observation_id DESC) = 1
), e AS (
  SELECT event_id, any_value(patient_id) AS patient_id, CAST(count(value_num) AS INTEGER) AS n_items,
         coalesce(sum(value_num), 0.0) AS loose_total
  FROM l GROUP BY event_id
)
SELECT event_id, patient_id, n_items, loose_total,
       CASE WHEN n_items = 10 THEN CAST(trunc(loose_total) AS INTEGER) END AS strict_total
FROM e
"""


# --------------------------------------------------------------------------- pivot

# Vital-sign attributes and their column names.
VITAL_SIGNS = [(1, "weight"), (2, "height"), (3, "systolic"), (4, "diastolic"), (5, "heart_rate"),
               (6, "saturation"), (7, "temperature")]


def pivot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Vital signs per event, one column per sign (greatest value, nulls ignored)."""
    vit = observations(spark, root).filter(F.col("family") == "SIGNO_VITAL")
    return vit.groupBy("event_id").agg(
        *[F.max(F.when(F.col("attribute_id") == a, F.col("value_num"))).alias(n) for a, n in VITAL_SIGNS])


PIVOT_ATTRIBUTES_SQL = "SELECT event_id, " + ", ".join(
    f"max(CASE WHEN attribute_id = {a} THEN value_num END) AS {n}" for a, n in VITAL_SIGNS) + \
    " FROM observations WHERE family = 'SIGNO_VITAL' GROUP BY event_id"


# --------------------------------------------------------------------------- profiles and exports

def null_profile_of(df: DataFrame) -> DataFrame:
    """Null count per column in one pass, returned as one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, n_nulls)", "_n AS n_rows") \
        .select("column_name", F.col("n_rows").cast("long"), F.col("n_nulls").cast("long"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the observation history (repeats included)."""
    return null_profile_of(observations(spark, root))


def _null_profile_sql() -> str:
    cols = ["observation_id", "event_id", "patient_id", "family", "form_id", "attribute_id", "attribute_name",
            "recorded_at", "seq", "value_text", "value_num"]
    parts = [f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_nulls FROM observations" for c in cols]
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Observation history in a total export order with each row's 1-based position.

    Rows are range-partitioned on the order, so partitions come back in order
    and each is sorted; positions are partition offsets plus in-partition
    positions (no single-task global window).
    """
    obs = distinct_observations(spark, root).select(
        "observation_id", "patient_id", "recorded_at", "seq", "attribute_id", "value_text")
    order = [F.col("patient_id").asc(), F.col("recorded_at").desc(), F.col("seq").asc(),
             F.col("observation_id").asc()]
    out = global_row_number(obs, order, "row_no")
    return out.select("row_no", "observation_id", "patient_id", "recorded_at", "seq", "attribute_id", "value_text")


SORT_ROWS_SQL = """
WITH o AS (SELECT DISTINCT observation_id, patient_id, recorded_at, seq, attribute_id, value_text FROM observations)
SELECT CAST(row_number() OVER (ORDER BY patient_id, recorded_at DESC, seq, observation_id) AS BIGINT) AS row_no,
       observation_id, patient_id, recorded_at, seq, attribute_id, value_text
FROM o ORDER BY row_no
"""


# --------------------------------------------------------------------------- cleaning

# Whole values read as missing: spreadsheet/pandas null words and the registry's code 300.
NULL_WORDS = ["nan", "NaN", "NAN", "None", "NaT", "", "300"]


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Observation text with null words and the code 300 turned into nulls, as whole values only."""
    obs = distinct_observations(spark, root)
    v = F.col("value_text")
    return obs.select("observation_id", "value_text",
                      F.when(~F.trim(v).isin(NULL_WORDS), v).alias("value_clean"))


NORMALIZE_NULLS_SQL = """
SELECT DISTINCT observation_id, value_text,
       CASE WHEN trim(value_text) IN ('nan', 'NaN', 'NAN', 'None', 'NaT', '', '300') THEN NULL ELSE value_text END
         AS value_clean
FROM observations
"""

NEXT_CONTROL_ATTRIBUTE = 45


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Next-control dates typed into forms, parsed from ISO or unpadded day/month/year."""
    obs = distinct_observations(spark, root).filter(F.col("attribute_id") == NEXT_CONTROL_ATTRIBUTE)
    d = iso_or_dmy_date("value_text")
    return obs.select("observation_id", "value_text", d.alias("control_date"), d.isNotNull().alias("is_valid"))


PARSE_DATES_SQL = """
WITH o AS (SELECT DISTINCT observation_id, value_text, trim(value_text) AS v FROM observations WHERE attribute_id = 45),
p AS (
  SELECT observation_id, value_text,
         coalesce(
           CASE WHEN regexp_full_match(v, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(v, '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_full_match(v, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(v, '%Y-%m-%d %H:%M:%S')::DATE END,
           CASE WHEN regexp_full_match(v, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(v, '%d/%m/%Y')::DATE END
         ) AS control_date
  FROM o
)
SELECT observation_id, value_text, control_date, control_date IS NOT NULL AS is_valid FROM p
"""

OXYGEN_HOURS_ATTRIBUTE = 21


def first_last_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in prescribed oxygen hours between a patient's first and last month, with a label."""
    obs = observations(spark, root).filter(F.col("attribute_id") == OXYGEN_HOURS_ATTRIBUTE)
    monthly = obs.groupBy("patient_id", F.trunc("recorded_at", "month").alias("month")).agg(
        F.max_by("value_num", reading_order()).alias("v"))
    per = monthly.groupBy("patient_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.min_by("v", "month").alias("first_hours"), F.max_by("v", "month").alias("last_hours"))
    first, last = F.col("first_hours"), F.col("last_hours")
    both = first.isNotNull() & last.isNotNull()
    label = (F.when(both & (first == last), "Sin cambios").when(both, "Ajuste en horas")
             .when(first.isNull() & last.isNull(), "En valoración")
             .when(first.isNotNull() & last.isNull(), "Suspensión de Oxígeno"))
    return per.select("patient_id", "first_month", "last_month", "first_hours", "last_hours",
                      F.when(both, last - first).alias("change"), label.alias("label"))


FIRST_LAST_CHANGE_SQL = """
WITH m AS (
  SELECT patient_id, date_trunc('month', recorded_at)::DATE AS month, value_num AS v FROM observations
  WHERE attribute_id = 21
  QUALIFY row_number() OVER (PARTITION BY patient_id, date_trunc('month', recorded_at)
                             ORDER BY recorded_at DESC, seq DESC, observation_id DESC) = 1
), p AS (
  SELECT patient_id, min(month) AS first_month, max(month) AS last_month FROM m GROUP BY patient_id
), j AS (
  SELECT p.*, f.v AS first_hours, l.v AS last_hours
  FROM p JOIN m f ON f.patient_id = p.patient_id AND f.month = p.first_month
         JOIN m l ON l.patient_id = p.patient_id AND l.month = p.last_month
)
SELECT patient_id, first_month, last_month, first_hours, last_hours,
       CASE WHEN first_hours IS NOT NULL AND last_hours IS NOT NULL THEN last_hours - first_hours END AS change,
       CASE WHEN first_hours IS NOT NULL AND last_hours IS NOT NULL AND first_hours = last_hours THEN 'Sin cambios'
            WHEN first_hours IS NOT NULL AND last_hours IS NOT NULL THEN 'Ajuste en horas'
            WHEN first_hours IS NULL AND last_hours IS NULL THEN 'En valoración'
            WHEN first_hours IS NOT NULL THEN 'Suspensión de Oxígeno' END AS label
FROM j
"""
