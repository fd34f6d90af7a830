"""Ordered against delivered services: therapy fulfilment, measure matrices and presence flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.codes import dx_category
from caresight.sources.tables import read_table

# Therapy groups reported as measure columns: (column suffix, product service group).
MEASURE_GROUPS = [("tf", "TERAPIA FISICA"), ("tr", "TERAPIA RESPIRATORIA"), ("to", "TERAPIA OCUPACIONAL"),
                  ("tl", "TERAPIA DE LENGUAJE"), ("nursing", "ENFERMERIA")]


def measure_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per encounter, ordered and delivered quantities by therapy group as columns (absent = 0)."""
    return service_totals(spark, root, F.lit(True))


def service_totals(spark: SparkSession, root: str, wanted: Column) -> DataFrame:
    """The measure matrix of the service lines that satisfy ``wanted``.

    One scan and one aggregation of conditional sums replaces a subquery per
    measure; lines whose product is not in the catalogue count nowhere.
    """
    lines = read_table(spark, root, "service_lines").filter(wanted).select(
        "encounter_id", "line_kind", "product_code", "quantity", "quantity_done", "is_active")
    prod = read_table(spark, root, "products").select("product_code", "service_group")
    j = lines.join(prod, "product_code")
    aggs = []
    for name, group in MEASURE_GROUPS:
        hit = F.col("service_group") == group
        aggs.append(F.sum(F.when(hit & (F.col("line_kind") == "ORDENADO"), F.coalesce("quantity", F.lit(0))))
                    .alias(f"ordered_{name}"))
    for name, group in MEASURE_GROUPS:
        hit = (F.col("service_group") == group) & (F.col("line_kind") == "ENTREGADO") & F.col("is_active")
        aggs.append(F.sum(F.when(hit, F.col("quantity_done"))).alias(f"delivered_{name}"))
    sums = j.groupBy("encounter_id").agg(*aggs)
    enc = read_table(spark, root, "encounters").select("encounter_id")
    cols = [f"ordered_{n}" for n, _ in MEASURE_GROUPS] + [f"delivered_{n}" for n, _ in MEASURE_GROUPS]
    return enc.join(sums, "encounter_id", "left").select(
        "encounter_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def _measure_matrix_sql() -> str:
    ordered = [f"CAST(coalesce(sum(CASE WHEN p.service_group = '{g}' AND l.line_kind = 'ORDENADO' "
               f"THEN coalesce(l.quantity, 0) END), 0) AS BIGINT) AS ordered_{n}" for n, g in MEASURE_GROUPS]
    delivered = [f"CAST(coalesce(sum(CASE WHEN p.service_group = '{g}' AND l.line_kind = 'ENTREGADO' "
                 f"AND l.is_active THEN l.quantity_done END), 0) AS BIGINT) AS delivered_{n}"
                 for n, g in MEASURE_GROUPS]
    return ("SELECT n.encounter_id, " + ", ".join(ordered + delivered) +
            " FROM encounters n LEFT JOIN (service_lines l JOIN products p USING (product_code))"
            " ON l.encounter_id = n.encounter_id GROUP BY n.encounter_id")


MEASURE_MATRIX_SQL = _measure_matrix_sql()


def _mark(c):
    """'X' where a flag is set, else null."""
    return F.when(F.col(c), F.lit("X"))


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per clinical event: comorbidity flags from code ranges and whether nursing was ordered."""
    ev = read_table(spark, root, "clinical_events").select("event_id")
    cats = read_table(spark, root, "event_diagnoses").select("event_id", dx_category("diagnosis_code").alias("c"))
    flags = cats.groupBy("event_id").agg(
        F.bool_or(F.col("c").between("I10", "I15")).alias("_htn"),
        F.bool_or(F.col("c").between("E10", "E14")).alias("_dm"),
        F.bool_or(F.col("c") == "N18").alias("_ckd"))
    lines = read_table(spark, root, "service_lines").filter(F.col("line_kind") == "ORDENADO") \
        .select("event_id", "product_code")
    prod = read_table(spark, root, "products").select("product_code", "product_name")
    nursing = lines.join(prod, "product_code").filter(F.col("product_name").ilike("%enfermer_a%")) \
        .select("event_id").distinct().withColumn("_nurse", F.lit(True))
    j = ev.join(flags, "event_id", "left").join(nursing, "event_id", "left")
    return j.select("event_id", _mark("_htn").alias("hypertension"), _mark("_dm").alias("diabetes"),
                    _mark("_ckd").alias("kidney"),
                    F.when(F.col("_nurse"), "SI").otherwise("NO").alias("nursing_ordered"))


PRESENCE_FLAGS_SQL = """
WITH c AS (SELECT event_id, substr(replace(upper(trim(diagnosis_code)), '.', ''), 1, 3) AS c FROM event_diagnoses),
f AS (SELECT event_id, bool_or(c BETWEEN 'I10' AND 'I15') AS htn, bool_or(c BETWEEN 'E10' AND 'E14') AS dm,
             bool_or(c = 'N18') AS ckd FROM c GROUP BY event_id),
n AS (SELECT DISTINCT l.event_id FROM service_lines l JOIN products p USING (product_code)
      WHERE l.line_kind = 'ORDENADO' AND p.product_name ILIKE '%enfermer_a%')
SELECT e.event_id, CASE WHEN f.htn THEN 'X' END AS hypertension, CASE WHEN f.dm THEN 'X' END AS diabetes,
       CASE WHEN f.ckd THEN 'X' END AS kidney, CASE WHEN n.event_id IS NOT NULL THEN 'SI' ELSE 'NO' END AS nursing_ordered
FROM clinical_events e LEFT JOIN f USING (event_id) LEFT JOIN n ON n.event_id = e.event_id
"""

# Therapy disciplines: (code, product service group, clinical action id).
DISCIPLINES = [("TF", "TERAPIA FISICA", 104), ("TR", "TERAPIA RESPIRATORIA", 105),
               ("TO", "TERAPIA OCUPACIONAL", 106), ("TL", "TERAPIA DE LENGUAJE", 107)]


def _lookup(pairs, c):
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


def therapy_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Therapies ordered per month against sessions delivered the next month, with a clinician tally.

    The tally is built from one row per (group, clinician) -- bounded by the
    number of distinct clinicians -- so a hot patient never gathers its
    sessions in one list.
    """
    prod = read_table(spark, root, "products").select(
        "product_code", _lookup([(g, d) for d, g, _ in DISCIPLINES], F.col("service_group")).alias("discipline")) \
        .filter(F.col("discipline").isNotNull())
    ordered = (read_table(spark, root, "service_lines").filter(F.col("line_kind") == "ORDENADO")
               .join(prod, "product_code")
               .groupBy("patient_id", F.trunc("recorded_at", "month").alias("order_month"), "discipline")
               .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("ordered")))
    ev = read_table(spark, root, "clinical_events").select(
        "event_id", "patient_id", "professional_id", "recorded_at",
        _lookup([(a, d) for d, _, a in DISCIPLINES], F.col("action_id")).alias("discipline")) \
        .filter(F.col("discipline").isNotNull()) \
        .withColumn("order_month", F.add_months(F.trunc("recorded_at", "month"), -1))
    keys = ["patient_id", "order_month", "discipline"]
    delivered = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered"))
    pro = read_table(spark, root, "professionals").select("professional_id", F.trim("full_name").alias("name"))
    per_name = ev.join(pro, "professional_id").groupBy(*keys, "name").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("recorded_at", "event_id")).alias("first"))
    tally = per_name.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("first", "name", "n"))).alias("_t")).select(
        *keys, F.array_join(F.transform("_t", lambda s: F.concat(s["name"], F.lit(" ("), s["n"].cast("string"),
                                                                   F.lit(")"))), " - ").alias("clinicians"))
    return (ordered.join(delivered, keys, "left").join(tally, keys, "left")
            .select(*keys, "ordered", F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                    "clinicians"))


THERAPY_FULFILMENT_SQL = """
WITH d(discipline, grp, action) AS (VALUES ('TF', 'TERAPIA FISICA', 104), ('TR', 'TERAPIA RESPIRATORIA', 105),
                                           ('TO', 'TERAPIA OCUPACIONAL', 106), ('TL', 'TERAPIA DE LENGUAJE', 107)),
o AS (
  SELECT l.patient_id, date_trunc('month', l.recorded_at)::DATE AS order_month, d.discipline,
         CAST(sum(coalesce(l.quantity, 0)) AS BIGINT) AS ordered
  FROM service_lines l JOIN products p USING (product_code) JOIN d ON d.grp = p.service_group
  WHERE l.line_kind = 'ORDENADO' GROUP BY ALL
), e AS (
  SELECT e.*, d.discipline, CAST(date_trunc('month', e.recorded_at) - INTERVAL 1 MONTH AS DATE) AS order_month
  FROM clinical_events e JOIN d ON d.action = e.action_id
), dl AS (SELECT patient_id, order_month, discipline, count(*) AS delivered FROM e GROUP BY ALL),
pn AS (
  SELECT e.patient_id, e.order_month, e.discipline, trim(p.full_name) AS name, count(*) AS n,
         min(e.recorded_at) AS first_at, arg_min(e.event_id, (e.recorded_at, e.event_id)) AS first_id
  FROM e JOIN professionals p ON p.professional_id = e.professional_id GROUP BY ALL
), t AS (
  SELECT patient_id, order_month, discipline,
         string_agg(name || ' (' || n || ')', ' - ' ORDER BY first_at, first_id) AS clinicians
  FROM pn GROUP BY ALL
)
SELECT o.patient_id, o.order_month, o.discipline, o.ordered, CAST(coalesce(dl.delivered, 0) AS BIGINT) AS delivered,
       t.clinicians
FROM o LEFT JOIN dl USING (patient_id, order_month, discipline) LEFT JOIN t USING (patient_id, order_month, discipline)
"""
