"""Clinician fee jobs: the tariff in force for each appointment and dated price lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.operators.windows import latest_per_key
from caresight.session import checkpoint_dir
from caresight.sources import sinks
from caresight.sources.tables import appointments, read_table

# Tariff calculation forms and their report labels.
PAYMENT_KINDS = {"T": "Minutos", "V": "Valor", "P": "Porcentaje"}


def payment_kind(c):
    m = F.create_map(*[x for k, v in PAYMENT_KINDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


def effective_join(facts: DataFrame, rates: DataFrame, key: str, ts: str, fact_id: str) -> DataFrame:
    """Each fact with the rate whose inclusive interval contains ``ts``; latest recorded wins.

    An equi-join on ``key`` with the interval as a residual condition (never a
    cross join), then the newest ``date_record`` (ties: highest ``tariff_id``)
    per fact.  Facts without a rate are kept with null rate columns.
    """
    r = rates.select(F.col(key).alias("_rk"), "tariff_id", "date_begin", "date_end", "date_record",
                     "calculate_form", "value")
    cond = ((F.col(key) == F.col("_rk")) & (F.col("date_begin") <= F.col(ts))
            & (F.col(ts) <= F.col("date_end")))
    j = facts.join(r, cond, "left")
    return latest_per_key(j, fact_id, [F.col("date_record").desc_nulls_last(),
                                       F.col("tariff_id").desc_nulls_last()]).drop("_rk")


def clinician_fee_rows(spark: SparkSession, root: str) -> DataFrame:
    appt = appointments(spark, root).select("appointment_id", "professional_id", "appointment_at", "exam_name")
    return effective_join(appt, read_table(spark, root, "tariffs"), "professional_id", "appointment_at",
                          "appointment_id")


def clinician_fees(spark: SparkSession, root: str) -> DataFrame:
    """Tariff in force for each appointment's professional at the appointment time."""
    rows = clinician_fee_rows(spark, root)
    return rows.select("appointment_id", "professional_id", "appointment_at", "tariff_id",
                       payment_kind(F.col("calculate_form")).alias("payment_kind"),
                       F.col("value").cast("decimal(18,2)").alias("rate"),
                       F.col("date_record").alias("rate_recorded_at"))


def load_clinician_fees(spark: SparkSession, root: str, target: str, home_target: str):
    """Replace the fee target and copy home-visit rows (exam names with 'domiciliaria') to a second one."""
    rows = clinician_fee_rows(spark, root)
    out = rows.select("appointment_id", "professional_id", "appointment_at", "tariff_id",
                      payment_kind(F.col("calculate_form")).alias("payment_kind"),
                      F.col("value").alias("rate"), F.col("date_record").alias("rate_recorded_at"),
                      F.lower("exam_name").contains("domiciliaria").alias("_home"))
    main = sinks.write_replace(out.drop("_home"), target, allow_empty=True)
    home = sinks.replicate(out.filter("_home").drop("_home"), F.lit(True), home_target)
    return main, home


CLINICIAN_FEES_SQL = """
WITH appt AS (
  SELECT * FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY extracted_at DESC) = 1
), j AS (
  SELECT a.appointment_id, a.professional_id, a.appointment_at, t.tariff_id, t.calculate_form, t.value,
         t.date_record
  FROM appt a LEFT JOIN tariffs t
    ON t.professional_id = a.professional_id AND t.date_begin <= a.appointment_at AND a.appointment_at <= t.date_end
  QUALIFY row_number() OVER (PARTITION BY a.appointment_id
                             ORDER BY t.date_record DESC NULLS LAST, t.tariff_id DESC NULLS LAST) = 1
)
SELECT appointment_id, professional_id, appointment_at, tariff_id,
       CASE calculate_form WHEN 'T' THEN 'Minutos' WHEN 'V' THEN 'Valor' WHEN 'P' THEN 'Porcentaje' END
         AS payment_kind,
       CAST(value AS DECIMAL(18,2)) AS rate, date_record AS rate_recorded_at
FROM j
"""


def fee_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per clinician: attended appointments valued at the tariff in force at each one.

    A tariff per minute pays for the appointment's minutes, and one per visit pays once.  Percentages need a price that
    appointments lack: they add nothing and are counted, as are appointments without a tariff.
    """
    attended = appointments(spark, root).filter("state = 'Asistida'").select(
        "appointment_id", "professional_id", "appointment_at", (F.col("slot_minutes") * F.col("slot_count")).cast("long").alias("minutes"))
    rows = effective_join(attended, read_table(spark, root, "tariffs"), "professional_id", "appointment_at", "appointment_id")
    kind, rate = payment_kind(F.col("calculate_form")), F.col("value").cast("decimal(18,2)")
    fee = F.when(kind == "Minutos", rate * F.col("minutes").cast("decimal(9,0)")).when(kind == "Valor", rate)
    priced = F.col("tariff_id").isNotNull()
    return rows.groupBy("professional_id", F.trunc("appointment_at", "month").alias("month")).agg(
        F.count("*").alias("n_attended"), F.sum("minutes").alias("minutes"),
        F.coalesce(F.sum(fee), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.count_if(priced & ~F.coalesce(kind.isin("Minutos", "Valor"), F.lit(False))).alias("n_other"), F.count_if(~priced).alias("n_unpriced"))


FEE_STATEMENT_SQL = """
WITH a AS (
  SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY extracted_at DESC) = 1
), j AS (
  SELECT a.*, t.tariff_id, t.calculate_form AS form, t.value FROM a LEFT JOIN tariffs t
    ON t.professional_id = a.professional_id AND a.appointment_at BETWEEN t.date_begin AND t.date_end
  WHERE a.state = 'Asistida'
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY t.date_record DESC NULLS LAST, t.tariff_id DESC NULLS LAST) = 1
)
SELECT professional_id, CAST(date_trunc('month', appointment_at) AS DATE) AS month, count(*) AS n_attended,
       sum(slot_minutes * slot_count) AS minutes,
       coalesce(sum(CASE form WHEN 'T' THEN value * slot_minutes * slot_count WHEN 'V' THEN value END), 0) AS amount,
       count(*) FILTER (tariff_id IS NOT NULL AND coalesce(form NOT IN ('T', 'V'), true)) AS n_other,
       count(*) FILTER (tariff_id IS NULL) AS n_unpriced
FROM j GROUP BY ALL
"""


def price_lists(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 6, 30)) -> DataFrame:
    """Staff tariff list in force at ``as_of``: one rate per professional, with name and specialty."""
    t = read_table(spark, root, "tariffs")
    at = F.lit(as_of).cast("timestamp_ntz")
    live = t.filter((F.col("date_begin") <= at) & (at <= F.col("date_end")))
    best = latest_per_key(live, "professional_id", [F.col("date_record").desc(), F.col("tariff_id").desc()])
    pro = read_table(spark, root, "professionals").select("professional_id", F.trim("full_name").alias("full_name"),
                                                         "specialty")
    return best.join(pro, "professional_id", "left").select(
        "professional_id", "full_name", "specialty", "tariff_id",
        payment_kind(F.col("calculate_form")).alias("payment_kind"),
        F.col("value").cast("decimal(18,2)").alias("rate"))


PRICE_LISTS_SQL = """
WITH b AS (
  SELECT * FROM tariffs
  WHERE date_begin <= TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00' <= date_end
  QUALIFY row_number() OVER (PARTITION BY professional_id ORDER BY date_record DESC, tariff_id DESC) = 1
)
SELECT b.professional_id, trim(p.full_name) AS full_name, p.specialty, b.tariff_id,
       CASE b.calculate_form WHEN 'T' THEN 'Minutos' WHEN 'V' THEN 'Valor' WHEN 'P' THEN 'Porcentaje' END
         AS payment_kind,
       CAST(b.value AS DECIMAL(18,2)) AS rate
FROM b LEFT JOIN professionals p USING (professional_id)
"""


def primary_care_fees(spark: SparkSession, root: str) -> DataFrame:
    """Site bookings resolved to clinician, contract kind, site, product, payroll flag and rate.

    Each lookup works on distinct values (written names, site labels,
    service pairs) and is joined back by key, so the pattern matching cost
    grows with the number of distinct spellings, not with the bookings.
    The bookings are put together from their cells once, for all lookups.
    """
    from caresight.functions.dates import flexible_timestamp
    from caresight.plans import agendas

    checkpoint_dir(spark)
    bookings = agendas.agenda_rows(spark, root).checkpoint()
    rows = bookings.select(
        F.trim("id").cast("long").alias("booking_id"), F.trim("professional").alias("written_name"),
        F.trim("site").alias("site_label"), flexible_timestamp("start_date").alias("start_at"))
    written = lambda name: rows.select(name).filter(F.col(name) != "").distinct()
    names = agendas.match_names(written("written_name"), read_table(spark, root, "professionals")).select("written_name", "professional_id")
    sites = agendas.match_sites(spark, written("site_label")).select("site_label", "office_id")
    products = agendas.product_codes(spark, root, bookings).select("booking_id", "product_code",
                                                           F.col("source").alias("product_source"))
    staff = read_table(spark, root, "professionals").select("professional_id", "contract_kind", "hire_date",
                                                           "exit_date")
    j = (rows.join(names, "written_name", "left").join(sites, "site_label", "left")
         .join(products, "booking_id", "left").join(staff, "professional_id", "left"))
    d = F.to_date("start_at")
    inside = (F.col("hire_date") <= d) & (F.col("exit_date").isNull() | (d <= F.col("exit_date")))
    payroll = (F.when(F.col("hire_date").isNull(), None)
               .when((F.col("contract_kind") == "NOMINA") & inside, "SI").otherwise("NO"))
    rated = effective_join(j.withColumn("payroll", payroll), read_table(spark, root, "tariffs"),
                           "professional_id", "start_at", "booking_id")
    return rated.select("booking_id", "written_name", "professional_id", "contract_kind", "site_label",
                        "office_id", "product_code", "product_source", "start_at", "payroll", "tariff_id",
                        payment_kind(F.col("calculate_form")).alias("payment_kind"),
                        F.col("value").cast("decimal(18,2)").alias("rate"))
