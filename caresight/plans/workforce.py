"""Workforce: monthly headcount, hires and exits by contract kind, and the freshness audit."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.sources import sinks
from caresight.sources.tables import read_table


def workforce(spark: SparkSession, root: str) -> DataFrame:
    """Monthly headcount, hires and exits per contract kind from the staff roster.

    Headcount is a running balance: +1 in the month of hire and -1 in the
    month by whose end the person has both been hired and left.  Months come
    from a per-kind sequence between the roster's first and last month, so no
    cross join is needed.
    """
    staff = read_table(spark, root, "professionals").filter(F.col("hire_date").isNotNull()) \
        .select("contract_kind", "hire_date", "exit_date")
    hire_m = F.trunc("hire_date", "month")
    exit_m = F.trunc("exit_date", "month")
    gone_m = F.trunc(F.greatest("hire_date", "exit_date"), "month")
    events = staff.select("contract_kind", F.explode(F.array(
        F.struct(hire_m.alias("month"), F.lit(1).alias("d_head"), F.lit(1).alias("hire"), F.lit(0).alias("exit")),
        F.when(F.col("exit_date").isNotNull(), F.struct(gone_m.alias("month"), F.lit(-1).alias("d_head"),
                                                        F.lit(0).alias("hire"), F.lit(0).alias("exit"))),
        F.when(F.col("exit_date").isNotNull(), F.struct(exit_m.alias("month"), F.lit(0).alias("d_head"),
                                                        F.lit(0).alias("hire"), F.lit(1).alias("exit"))),
    )).alias("e")).filter(F.col("e").isNotNull()).select("contract_kind", "e.*")
    monthly = events.groupBy("contract_kind", "month").agg(
        F.sum("d_head").alias("d_head"), F.sum("hire").alias("hires"), F.sum("exit").alias("exits"))
    kinds = staff.groupBy("contract_kind").agg(
        F.min(hire_m).alias("lo"), F.max(F.greatest(hire_m, F.coalesce(exit_m, hire_m))).alias("hi"))
    everything = Window.partitionBy(F.lit(1))
    bounds = kinds.select("contract_kind", F.min("lo").over(everything).alias("lo"),
                          F.max("hi").over(everything).alias("hi"))
    spine = bounds.select("contract_kind", F.explode(F.sequence(
        "lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    j = spine.join(monthly, ["contract_kind", "month"], "left")
    running = Window.partitionBy("contract_kind").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("month", "contract_kind",
                    F.sum(F.coalesce("d_head", F.lit(0))).over(running).cast("long").alias("headcount"),
                    F.coalesce("hires", F.lit(0)).cast("long").alias("hires"),
                    F.coalesce("exits", F.lit(0)).cast("long").alias("exits"))


WORKFORCE_SQL = """
WITH s AS (SELECT * FROM professionals WHERE hire_date IS NOT NULL),
b AS (SELECT date_trunc('month', min(hire_date))::DATE AS lo,
             date_trunc('month', greatest(max(hire_date), coalesce(max(exit_date), max(hire_date))))::DATE AS hi FROM s),
m AS (SELECT CAST(g AS DATE) AS month FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g)),
k AS (SELECT DISTINCT contract_kind FROM s)
SELECT m.month, k.contract_kind,
       CAST((SELECT count(*) FROM s WHERE s.contract_kind = k.contract_kind
             AND s.hire_date <= last_day(m.month)
             AND (s.exit_date IS NULL OR s.exit_date > last_day(m.month))) AS BIGINT) AS headcount,
       CAST((SELECT count(*) FROM s WHERE s.contract_kind = k.contract_kind
             AND date_trunc('month', s.hire_date) = m.month) AS BIGINT) AS hires,
       CAST((SELECT count(*) FROM s WHERE s.contract_kind = k.contract_kind
             AND date_trunc('month', s.exit_date) = m.month) AS BIGINT) AS exits
FROM m CROSS JOIN k
"""


# Source tables checked for freshness and the time column that dates their rows.
FRESHNESS_SOURCES = [("observations", "recorded_at"), ("clinical_events", "recorded_at"),
                     ("appointments", "extracted_at"), ("service_lines", "recorded_at")]


def audit_rows(newest: DataFrame, as_of: dt.date) -> DataFrame:
    """An audit row for each process and its newest record (``data_date``): late if that is older than as_of minus one day."""
    cutoff = F.lit(dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    late = F.col("data_date").isNull() | (F.col("data_date") < cutoff)
    return newest.select("process", "data_date",
                         F.when(late, "Desactualizado").otherwise("Actualizado").alias("event"),
                         F.concat(F.lit("Newest record of "), F.col("process")).alias("description"),
                         F.lit(as_of).alias("checked_on"))


def freshness_audit(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 15)) -> DataFrame:
    """One audit row per source: its newest record and whether it is older than as_of minus one day."""
    frames = [read_table(spark, root, table).agg(F.max(col).alias("data_date")).select(F.lit(table).alias("process"), "data_date")
              for table, col in FRESHNESS_SOURCES]
    return audit_rows(reduce(DataFrame.unionByName, frames), as_of)


def append_freshness_audit(spark: SparkSession, root: str, audit_target: str, as_of: dt.date) -> list[str]:
    return sinks.write_append(freshness_audit(spark, root, as_of), audit_target)


FRESHNESS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS process, max({c}) AS data_date,
       CASE WHEN max({c}) IS NULL OR max({c}) < TIMESTAMP '2025-01-14 00:00:00' THEN 'Desactualizado'
            ELSE 'Actualizado' END AS event,
       'Newest record of {t}' AS description, DATE '2025-01-15' AS checked_on FROM {t}"""
    for t, c in FRESHNESS_SOURCES)
