"""Insured population by region and month from monthly registry files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.text import try_cast
from caresight.sources.exports import read_delimited

# Year and month of a registry file, taken from its path (such as .../period=2024-06/...).
PERIOD_IN_PATH = r"(\d{4})[-_](\d{2})"


def previous_month(as_of: dt.date) -> dt.date:
    first = dt.date(as_of.year, as_of.month, 1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def market_segments(spark: SparkSession, folder: str, as_of: dt.date | None = None, month: dt.date | None = None,
                    pattern: str = "*.csv") -> DataFrame:
    """Affiliates per department, municipality and insurer for one month (default: the month before ``as_of``).

    Registry files matching ``pattern`` bind by column name, however their layouts differ.
    """
    month = month or previous_month(as_of or dt.date.today())
    raw, _ = read_delimited(spark, folder, dict.fromkeys(["departamento", "codigo_municipio", "eps", "afiliados"], "string"), pattern)
    path = F.col("source_path")
    with_month = raw.withColumn("month", F.make_date(
        try_cast(F.regexp_extract(path, PERIOD_IN_PATH, 1), "int"),
        try_cast(F.regexp_extract(path, PERIOD_IN_PATH, 2), "int"), F.lit(1)))
    rows = with_month.filter(F.col("month") == F.lit(month))
    return rows.groupBy("month", F.trim("departamento").alias("department"),
                        F.trim("codigo_municipio").alias("municipality"), F.trim("eps").alias("insurer")).agg(
        F.sum(try_cast(F.trim("afiliados"), "long")).alias("affiliates"))
