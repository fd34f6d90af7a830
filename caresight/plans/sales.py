"""Sales opportunities from the commercial tracking sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.dates import iso_or_dmy_date
from caresight.functions.numbers import parse_amount, parse_decimal_comma
from caresight.functions.text import clean_label, squish
from caresight.operators import reshape
from caresight.sources.tables import read_table

PHASES = range(1, 8)


def _whole(c: str) -> Column:
    return parse_decimal_comma(c).cast("int")


def opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Typed opportunities; text that is no number or date is null."""
    return read_table(spark, root, "opportunities").select(
        "opportunity_id", F.regexp_replace(F.regexp_replace("tax_id", r"\s*-\s*\d\s*$", ""), r"\D", "").alias("tax_id"),
        clean_label("company").alias("company"), squish("opportunity_name").alias("opportunity_name"), parse_amount("monthly_value").alias("monthly_value"),
        _whole("months").alias("months"), clean_label("phase").alias("phase"), clean_label("status").alias("status"), clean_label("owner").alias("owner"),
        iso_or_dmy_date("date_start").alias("date_start"), iso_or_dmy_date("date_closed").alias("date_closed"), *[_whole(f"days_{k}").alias(f"days_{k}") for k in PHASES])


def phase_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per opportunity and phase, the day on which the phase really ended and the day planned for that."""
    return reshape.phase_timeline(opportunities(spark, root), "date_start", [f"days_{k}" for k in PHASES], "opportunity_id")


def sales_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """One row per opportunity, with the value of its whole term and the planned and real end of every phase."""
    rows = opportunities(spark, root)
    ends = reshape.phase_ends("date_start", [f"days_{k}" for k in PHASES])
    rows = rows.withColumn("total_value", (F.col("monthly_value") * F.col("months")).cast("decimal(28,2)")).withColumn("_ends", ends)
    return rows.select("*", *[F.col("_ends")[k - 1][end].alias(f"{end}_{k}") for k in PHASES for end in ("planned_end", "real_end")]).drop(
        "_ends", *[f"days_{k}" for k in PHASES])
