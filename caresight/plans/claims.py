"""Claims consultation files: nine of the seventeen headerless fields, distinct, with the provider code repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.numbers import whole_number
from caresight.sources.files import read_headerless

CLAIM_COLUMNS = ["invoice_no", "habilitation_code", "document_type", "document_number", "appointment_date",
                 "cups", "appointment_purpose", "diagnostic_code", "dx_type"]


def provider_code(raw: Column) -> tuple[Column, Column]:
    """The provider code in digits, and whether a spreadsheet had turned it into a number.

    Digits that such a number no longer shows are lost, so these codes are worth a look.
    """
    written = F.trim(raw)
    as_number = ~written.rlike(r"^\d*$") & whole_number(written).isNotNull()
    return F.when(as_number, whole_number(written)).otherwise(written), as_number


def claims_from(raw: DataFrame) -> DataFrame:
    """The nine kept fields of claim lines, repaired and deduplicated."""
    full, sci = provider_code(F.col("habilitation_code"))
    staged = raw.select(*[c for c in CLAIM_COLUMNS if c != "habilitation_code"],
                        full.alias("full_code"), sci.alias("expanded_code"))
    staged = staged.withColumn("habilitation_code", F.when(F.length("full_code") > 2,
                               F.expr("substr(full_code, 1, length(full_code) - 2)")))
    date = F.coalesce(F.try_to_date(F.trim("appointment_date"), "d/M/yyyy"),
                      F.try_to_date(F.trim("appointment_date"), "yyyy-MM-dd"))
    out = staged.select("invoice_no", "habilitation_code", "document_type",
                        F.regexp_replace(F.trim("document_number"), r"\.0+$", "").alias("document_number"),
                        date.alias("appointment_date"), "cups", "appointment_purpose", "diagnostic_code", "dx_type",
                        "expanded_code")
    return out.distinct()


def claims(spark: SparkSession, folder: str, pattern: str = "AC*") -> DataFrame:
    """Claims consultation files in ``folder`` matching ``pattern``."""
    return claims_from(read_headerless(spark, folder, pattern=pattern))
