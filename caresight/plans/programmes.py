"""Activity of the care programmes, collected in workbooks whose sheets are laid out in two ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.dates import iso_or_dmy_date
from caresight.functions.numbers import parse_percent
from caresight.functions.text import clean_label, squish
from caresight.sources.tables import read_table

# Sheets that don't report activity.
KINDS = {"CAPACIDAD": "CAPACITY", "ORDENES": "THERAPY ORDERS"}
SHEET = ["file_name", "sheet_name"]


def programme_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every quantity with its date, concept (the sheet), detail and site.

    Some sheets have a row per detail, with the columns DETALLE and CANTIDAD; the others have a column per detail, and the
    header names it.  A quantity cell is a row here either way, and absent cells give none.
    """
    cells = read_table(spark, root, "programme_cells")
    heads = cells.filter("row_idx = 0").select(*SHEET, "col_idx", squish("value").alias("head"))
    body = cells.filter("row_idx > 0").join(heads, [*SHEET, "col_idx"]).withColumn("name", clean_label("head"))
    cell = lambda *names: F.max(F.when(F.col("name").isin(*names), F.col("value")))
    quantity = ~F.col("name").isin("SEDE", "FECHA", "MES", "DETALLE")
    rows = body.groupBy(*SHEET, "row_idx").agg(
        cell("SEDE").alias("site"), cell("FECHA", "MES").alias("day"), cell("DETALLE").alias("detail"),
        F.collect_list(F.when(quantity, F.struct("head", "value"))).alias("quantities"))
    concept = clean_label("sheet_name")
    kind = F.coalesce(*[F.when(concept == sheet, F.lit(name)) for sheet, name in KINDS.items()], F.lit("ACTIVITY"))
    return rows.select("*", F.explode("quantities").alias("cell")).select(
        kind.alias("kind"), iso_or_dmy_date("day").alias("date"), concept.alias("concept"),
        clean_label(F.coalesce("detail", "cell.head")).alias("detail"), clean_label("site").alias("site"), parse_percent("cell.value").alias("quantity"))
