"""Named source tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def latest_extract(appointments: DataFrame) -> DataFrame:
    """One row per appointment from its latest extraction.

    Appointments are extracted repeatedly; rows of the same appointment and
    extraction instant are copies, so any one of them stands for all.  The
    ``row_number() == 1`` filter is planned as a map-side group limit before the
    shuffle, so repeated extractions are thinned before they move.
    """
    w = Window.partitionBy("appointment_id").orderBy(F.col("extracted_at").desc())
    return (appointments.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def appointments(spark: SparkSession, root: str) -> DataFrame:
    """The appointments table reduced to each appointment's latest extraction."""
    return latest_extract(read_table(spark, root, "appointments"))
