"""Observations put together again from the exports of many months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caresight.sources.exports import read_delimited
from caresight.sources.files import with_file_token

OBSERVATION_COLUMNS = {"observation_id": "long", "event_id": "long", "patient_id": "long", "attribute_id": "int", "attribute_name": "string",
                       "recorded_at": "timestamp_ntz", "value_num": "double"}


def combine_exports(spark: SparkSession, folder: str, malformed_target: str | None = None) -> DataFrame:
    """All exported observations, with the family that the name of their file gives (``observations-FAMILY-...``).

    Malformed lines are written to ``malformed_target``, if given, with the name of their file.
    """
    rows, malformed = read_delimited(spark, folder, OBSERVATION_COLUMNS, "observations-*.csv")
    if malformed_target:
        malformed.write.mode("append").parquet(malformed_target)
    named = with_file_token(rows, "-", 2, out="family")
    return named.select("observation_id", "event_id", "patient_id", "family", "attribute_id", "attribute_name", "recorded_at", "value_num")
