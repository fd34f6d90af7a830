"""Registry dimensions: insurers, geography, sites and services as one tagged member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.text import null_if_empty
from caresight.operators.reshape import union_tagged
from caresight.plans import agendas
from caresight.sources.tables import read_table


def registry_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Members of the insurer, municipality, site and service dimensions, tagged by dimension.

    Insurers and municipalities come from the patient register (a
    municipality's parent is its two-digit department); sites are agenda
    labels resolved to offices; services are agenda service names with their
    canonical form.  Each member is one row per (dimension, code).
    """
    pat = read_table(spark, root, "patients")
    insurers = pat.select(null_if_empty(F.trim("insurer_code")).alias("code")).filter(F.col("code").isNotNull()) \
        .distinct().select("code", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("parent"))
    munis = pat.select(null_if_empty(F.trim("municipality_code")).alias("code")).filter(F.col("code").isNotNull()) \
        .distinct().select("code", F.lit(None).cast("string").alias("name"), F.substring("code", 1, 2).alias("parent"))
    sites = agendas.contains_join(spark, root).select(
        F.col("site_label").alias("code"), F.col("office_name").alias("name"),
        F.col("office_id").cast("string").alias("parent"))
    services = agendas.rewrite_services(spark, root).select(
        F.col("service_raw").alias("code"), F.col("service").alias("name"), F.lit(None).cast("string").alias("parent"))
    return union_tagged({"INSURER": insurers, "MUNICIPALITY": munis, "SITE": sites, "SERVICE": services},
                        tag="dimension").select("dimension", "code", "name", "parent")


REGISTRY_DIMENSIONS_SQL = """
SELECT 'INSURER' AS dimension, code, NULL::VARCHAR AS name, NULL::VARCHAR AS parent
FROM (SELECT DISTINCT nullif(trim(insurer_code), '') AS code FROM patients) WHERE code IS NOT NULL
UNION ALL
SELECT 'MUNICIPALITY', code, NULL, substr(code, 1, 2)
FROM (SELECT DISTINCT nullif(trim(municipality_code), '') AS code FROM patients) WHERE code IS NOT NULL
"""
