"""Reports kept as SQL text, run with named parameters."""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.sources.tables import read_table

REPORTS = Path(__file__).parent.parent / "reports"


def report_text(name: str) -> str:
    """The text of a report that comes with the library."""
    return (REPORTS / f"{name}.sql").read_text(encoding="utf-8")


def run_sql(spark: SparkSession, root: str, text: str, parameters: Mapping[str, object]) -> DataFrame:
    """Run a query over the tables under ``root``, which it names as they are called there.

    ``:name`` in the text stands for the parameter of that name: a text, number, date, time, or a list of these.  Spark binds parameters
    as values after it has read the text, so no value can change the report.  A parameter that is missing is an error.

    While the text is read, the tables that it names are temporary views of the session; a view of the same name gives way to them.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    there = {s.getPath().getName().removesuffix(".parquet") for s in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)}
    tables = sorted(there & set(re.findall(r"\w+", text)))
    for table in tables:
        read_table(spark, root, table).createOrReplaceTempView(table)
    try:
        return spark.sql(text, args={name: F.lit(value) for name, value in parameters.items()})
    finally:
        for table in tables:
            spark.catalog.dropTempView(table)
