"""Service, therapy and pharmacy jobs compared with their SQL statements."""

import datetime as dt
import os

import pytest
from caresight.plans import services as s
from oracle import assert_same


def test_working_days_back(spark):
    from pyspark.sql import functions as F

    from caresight.functions.dates import working_days_back
    row = spark.range(1).select(working_days_back(F.lit(dt.date(2023, 3, 1)), 3).alias("d"),
                                working_days_back(F.lit(dt.date(2024, 6, 1)), 3).alias("e")).first()
    assert row.d == dt.date(2023, 2, 26)
    assert row.e == dt.date(2024, 5, 28)
