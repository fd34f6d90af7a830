"""Column helpers on small made-up values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from caresight.functions import dates, text


def _eval(spark, fn, values, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_text_cases_and_names(spark):
    assert _eval(spark, lambda c: text.normalize_category(c, "sentence"), ["  hOLA mundo "]) == ["Hola mundo"]
    assert _eval(spark, text.camel_name, ["Fecha de Cita"]) == ["fechaDeCita"]
    assert _eval(spark, lambda c: text.clip_text(c, 3, "right"), ["abcdef", "ab", None]) == ["def", "ab", None]
    assert _eval(spark, lambda c: text.fold_accents(c, "plain"), ["NIÑO ÁGIL"]) == ["NINO AGIL"]
    assert _eval(spark, lambda c: text.fold_accents(c, "keep"), ["NIÑO ÁGIL"]) == ["NIÑO AGIL"]


def test_join_text_modes(spark):
    df = spark.createDataFrame([("A", None, "C")], "a string, b string, c string")
    row = df.select(text.join_text(["a", "b", "c"], "strict").alias("s"),
                    text.join_text(["a", "b", "c"], "skip_nulls").alias("k"),
                    text.join_text(["a", "b", "c"], "empty").alias("e")).first()
    assert (row.s, row.k, row.e) == (None, "A C", "A  C")


def test_day_counts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(dates.elapsed_days("a", "b").alias("e"), dates.calendar_days("a", "b").alias("c")).first()
    assert (row.e, row.c) == (0, 1)


def test_ages_and_bands(spark):
    df = spark.createDataFrame([(dt.datetime(1950, 6, 15, 10, 59), dt.datetime(2024, 6, 15, 11, 1))],
                               "b timestamp_ntz, a timestamp_ntz")
    row = df.select(dates.age_years("b", "a").alias("age")).select(
        "age", dates.five_year_band(F.col("age")).alias("band")).first()
    assert (row.age, row.band) == (74, "70-74")
