"""Service quality: complaints, satisfaction surveys and visit counts as sent in by the sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caresight.functions.dates import iso_or_dmy_date
from caresight.functions.numbers import parse_age as age_in_years
from caresight.functions.text import clean_identifier, clean_label, null_if_empty, try_cast
from caresight.operators.windows import latest_per_key
from caresight.plans.workforce import audit_rows
from caresight.sources import sinks
from caresight.sources.tables import read_table


def _yes_no(c: str, yes: tuple[str, ...] = ("SI",), no: tuple[str, ...] = ("NO",)) -> Column:
    """True or false for these answers, whatever their case and accents; null for any other."""
    answer = clean_label(c)
    return F.when(answer.isin(*yes), True).when(answer.isin(*no), False)


def _once(forms: DataFrame) -> DataFrame:
    """Forms sent again under a new id count once, with their lowest id."""
    return forms.groupBy(*[c for c in forms.columns if c != "form_id"]).agg(F.min("form_id").alias("form_id"))


def complaints(forms: DataFrame) -> DataFrame:
    """Settled complaints: entries that name a channel and say whether the answer was on time and the fault was ours."""
    rows = forms.filter((F.col("form_kind") == "QUEJA") & (F.trim("channel") != ""))
    received, answered = iso_or_dmy_date("received_on"), iso_or_dmy_date("answered_on")
    clean = _once(rows.select(
        "form_id", "form_kind", clean_label("unit").alias("unit"), received.alias("day"), clean_identifier("document_number").alias("document_number"),
        clean_label("channel").alias("channel"), age_in_years("age_text").alias("age"), F.upper(F.trim("insurer_code")).alias("insurer_code"),
        clean_label("category").alias("category"), F.datediff(answered, received).alias("answer_days"),
        _yes_no("on_time", ("SI", "OPORTUNA"), ("NO", "NO OPORTUNA")).alias("on_time"), _yes_no("attributable").alias("attributable"),
        null_if_empty(F.trim("description")).alias("description")))
    return clean.filter("on_time is not null and attributable is not null")


def surveys(forms: DataFrame) -> DataFrame:
    """Satisfaction surveys with the minutes that they took."""
    seconds = F.unix_seconds(F.col("finished_at").cast("timestamp")) - F.unix_seconds(F.col("started_at").cast("timestamp"))
    return _once(forms.filter("form_kind = 'ENCUESTA'").select(
        "form_id", "form_kind", clean_label("unit").alias("unit"), clean_label("site").alias("site"), F.to_date("started_at").alias("day"), "started_at",
        clean_identifier("document_number").alias("document_number"), clean_label("care_rating").alias("care_rating"),
        _yes_no("recommends").alias("recommends"), F.when(seconds >= 0, F.round(seconds / 60, 1)).alias("minutes"))).drop("started_at")


def visit_counts(forms: DataFrame) -> DataFrame:
    """Visits per unit, site and month; a month that was sent again has its last count."""
    rows = forms.filter("form_kind = 'VISITAS'").select(
        "form_id", "form_kind", clean_label("unit").alias("unit"), clean_label("site").alias("site"), iso_or_dmy_date("month").alias("day"),
        try_cast(F.trim("visits"), "double").cast("long").alias("visits"))
    return latest_per_key(rows.filter("visits is not null"), ["unit", "site", "day"], [F.desc("form_id")])


def service_quality(spark: SparkSession, root: str) -> DataFrame:
    """Complaints, surveys and visit counts in one table; columns of the other kinds are null."""
    forms = read_table(spark, root, "care_forms")
    return complaints(forms).unionByName(surveys(forms), allowMissingColumns=True).unionByName(visit_counts(forms), allowMissingColumns=True)


def load_service_quality(spark: SparkSession, root: str, target: str, audit_target: str, as_of: dt.date) -> None:
    """Replace the target, and add a row to the audit that tells whether its newest form is late.

    The newest day is taken while the rows are written, so the audit needs no second look at them.
    """
    seen = Observation("service quality")
    sinks.write_version(service_quality(spark, root).observe(seen, F.max("day").alias("newest")), target, ["form_kind", "day"])
    newest = spark.createDataFrame([("service_quality", seen.get["newest"])], "process string, day date")
    sinks.write_append(audit_rows(newest.select("process", F.col("day").cast("timestamp_ntz").alias("data_date")), as_of), audit_target)


def parse_age(spark: SparkSession, root: str) -> DataFrame:
    """Ages written in complaint forms, in whole years; an age in months is 0."""
    return read_table(spark, root, "care_forms").filter("form_kind = 'QUEJA'").select("form_id", "age_text", age_in_years("age_text").alias("age"))
