"""Daily pulls from a service that answers one request per day, landed before anything else reads them.

The range of days is a Spark data source with one partition per day, so days are fetched side by side.  A day that fails becomes a row
with its error instead of a failed job, and the next load asks for it again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from caresight.sources import sinks

PULLED = "fetched_for date, document string, error string"


class Day(InputPartition):
    """One day to fetch."""

    def __init__(self, day: dt.date):
        self.day = day


class DayReader(DataSourceReader):
    """Fetches each day in a task of its own."""

    def __init__(self, days: list[dt.date], fetch: Callable[[dt.date], str]):
        self.days, self.fetch = days, fetch

    def partitions(self) -> list[Day]:
        return [Day(day) for day in self.days]

    def read(self, partition: Day) -> Iterator[tuple]:
        day = partition.day
        try:
            documents = [(day, json.dumps(document, ensure_ascii=False), None) for document in json.loads(self.fetch(day) or "[]")]
        except Exception as fault:
            # whatever went wrong with this day must not stop the others
            documents = [(day, None, f"{type(fault).__name__}: {fault}")]
        # a day without documents was still fetched
        yield from documents or [(day, None, None)]


def read_days(spark: SparkSession, days: list[dt.date], fetch: Callable[[dt.date], str]) -> DataFrame:
    """A row per document of these days: ``fetched_for``, ``document`` (JSON text) and ``error``.

    ``fetch`` takes a day and returns a JSON array as text.  A day that fails has one row with the error, and an empty one has a row
    without document.  Every action on the result fetches the days again.
    """

    class Days(DataSource):
        @classmethod
        def name(cls) -> str:
            return "daily_pulls"

        def schema(self) -> str:
            return PULLED

        def reader(self, schema) -> DayReader:
            return DayReader(days, fetch)

    spark.dataSource.register(Days)
    return spark.read.format("daily_pulls").load()


def failed_days(spark: SparkSession, landing: str) -> list[dt.date]:
    """The days that failed and have not been fetched since."""
    pulls = sinks.read_current(spark, landing)
    return sorted(r[0] for r in pulls.filter("error is not null").select("fetched_for").distinct().collect()) if pulls else []


def land_days(spark: SparkSession, landing: str, start: dt.date, end: dt.date, fetch: Callable[[dt.date], str]) -> DataFrame:
    """Fetch ``start`` to ``end`` and all days that failed before, once each, and return the landed rows of these days.

    A day that succeeds replaces all that it had.  A day that fails keeps its documents and is marked with the error.
    """
    days = sorted({start + dt.timedelta(days=n) for n in range((end - start).days + 1)} | set(failed_days(spark, landing)))
    # the answers are written down first, as each look at the source would ask the service again
    sinks.write_version(read_days(spark, days, fetch), f"{landing}/answers")
    answers = sinks.read_current(spark, f"{landing}/answers")
    sinks.replace_groups(landing, answers, answers.filter("error is null").select("fetched_for"), split_by=["fetched_for"])
    return sinks.read_current(spark, landing).filter(F.col("fetched_for").isin(days))
