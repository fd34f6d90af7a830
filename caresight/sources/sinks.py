"""Warehouse targets made of parts, with a manifest that says which folders hold each part.

A target may be split by columns: by month for dates and times, by value for others.  A change writes new folders for the parts that
it touches and then a new manifest, which takes effect in one step.  So a reload of a week writes a month or two, readers never see
half a change, and an interrupted load changes nothing.  Folders that no manifest names any more are left for the operator to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

PART = "_part"


@dataclass
class Manifest:
    """One version of a target: its columns, what splits it, and the folders of each part."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    split_by: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)


def _path(spark: SparkSession, *names: str):
    return spark._jvm.org.apache.hadoop.fs.Path("/".join(names))


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def manifest(spark: SparkSession, target: str) -> Manifest | None:
    """The target's current version; None if it doesn't exist yet."""
    folder = _path(spark, target, "_manifests")
    fs = _file_system(spark, folder)
    if not fs.exists(folder):
        return None
    numbers = [int(s.getPath().getName()[:-5]) for s in fs.listStatus(folder) if s.getPath().getName()[:-5].isdigit()]
    if not numbers:
        return None
    stream = fs.open(_path(spark, target, "_manifests", f"{max(numbers):08d}.json"))
    try:
        found = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Manifest(max(numbers), StructType.fromJson(found["schema"]), found["split_by"], found["parts"])


def _commit(spark: SparkSession, target: str, new: Manifest) -> None:
    """Make ``new`` the current version.  Of two loads that began with the same version, the second one fails."""
    jvm = spark._jvm
    text = json.dumps({"schema": new.schema.jsonValue(), "split_by": new.split_by, "parts": new.parts})
    written = _path(spark, target, "_manifests", f".{uuid.uuid4().hex}")
    stream = _file_system(spark, written).create(written)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(written.toUri(), spark._jsc.hadoopConfiguration())
    never_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(written, _path(spark, target, "_manifests", f"{new.number:08d}.json"), never_overwrite)


def _part_of(schema: StructType, split_by: Sequence[str]) -> Column:
    """The part that a row belongs to, such as ``2024-03`` or ``ESCALA 2024-03``."""
    monthly = (DateType, TimestampType, TimestampNTZType)
    return F.concat_ws(" ", *[F.coalesce(F.date_format(c, "yyyy-MM") if isinstance(schema[c].dataType, monthly)
                                         else F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("-")) for c in split_by])


def _read(spark: SparkSession, target: str, state: Manifest, parts: Iterable[str]) -> DataFrame:
    folders = [f"{target}/{folder}" for part in parts for folder in state.parts[part]]
    return spark.read.schema(state.schema).parquet(*folders) if folders else spark.createDataFrame([], state.schema)


def read_current(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame | None:
    """The target's current rows, or an empty frame of ``schema`` (None without one)."""
    state = manifest(spark, target)
    if state is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return _read(spark, target, state, state.parts)


def _replace(df: DataFrame, target: str, state: Manifest, dropped: Iterable[str]) -> list[str]:
    """Write ``df`` and let it take the place of the ``dropped`` parts.  Its rows of other parts are added to those.

    Returns the parts written.  Columns that the target lacks are added to it, and missing ones are null.
    """
    spark = df.sparkSession
    old = {f.name: f for f in state.schema}
    df = df.select(*[F.col(c).cast(old[c].dataType).alias(c) if c in old else F.col(c) for c in df.columns])
    schema = StructType([*state.schema, *[f for f in df.schema if f.name not in old]])
    folder = f"data/{uuid.uuid4().hex}"
    if state.split_by:
        # large parts are written by several tasks, small ones by one
        rows = df.withColumn(PART, _part_of(df.schema, state.split_by)).hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(f"{target}/{folder}")
        root = _path(spark, target, folder)
        names = [s.getPath().getName() for s in _file_system(spark, root).listStatus(root) if s.isDirectory()]
        written = {unquote(n.removeprefix(f"{PART}=")): f"{folder}/{n}" for n in names if n.startswith(f"{PART}=")}
    else:
        df.write.parquet(f"{target}/{folder}")
        written = {"": folder}
    dropped = set(dropped)
    parts = {part: list(folders) for part, folders in state.parts.items() if part not in dropped}
    for part, place in written.items():
        parts.setdefault(part, []).append(place)
    _commit(spark, target, Manifest(state.number + 1, schema, state.split_by, parts))
    return sorted(written)


def write_version(df: DataFrame, target: str, split_by: Sequence[str] = ()) -> list[str]:
    """Write all of the target anew, and split it by these columns."""
    state = manifest(df.sparkSession, target)
    return _replace(df, target, Manifest(state.number if state else 0, split_by=list(split_by)), [])


def write_replace(df: DataFrame, target: str, allow_empty: bool = False) -> list[str] | None:
    """Replace the target's rows with ``df``.

    An empty input leaves the target untouched unless ``allow_empty`` is set,
    so a failed or empty extract cannot wipe a table.
    """
    if not allow_empty and df.isEmpty():
        return None
    return write_version(df, target)


def write_append(df: DataFrame, target: str) -> list[str]:
    """Add ``df`` (by name) to a target; only the new rows are written."""
    return _replace(df, target, manifest(df.sparkSession, target) or Manifest(), [])


def _months(state: Manifest, ts: str, lo: dt.date, hi: dt.date | None) -> list[str]:
    """The parts that may hold rows of the window; all of them if the target is split otherwise."""
    if state.split_by != [ts]:
        return list(state.parts)
    last = f"{hi - dt.timedelta(microseconds=1) if isinstance(hi, dt.datetime) else hi - dt.timedelta(days=1):%Y-%m}" if hi else None
    return [p for p in state.parts if p != "-" and p >= f"{lo:%Y-%m}" and (last is None or p <= last)]


def _inside(ts: str, lo: dt.date, hi: dt.date | None) -> Column:
    inside = F.col(ts) >= F.lit(lo).cast("timestamp_ntz")
    return F.coalesce(inside & (F.col(ts) < F.lit(hi).cast("timestamp_ntz")) if hi else inside, F.lit(False))


def read_window(spark: SparkSession, target: str, ts: str, lo: dt.date, hi: dt.date | None = None) -> DataFrame:
    """Rows of an existing target with ``lo <= ts < hi``, read from the parts that may hold them."""
    state = manifest(spark, target)
    return _read(spark, target, state, _months(state, ts, lo, hi)).filter(_inside(ts, lo, hi))


def replace_window(target: str, df: DataFrame, ts: str, lo: dt.date, hi: dt.date | None = None) -> list[str]:
    """Delete target rows with ``lo <= ts`` (and ``ts < hi`` when given), then add ``df``; rows outside the window stay.

    A target that doesn't exist yet is split by the months of ``ts``, and then only the months of the window are written.
    """
    spark = df.sparkSession
    state = manifest(spark, target)
    if state is None:
        return write_version(df, target, [ts])
    touched = _months(state, ts, lo, hi)
    kept = _read(spark, target, state, touched).filter(~_inside(ts, lo, hi))
    return _replace(kept.unionByName(df, allowMissingColumns=True), target, state, touched)


def _parts_with(spark: SparkSession, target: str, state: Manifest, keys: DataFrame) -> list[str]:
    """The parts that hold a row with one of these keys: a list no longer than that of all parts."""
    if not state.split_by:
        return list(state.parts)
    rows = _read(spark, target, state, state.parts).withColumn(PART, _part_of(state.schema, state.split_by))
    return [r[0] for r in rows.join(keys, keys.columns, "left_semi").select(PART).distinct().collect()]


def update_by_key(target: str, changes: DataFrame, keys: list[str], cols: list[str], split_by: Sequence[str] = ()) -> list[str]:
    """Set ``cols`` from ``changes`` on target rows with matching ``keys``; other rows stay.

    Of several changes to one key the largest counts.  A target that doesn't exist yet begins with the changes, split by ``split_by``.
    """
    spark = changes.sparkSession
    changes = changes.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_new")).select(*keys, "_new")
    state = manifest(spark, target)
    if state is None:
        return write_version(changes.select(*keys, "_new.*"), target, split_by)
    touched = _parts_with(spark, target, state, changes.select(*keys))
    rows = _read(spark, target, state, touched).join(changes, keys, "left")
    out = rows.select(*[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in cols else c for c in state.schema.names])
    return _replace(out, target, state, touched)


def upsert(target: str, staged: DataFrame, keys: list[str], order_by: list[Column] | None = None, split_by: Sequence[str] = ()) -> list[str]:
    """Type-1 merge: staged rows replace target rows with the same keys; others stay.

    Staged rows are first reduced to one per key (the first by ``order_by``).
    """
    from caresight.operators.windows import latest_per_key

    staged = latest_per_key(staged, keys, order_by) if order_by else staged.dropDuplicates(keys)
    return replace_groups(target, staged, staged.select(*keys), split_by)


def replace_groups(target: str, rows: DataFrame, loaded: DataFrame, split_by: Sequence[str] = ()) -> list[str]:
    """Replace all target rows of the groups in ``loaded`` (its columns are the group's key) with ``rows``.

    A group without new rows loses its old ones.  Only parts that hold rows of these groups are written anew.
    """
    spark = rows.sparkSession
    state = manifest(spark, target)
    if state is None:
        return write_version(rows, target, split_by)
    loaded = loaded.distinct()
    touched = _parts_with(spark, target, state, loaded)
    kept = _read(spark, target, state, touched).join(loaded, loaded.columns, "left_anti")
    return _replace(kept.unionByName(rows, allowMissingColumns=True), target, state, touched)


def replicate(df: DataFrame, predicate: Column, target: str, distinct: bool = False) -> list[str] | None:
    """Copy the rows matching ``predicate`` (optionally distinct) to a second target."""
    out = df.filter(predicate)
    if distinct:
        out = out.distinct()
    return write_replace(out, target, allow_empty=True)


def export_report(df: DataFrame, period_col: str, path: str, fmt: str = "parquet", periods: Iterable = ()) -> None:
    """Write a period-stamped extract: one sub-folder per value of ``period_col``.

    The periods present in ``df`` are rewritten as a whole, so ``df`` must hold all of their rows.  Those named in
    ``periods`` but absent from ``df`` become empty.  Other periods stay.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer = df.write.mode("overwrite").partitionBy(period_col)
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    periods = set(periods)
    if periods:
        filled = {r[0] for r in df.select(period_col).distinct().collect()}
        for period in sorted(periods - filled):
            df.limit(0).drop(period_col).write.mode("overwrite").format(fmt).save(f"{path}/{period_col}={period}")
