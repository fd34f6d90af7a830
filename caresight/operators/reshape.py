"""Reshaping and combining: melt, split into star tables, tagged unions, timelines, tallies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caresight.operators.windows import latest_per_key


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long, keeping nulls; value columns are cast to text so they share one type."""
    cast = df.select(*ids, *[F.col(f"`{v}`").cast("string").alias(v) for v in values])
    return cast.unpivot(list(ids), list(values), variable, value)


def split_star(df: DataFrame, dim_keys: Sequence[str], dim_cols: Sequence[str], fact_cols: Sequence[str],
               order_by: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """One wide input to a deduplicated dimension (first row per key by ``order_by``) and a fact."""
    dim = latest_per_key(df, list(dim_keys), order_by).select(*dim_keys, *dim_cols)
    fact = df.select(*dim_keys, *fact_cols)
    return dim, fact


def union_tagged(frames: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Union by name, null-padding missing columns, each row labelled with its source."""
    out = None
    for label, df in frames.items():
        t = df.withColumn(tag, F.lit(label))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional bag union."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def tally_names(c) -> Column:
    """'ANA-LUIS--ANA' -> 'ANA (2) - LUIS (1)', names in order of first appearance; empty parts don't count."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.filter(F.transform(F.split(col, "-"), lambda x: F.trim(x)), lambda x: x != "")
    names = F.array_distinct(parts)
    counted = F.transform(names, lambda n: F.concat(n, F.lit(" ("),
                                                    F.size(F.filter(parts, lambda x: x == n)).cast("string"),
                                                    F.lit(")")))
    return F.when(F.size(parts) > 0, F.array_join(counted, " - "))


def string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ", distinct: bool = True,
               out: str | None = None) -> DataFrame:
    """Values of ``col`` per group joined in ascending order.

    Values are first reduced to distinct (group, value) pairs, so the list a
    group gathers is bounded by its distinct values, not by its rows.
    """
    src = df.select(*keys, col).filter(F.col(col).isNotNull())
    if distinct:
        src = src.distinct()
    return src.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list(col)), sep).alias(out or col))


def preferred_value(df: DataFrame, keys: Sequence[str], col: str, flag: str, out: str | None = None) -> DataFrame:
    """Greatest value among flagged rows, else the greatest overall."""
    return df.groupBy(*keys).agg(F.coalesce(F.max(F.when(F.col(flag), F.col(col))), F.max(col)).alias(out or col))


def combine_first(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cell-wise priority merge aligned on keys: ``a``'s value, else ``b``'s.  Columns of either one are kept."""
    mine, theirs = ([c for c in df.columns if c not in keys] for df in (a, b))
    both = a.join(b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in theirs]), list(keys), "full")
    return both.select(*keys, *[F.coalesce(c, f"_b_{c}").alias(c) if c in theirs else F.col(c) for c in mine],
                       *[F.col(f"_b_{c}").alias(c) for c in theirs if c not in mine])


def backfill_key(df: DataFrame, by: str, col: str) -> DataFrame:
    """Fill a missing ``col`` with the smallest value among rows sharing ``by``."""
    mins = df.groupBy(by).agg(F.min(col).alias("_fill"))
    return df.join(mins, by, "left").withColumn(col, F.coalesce(col, "_fill")).drop("_fill")


# Planned phase ends of a sales opportunity, in days after its start.
PLANNED_PHASE_DAYS = [7, 14, 28, 42, 56, 70, 80]


def phase_ends(start: str, durations: Sequence[str]) -> Column:
    """An array with the real end of each phase (``start`` plus all durations so far) and the planned one.

    A phase without a duration takes no time.
    """
    day, total, ends = F.col(start).cast("date"), F.lit(0), []
    for number, (duration, planned) in enumerate(zip(durations, PLANNED_PHASE_DAYS), 1):
        total = total + F.coalesce(F.col(duration).cast("int"), F.lit(0))
        ends.append(F.struct(F.lit(number).alias("phase"), F.date_add(day, total).alias("real_end"), F.date_add(day, planned).alias("planned_end")))
    return F.array(*ends)


def phase_timeline(df: DataFrame, start: str, durations: Sequence[str], key: str) -> DataFrame:
    """One row per opportunity and phase, with its real and planned end."""
    rows = df.select(key, F.col(start).cast("date").alias("start_date"), F.inline(phase_ends(start, durations)))
    return rows.select(key, "phase", "start_date", "real_end", "planned_end")


def keep_earliest(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    mins = df.groupBy(key).agg(F.min(col).alias("_min"))
    return df.join(mins, key, "left").withColumn(out, F.when(F.col(col) == F.col("_min"), F.col(col))).drop("_min")


def number_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], out: str = "seq") -> DataFrame:
    """Per-group serial number (groups bounded in size; use ``running_sums`` for hot entities)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
