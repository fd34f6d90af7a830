"""Order-dependent operators: top row per key, lags, running totals, fills.

Per-entity histories are ordered within an entity, and one entity (a
long-stay patient) can hold a large share of all rows.  The running operators
therefore never put a whole entity into one window partition: rows are
windowed by ``(key, bucket)``, where the bucket is a coarse, monotone piece of
the order (such as the day), and bucket-level totals -- one small row per
entity and bucket -- are carried across buckets with a second, narrow window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Bucket value placed before every real bucket; carries a stored seed state.
def _seed_bucket() -> Column:
    return F.lit("0001-01-01").cast("date")


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order_exprs(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def latest_per_key(df: DataFrame, keys, order_by: Sequence, ties: bool = False) -> DataFrame:
    """Top row per key by ``order_by`` (give descending columns for 'latest').

    With ``ties`` every row sharing the top position is kept (``rank() == 1``).
    Spark plans the filter as a group limit on both sides of the shuffle.
    """
    w = Window.partitionBy(*_names(keys)).orderBy(*_order_exprs(order_by))
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).filter(F.col("_pos") == 1).drop("_pos")


def previous_value(df: DataFrame, key: str, bucket: str, order_by: Sequence[str], col: str,
                   out: str, seed: DataFrame | None = None) -> DataFrame:
    """``out`` = ``col`` of the previous row of the same ``key`` in ``order_by``.

    ``bucket`` must be non-decreasing along ``order_by``.  ``seed`` (columns
    ``key``, ``col``) supplies the value before each entity's first row.
    """
    order = [F.col(c) for c in order_by]
    local = Window.partitionBy(key, bucket).orderBy(*order)
    rows = (df.withColumn("_local_prev", F.lag(col).over(local))
            .withColumn("_is_first", F.row_number().over(local) == 1))
    last = rows.groupBy(key, bucket).agg(
        F.max_by(F.col(col), F.struct(*order)).alias("_last"))
    if seed is not None:
        last = last.unionByName(seed.select(key, _seed_bucket().alias(bucket), F.col(col).alias("_last")))
    carried = last.withColumn(
        "_bucket_prev", F.lag("_last").over(Window.partitionBy(key).orderBy(bucket))).drop("_last")
    joined = rows.join(carried, [key, bucket], "left")
    return (joined.withColumn(out, F.when(F.col("_is_first"), F.col("_bucket_prev"))
                              .otherwise(F.col("_local_prev")))
            .drop("_local_prev", "_is_first", "_bucket_prev"))


def running_sums(df: DataFrame, key: str, bucket: str, order_by: Sequence[str],
                 values: dict[str, str], count_out: str | None = None,
                 seed: DataFrame | None = None) -> DataFrame:
    """Running sums of ``values`` (input -> output name) per ``key``, current row included.

    ``count_out`` names a running row count starting at 1.  ``seed`` holds the
    totals stored before each entity's first row (columns ``key`` plus the
    output names), so a reload can continue an earlier history.
    """
    order = [F.col(c) for c in order_by]
    local = (Window.partitionBy(key, bucket).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    measures = dict(values)
    if count_out:
        df = df.withColumn("_one", F.lit(1))
        measures["_one"] = count_out
    rows = df
    for src, dst in measures.items():
        rows = rows.withColumn(f"_loc_{dst}", F.sum(src).over(local))
    totals = rows.groupBy(key, bucket).agg(
        *[F.sum(src).cast("long").alias(f"_tot_{dst}") for src, dst in measures.items()])
    if seed is not None:
        totals = totals.unionByName(seed.select(
            key, _seed_bucket().alias(bucket),
            *[F.col(dst).cast("long").alias(f"_tot_{dst}") for dst in measures.values()]))
    before = (Window.partitionBy(key).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(key, bucket, *[
        F.coalesce(F.sum(f"_tot_{dst}").over(before), F.lit(0)).alias(f"_off_{dst}")
        for dst in measures.values()])
    joined = rows.join(offsets, [key, bucket], "left")
    for dst in measures.values():
        joined = joined.withColumn(dst, (F.col(f"_off_{dst}") + F.col(f"_loc_{dst}")).cast("long"))
    drop = [f"_{p}_{d}" for d in measures.values() for p in ("loc", "off")]
    return joined.drop(*drop, "_one")


def carry_history(df: DataFrame, key: str, bucket: str, order_by: Sequence[str], col: str, prev_out: str,
                  flags: dict[str, Callable[[Column], Column]], sums: dict[str, str], count_out: str,
                  seed: DataFrame | None = None) -> DataFrame:
    """Previous value, flags derived from it and their running sums, per ``key``, in one windowed pass.

    ``flags`` maps an output name to a function of the previous value (null
    when there is none); ``sums`` maps a flag to the name of its running sum
    (current row included); ``count_out`` is a running count from 1.  Rows
    are windowed by ``(key, bucket)``; only one small row per entity and
    bucket is carried across buckets and joined back, so a hot entity is
    spread over its buckets.  ``seed`` (``key``, ``col``, the sum names and
    ``count_out``) continues a stored history.
    """
    order = [F.col(c) for c in order_by]
    w = Window.partitionBy(key, bucket).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(w) == 1
    rows = df.withColumn("_lp", F.lag(col).over(w)).withColumn("_first", first)
    for f, fn in flags.items():
        rows = rows.withColumn(f"_lf_{f}", F.when(F.col("_first"), F.lit(0)).otherwise(fn(F.col("_lp"))))
    for f in sums:
        rows = rows.withColumn(f"_loc_{f}", F.sum(f"_lf_{f}").over(running))
    rows = rows.withColumn("_loc_n", F.row_number().over(w))
    buckets = rows.groupBy(key, bucket).agg(
        F.max_by(F.col(col), F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_lf_{f}").alias(f"_tot_{f}") for f in sums], F.lit(False).alias("_seed"))
    if seed is not None:
        buckets = buckets.unionByName(seed.select(
            key, _seed_bucket().alias(bucket), F.col(col).alias("_last"), F.col(count_out).alias("_n"),
            *[F.col(out).alias(f"_tot_{f}") for f, out in sums.items()], F.lit(True).alias("_seed")))
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_bprev", F.lag("_last").over(by_bucket))
    for f, fn in flags.items():
        carried = carried.withColumn(f"_ff_{f}", F.when(F.col("_seed"), F.lit(0)).otherwise(fn(F.col("_bprev"))))
    for f in sums:
        carried = carried.withColumn(f"_off_{f}", F.coalesce(
            F.sum(F.col(f"_tot_{f}") + F.col(f"_ff_{f}")).over(before), F.lit(0)))
    carried = carried.withColumn("_off_n", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    carried = carried.filter(~F.col("_seed")).select(
        key, bucket, "_bprev", "_off_n", *[f"_ff_{f}" for f in flags], *[f"_off_{f}" for f in sums])
    out = rows.join(carried, [key, bucket], "left")
    out = out.withColumn(prev_out, F.when(F.col("_first"), F.col("_bprev")).otherwise(F.col("_lp")))
    for f in flags:
        out = out.withColumn(f, F.when(F.col("_first"), F.col(f"_ff_{f}")).otherwise(F.col(f"_lf_{f}")))
    for f, name in sums.items():
        out = out.withColumn(name, (F.col(f"_off_{f}") + F.col(f"_ff_{f}") + F.col(f"_loc_{f}")).cast("long"))
    out = out.withColumn(count_out, (F.col("_off_n") + F.col("_loc_n")).cast("long"))
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*helpers)


def global_row_number(df: DataFrame, order_by: Sequence[Column], out: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """1-based position over the whole table in a total order, without one-task windows.

    Rows are range-partitioned on the order and sorted within partitions;
    each row's position inside its partition comes from
    ``monotonically_increasing_id`` and is offset by the row counts of earlier
    partitions (one small row per partition, broadcast).  The ranged rows are
    checkpointed to the shared checkpoint folder first.
    """
    from caresight.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The positions must come from one materialisation of the ranged rows: the
    # counts and the rows are read back from the same checkpoint, so both see
    # identical partitions even when stages are retried.
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)) \
        .withColumn("_in_part", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_off") + F.col("_in_part") + 1).cast("long"))
            .drop("_mid", "_part", "_in_part", "_off"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster's cores before CPU-heavy row work.

    Only when the scan yields fewer partitions than there are cores (a small
    but text-heavy table stored as one file); wide inputs are left as they
    are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def fill_down(df: DataFrame, keys, order_by: Sequence[str], cols: Sequence[str],
              back: bool = False) -> DataFrame:
    """Forward fill of ``cols`` within ``keys``; with ``back`` leading gaps take the next value."""
    order = [F.col(c) for c in order_by]
    fwd = Window.partitionBy(*_names(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*_names(keys)).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    for c in cols:
        filled = F.last(c, ignorenulls=True).over(fwd)
        if back:
            filled = F.coalesce(filled, F.first(c, ignorenulls=True).over(bwd))
        df = df.withColumn(c, filled)
    return df


def group_min_flag(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """``out`` = ``col`` where it equals its group minimum, else null (ties all keep it).

    Computed as a partial aggregate joined back, so a hot key is combined map-side.
    """
    mins = df.groupBy(key).agg(F.min(col).alias("_min"))
    return (df.join(mins, key, "left")
            .withColumn(out, F.when(F.col(col) == F.col("_min"), F.col(col))).drop("_min"))
