"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from caresight.session import checkpoint_dir


#: Rows per Arrow batch: batches of whole texts are held several times over, by Spark and by the Python worker.
ARROW_ROWS = 1000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the file, not a
    recomputation of the steps before it.  With ``drop_shuffles`` Spark removes the shuffle
    files of the write as soon as it ends, which matters to loops over large tables.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(ARROW_ROWS)}
    if drop_shuffles:
        settings["spark.sql.classic.shuffleDependency.fileCleanup.enabled"] = "true"
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    out = spark.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``saved`` wrote and returned in this process, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def likely_members(df: DataFrame, column: str, wanted: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in the only column of ``wanted``; rows that do occur are never lost.

    A bitmap of a fixed 2**bits bits goes to every task, so that a following join moves few rows that it doesn't need.
    """
    cell = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(1 << bits)).alias("cell")
    found = wanted.select(cell).groupBy(F.expr("cell div 64").alias("block")).agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("mask")).toArrow()
    masks = np.zeros(1 << (bits - 6), dtype=np.int64)
    masks[found["block"].to_numpy()] = found["mask"].to_numpy()
    shared = df.sparkSession.sparkContext.broadcast(masks)

    @F.arrow_udf(BooleanType())
    def marked(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return df.filter(marked(F.pmod(F.xxhash64(column), F.lit(1 << bits))))
