"""Process files landing in an inbox exactly once into a deduplicated store.

A file-source stream picks up new files by name pattern, remembers which it
has read in its checkpoint (so a restart resumes where it stopped) and moves
consumed files to an archive folder.  The keys stored so far are state of the
stream, kept by Spark in its state store and updated with each batch, so a batch
costs as much as it holds and not as much as the store.  Each micro-batch
is written to its own folder of the store, named by the batch id, with
overwrite: a batch that runs again after a failure starts from the state before it
and rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "ingest_batch"

# The state may outgrow memory, and only its changes are saved with each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store the rows of one micro-batch; safe to replay."""
    batch.write.mode("overwrite").parquet(f"{store}/{BATCH_COLUMN}={batch_id}")


def ingest_inbox(spark: SparkSession, inbox: str, store: str, checkpoint: str, archive: str,
                 schema: StructType, key: str, pattern: str = "*.parquet", max_files: int | None = None):
    """Consume every file now in ``inbox`` (trigger available-now) and return when done.

    Rows whose ``key`` was stored before are dropped, however long ago that was.
    """
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (reader.parquet(inbox).dropDuplicates([key]).writeStream
                 .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, store))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    return query


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored rows, without the batch column."""
    return spark.read.parquet(store).drop(BATCH_COLUMN)
