"""The status log as an unbounded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.tables import check_schema, declared_schema

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of the status log found at ``path`` (a folder
    that receives new files, or a single file), with the declared schema."""
    reader = spark.readStream.schema(declared_schema("issue_timeline"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return check_schema(reader.parquet(path), "issue_timeline")


def start_stateful(spark: SparkSession, writer):
    """Start a query that keeps keyed state.

    Its state lies in RocksDB, on disk, and in at most two parts per core:
    every batch opens and stores each part anew, even one without new rows. A
    running query keeps the settings it started with, a restarted one those of
    its checkpoint.
    """
    parts = min(int(spark.conf.get(_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)
    before = {name: spark.conf.get(name) for name in (_STATE_STORE, _PARTITIONS)}
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    spark.conf.set(_PARTITIONS, parts)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
