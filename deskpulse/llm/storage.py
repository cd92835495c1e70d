"""Intermediate tables of the corpus jobs, kept in the shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import has_checkpoint_root, work_path

TEXTS_AT_ONCE = 2000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ensure_checkpoint_root(spark: SparkSession) -> None:
    """Use the session's shared folder; a single-machine session that names
    none gets a fresh temporary one."""
    master = spark.sparkContext.master
    if not has_checkpoint_root(spark) and master.startswith("local") and "cluster" not in master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand at most ``TEXTS_AT_ONCE`` rows at a time to Python: Spark's usual
    number suits rows of a few values, not whole texts."""
    before = spark.conf.get(_BATCH_ROWS)
    rows = int(before)
    spark.conf.set(_BATCH_ROWS, TEXTS_AT_ONCE if rows <= 0 else min(rows, TEXTS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back, so
    that a lost executor costs no recomputation and several uses cost one."""
    spark = df.sparkSession
    ensure_checkpoint_root(spark)
    path = work_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
