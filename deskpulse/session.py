"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact ANSI semantics, UTC rendering of the
# zone-less timestamps, adaptive execution with skew-join splitting for the
# hot tickets, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "deskpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that cut lineage or keep state write below this folder, so that every
    executor sees the same files and the work survives the loss of a machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() before running this job"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/deskpulse/{name}-{uuid.uuid4().hex[:12]}"


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def materialize(df):
    """Compute ``df`` once for several consumers.

    With a shared checkpoint folder the rows are written there and the
    lineage is cut, so a lost executor costs no recomputation; otherwise the
    rows are persisted (memory, then disk) and rebuilt from lineage if lost.
    """
    from pyspark import StorageLevel

    if has_checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def store_rows(df):
    """Compute wide rows of text once for several consumers.

    As :func:`materialize`, but the rows are kept as compressed columns, which
    take a fraction of the disk and are read one by one. Their partitioning is
    not kept.
    """
    spark = df.sparkSession
    if not has_checkpoint_root(spark):
        return materialize(df)
    path = work_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
