"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before kept and returns the documents to go on with. ``run`` stores each
result before the next stage reads it.

Stages that remove documents give every row a key of its own and decide by that,
so repeated rows and rows without a ``doc_id`` are judged like all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import quoted_items
from deskpulse.llm.mixing import mixed
from deskpulse.llm.ngram_join import near_duplicate_groups
from deskpulse.llm.personal_data import redacted
from deskpulse.llm.quality_rules import quality_verdicts
from deskpulse.llm.storage import stored
from deskpulse.operators.broadcast import bounded_broadcast


_KEY = "_row_key"
#: Rejected rows whose keys are sent to all tasks; with more, the documents are shuffled.
SENT_KEYS = 2_000_000


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row: its place in the files it is read from,
    which every later read finds again. Rows without a place of their own, as
    those made in memory or repeated since they were read, are stored first."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return _keyed(stored(docs, "rows"))
    places = placed.select("_file", "_row")
    if places.distinct().count() < places.count():
        return _keyed(stored(docs, "rows"))
    files = sorted(r[0] for r in places.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    return placed.join(F.broadcast(numbers), "_file").withColumn(_KEY, F.shiftleft("_number", 33) + F.col("_row")).select(*docs.columns, _KEY)


def _rejecting(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names by ``doc_id``; it sees their keys as ids."""
    rows = _keyed(docs)
    gone = rejected(rows.withColumn("doc_id", F.col(_KEY)).drop(_KEY)).select(F.col("doc_id").alias(_KEY))
    gone = bounded_broadcast(stored(gone.distinct(), "rejected"), SENT_KEYS)
    return rows.join(gone, _KEY, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _rejecting(docs, lambda rows: quality_verdicts(rows).filter(~F.col("kept")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _rejecting(docs, lambda rows: near_duplicate_groups(rows).filter(F.col("doc_id") != F.col("component_id")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no item of the ``benchmark`` table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _rejecting(docs, lambda rows: quoted_items(rows, items))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for each copy of a document, with its shard."""
    return mixed(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
