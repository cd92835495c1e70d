"""Training text from logged conversations.

Chat logs often hold a snapshot after every turn, each repeating all turns
before. A rolling hash over its turns identifies every prefix of a
conversation, and an anti-join drops the conversations that are a prefix of a
longer one, or a copy, before anything is rendered.

The hash of a prefix is the sum of hashes of its numbered turns. Sums are built
over parts of bounded length first, so no conversation is gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

PART_TURNS = 1000
#: Markers inside a text get a backslash after their "<", so that no text can forge a turn.
_MARKER = (r"<(\\*)\|", r"<\\$1|")
TEMPLATE = ("<|", "|>\n", "\n<|end|>\n")  # around the role and after the text


def _turn_hash(seed: int) -> Column:
    """A hash of 40 bits, so that sums over 2^23 turns of a part stay exact."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 24)


def _running(turns: DataFrame) -> DataFrame:
    """Add ``length`` and two prefix hashes: each turn's place and sums up to it."""
    columns = {"one": F.lit(1), "h1": _turn_hash(1), "h2": _turn_hash(2)}
    turns = turns.withColumns(columns).withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in columns])
    parts = parts.select("conv_id", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("decimal(38,0)").alias(f"{c}_before") for c in columns])
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select("conv_id", "part", "turn", "role", "text", *[F.sum(c).over(within).alias(c) for c in columns]).join(parts, ["conv_id", "part"])
    total = {c: (F.col(c) + F.col(f"{c}_before")).cast("decimal(38,0)") for c in columns}
    return turns.select("conv_id", "part", "turn", "role", "text", total["one"].cast("long").alias("length"), total["h1"].alias("h1"), total["h2"].alias("h2"))


def _escaped(column: str) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), *_MARKER)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that no other one continues; of equal
    ones, that of the lowest ``conv_id``.

    Repeated rows count once. Rows without ``conv_id`` or ``turn`` belong
    nowhere and are left out; a NULL role or text equals an empty one."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").filter("conv_id is not null and turn is not null").distinct()
    running = stored(_running(turns), "turn-prefixes")
    prefix = ["length", "h1", "h2"]
    size = running.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("whole"))
    whole = size.select("conv_id", "whole.*").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    inner = running.join(size, "conv_id").filter(F.col("length") < F.col("whole.length")).select(*prefix).distinct()
    return running.join(whole.join(inner, prefix, "left_anti").select("conv_id"), "conv_id").select("conv_id", "part", "turn", "role", "text", "length")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """Per maximal conversation and part of 1000 turn numbers: ``n_turns`` and
    the rendered ``text``. Parts follow each other without a break."""
    before, after, end = TEMPLATE
    line = F.concat(F.lit(before), _escaped("role"), F.lit(after), _escaped("text"), F.lit(end))
    lines = F.sort_array(F.collect_list(F.struct("length", line.alias("line"))))
    parts = maximal_conversations(turns).groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n_turns"), lines.alias("lines"))
    return parts.select("conv_id", "part", "n_turns", F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"))


def corpus_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table, collapsed and rendered."""
    return rendered_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
