"""Mix the sources of a corpus to target weights, sharded and reproducible.

Each source has a target number of words. Its documents, in a random order,
form one stream that starts again at its end, and the target cuts this stream
into equal blocks. A splitting tree deals the blocks of all sources out to the
output shards: at each node, the blocks of the left half follow a multivariate
hypergeometric distribution, so every shard is a fair draw without replacement
and all quotas are met exactly. A shard depends on the seed and its path in the
tree only, so tasks compute their shards independently and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.columns import words
from deskpulse.llm.storage import stored

WEIGHTS = (5, 2, 1)  # of the sources in order of name, repeating
TOTAL = 1.5  # words of the mix for each word of the corpus
MOST_REPEATS = 2
BLOCK_WORDS = 100_000
BLOCKS_A_SHARD = 64
SEED = 17
#: The totals of so many sources pass through the driver.
MAX_SOURCES = 1_000_000
_PIECE_DOCUMENTS = 50_000


def targets(sizes: list[int], weights: list[float], total: float = TOTAL, most: int = MOST_REPEATS) -> list[float]:
    """Words to take from each source: shares of ``total`` times all words by
    weight, where what a source cannot give in ``most`` passes goes to the others."""
    out, left = [0.0] * len(sizes), total * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= out[i]
        free = [i for i in free if i not in set(full)] if full else []
    return out


def _deal(blocks: np.ndarray, shards: int, seed: int):
    """Rows of source, block and shard for the shard numbers of each batch."""
    ends = np.arange(shards + 1) * int(blocks.sum()) // shards  # shards are equal to a block

    def leaves(lo: int, hi: int, quota: np.ndarray, before: np.ndarray, wanted: range):
        if hi <= wanted.start or lo >= wanted.stop:
            return
        if hi - lo == 1:
            yield lo, quota, before
            return
        middle = (lo + hi) // 2
        draw = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(quota, int(ends[middle] - ends[lo]), method="marginals")
        yield from leaves(lo, middle, draw, before, wanted)
        yield from leaves(middle, hi, quota - draw, before + draw, wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A step coprime to the number of blocks visits each of them once, far apart.
        steps = np.array([next(s for s in range(max(1, int(n * 0.618)), n + 2) if math.gcd(s, int(n)) == 1) if n else 1 for n in blocks], dtype=object)
        for batch in (b for b in batches if len(b)):
            for shard, quota, before in leaves(0, shards, blocks, np.zeros_like(blocks), range(int(batch["id"].min()), int(batch["id"].max()) + 1)):  # a batch is a run of numbers
                source = np.repeat(np.arange(len(blocks)), quota)
                place = np.arange(len(source)) - np.repeat(np.cumsum(quota) - quota, quota) + before[source]
                yield pd.DataFrame({"source_no": source, "block": (place * steps[source] % blocks[source]).astype(np.int64), "shard": shard})

    return run


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, seed: int = SEED) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``
    of its source, ``taken`` words and the ``shards`` that its copies go to.

    NULL text has no words; NULL is a source of its own, after all others.
    Documents without words are never taken. Repeated rows are drawn singly."""
    spark = docs.sparkSession
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.size(words("text")), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")).withColumn("size", F.greatest("size", F.lit(0))), "document-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")), "source-sizes")
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    sources = sorted(totals.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], total)
    blocks = np.array([math.ceil(t / BLOCK_WORDS) for t in wanted], dtype=np.int64)
    rows = [(r["source"], i, r["size"], wanted[i], int(blocks[i]), 1 + r["documents"] // _PIECE_DOCUMENTS) for i, r in enumerate(sources)]
    plan = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double, blocks long, pieces long")

    # The place of each document in its source's stream, in words: within a piece of bounded size, then over pieces.
    unit = F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))
    drawn = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop("source").withColumn("piece", F.floor(unit * F.col("pieces")))
    pieces = drawn.groupBy("source_no", "piece").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("source_no", "piece", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "piece").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    drawn = drawn.withColumn("middle", F.sum("size").over(within) - F.col("size") / 2).join(pieces, ["source_no", "piece"])

    shards = max(1, int(blocks.sum()) // BLOCKS_A_SHARD)
    dealt = stored(spark.range(shards).mapInPandas(_deal(blocks, shards, seed), "source_no int, block long, shard long"), "dealt-blocks")
    for turn in range(MOST_REPEATS):
        at = F.col("middle") + F.col("offset") + turn * F.col("source_size")
        block = F.when((at < F.col("target")) & (F.col("size") > 0), F.least(F.floor(at * F.col("blocks") / F.col("target")), F.col("blocks") - 1))
        own = dealt.select("source_no", F.col("block").alias(f"block_{turn}"), F.col("shard").alias(f"shard_{turn}"))
        drawn = drawn.withColumn(f"block_{turn}", block).join(own, ["source_no", f"block_{turn}"], "left")
    copies = F.array_compact(F.array(*[f"shard_{turn}" for turn in range(MOST_REPEATS)]))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(copies)).alias("taken"), copies.alias("shards"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each copy of each document taken, all columns
    kept, with its ``mix_shard``; shards are partitions, shuffled within.

    Rows that share a ``doc_id`` share what was drawn for one of them."""
    plan = mix_plan(docs, **options).filter(F.size("shards") > 0).dropDuplicates(["doc_id"])
    copies = plan.select(F.col("doc_id").alias("_drawn"), F.col("shards").alias("_drawn_shards"))
    out = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_drawn"))).withColumn("mix_shard", F.explode("_drawn_shards")).drop("_drawn", "_drawn_shards")
    return out.repartition("mix_shard").sortWithinPartitions("mix_shard", F.xxhash64("doc_id", "mix_shard"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table by source."""
    return mix_plan(spark.read.parquet(f"{folder}/documents.parquet"))
