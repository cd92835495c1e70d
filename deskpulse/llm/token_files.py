"""Count the tokens of each document in flat token files without an index.

A token file is a plain sequence of little-endian token ids, in which an
end-of-document id follows each document. Files are cut into blocks that tasks
search independently. Per block, the number of ends and the place of the last
one are enough to number its documents and to complete the first, which may
have begun many blocks before: a prefix scan over the blocks carries both on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

BLOCK_TOKENS = 1 << 20


def _ends(end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = fs.FileSystem.from_uri(path)
                size = min(BLOCK_TOKENS, tokens - block * BLOCK_TOKENS)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(size * width, block * BLOCK_TOKENS * width), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block * BLOCK_TOKENS
                ended = np.ones(len(ends), bool)
                if (block + 1) * BLOCK_TOKENS >= tokens:  # what follows the last end is a document cut short
                    ends, ended = np.append(ends, tokens), np.append(ended, False)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ends), pa.string()), pa.array(np.full(len(ends), block)), pa.array(np.arange(len(ends))),
                                                  pa.array(ends), pa.array(np.concatenate([[-1], ends[:-1]])[:len(ends)]), pa.array(ended)],
                                                 ["path", "block", "place", "end", "before", "ended"])

    return run


def document_token_counts(files: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """Per document: its ``path``, its number in the file (``document``), the
    place of its ``first_token``, ``n_tokens`` without the end, and ``ended``.

    ``files`` names token files by ``path`` (a URI) and ``bytes``; NULL rows and
    empty files hold nothing. Adjacent ends are documents without tokens. Tokens
    after the last end are a document with ``ended`` false."""
    tokens = F.floor(F.col("bytes") / width)
    sized = files.filter("path is not null").distinct().select("path", tokens.cast("long").alias("tokens")).filter("tokens > 0")
    last = F.floor((F.col("tokens") - 1) / BLOCK_TOKENS).cast("long")
    blocks = sized.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("path", "block")
    ends = stored(blocks.mapInArrow(_ends(end_id, width), "path string, block long, place long, end long, before long, ended boolean"), "document-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
    carried = carried.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"))
    first = F.when(F.col("place") == 0, F.col("carried")).otherwise(F.col("before")) + 1
    out = ends.join(carried, ["path", "block"]).select("path", (F.col("documents") + F.col("place")).alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"), "ended")
    return out.filter("ended or n_tokens > 0")
