"""Groups of linked nodes, found without listing the pairs within a group.

Nodes *meet* at the keys they share (rare shingles, hash bands). Listing all
pairs that meet would cost the square of a group's size. Instead groups merge
in rounds: at each key a node is paired with a few nodes of other groups, its
best pairs are compared, and links join groups. A group of near copies is one
after a round or two, and pairs within it need no comparison. What still meets
across groups after the last round is compared in full, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import star_components
from deskpulse.llm.storage import stored

ROUNDS = 2
PARTNERS = 3  # pairs that a node tries in a round


def _may_link(per_cent: int) -> Column:
    """The length and positional filters for a key that nodes x and y share:
    no more shingles can follow their first shared one than either has left."""
    x, y = F.col("x.n"), F.col("y.n")
    left = F.least(x - F.col("x.place"), y - F.col("y.place"))
    return (x * 100 >= y * per_cent) & (y * 100 >= x * per_cent) & (left * (100 + per_cent) >= (x + y) * per_cent)


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows of keys that several nodes have, with ``met``, the number of rows there."""
    at_key = Window.partitionBy("key")
    rows = rows.withColumns({"lo": F.min("node").over(at_key), "hi": F.max("node").over(at_key), "met": F.count(F.lit(1)).over(at_key)})
    return stored(rows.filter("lo <> hi").drop("lo", "hi").dropDuplicates(["key", "node"]), "shared-keys")


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _across_groups(meetings: DataFrame, groups: DataFrame) -> DataFrame:
    """Meetings at keys where more than one group is present."""
    grouped = meetings.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi").select("key")
    return stored(grouped.join(mixed, "key", "left_semi"), "meetings")


def _best_pairs(meetings: DataFrame, tried: DataFrame, per_cent: int) -> DataFrame:
    """Each node with the nodes of other groups that it meets most often, out of
    the most widely shared node at each key, that of another group, and the next."""
    at_key = Window.partitionBy("key").orderBy(F.desc("spread"), "node")
    whole = at_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row = F.struct("node", "n", "place", "component")
    met = meetings.select("key", "spread", "node", row.alias("x"), F.first(row).over(at_key).alias("lead"), F.lag(row).over(at_key).alias("before"))
    other = F.first(F.when(F.col("x.component") != F.col("lead.component"), F.col("x")), ignorenulls=True).over(whole)
    met = met.withColumn("other", other).select("x", F.explode(F.array_distinct(F.array("lead", "before", "other"))).alias("y"))
    met = met.filter("x.component <> y.component").filter(_may_link(per_cent))
    pairs = met.groupBy("x.node", F.col("y.node").alias("other")).count()
    pairs = pairs.select("node", "other", "count", *_pair("node", "other")).join(tried, ["a", "b"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), "other"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= PARTNERS).select(*_pair("node", "other")).distinct()


def _all_pairs(meetings: DataFrame, tried: DataFrame, per_cent: int) -> DataFrame:
    """Every pair of nodes of different groups that meet and were not tried.
    At each key the largest group is met by the others, never by itself."""
    largest = meetings.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    meetings = meetings.join(largest, "key")
    x, y = meetings.filter("component <> largest").alias("x"), meetings.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _may_link(per_cent)
                   & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))))
    return pairs.select(*_pair("x.node", "y.node")).distinct().join(tried, ["a", "b"], "left_anti")


def linked_groups(meetings: DataFrame, compare: Callable[[DataFrame], DataFrame], per_cent: int,
                  sharpen: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(node, component)`` for nodes linked to a smaller one.

    ``meetings`` has a row for each node at each key that it shares: ``key``,
    ``node``, ``n`` (size of its set), ``place`` (how many of its shingles come
    before the key in an order common to all, or 0) and ``met`` (rows at the
    key). ``compare`` takes pairs ``a``, ``b`` and returns those that link.
    ``sharpen`` may replace the meetings of nodes left after the last round by
    fewer ones that still bring all linked nodes together."""
    spread = meetings.groupBy("node").agg((F.sum("met") / F.first("n")).alias("spread"))
    meetings = stored(meetings.join(spread, "node").withColumn("component", F.col("node")), "meetings")
    groups, tried = (meetings.filter("false").select(*columns) for columns in (("node", "component"), _pair("node", "node")))

    def merged(pairs: DataFrame) -> DataFrame:
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return star_components(stars.unionByName(compare(pairs)))

    for _ in range(ROUNDS):
        pairs = stored(_best_pairs(meetings, tried, per_cent), "pairs")
        if not pairs.limit(1).count():
            break
        groups, tried = merged(pairs), tried.unionByName(pairs)
        meetings = _across_groups(meetings, groups)
    if sharpen:
        meetings = _across_groups(sharpen(meetings), groups)
    pairs = stored(_all_pairs(meetings, tried, per_cent), "pairs")
    return merged(pairs) if pairs.limit(1).count() else groups
