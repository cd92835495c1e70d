"""Clusters of tickets from one school whose titles describe the same problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_signature(title) -> Column:
    """A key equal for titles that differ only in case, punctuation, spacing
    or word order: lower-cased words of letters and digits, de-duplicated and
    sorted, over the whole title."""
    t = F.col(title) if isinstance(title, str) else title
    words = F.split(F.trim(F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}]+", " ")), " ")
    words = F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def duplicate_issue_clusters(tickets: DataFrame) -> DataFrame:
    """Every ticket with a school and a title, with ``cluster_id`` (smallest
    ticket id sharing its school and title signature) and ``cluster_size``.

    Clusters are formed by a grouped aggregate on (school, signature) and
    joined back, so no pairs of tickets are ever compared and a school
    raising a large share of tickets is split by signature.
    """
    t = tickets.filter(F.col("school").isNotNull()).withColumn("title_signature", title_signature("title")).filter(
        F.col("title_signature").isNotNull())
    clusters = t.groupBy("school", "title_signature").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return t.join(clusters, ["school", "title_signature"]).select(
        F.col("id").alias("issue_tracker"), "school", "title_signature", "cluster_id", "cluster_size")
