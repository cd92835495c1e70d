"""Correct the status log before anything is measured on it.

Waits and responses are recognised by their exact status, and a response must
carry the exact tier of its wait. A status in other letter case or with outer
spaces therefore silently drops out of every response time and breach rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskpulse.functions.status import KNOWN_STATUSES, KNOWN_TIERS
from deskpulse.operators.timeline import STATUS, TICKET, TIER, TS, dedupe_log


@dataclass(frozen=True)
class ConformedTimeline:
    """``events`` is the corrected log, ``unusable`` the events set aside, as
    stored and with their ``reasons``; the counts are of corrected values."""

    events: DataFrame
    unusable: DataFrame
    corrected_statuses: int
    corrected_tiers: int


def known_spelling(value: str, known: tuple[str, ...]) -> Column:
    """The known value that equals ``value`` but for outer spaces and the case
    of the letters A to Z; NULL if there is none."""
    plain = F.translate(F.trim(F.col(value)), ascii_uppercase, ascii_lowercase)
    return F.coalesce(*[F.when(plain == name.lower(), F.lit(name)) for name in known])


def conform_timeline(log: DataFrame, folder: str) -> ConformedTimeline:
    """Write the corrected log below ``folder``, one row per event.

    An event is unusable without a ticket, a time or a known status. Both kinds
    of event are written in one pass, apart from each other, and the corrected
    values are counted in the same pass. Unknown tiers stay as they are. The
    job changes nothing in a log that it has corrected before.
    """
    status, tier = known_spelling(STATUS, KNOWN_STATUSES), F.coalesce(known_spelling(TIER, KNOWN_TIERS), F.col(TIER))
    reasons = F.array_compact(F.array(
        F.when(F.col(TICKET).isNull(), F.lit("no ticket")),
        F.when(F.col(TS).isNull(), F.lit("no time")),
        F.when(status.isNull(), F.lit("unknown status")),
    ))
    usable = F.col("usable")
    judged = dedupe_log(log).withColumn("reasons", reasons).withColumn("usable", F.size("reasons") == 0)
    corrected = Observation()
    judged.observe(
        corrected,
        F.count(F.when(usable & (status != F.col(STATUS)), 1)).alias("statuses"),
        F.count(F.when(usable & (tier != F.col(TIER)), 1)).alias("tiers"),
    ).withColumns({
        STATUS: F.when(usable, status).otherwise(F.col(STATUS)),
        TIER: F.when(usable, tier).otherwise(F.col(TIER)),
    }).write.partitionBy("usable").parquet(folder)
    stored = log.sparkSession.read.schema(judged.schema).parquet(folder)
    return ConformedTimeline(
        events=stored.filter(usable).select(*log.columns),
        unusable=stored.filter(~usable).select(*log.columns, "reasons"),
        corrected_statuses=corrected.get["statuses"],
        corrected_tiers=corrected.get["tiers"],
    )
