"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed origin before every timestamp we meet, so that a whole-second count
# from it equals the floor of the epoch seconds for all later instants.
_ORIGIN_TEXT = "0001-01-01 00:00:00"


def _origin() -> Column:
    return F.lit(_ORIGIN_TEXT).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(ts) -> Column:
    """Whole seconds from a fixed origin to ``ts`` (floor), NULL for NULL."""
    return F.timestamp_diff("SECOND", _origin(), _col(ts).cast("timestamp_ntz"))


def seconds_between(start, end) -> Column:
    """Second boundaries crossed from ``start`` to ``end``, with sign.

    From 08:00:00.900 to 08:00:01.100 is one second: the floor of each
    instant's epoch seconds is taken before subtracting. NULL if either end is
    NULL.
    """
    return whole_seconds(end) - whole_seconds(start)


def lag_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def month_start(ts) -> Column:
    """First day of the calendar month of ``ts`` as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hours_minutes_label(seconds) -> Column:
    """Render a duration as ``'H hrs, M mins'``: whole hours of its absolute
    value with no upper limit, the whole minutes left, a leading '-' when
    negative, NULL for NULL."""
    s = _col(seconds).cast("double")
    a = F.abs(s)
    hours = F.floor(a / 3600)
    minutes = F.floor((a - hours * 3600) / 60)
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        s.isNotNull(),
        F.concat(sign, hours.cast("string"), F.lit(" hrs, "), minutes.cast("string"), F.lit(" mins")),
    )
