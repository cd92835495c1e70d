"""Status, tier and service-level vocabulary of the ticket log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses in which a ticket waits for the support team: the events that can
# breach a service level.
WAIT_STATUSES = ("OPEN", "ESCALATED", "ON_STANDBY", "TRIAGE")
RESPONSE_STATUS = "IN_PROGRESS"
RESOLVED_STATUS = "RESOLVED"
CLOSED_STATUS = "CLOSED"
OPEN_STATUS = "OPEN"
KNOWN_STATUSES = ("OPEN", "TRIAGE", "ON_STANDBY", "ESCALATED", "IN_PROGRESS", "RESOLVED", "CLOSED")
KNOWN_TIERS = ("Tier 1", "Tier 2", "Tier 3")
UNGROUPED = "UNGROUPED"

# Service-level duration labels and the allowance each stands for, in seconds.
SLA_LABEL_SECONDS = {
    "THIRTY_MINUTES": 1800,
    "ONE_HOUR": 3600,
    "FOUR_HOURS": 14400,
    "ONE_DAY": 86400,
    "THREE_DAYS": 259200,
    "ONE_WEEK": 604800,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_wait(status) -> Column:
    """True for the four waiting statuses, compared exactly."""
    return F.coalesce(_col(status).isin(*WAIT_STATUSES), F.lit(False))


def is_response(status) -> Column:
    """True for IN_PROGRESS, compared exactly."""
    return F.coalesce(_col(status) == F.lit(RESPONSE_STATUS), F.lit(False))


def decode_sla_label(label, mapping: dict[str, int] | None = None) -> Column:
    """Allowance in seconds for a duration label; NULL for unknown or NULL
    labels. Case matters."""
    mapping = mapping or SLA_LABEL_SECONDS
    expr = None
    for name, seconds in mapping.items():
        cond = _col(label) == F.lit(name)
        expr = F.when(cond, F.lit(seconds).cast("bigint")) if expr is None else expr.when(cond, F.lit(seconds).cast("bigint"))
    return expr.otherwise(F.lit(None).cast("bigint"))


def tier_label(tier) -> Column:
    """A NULL tier is shown as UNGROUPED."""
    return F.coalesce(_col(tier), F.lit(UNGROUPED))


def breach_flag(duration, allowance) -> Column:
    """1 when ``duration`` is strictly over ``allowance``; 0 otherwise,
    including equal values and unknown durations or allowances."""
    return F.when(_col(duration) > _col(allowance), F.lit(1)).otherwise(F.lit(0)).cast("int")
