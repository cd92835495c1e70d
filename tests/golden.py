"""A small hand-made ticket history with worked answers (all rows invented for
the tests). Times are on 2024-09-02."""

import datetime as dt

from deskpulse.sources.tables import TicketTables, declared_schema


def t(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec, _, frac = s.partition(".")
    micro = int((frac + "000000")[:6]) if frac else 0
    return dt.datetime(2024, 9, 2, int(h), int(m), int(sec), micro)


# (row, ticket, tier, status, event, resolution, assigned_to, resolved_by)
TIMELINE = [
    (1, 1, "Tier 1", "OPEN", "08:00:00", None, 10, None),
    (2, 1, "Tier 1", "IN_PROGRESS", "08:20:00", "09:00:00", 10, None),
    (3, 1, "Tier 2", "ESCALATED", "09:00:00", None, 11, None),
    (4, 1, "Tier 2", "IN_PROGRESS", "10:30:00", "12:00:00", 11, 99),
    (5, 1, "Tier 2", "RESOLVED", "12:00:00", None, 10, 11),
    (6, 1, "Tier 2", "CLOSED", "15:00:00", None, 11, 11),
    (7, 2, None, "OPEN", "08:00:00", None, None, None),
    (8, 2, None, "IN_PROGRESS", "11:00:00", "11:30:00", 10, None),
    (9, 3, "Tier 1", "TRIAGE", "08:00:00.900", None, None, None),
    (10, 3, "Tier 1", "ON_STANDBY", "08:00:01.000", None, None, None),
    (11, 3, "Tier 1", "IN_PROGRESS", "08:00:01.100", None, 10, None),
    (12, 4, "Tier 1", "OPEN", "08:00:00", None, 10, None),
    (13, 4, "Tier 1", "IN_PROGRESS", "08:00:00", "08:30:01", 11, None),
    (14, 4, "Tier 1", "RESOLVED", "09:00:00", None, None, 11),
    (15, 4, "Tier 1", "CLOSED", "09:00:00", None, None, None),
    (16, 5, "Tier 1", "OPEN", "08:00:00", None, None, None),
    (17, 5, "Tier 1", "RESOLVED", "09:00:00", None, None, 10),
    (18, 5, "Tier 1", "CLOSED", "10:00:00", None, None, None),
    (19, 5, "Tier 3", "OPEN", "11:00:00", None, None, None),
    (20, 5, "Tier 3", "RESOLVED", "13:00:00", None, None, 11),
    (21, 6, "Tier 1", "OPEN", "08:00:00", None, 99, None),
    (22, 6, "Tier 2", "IN_PROGRESS", "09:00:00", "08:50:00", None, None),
]

# row -> (frt, time_in_tier, work, resolution, closing, frt_breached, tier_breached, copies in the faithful view)
EXPECTED = {
    1: (1200, 3600, None, None, None, 0, 0, 1),
    2: (None, None, 2400, None, None, 0, 0, 1),
    3: (5400, 10800, None, None, None, 1, 1, 1),
    4: (None, None, 5400, None, None, 0, 0, 1),
    5: (None, None, None, None, None, 0, 0, 2),
    6: (None, None, None, 14400, 10800, 0, 0, 1),
    7: (None, None, None, None, None, 0, 0, 1),
    8: (None, None, 1800, None, None, 0, 0, 1),
    9: (1, None, None, None, None, 0, 0, 1),
    10: (0, None, None, None, None, 0, 0, 1),
    11: (None, None, None, None, None, 0, 0, 1),
    12: (0, 1801, None, None, None, 0, 1, 2),
    13: (None, None, 1801, None, None, 0, 0, 2),
    14: (None, None, None, 3600, 0, 0, 0, 2),
    15: (None, None, None, 3600, 0, 0, 0, 2),
    16: (None, None, None, None, None, 0, 0, 1),
    17: (None, None, None, None, None, 0, 0, 1),
    18: (None, None, None, None, None, 0, 0, 1),
    19: (None, None, None, None, None, 0, 0, 1),
    20: (None, None, None, 18000, -10800, 0, 0, 1),
    21: (None, None, None, None, None, 0, 0, 1),
    22: (None, None, -600, None, None, 0, 0, 1),
}


def golden_tables(spark, repeat_rows=()) -> TicketTables:
    created = dt.datetime(2024, 9, 2, 12, 0, 0)
    log_rows = [
        (row, ticket, tier, status, t(ev), None, t(res) if res else None, None, to, rb, created)
        for row, ticket, tier, status, ev, res, to, rb in TIMELINE
    ]
    log_rows += [r for r in log_rows if r[0] in set(repeat_rows)]
    log = spark.createDataFrame(log_rows, declared_schema("issue_timeline"))
    sla = spark.createDataFrame(
        [(1, "HIGH", "THIRTY_MINUTES", 1), (2, "HIGH", "ONE_HOUR", 0), (3, "MEDIUM", "FOUR_HOURS", 0),
         (4, "LOW", "ONE_DAY", 0), (5, "LOW", "THREE_DAYS", 0), (6, "LOW", "ONE_WEEK", 0),
         (7, "MEDIUM", "TWO_WEEKS", 0)],
        declared_schema("service_level_agreement"))
    tickets = spark.createDataFrame(
        [(i, "Cat", "Prod", "OPEN", "Mod", f"Issue {i}", "Bug", sla_id, school, None, created)
         for i, sla_id, school in [(1, 2, 1), (2, 1, 2), (3, 7, 1), (4, 1, None), (5, 4, 2), (7, 2, 1)]],
        declared_schema("issue_tracker"))
    agents = spark.createDataFrame([(10, 100, "TIER_1", "AVAILABLE"), (11, 101, "TIER_2", "AWAY")],
                                   declared_schema("customer_support_agents"))
    users = spark.createDataFrame([(100, "Ada", None, "Stone"), (101, "Ben", "K", "Reed")], declared_schema("users"))
    schools = spark.createDataFrame(
        [(1, "North Academy", "East", "Freedonia", 100, 101), (2, "École Sud", "West", "Sylvania", None, 999)],
        declared_schema("schools"))
    return TicketTables(log, tickets, sla, agents, users, schools)
