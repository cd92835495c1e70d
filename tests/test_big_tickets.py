"""Big tickets are cut into parts; what is found about their events stays the same."""

import datetime

from pyspark.sql import functions as F

from deskpulse.operators.timeline import PART, event_timeline, timeline_in_parts

START = datetime.datetime(2024, 1, 1)
LOG = ("id long, issue_tracker long, escalation_level string, status string, event_timestamp timestamp_ntz, "
       "resolution_timestamp timestamp_ntz")


def _log(spark):
    """One ticket of 300 events over twelve days, small ones, and events without ticket, tier or time; one row comes twice."""
    statuses = ["OPEN", "ESCALATED", "IN_PROGRESS", "TRIAGE", "RESOLVED", "CLOSED", "OPEN"]
    rows = []
    for i in range(400):
        at = START + datetime.timedelta(minutes=57 * (i % 300))
        ticket = 1 if i < 300 else None if i % 10 == 0 else 2 + i % 9
        rows.append((i, ticket, None if i % 23 == 0 else f"Tier {1 + i % 2}", statuses[i % 7], None if i % 29 == 0 else at,
                     at + datetime.timedelta(hours=2) if i % 3 else None))
    return spark.createDataFrame(rows + rows[5:6], LOG)


def test_parts_of_a_big_ticket_give_the_same_timeline(spark):
    log = _log(spark)
    whole = event_timeline(log)
    cut = event_timeline(log, big_rows=50)
    assert whole.count() == 400
    assert sorted(map(str, cut.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_no_task_gets_all_events_of_a_big_ticket(spark):
    timeline, parts = timeline_in_parts(_log(spark), big_rows=50)
    largest = timeline.groupBy("issue_tracker", PART).count().agg(F.max("count")).first()[0]
    assert largest < 50
    assert parts.select("issue_tracker").distinct().count() == 1
