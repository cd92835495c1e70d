"""Correction of the log, on rows made up for the test."""

from datetime import datetime

from deskpulse.plans.conformed import conform_timeline
from deskpulse.sources.tables import declared_schema

AT = datetime(2024, 5, 6, 8)


def _log(spark, rows):
    schema = declared_schema("issue_timeline")
    records = [dict(id=i, issue_tracker=t, escalation_level=tier, status=s, event_timestamp=at, created_at=AT) for i, t, tier, s, at in rows]
    return spark.createDataFrame([tuple(r.get(name) for name in schema.fieldNames()) for r in records], schema)


def test_values_are_corrected_and_unusable_events_set_aside(spark, tmp_path):
    rows = [(1, 1, " tier 1", "open ", AT), (1, 1, " tier 1", "open ", AT), (2, 1, "Tier 1", "In_Progress", AT), (3, 1, None, "CLOSED", AT),
            (4, 1, "Tier 9 ", "RESOLVED", AT), (5, None, "tier 2", "open", None), (6, 1, "Tier 1", "\topen", AT), (7, 1, "Tıer 1", "TRIAGE", AT)]
    first = conform_timeline(_log(spark, rows), str(tmp_path / "first"))
    assert {r.id: (r.escalation_level, r.status) for r in first.events.collect()} == {
        1: ("Tier 1", "OPEN"), 2: ("Tier 1", "IN_PROGRESS"), 3: (None, "CLOSED"), 4: ("Tier 9 ", "RESOLVED"), 7: ("Tıer 1", "TRIAGE")}
    assert {r.id: (r.status, r.reasons) for r in first.unusable.collect()} == {
        5: ("open", ["no ticket", "no time"]), 6: ("\topen", ["unknown status"])}
    assert (first.corrected_statuses, first.corrected_tiers) == (2, 1)

    again = conform_timeline(first.events, str(tmp_path / "again"))
    assert sorted(again.events.collect()) == sorted(first.events.collect())
    assert (again.unusable.count(), again.corrected_statuses, again.corrected_tiers) == (0, 0, 0)


def test_an_empty_log_stays_empty(spark, tmp_path):
    result = conform_timeline(_log(spark, []), str(tmp_path / "empty"))
    assert (result.events.count(), result.unusable.count(), result.corrected_statuses) == (0, 0, 0)
