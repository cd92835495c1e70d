from pyspark.sql import functions as F

from deskpulse.plans import kpis
from deskpulse.plans.views import ticket_view, ticket_view_by_event
from tests.golden import EXPECTED, golden_tables


def test_event_view_metrics_match_worked_answers(spark):
    view = ticket_view_by_event(golden_tables(spark, repeat_rows=(3, 13)), bucket_seconds=600)
    rows = {r["event_id"]: r for r in view.collect()}
    assert sorted(rows) == list(range(1, 23))
    for row, (frt, tit, work, res, clo, fb, tb, _) in EXPECTED.items():
        r = rows[row]
        got = (r["frt_seconds"], r["time_in_tier_seconds"], r["work_duration_seconds"],
               r["resolution_time_seconds"], r["closing_time_seconds"], r["frt_breached"], r["tier_sla_breached"])
        assert got == (frt, tit, work, res, clo, fb, tb), f"row {row}: {got}"


def test_event_view_names_and_defaults(spark):
    rows = {r["event_id"]: r for r in ticket_view_by_event(golden_tables(spark)).collect()}
    assert rows[7]["escalation_level"] == "UNGROUPED"
    assert rows[1]["relationship_manager_name"] == "Ada Stone"
    assert rows[1]["regional_manager_name"] == "Ben K Reed"
    assert rows[16]["relationship_manager_name"] == ""  # school 2 has no known managers
    assert rows[21]["resolved_by_name"] == "" and rows[21]["customer_support_type"] is None
    assert rows[4]["resolved_by_name"] == "Ben K Reed"  # resolver 99 unknown, assignee 11 used
    assert rows[5]["resolved_by_name"] == "Ben K Reed"  # resolver preferred
    assert rows[22]["priority_level"] is None and rows[22]["school_name"] is None


def test_faithful_view_multiplies_tied_rows_and_agents(spark):
    view = ticket_view(golden_tables(spark, repeat_rows=(14,)))
    assert view.count() == sum(v[7] for v in EXPECTED.values()) == 27
    five = view.filter((F.col("issue_tracker") == 1) & (F.col("timeline_status") == "RESOLVED")).collect()
    assert sorted(r["resolved_by_name"] for r in five) == ["Ada Stone", "Ben K Reed"]


def test_headline_kpis(spark):
    view = ticket_view_by_event(golden_tables(spark), with_keys=True)
    s = kpis.sla_breach_rate(view).first()
    assert (s["tier_events"], s["tier_breaches"]) == (9, 2)
    f = kpis.frt_breach_rate(view).first()
    assert (f["frt_breaches"], f["unanswered"]) == (1, 4)
    assert round(kpis.mean_resolution_time(view).first()["mean_seconds"], 6) == 12000.0
    assert kpis.mean_closing_time(view).first()["mean_seconds"] == 0.0
    funnel = {r["escalation_level"]: r["reach_share"] for r in kpis.escalation_funnel(view).collect()}
    assert abs(funnel["Tier 2"] - 2 / 6) < 1e-12 and abs(funnel["Tier 3"] - 1 / 6) < 1e-12
    labels = {r["measure"]: r["label"] for r in kpis.duration_labels(view).collect()}
    assert labels["resolution"] == "3 hrs, 20 mins"
