"""Plan checks: the views run as native joins, windows and aggregates."""

import re

from deskpulse.plans.views import ticket_view, ticket_view_by_event
from deskpulse.sources.tables import load_ticket_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_have_no_nested_loops_or_python(spark, data_root):
    tables = load_ticket_tables(spark, f"{data_root}/sf0.001")
    for df in (ticket_view(tables), ticket_view_by_event(tables, with_keys=True)):
        plan = _plan(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                    "SinglePartition"):
            assert bad not in plan, bad


def _scanned_columns(df):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") or "FileSourceScan" in leaf.getClass().getName():
            out.append(sorted(leaf.requiredSchema().fieldNames()))
    return out


def test_ticket_view_does_not_shuffle_detailed_rows_again(spark, data_root):
    """Tied events meet where the timeline lies; only a join by instant would deal out both columns."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ticket_view(load_ticket_tables(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"hashpartitioning\(\w+#\d+L?, event_timestamp#", plan) and "Window" in plan
