"""Dashboard KPI tables over the event-grain ticket view.

Every function takes the output of
:func:`deskpulse.plans.views.ticket_view_by_event` (built with
``with_keys=True`` where agent or school keys are needed) and returns a small
aggregated DataFrame. Waits (tier events) are rows whose ``timeline_status``
is exactly OPEN, ESCALATED, ON_STANDBY or TRIAGE; tickets are distinct
non-NULL ``issue_tracker`` values. Rates are NULL when their divisor is 0 and
means skip NULLs.

Ticket-level measures first reduce to one row per ticket with a grouped
aggregate (map-side combined, so a ticket holding a large share of the log
costs one partial row per task), and shares against a grand total attach that
total through a window over the few grouped rows rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.status import WAIT_STATUSES
from deskpulse.functions.timeutil import hours_minutes_label, month_start
from deskpulse.session import materialize

TICKET = "issue_tracker"


def waits(view: DataFrame) -> DataFrame:
    """Rows of the view in a waiting status."""
    return view.filter(F.col("timeline_status").isin(*WAIT_STATUSES))


def rate(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def flagged(col: str) -> Column:
    """Count of rows with flag ``col`` set to 1."""
    return F.count(F.when(F.col(col) == 1, F.lit(1)))


def attach_totals(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the one-row ``totals`` to every row of ``groups``.

    The two are unioned and the totals spread by a window over the whole
    result. ``groups`` must be small (one row per value of a low-cardinality
    dimension): the window runs in one task.
    """
    marker = "_is_total"
    g = groups.withColumn(marker, F.lit(False))
    t = totals.withColumn(marker, F.lit(True))
    u = g.unionByName(t, allowMissingColumns=True)
    whole = Window.partitionBy()
    u = u.withColumns({c: F.max(F.col(c)).over(whole) for c in totals.columns})
    return u.filter(~F.col(marker)).drop(marker)


def per_ticket(view: DataFrame, **aggs: Column) -> DataFrame:
    """One row per non-NULL ticket with the given aggregates."""
    return view.filter(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


# --- headline rates -------------------------------------------------------

def tier_response_summary(view: DataFrame) -> DataFrame:
    """Per tier: waits, answered waits, mean first response and FRT breach rate."""
    return waits(view).groupBy("escalation_level").agg(
        F.count(F.lit(1)).alias("waits"),
        F.count("frt_seconds").alias("answered"),
        F.avg("frt_seconds").alias("mean_frt_seconds"),
        flagged("frt_breached").alias("_b"),
    ).select("escalation_level", "waits", "answered", "mean_frt_seconds",
             rate("_b", "waits").alias("frt_breach_rate"))


def sla_breach_rate(view: DataFrame) -> DataFrame:
    """Share of tier events that breached the tier SLA."""
    return waits(view).agg(
        F.count(F.lit(1)).alias("tier_events"),
        flagged("tier_sla_breached").alias("tier_breaches"),
    ).select("tier_events", "tier_breaches", rate("tier_breaches", "tier_events").alias("breach_rate"))


def frt_breach_rate(view: DataFrame) -> DataFrame:
    """Share of tier events that breached first response, and the unanswered
    waits (which count as met)."""
    return waits(view).agg(
        F.count(F.lit(1)).alias("tier_events"),
        flagged("frt_breached").alias("frt_breaches"),
        F.count(F.when(F.col("frt_seconds").isNull(), F.lit(1))).alias("unanswered"),
    ).select("tier_events", "frt_breaches", rate("frt_breaches", "tier_events").alias("frt_breach_rate"),
             "unanswered")


def mean_first_response(view: DataFrame) -> DataFrame:
    """Mean first response time per waiting status."""
    return waits(view).groupBy("timeline_status").agg(
        F.count("frt_seconds").alias("answered"),
        F.avg("frt_seconds").alias("mean_frt_seconds"),
    )


def mean_total_tier_time(view: DataFrame) -> DataFrame:
    """Mean over tickets of the summed time in tier of their waits."""
    totals = per_ticket(waits(view), total=F.sum("time_in_tier_seconds")).filter(F.col("total").isNotNull())
    return totals.agg(F.count(F.lit(1)).alias("tickets"), F.avg("total").alias("mean_seconds"))


def _mean_ticket_value(view: DataFrame, col: str) -> DataFrame:
    values = per_ticket(view, value=F.max(col)).filter(F.col("value").isNotNull())
    return values.agg(F.count(F.lit(1)).alias("tickets"), F.avg("value").alias("mean_seconds"))


def mean_resolution_time(view: DataFrame) -> DataFrame:
    """Mean resolution time, each ticket counted once."""
    return _mean_ticket_value(view, "resolution_time_seconds")


def mean_closing_time(view: DataFrame) -> DataFrame:
    """Mean closing time, each ticket counted once."""
    return _mean_ticket_value(view, "closing_time_seconds")


def breach_rates_by_tier(view: DataFrame) -> DataFrame:
    """First-response and tier breach counts and rates per tier."""
    return waits(view).groupBy("escalation_level").agg(
        F.count(F.lit(1)).alias("tier_events"),
        flagged("frt_breached").alias("frt_breaches"),
        flagged("tier_sla_breached").alias("tier_breaches"),
    ).select("escalation_level", "tier_events", "frt_breaches", "tier_breaches",
             rate("frt_breaches", "tier_events").alias("frt_breach_rate"),
             rate("tier_breaches", "tier_events").alias("tier_breach_rate"))


def _breach_profile(df: DataFrame, by: list[str], count_name: str = "tier_events") -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        flagged("frt_breached").alias("_fb"),
        flagged("tier_sla_breached").alias("_tb"),
        F.avg("frt_seconds").alias("mean_frt_seconds"),
        F.avg("time_in_tier_seconds").alias("mean_time_in_tier_seconds"),
    ).withColumns({
        "frt_breach_rate": rate("_fb", count_name),
        "tier_breach_rate": rate("_tb", count_name),
    })


def tier_priority_breach_matrix(view: DataFrame) -> DataFrame:
    """Breach rates per (tier, priority) pair among waits."""
    return _breach_profile(waits(view), ["escalation_level", "priority_level"]).select(
        "escalation_level", "priority_level", "tier_events", "frt_breach_rate", "tier_breach_rate",
        "mean_time_in_tier_seconds")


def staffing_breach_profile(view: DataFrame) -> DataFrame:
    """Breach rates per support type and agent availability among waits."""
    return _breach_profile(waits(view), ["customer_support_type", "agent_availability"], "waits").select(
        "customer_support_type", "agent_availability", "waits", "frt_breach_rate", "tier_breach_rate",
        "mean_frt_seconds")


def monthly_breach_trend(view: DataFrame) -> DataFrame:
    """Tier events and breach rates per calendar month of the event."""
    w = waits(view).filter(F.col("event_timestamp").isNotNull()).withColumn("month", month_start("event_timestamp"))
    return _breach_profile(w, ["month"]).select("month", "tier_events", "frt_breach_rate", "tier_breach_rate")


def tier_bottlenecks(view: DataFrame) -> DataFrame:
    """Mean time in tier per tier."""
    return waits(view).groupBy("escalation_level").agg(
        F.count("time_in_tier_seconds").alias("measured"),
        F.avg("time_in_tier_seconds").alias("mean_time_in_tier_seconds"),
    )


# --- ticket shares ----------------------------------------------------------

def _ticket_attribute_share(view: DataFrame, attribute: str) -> DataFrame:
    tickets = per_ticket(view, **{attribute: F.first(attribute)})
    groups = tickets.groupBy(attribute).agg(F.count(F.lit(1)).alias("tickets"))
    total = tickets.agg(F.count(F.lit(1)).alias("_all"))
    return attach_totals(groups, total).withColumn("ticket_share", rate("tickets", "_all")).drop("_all")


def issue_type_mix(view: DataFrame) -> DataFrame:
    """Share of tickets per issue type (a ticket attribute, one value per ticket)."""
    return _ticket_attribute_share(view, "issue_type").select("issue_type", "tickets", "ticket_share")


def product_volume_share(view: DataFrame) -> DataFrame:
    """Ticket share per product with the running share from the smallest up."""
    shares = _ticket_attribute_share(view, "product")
    order = Window.orderBy(F.col("tickets").asc(), F.col("product").asc_nulls_first())
    return shares.withColumn("volume_order", F.row_number().over(order)).withColumn(
        "cumulative_share",
        F.sum("ticket_share").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select("product", "tickets", "ticket_share", "volume_order", "cumulative_share")


def escalation_funnel(view: DataFrame) -> DataFrame:
    """Share of all tickets with at least one row in each tier."""
    pairs = view.select("escalation_level", TICKET).distinct()
    groups = pairs.groupBy("escalation_level").agg(F.count(TICKET).alias("tickets_reached"))
    total = view.filter(F.col(TICKET).isNotNull()).select(TICKET).distinct().agg(
        F.count(F.lit(1)).alias("total_tickets"))
    return attach_totals(groups, total).withColumn(
        "reach_share", rate("tickets_reached", "total_tickets")
    ).select("escalation_level", "tickets_reached", "total_tickets", "reach_share")


def priority_profile(view: DataFrame) -> DataFrame:
    """Per priority level: ticket share, waits, breach rates, mean FRT and
    mean resolution time over its tickets."""
    tickets = per_ticket(view, priority_level=F.first("priority_level"),
                         resolution=F.max("resolution_time_seconds"))
    by_ticket = tickets.groupBy("priority_level").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("resolution").alias("mean_resolution_seconds"),
    )
    total = tickets.agg(F.count(F.lit(1)).alias("_all"))
    by_wait = _breach_profile(waits(view), ["priority_level"]).withColumnRenamed("priority_level", "_wp")
    groups = by_ticket.join(by_wait, F.col("priority_level").eqNullSafe(F.col("_wp")), "full")
    groups = groups.select(
        F.coalesce(F.col("priority_level"), F.col("_wp")).alias("priority_level"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("tier_events", F.lit(0)).cast("bigint").alias("tier_events"),
        "frt_breach_rate", "tier_breach_rate", "mean_frt_seconds", "mean_resolution_seconds",
    )
    return attach_totals(groups, total).select(
        "priority_level", "tickets", rate("tickets", "_all").alias("ticket_share"), "tier_events",
        "frt_breach_rate", "tier_breach_rate", "mean_frt_seconds", "mean_resolution_seconds",
    )


# --- breach detail ------------------------------------------------------------

def exact_median(values: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the value at position
    1 + (n - 1) / 2 of the sorted values, interpolated linearly between
    neighbours.

    Values are ranked with the distributed numbering of
    :func:`deskpulse.operators.numbering.number_in_order` (``tiebreak`` makes
    the order unique), so no group is ever gathered into one task; only the
    one or two middle rows per group are kept.
    """
    from deskpulse.operators.numbering import number_in_order

    v = values.filter(F.col(value).isNotNull()).withColumn(
        "_order", F.struct(F.col(value).alias("v"), F.col(tiebreak).alias("t")))
    ranked = number_in_order(v, group, "_order", "_rank")
    counts = v.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    pos = F.lit(1.0) + (F.col("_n") - 1) / F.lit(2.0)
    middle = ranked.join(counts, group).filter(
        (F.col("_rank") == F.floor(pos)) | (F.col("_rank") == F.ceil(pos)))
    return middle.groupBy(group).agg(
        F.min(F.col(value)).alias("_lo"), F.max(F.col(value)).alias("_hi"), F.first("_n").alias("_n"),
    ).select(
        group,
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (((F.col("_n") - 1) / F.lit(2.0))
                                                          - F.floor((F.col("_n") - 1) / F.lit(2.0))))
        .cast("double").alias("median"),
    )


def breach_overshoot(view: DataFrame) -> DataFrame:
    """Count, mean, median and maximum of how far breaches exceed the allowance."""
    w = waits(view)
    frt = w.filter(F.col("frt_breached") == 1).select(
        "event_id", F.lit("frt").alias("kind"), (F.col("frt_seconds") - F.col("sla_seconds")).alias("over"))
    tier = w.filter(F.col("tier_sla_breached") == 1).select(
        "event_id", F.lit("tier").alias("kind"),
        (F.col("time_in_tier_seconds") - F.col("sla_seconds")).alias("over"))
    overs = frt.unionByName(tier)
    kinds = view.sparkSession.createDataFrame([("frt",), ("tier",)], "kind string")
    stats = overs.groupBy("kind").agg(
        F.count(F.lit(1)).alias("breaches"),
        F.avg("over").alias("mean_overshoot_seconds"),
        F.max("over").alias("max_overshoot_seconds"),
    )
    medians = exact_median(overs, "kind", "over", "event_id").withColumnRenamed(
        "median", "median_overshoot_seconds")
    return F.broadcast(kinds).join(stats, "kind", "left").join(medians, "kind", "left").select(
        "kind", F.coalesce("breaches", F.lit(0)).cast("bigint").alias("breaches"),
        "mean_overshoot_seconds", F.col("median_overshoot_seconds").cast("double"),
        F.col("max_overshoot_seconds").cast("bigint"),
    )


def worst_breaches(view: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` waits overshooting their tier SLA by the most."""
    cand = waits(view).filter(F.col("tier_sla_breached") == 1).select(
        "event_id", TICKET, "escalation_level",
        (F.col("time_in_tier_seconds") - F.col("sla_seconds")).alias("overshoot_seconds"),
    )
    order = [F.col("overshoot_seconds").desc(), F.col("event_id").asc()]
    top = cand.orderBy(*order).limit(n)
    return top.withColumn("breach_rank", F.row_number().over(Window.orderBy(*order))).select(
        "breach_rank", "event_id", TICKET, "escalation_level", "overshoot_seconds")


def breach_association(view: DataFrame, dimensions=("product", "issue_type")) -> DataFrame:
    """Breach rates per value of each dimension among waits, with the phi
    coefficient between holding the value and breaching."""
    w = waits(view)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    long = w.select(F.explode(pairs).alias("p"), "tier_sla_breached", "frt_breached").select(
        "p.dimension", "p.value", "tier_sla_breached", "frt_breached")
    groups = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("tier_events"),
        flagged("tier_sla_breached").alias("n11_tier"),
        flagged("frt_breached").alias("n11_frt"),
    )
    total = w.agg(
        F.count(F.lit(1)).alias("_n"),
        flagged("tier_sla_breached").alias("_b_tier"),
        flagged("frt_breached").alias("_b_frt"),
    )
    g = attach_totals(groups, total)

    def phi(n11: str, b: str) -> Column:
        n = F.col("_n").cast("double")
        n1_ = F.col("tier_events").cast("double")
        n_1 = F.col(b).cast("double")
        a = F.col(n11).cast("double")
        n10 = n1_ - a
        n01 = n_1 - a
        n00 = n - n1_ - n_1 + a
        margins = n1_ * (n - n1_) * n_1 * (n - n_1)
        return F.when(margins > 0, (a * n00 - n10 * n01) / F.sqrt(margins))

    return g.select(
        "dimension", "value", "tier_events",
        rate("n11_tier", "tier_events").alias("tier_breach_rate"),
        rate("n11_frt", "tier_events").alias("frt_breach_rate"),
        phi("n11_tier", "_b_tier").alias("phi_tier"),
        phi("n11_frt", "_b_frt").alias("phi_frt"),
    )


# --- people and places -------------------------------------------------------------

def agent_performance(view: DataFrame) -> DataFrame:
    """Per matched agent: events, tickets, waits, breach rates, mean work time.

    Needs the view built with ``with_keys=True`` (column ``agent_id``).
    """
    rows = view.filter(F.col("agent_id").isNotNull())
    per_agent = rows.groupBy("agent_id").agg(
        F.first("resolved_by_name").alias("agent_name"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(TICKET).alias("tickets"),
        F.count(F.when(F.col("timeline_status").isin(*WAIT_STATUSES), F.lit(1))).alias("tier_events"),
        F.count(F.when(F.col("timeline_status").isin(*WAIT_STATUSES) & (F.col("frt_breached") == 1), F.lit(1))).alias("_fb"),
        F.count(F.when(F.col("timeline_status").isin(*WAIT_STATUSES) & (F.col("tier_sla_breached") == 1), F.lit(1))).alias("_tb"),
        F.avg("work_duration_seconds").alias("mean_work_seconds"),
    )
    return per_agent.select(
        "agent_id", "agent_name", "events", "tickets", "tier_events",
        rate("_fb", "tier_events").alias("frt_breach_rate"),
        rate("_tb", "tier_events").alias("tier_breach_rate"),
        "mean_work_seconds",
    )


def school_sla_scorecard(view: DataFrame, schools: DataFrame) -> DataFrame:
    """Per client school: tickets, waits, breach rates and mean resolution.

    Needs the view built with ``with_keys=True`` (column ``school``).
    """
    rows = view.filter(F.col("school").isNotNull())
    is_w = F.col("timeline_status").isin(*WAIT_STATUSES)
    by_rows = rows.groupBy("school").agg(
        F.count(F.when(is_w, F.lit(1))).alias("tier_events"),
        F.count(F.when(is_w & (F.col("frt_breached") == 1), F.lit(1))).alias("_fb"),
        F.count(F.when(is_w & (F.col("tier_sla_breached") == 1), F.lit(1))).alias("_tb"),
    )
    tickets = per_ticket(rows, school=F.first("school"), resolution=F.max("resolution_time_seconds"))
    by_ticket = tickets.groupBy("school").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("resolution").alias("mean_resolution_seconds"))
    names = schools.select(F.col("id").alias("school"), "school_name")
    return by_rows.join(by_ticket, "school", "left").join(names, "school", "left").select(
        "school", "school_name", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        "tier_events",
        rate("_fb", "tier_events").alias("frt_breach_rate"),
        rate("_tb", "tier_events").alias("tier_breach_rate"),
        "mean_resolution_seconds",
    )


def _ticket_cells(view: DataFrame, dims: list[str]) -> DataFrame:
    """Event, wait and breach counts per (dims..., ticket): the grain below
    every cube cell, so the cube expands one row per ticket and cell instead
    of one per event."""
    is_w = F.col("timeline_status").isin(*WAIT_STATUSES)
    return view.groupBy(*dims, TICKET).agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(is_w, F.lit(1))).alias("_waits"),
        F.count(F.when(is_w & (F.col("tier_sla_breached") == 1), F.lit(1))).alias("_tb"),
    )


def drill_down_cube(view: DataFrame) -> DataFrame:
    """Events, tickets, waits and tier breach rate at every combination of
    region, product and agent, subtotals included. ``grouping_level`` adds 4
    when region is rolled up, 2 for product and 1 for agent. Distinct tickets
    are counted per cell, never summed from finer cells.

    Needs the view built with ``with_keys=True`` (column ``agent_id``).
    """
    dims = ["region", "product", "agent_id"]
    # agent varies within a ticket, so a rolled-up cell can meet a ticket
    # once per agent: count tickets distinctly
    cube = _ticket_cells(view, dims).cube(*dims).agg(
        F.grouping_id().alias("grouping_level"),
        F.sum("_events").alias("events"),
        F.count_distinct(TICKET).alias("tickets"),
        F.sum("_waits").alias("tier_events"),
        F.sum("_tb").alias("_tb"),
    )
    return cube.select(
        "region", "product", "agent_id", F.col("grouping_level").cast("int"),
        F.col("events").cast("bigint"), F.col("tickets").cast("bigint"), F.col("tier_events").cast("bigint"),
        rate("_tb", "tier_events").alias("tier_breach_rate"),
    )


def kpis_by_dimension(view: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """The headline KPIs for every value of each dimension, and overall.

    ``dimensions`` maps the names shown to columns of the view; without it they
    are region, product and agent (which needs the view built with
    ``with_keys=True``). An empty view gives no rows.

    Events are first summed up per ticket and combination of values, so the
    rows that are repeated for each dimension are those of tickets. Mean tier
    time is over tickets, each with its waits in the group; resolution and
    closing times belong to the ticket and count in each of its groups.
    """
    dimensions = dimensions or {"region": "region", "product": "product", "agent": "agent_id"}
    values = {f"_value_{i}": F.col(column).cast("string") for i, column in enumerate(dimensions.values())}
    is_w = F.col("timeline_status").isin(*WAIT_STATUSES)
    sums = {
        "tier_events": F.count_if(is_w),
        "_tier_breaches": F.count_if(is_w & (F.col("tier_sla_breached") == 1)),
        "_frt_breaches": F.count_if(is_w & (F.col("frt_breached") == 1)),
        "_frt_total": F.sum(F.when(is_w, F.col("frt_seconds"))),
        "_answered": F.count(F.when(is_w, F.col("frt_seconds"))),
        "_tier_seconds": F.sum(F.when(is_w, F.col("time_in_tier_seconds"))),
    }
    ticket_values = {"_resolution": F.max("resolution_time_seconds"), "_closing": F.max("closing_time_seconds")}
    cells = materialize(view.withColumns(values).groupBy(TICKET, *values).agg(
        *[total.alias(name) for name, total in (sums | ticket_values).items()]))
    per_value = cells.select(TICKET, *sums, F.inline(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(name).alias("dimension"), F.col(value).alias("value")) for name, value in zip(dimensions, values)],
    ))).groupBy("dimension", "value", TICKET).agg(*[F.sum(name).alias(name) for name in sums])
    tickets = cells.filter(F.col(TICKET).isNotNull()).groupBy(TICKET).agg(
        *[F.max(name).alias(name) for name in ticket_values])
    return per_value.join(tickets, TICKET, "left").groupBy("dimension", "value").agg(
        F.count(TICKET).alias("tickets"),
        F.sum("tier_events").alias("tier_events"),
        rate(F.sum("_tier_breaches"), F.sum("tier_events")).alias("tier_breach_rate"),
        rate(F.sum("_frt_breaches"), F.sum("tier_events")).alias("frt_breach_rate"),
        rate(F.sum("_frt_total"), F.sum("_answered")).alias("mean_frt_seconds"),
        F.avg(F.when(F.col(TICKET).isNotNull(), F.col("_tier_seconds"))).alias("mean_tier_seconds"),
        F.avg("_resolution").alias("mean_resolution_seconds"),
        F.avg("_closing").alias("mean_closing_seconds"),
    )


def geography_rollup(view: DataFrame) -> DataFrame:
    """Tickets, waits and tier breach rate rolled up country, region, whole."""
    dims = ["region", "country"]
    # region and country are ticket attributes: each ticket is one row of
    # the pre-aggregate in every rollup cell, so a plain count is distinct
    r = _ticket_cells(view, dims).rollup(*dims).agg(
        F.grouping_id().alias("rollup_level"),
        F.count(TICKET).alias("tickets"),
        F.sum("_waits").alias("waits"),
        F.sum("_tb").alias("_tb"),
    )
    return r.select("region", "country", F.col("rollup_level").cast("int"), F.col("tickets").cast("bigint"),
                    F.col("waits").cast("bigint"), rate("_tb", "waits").alias("tier_breach_rate"))


# --- approximate and sampled -----------------------------------------------------------

def approx_frt_quantiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of FRT per tier.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges partial summaries, so a refresh costs one pass and one shuffle of
    summaries; rank error is at most ``1/accuracy`` of the group size.
    """
    answered = waits(view).filter(F.col("frt_seconds").isNotNull())
    q = F.percentile_approx("frt_seconds", [0.5, 0.9, 0.99], accuracy)
    return answered.groupBy("escalation_level").agg(
        F.count(F.lit(1)).alias("answered"), q.alias("_q")
    ).select("escalation_level", "answered",
             F.col("_q")[0].cast("bigint").alias("p50"),
             F.col("_q")[1].cast("bigint").alias("p90"),
             F.col("_q")[2].cast("bigint").alias("p99"))


def sampled_breach_rate(view: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Tier breach rate estimated on a Bernoulli sample of waits."""
    sample = waits(view).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        F.count(F.lit(1)).alias("sampled_waits"),
        flagged("tier_sla_breached").alias("_b"),
    ).select(F.lit(float(fraction)).alias("fraction"), "sampled_waits",
             rate("_b", "sampled_waits").alias("estimated_breach_rate"))


# --- labels -------------------------------------------------------------------------------

def duration_labels(view: DataFrame) -> DataFrame:
    """The headline mean durations as 'H hrs, M mins'."""
    frt = mean_first_response(view).filter(F.col("timeline_status") == "OPEN").select(
        F.lit("first_response").alias("measure"), F.col("mean_frt_seconds").alias("seconds"))
    tiers = mean_total_tier_time(view).select(F.lit("time_in_tiers").alias("measure"), F.col("mean_seconds").alias("seconds"))
    res = mean_resolution_time(view).select(F.lit("resolution").alias("measure"), F.col("mean_seconds").alias("seconds"))
    clo = mean_closing_time(view).select(F.lit("closing").alias("measure"), F.col("mean_seconds").alias("seconds"))
    measures = view.sparkSession.createDataFrame(
        [("first_response",), ("time_in_tiers",), ("resolution",), ("closing",)], "measure string")
    values = frt.unionByName(tiers).unionByName(res).unionByName(clo)
    return F.broadcast(measures).join(values, "measure", "left").select(
        "measure", F.col("seconds").cast("double"), hours_minutes_label("seconds").alias("label"))


def handoff_pairs(view: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent handoffs (an event assigned by one agent to a
    different one), with the tickets involved and the mean first response of
    the waits that were handed off."""
    h = view.filter(F.col("assigned_by").isNotNull() & F.col("assigned_to").isNotNull()
                    & (F.col("assigned_by") != F.col("assigned_to")))
    is_w = F.col("timeline_status").isin(*WAIT_STATUSES)
    pairs = h.groupBy("assigned_by", "assigned_to").agg(
        F.count(F.lit(1)).alias("handoffs"),
        F.count_distinct(TICKET).alias("tickets"),
        F.avg(F.when(is_w, F.col("frt_seconds"))).alias("mean_wait_frt_seconds"),
    )
    order = [F.col("handoffs").desc(), F.col("assigned_by").asc(), F.col("assigned_to").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.withColumn("pair_rank", F.row_number().over(Window.orderBy(*order))).select(
        "pair_rank", "assigned_by", "assigned_to", "handoffs", "tickets", "mean_wait_frt_seconds")
