"""Service-level, satisfaction, team and churn reports over the ticket tables.

Every report is one declarative plan: filter (pushed to the scan) →
de-duplicate on ``ticket_id`` → aggregate → join the (small) aggregate to the
dimension it describes.  Aggregating before joining keeps the hot account
(one company may hold a large share of all tickets) in map-side partial
aggregates instead of one skewed join partition.

Windows: ``D(n)`` starts at midnight of the as-of date minus ``n`` days,
``T(n)`` at the as-of instant minus ``n`` days.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.functions import vocab as V
from deskpulse.functions.stats import (
    count_if,
    exact_mean,
    mean_double,
    mean_rounded,
    pct,
    ratio,
    round_half_up,
    sorted_join,
    with_scalars,
)
from deskpulse.sources.tables import Tables

col = F.col


def _window(t: Tables, as_of, days: Optional[int], instant: bool = False, extra: Optional[Column] = None,
            columns: Optional[Sequence[str]] = None) -> DataFrame:
    """Tickets created inside the look-back window, each ticket once (projected
    to ``columns`` when given)."""
    as_of = parse_as_of(as_of)
    cond = None
    if days is not None:
        cut = V.instant_cutoff(as_of, days) if instant else V.day_cutoff(as_of, days)
        cond = V.since(cut)
    if extra is not None:
        cond = extra if cond is None else (cond & extra)
    return t.tickets_once(cond, columns)


def one_row(df: DataFrame, other: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``
    (as a scalar subquery, see :func:`with_scalars`)."""
    return with_scalars(df, other)


# --- weekly summary family -----------------------------------------------------

def summary_metrics() -> list[Column]:
    """The eleven weekly-summary metrics as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("status") == "OPEN").alias("open_tickets"),
        count_if(col("status") == "IN_PROGRESS").alias("in_progress"),
        count_if(col("status") == "CLOSED").alias("closed_tickets"),
        count_if(col("priority") == "CRITICAL").alias("critical_tickets"),
        count_if(col("priority") == "HIGH").alias("high_priority"),
        mean_rounded(F.when(V.is_resolved(), col("resolution_time_hours")), 2).alias("avg_resolution_hours"),
        mean_rounded(col("first_response_time_minutes"), 2, integral=True).alias("avg_first_response_minutes"),
        count_if(col("sla_breached")).alias("sla_breaches"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        mean_rounded(col("nps_score"), 1, integral=True).alias("avg_nps"),
    ]


# Ticket columns the summary metrics read.
SUMMARY_INPUTS = ["status", "priority", "resolution_time_hours", "first_response_time_minutes", "sla_breached",
                  "csat_score", "nps_score"]

SUMMARY_COLUMNS = [
    "total_tickets", "open_tickets", "in_progress", "closed_tickets", "critical_tickets",
    "high_priority", "avg_resolution_hours", "avg_first_response_minutes", "sla_breaches",
    "avg_csat", "avg_nps",
]


def weekly_summary(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """One row over D(days): volume, status, priority, speed, breaches, ratings.

    A global aggregate always yields one row, also for an empty window.
    """
    return _window(t, as_of, days, columns=SUMMARY_INPUTS).agg(*summary_metrics())


def top_issues(t: Tables, as_of=None, days: int = 7, k: Optional[int] = 10) -> DataFrame:
    """Most frequent (category, subcategory) pairs with share of the whole window."""
    g = _window(t, as_of, days).groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        mean_rounded(F.when(V.is_resolved(), col("resolution_time_hours")), 2).alias("avg_resolution_hours"),
        count_if(V.is_urgent()).alias("urgent_count"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
    )
    # The grouped result is bounded by the category × subcategory domain, so an
    # unpartitioned window over it is cheap.
    total = F.sum("ticket_count").over(Window.partitionBy())
    out = g.withColumn("percentage", pct(col("ticket_count"), total)).select(
        "category", "subcategory", "ticket_count", "percentage",
        "avg_resolution_hours", "urgent_count", "avg_csat",
    ).orderBy(col("ticket_count").desc(), col("category").asc_nulls_last(), col("subcategory").asc_nulls_last())
    return out.limit(k) if k is not None else out


def volume_trend(t: Tables, as_of=None, grain: str = "week", days: Optional[int] = None) -> DataFrame:
    """Tickets per period (Monday weeks or days) and category; empty periods absent."""
    if grain not in ("week", "day"):
        raise ValueError("grain must be 'week' or 'day'")
    if days is None:
        days = 56 if grain == "week" else 14
    return (
        _window(t, as_of, days)
        .groupBy(F.date_trunc(grain, col("created_at")).alias("period_start"), "category")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .orderBy("period_start", "category")
    )


# --- churn watchlist and actions ---------------------------------------------------

WATCHLIST_COLUMNS = [
    "company_id", "company_name", "tax_id", "segment", "company_size", "churn_risk_score",
    "monthly_transaction_volume", "total_tickets_30d", "urgent_tickets", "complaints",
    "sla_breaches", "avg_csat", "avg_nps", "issue_categories", "last_ticket_date",
]


def churn_watchlist(t: Tables, as_of=None, min_risk: float = 0.5, days: int = 30,
                    min_tickets: int = 3, keep_above: float = 0.7, active_only: bool = True) -> DataFrame:
    """ACTIVE companies (any status with ``active_only=False``) above
    ``min_risk`` with their recent ticket pressure; kept when they have at
    least ``min_tickets`` recent tickets or a score above ``keep_above``.

    Tickets are aggregated per company first; only the per-company result is
    joined to the companies table.
    """
    per_company = _window(t, as_of, days).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_tickets_30d"),
        count_if(V.is_urgent()).alias("urgent_tickets"),
        count_if(V.is_complaint()).alias("complaints"),
        count_if(col("sla_breached")).alias("sla_breaches"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        mean_rounded(col("nps_score"), 1, integral=True).alias("avg_nps"),
        sorted_join(col("category")).alias("issue_categories"),
        F.max("created_at").alias("last_ticket_date"),
    )
    comp = t.companies.filter(col("churn_risk_score") > F.lit(min_risk))
    if active_only:
        comp = comp.filter(col("status") == "ACTIVE")
    j = comp.join(per_company, "company_id", "left")
    zero = ["total_tickets_30d", "urgent_tickets", "complaints", "sla_breaches"]
    j = j.fillna(0, subset=zero)
    return (
        j.filter((col("total_tickets_30d") >= min_tickets) | (col("churn_risk_score") > F.lit(keep_above)))
        .select(*WATCHLIST_COLUMNS)
        .orderBy(col("churn_risk_score").desc(), col("total_tickets_30d").desc(), col("company_id"))
    )


def recommended_action() -> Column:
    score = col("churn_risk_score")
    return (
        F.when((score > 0.8) & (col("complaints") >= 2), V.ACTION_IMMEDIATE)
        .when((score > 0.7) & (col("urgent_tickets") >= 3), V.ACTION_URGENT)
        .when((score > 0.6) & (col("avg_csat") < 3.0), V.ACTION_HIGH)
        .when(col("sla_breaches") >= 2, V.ACTION_MEDIUM)
        .otherwise(V.ACTION_MONITOR)
    )


def churn_actions(t: Tables, as_of=None, **watchlist_params) -> DataFrame:
    """One retention action per watchlist company, first matching rule."""
    w = churn_watchlist(t, as_of, **watchlist_params)
    return w.select(
        "company_id", "company_name", "churn_risk_score", "total_tickets_30d", "urgent_tickets",
        "complaints", "sla_breaches", "avg_csat", recommended_action().alias("recommended_action"),
    ).orderBy(col("churn_risk_score").desc(), col("total_tickets_30d").desc(), col("company_id"))


# --- SLA ------------------------------------------------------------------------------

def _severity_order(df: DataFrame, *then: Column) -> DataFrame:
    return df.orderBy(V.severity_rank(), col("priority").asc_nulls_last(), *then)


def sla_compliance(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """Resolved tickets per priority: breached, met, compliance and hours vs target."""
    g = _window(t, as_of, days, extra=V.is_resolved()).groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("sla_breached")).alias("sla_breached"),
        count_if(col("sla_breached") == F.lit(False)).alias("sla_met"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
        round_half_up(F.min("resolution_time_hours"), 2).alias("min_resolution_hours"),
        round_half_up(F.max("resolution_time_hours"), 2).alias("max_resolution_hours"),
    )
    out = g.select(
        "priority", "total_tickets", "sla_breached", "sla_met",
        pct(col("sla_met"), col("total_tickets")).alias("sla_compliance_pct"),
        "avg_resolution_hours", "min_resolution_hours", "max_resolution_hours",
        V.sla_target_hours().alias("sla_target_hours"),
    )
    return _severity_order(out)


def sla_breaches(t: Tables, as_of=None, days: int = 7, k: Optional[int] = None) -> DataFrame:
    """Breached tickets with company, customer and (optional) agent names."""
    tk = _window(t, as_of, days, extra=V.is_true("sla_breached"))
    out = (
        tk.join(t.companies.select("company_id", "company_name"), "company_id")
        .join(t.customers_once(columns=["customer_name"]), "customer_id")
        .join(t.agents.select("agent_id", "agent_name"), "agent_id", "left")
        .select("ticket_id", "created_at", "closed_at", "priority", "category", "subject",
                "resolution_time_hours", "company_name", "customer_name", "agent_name")
    )
    out = out.orderBy(V.severity_rank(), col("created_at").desc(), col("ticket_id"))
    return out.limit(k) if k is not None else out


def resolution_by_priority(t: Tables) -> DataFrame:
    """All-time resolved tickets per priority."""
    g = t.tickets_once(V.is_resolved()).groupBy("priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
        mean_rounded(col("first_response_time_minutes"), 2, integral=True).alias("avg_first_response_minutes"),
        count_if(col("sla_breached")).alias("sla_breaches"),
    )
    return _severity_order(g)


# --- agents and teams --------------------------------------------------------------

def agent_performance(t: Tables, as_of=None, days: int = 30, include_idle: bool = False) -> DataFrame:
    """Per ACTIVE agent: handled, resolved, rate, speed, ratings, breaches, escalations."""
    per_agent = _window(t, as_of, days, extra=col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("tickets_handled"),
        count_if(V.is_resolved()).alias("tickets_resolved"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
        mean_rounded(col("first_response_time_minutes"), 2, integral=True).alias("avg_first_response_min"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        mean_rounded(col("nps_score"), 1, integral=True).alias("avg_nps"),
        count_if(col("sla_breached")).alias("sla_breaches"),
        count_if(col("escalated")).alias("escalations"),
    )
    agents = t.agents.filter(col("status") == "ACTIVE").select("agent_id", "agent_name", "team", "specialization")
    j = agents.join(per_agent, "agent_id", "left" if include_idle else "inner")
    j = j.fillna(0, subset=["tickets_handled", "tickets_resolved", "sla_breaches", "escalations"])
    return j.select(
        "agent_id", "agent_name", "team", "specialization", "tickets_handled", "tickets_resolved",
        pct(col("tickets_resolved"), col("tickets_handled")).alias("resolution_rate_pct"),
        "avg_resolution_hours", "avg_first_response_min", "avg_csat", "avg_nps",
        "sla_breaches", "escalations",
    ).orderBy(col("tickets_handled").desc(), col("agent_id"))


def team_performance(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """Per team of ACTIVE agents; sums and counts roll up from agent to team."""
    per_agent = _window(t, as_of, days, extra=col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("resolution_time_hours").alias("res_sum"),
        F.count("resolution_time_hours").alias("res_n"),
        F.sum("csat_score").alias("csat_sum"),
        F.count("csat_score").alias("csat_n"),
        count_if(col("sla_breached")).alias("breached"),
        count_if(col("sla_breached") == F.lit(False)).alias("met"),
    )
    agents = t.agents.filter(col("status") == "ACTIVE").select("agent_id", "team")
    j = agents.join(per_agent, "agent_id", "left")
    g = j.groupBy("team").agg(
        F.count_distinct("agent_id").alias("agent_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tickets"),
        round_half_up(F.try_divide(F.sum("res_sum"), F.sum("res_n")), 2).alias("avg_resolution_hours"),
        round_half_up(F.try_divide(F.sum("csat_sum"), F.sum("csat_n")), 2).alias("avg_csat"),
        F.coalesce(F.sum("breached"), F.lit(0)).cast("bigint").alias("sla_breaches"),
        F.coalesce(F.sum("met"), F.lit(0)).cast("bigint").alias("met"),
    )
    return g.select(
        "team", "agent_count", "total_tickets", "avg_resolution_hours", "avg_csat", "sla_breaches",
        pct(col("met"), col("total_tickets")).alias("sla_compliance_pct"),
    ).orderBy(col("total_tickets").desc(), col("team").asc_nulls_last())


def top_agents_by_csat(t: Tables, as_of=None, days: int = 30, min_n: int = 5, k: Optional[int] = 10) -> DataFrame:
    """Best mean CSAT among agents (any status) with at least ``min_n`` rated tickets."""
    g = _window(t, as_of, days, extra=col("csat_score").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("rated_tickets"),
        exact_mean(col("csat_score")).alias("mean_csat"),
    ).filter(col("rated_tickets") >= min_n)
    j = g.join(t.agents.select("agent_id", "agent_name", "team"), "agent_id")
    out = j.orderBy(col("mean_csat").desc(), col("rated_tickets").desc(), col("agent_id"))
    out = out.limit(k) if k is not None else out
    return out.select("agent_id", "agent_name", "team", "rated_tickets",
                      round_half_up(col("mean_csat"), 2).alias("avg_csat"))


# --- sentiment and satisfaction ---------------------------------------------------------

def sentiment_trend(t: Tables, as_of=None, days: int = 90) -> DataFrame:
    """Tickets per Monday week and sentiment, with the share of the week."""
    g = _window(t, as_of, days).groupBy(V.week_start().alias("week"), "sentiment").agg(
        F.count(F.lit(1)).alias("ticket_count"))
    week_total = F.sum("ticket_count").over(Window.partitionBy("week"))
    return g.select("week", "sentiment", "ticket_count",
                    pct(col("ticket_count"), week_total).alias("percentage")
                    ).orderBy("week", col("sentiment").asc_nulls_last())


def sentiment_by_category(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    g = _window(t, as_of, days).groupBy("category").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("sentiment") == "POSITIVE").alias("positive"),
        count_if(col("sentiment") == "NEUTRAL").alias("neutral"),
        count_if(col("sentiment") == "NEGATIVE").alias("negative"),
        count_if(col("sentiment") == "VERY_NEGATIVE").alias("very_negative"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
    )
    return g.orderBy(col("total_tickets").desc(), col("category").asc_nulls_last())


def nps_distribution(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """Responses per NPS class with share of classified responses."""
    g = (
        _window(t, as_of, days, extra=col("nps_score").isNotNull())
        .withColumn("nps_category", V.nps_class())
        .filter(col("nps_category").isNotNull())
        .groupBy("nps_category").agg(F.count(F.lit(1)).alias("response_count"))
    )
    total = F.sum("response_count").over(Window.partitionBy())
    order = (F.when(col("nps_category").startswith("Promoter"), 1)
             .when(col("nps_category").startswith("Passive"), 2).otherwise(3))
    return g.select("nps_category", "response_count",
                    pct(col("response_count"), total).alias("percentage")).orderBy(order)


def net_promoter_score(t: Tables, as_of=None, days: int = 30, grain: Optional[str] = None) -> DataFrame:
    """100 × (promoters − detractors) ÷ responses; 0 without responses."""
    s = col("nps_score")
    base = _window(t, as_of, days, extra=s.isNotNull() & (s >= 0) & (s <= 10))
    aggs = [
        F.count(F.lit(1)).alias("responses"),
        count_if(s >= 9).alias("promoters"),
        count_if((s >= 7) & (s <= 8)).alias("passives"),
        count_if(s <= 6).alias("detractors"),
    ]
    if grain is None:
        g = base.agg(*aggs).withColumn("period_start", F.lit(None).cast("timestamp"))
    elif grain == "week":
        g = base.groupBy(V.week_start().alias("period_start")).agg(*aggs)
    else:
        raise ValueError("grain must be None or 'week'")
    nps = F.coalesce(pct(col("promoters") - col("detractors"), col("responses")), F.lit(0.0))
    return g.select("period_start", "responses", "promoters", "passives", "detractors",
                    nps.alias("nps")).orderBy("period_start")


def csat_by_category(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    g = _window(t, as_of, days, extra=col("csat_score").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets_with_csat"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        round_half_up(F.min("csat_score"), 2).alias("min_csat"),
        round_half_up(F.max("csat_score"), 2).alias("max_csat"),
        count_if(col("csat_score") >= 4).alias("satisfied_count"),
    )
    return g.select("category", "tickets_with_csat", "avg_csat", "min_csat", "max_csat", "satisfied_count",
                    pct(col("satisfied_count"), col("tickets_with_csat")).alias("satisfaction_rate_pct")
                    ).orderBy(col("avg_csat").desc(), col("category").asc_nulls_last())


def channel_performance(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    g = _window(t, as_of, days).groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        mean_rounded(col("first_response_time_minutes"), 2, integral=True).alias("avg_first_response_min"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        count_if(V.is_resolved()).alias("resolved_count"),
    )
    total = F.sum("total_tickets").over(Window.partitionBy())
    return g.select("channel", "total_tickets", pct(col("total_tickets"), total).alias("percentage"),
                    "avg_first_response_min", "avg_resolution_hours", "avg_csat", "resolved_count",
                    pct(col("resolved_count"), col("total_tickets")).alias("resolution_rate_pct")
                    ).orderBy(col("total_tickets").desc(), col("channel").asc_nulls_last())


# --- conversations --------------------------------------------------------------------

def message_counts(t: Tables) -> DataFrame:
    """(ticket_id, interaction_count): distinct messages per ticket.

    Partial aggregation keeps a ticket with a very long thread on the map side.
    """
    return (t.interactions_once(columns=["ticket_id"]).groupBy("ticket_id")
            .agg(F.count(F.lit(1)).alias("interaction_count")))


def interaction_effort(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    tk = _window(t, as_of, days).select("ticket_id", "priority", "category", "resolution_time_hours")
    j = tk.join(message_counts(t.with_messages_of(tk)), "ticket_id", "left")
    g = j.groupBy("priority", "category").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        mean_rounded(col("interaction_count"), 2, integral=True).alias("avg_interactions_per_ticket"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
    )
    return g.orderBy(col("avg_interactions_per_ticket").desc_nulls_last(),
                     col("priority").asc_nulls_last(), col("category").asc_nulls_last())


def long_conversations(t: Tables, as_of=None, days: int = 30, min_n: int = 8) -> DataFrame:
    tk = _window(t, as_of, days).select("ticket_id", "subject", "priority", "category", "status",
                                        "created_at", "company_id")
    j = (
        tk.join(message_counts(t.with_messages_of(tk)).filter(col("interaction_count") >= min_n), "ticket_id")
        .join(t.companies.select("company_id", "company_name"), "company_id")
    )
    return j.select("ticket_id", "subject", "priority", "category", "status", "interaction_count",
                    "company_name", "created_at").orderBy(
        col("interaction_count").desc(), V.severity_rank(), col("ticket_id"))


# --- companies and segments -------------------------------------------------------------

def segment_patterns(t: Tables, as_of=None, days: int = 30, by: str = "segment") -> DataFrame:
    """Per segment (or company size): companies, recent tickets and their mix.

    ``avg_tickets_per_company`` divides tickets by all companies of the group;
    ``ticket_weighted_avg`` (Σn² ÷ Σn) is the per-ticket view of the same load.
    """
    if by not in ("segment", "company_size"):
        raise ValueError("by must be 'segment' or 'company_size'")
    per_company = _window(t, as_of, days).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set("category").alias("cats"),
        F.sum("csat_score").alias("csat_sum"),
        F.count("csat_score").alias("csat_n"),
        count_if(V.is_complaint()).alias("complaints"),
    )
    comp = t.companies.select("company_id", col(by).alias("group_value"))
    j = comp.join(per_company, "company_id", "left")
    # Distinct categories per group from the (bounded) per-company sets.
    cats = (j.select("group_value", F.explode("cats").alias("category")).distinct()
            .groupBy("group_value").agg(F.array_join(F.array_sort(F.collect_list("category")), ", ").alias("main_categories")))
    g = j.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tickets"),
        F.sum(col("n") * col("n")).alias("n2"),
        F.sum("n").alias("n1"),
        F.sum("csat_sum").alias("csat_sum"),
        F.sum("csat_n").alias("csat_n"),
        F.coalesce(F.sum("complaints"), F.lit(0)).cast("bigint").alias("complaint_count"),
    )
    out = g.join(cats, g["group_value"].eqNullSafe(cats["group_value"]), "left").select(
        g["group_value"].cast("string").alias("group_value"), "company_count", "total_tickets",
        round_half_up(F.try_divide(col("total_tickets").cast("decimal(20,0)"), col("company_count")), 2).alias("avg_tickets_per_company"),
        round_half_up(F.try_divide(col("n2").cast("decimal(20,0)"), col("n1")), 2).alias("ticket_weighted_avg"),
        "main_categories",
        round_half_up(F.try_divide(col("csat_sum"), col("csat_n")), 2).alias("avg_csat"),
        "complaint_count",
    )
    return out.orderBy(col("total_tickets").desc(), col("group_value").asc_nulls_last())


def reopened_tickets(t: Tables, as_of=None, days: int = 30, min_reopens: int = 1) -> DataFrame:
    tk = _window(t, as_of, days, extra=col("reopened_count") >= min_reopens)
    j = (tk.join(t.companies.select("company_id", "company_name"), "company_id")
         .join(t.agents.select("agent_id", "agent_name"), "agent_id", "left"))
    return j.select("ticket_id", "subject", "category", "subcategory", "reopened_count", "agent_name",
                    "company_name", "created_at", "status").orderBy(
        col("reopened_count").desc(), col("created_at").desc(), col("ticket_id"))


def reopen_rates(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    g = _window(t, as_of, days).groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.sum("reopened_count").cast("bigint").alias("total_reopens"),
        mean_rounded(col("reopened_count"), 2, integral=True).alias("avg_reopens"),
        count_if(col("reopened_count") > 0).alias("tickets_with_reopens"),
    ).filter(col("tickets_with_reopens") > 0)
    return g.select("category", "subcategory", "total_tickets", "total_reopens", "avg_reopens",
                    "tickets_with_reopens",
                    pct(col("tickets_with_reopens"), col("total_tickets")).alias("reopen_rate_pct")
                    ).orderBy(col("reopen_rate_pct").desc(), col("category").asc_nulls_last(),
                              col("subcategory").asc_nulls_last())


def recent_tickets(t: Tables, k: int = 10, as_of=None, days: Optional[int] = None) -> DataFrame:
    """Newest ``k`` tickets whose company and customer exist, with names.

    The top-k is taken on key columns only (after semi joins that enforce the
    inner matches); names are joined to those ``k`` rows alone.
    """
    tk = _window(t, as_of, days) if days is not None else t.tickets_once()
    keys = (tk.select("ticket_id", "created_at", "company_id", "customer_id")
            .join(t.companies.select("company_id"), "company_id", "left_semi")
            .join(t.customers.select("customer_id"), "customer_id", "left_semi")
            .orderBy(col("created_at").desc(), col("ticket_id")).limit(k))
    top = F.broadcast(keys.select("ticket_id"))
    j = (tk.join(top, "ticket_id")
         .join(t.companies.select("company_id", "company_name"), "company_id")
         .join(t.customers_once(columns=["customer_name"]), "customer_id")
         .join(t.agents.select("agent_id", "agent_name"), "agent_id", "left"))
    return j.select("ticket_id", "created_at", "status", "priority", "category", "subject",
                    "company_name", "customer_name", "agent_name").orderBy(
        col("created_at").desc(), col("ticket_id"))


UNASSIGNED = "⚠️ UNASSIGNED"


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)).cast("bigint")


def urgent_queue(t: Tables, as_of=None, statuses: Sequence[str] = ("OPEN", "IN_PROGRESS"),
                 priorities: Sequence[str] = ("CRITICAL", "HIGH"), k: Optional[int] = None,
                 order: str = "severity") -> DataFrame:
    """Active urgent tickets of any age with company risk and assignee.

    ``order='severity'`` sorts by severity, then oldest first;
    ``order='risk'`` puts the riskiest accounts first.
    """
    as_of = parse_as_of(as_of)
    tk = t.tickets_once(col("status").isin(*statuses) & col("priority").isin(*priorities))
    j = (tk.join(t.companies.select("company_id", "company_name", "churn_risk_score"), "company_id")
         .join(t.customers_once(columns=["customer_name"]), "customer_id")
         .join(t.agents.select("agent_id", col("agent_name").alias("_agent")), "agent_id", "left"))
    out = j.select(
        "ticket_id", "created_at", "priority", "category", "subcategory", "subject", "company_name",
        "churn_risk_score", "customer_name",
        F.coalesce(col("_agent"), F.lit(UNASSIGNED)).alias("agent_name"),
        hours_between(col("created_at"), V.ts(as_of)).alias("hours_open"),
    )
    if order == "risk":
        out = out.orderBy(col("churn_risk_score").desc_nulls_last(), V.severity_rank(), col("created_at"),
                          col("ticket_id"))
    elif order == "severity":
        out = out.orderBy(V.severity_rank(), col("created_at"), col("ticket_id"))
    else:
        raise ValueError("order must be 'severity' or 'risk'")
    return out.limit(k) if k is not None else out


def critical_open_counts(t: Tables) -> DataFrame:
    tk = t.tickets_once(V.is_active() & (col("priority") == "CRITICAL"))
    return tk.agg(F.count(F.lit(1)).alias("critical_open"),
                  count_if(col("agent_id").isNull()).alias("unassigned"))


def weekday_pattern(t: Tables, as_of=None, days: int = 60) -> DataFrame:
    g = _window(t, as_of, days).groupBy(
        F.dayofweek("created_at").alias("day_of_week"),
        F.date_format("created_at", "EEEE").alias("day_name"),
    ).agg(F.count(F.lit(1)).alias("ticket_count"),
          mean_rounded(col("first_response_time_minutes"), 2, integral=True).alias("avg_response_time"))
    return g.orderBy("day_of_week")


def status_priority_matrix(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    return (_window(t, as_of, days).groupBy("status", "priority")
            .agg(F.count(F.lit(1)).alias("ticket_count")).orderBy("status", "priority"))


def executive_snapshot(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """One dashboard row; no row when the window is empty."""
    tk = _window(t, as_of, days)
    kpis = tk.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("status") == "OPEN").alias("open_tickets"),
        count_if(col("priority") == "CRITICAL").alias("critical_tickets"),
        mean_rounded(F.when(V.is_resolved(), col("resolution_time_hours")), 2).alias("avg_resolution_hours"),
        count_if(col("sla_breached")).alias("sla_breaches"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
    )
    risk = t.companies.agg(count_if((col("status") == "ACTIVE") & (col("churn_risk_score") > V.HIGH_RISK))
                           .alias("high_risk_companies"))
    # The per-category counts are bounded by the category domain.
    top = (tk.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min_by(F.struct(col("category"), col("n")),
                         F.struct((-col("n")).alias("neg"), col("category"))).alias("top")))
    out = one_row(one_row(kpis, risk), top)
    return out.filter(col("total_tickets") > 0).select(
        "total_tickets", "open_tickets", "critical_tickets", "avg_resolution_hours", "sla_breaches",
        "avg_csat", "high_risk_companies", col("top.category").alias("top_issue_category"),
        col("top.n").alias("top_issue_count"))


ISSUE_FIELDS = ["category", "subcategory", "ticket_count", "percentage", "avg_resolution_hours",
                "urgent_count", "avg_csat"]


def executive_report(t: Tables, as_of=None, days: int = 7, top_k: int = 5) -> DataFrame:
    """The weekly management report as one row with nested issues and alerts."""
    as_of_dt = parse_as_of(as_of)
    summary = weekly_summary(t, as_of_dt, days)
    issues = top_issues(t, as_of_dt, days, k=None)
    rank = F.row_number().over(Window.orderBy(col("ticket_count").desc(), col("category").asc_nulls_last(),
                                              col("subcategory").asc_nulls_last()))
    ranked = issues.withColumn("r", rank).filter(col("r") <= top_k)
    arr = ranked.agg(F.sort_array(F.collect_list(F.struct(col("r"), *[col(c) for c in ISSUE_FIELDS]))).alias("a"))
    arr = arr.select(F.transform("a", lambda s: F.struct(*[s[c].alias(c) for c in ISSUE_FIELDS])).alias("top_issues"))
    crit = _window(t, as_of_dt, days, extra=V.is_active() & (col("priority") == "CRITICAL")).agg(
        F.count(F.lit(1)).alias("critical_in_window"))
    risk = t.companies.agg(count_if(col("churn_risk_score") > V.HIGH_RISK).alias("high_risk_companies"))
    row = one_row(one_row(one_row(summary, arr), crit), risk)
    alerts = F.array_compact(F.array(
        F.when(col("sla_breaches") > 10, F.lit("SLA_BREACHES")),
        F.when(col("avg_csat") < 3.5, F.lit("LOW_CSAT")),
        F.when(col("critical_in_window") > 5, F.lit("CRITICAL_TICKETS")),
        F.when(col("high_risk_companies") > 5, F.lit("HIGH_CHURN_RISK")),
    ))
    return row.select(*SUMMARY_COLUMNS, "top_issues", "critical_in_window", "high_risk_companies",
                      alerts.alias("alerts"))


# --- risk and per-company rollups ----------------------------------------------------------

def risk_distribution(t: Tables, scheme: str = "above") -> DataFrame:
    """Companies and share per churn-risk band."""
    s = col("churn_risk_score")
    if scheme == "above":
        band = V.risk_level(s)
        order = (F.when(col("risk_level") == "Low", 1).when(col("risk_level") == "Medium", 2)
                 .when(col("risk_level") == "High", 3).when(col("risk_level") == "Critical", 4).otherwise(5))
    elif scheme == "below":
        band = (F.when(s < 0.3, "Low Risk (0-0.3)").when(s < 0.5, "Medium Risk (0.3-0.5)")
                .when(s < 0.7, "High Risk (0.5-0.7)").when(s.isNotNull(), "Critical Risk (0.7-1.0)"))
        order = (F.when(col("risk_level").startswith("Low"), 1).when(col("risk_level").startswith("Medium"), 2)
                 .when(col("risk_level").startswith("High"), 3).when(col("risk_level").startswith("Critical"), 4)
                 .otherwise(5))
    else:
        raise ValueError("scheme must be 'above' or 'below'")
    g = t.companies.groupBy(band.alias("risk_level")).agg(F.count(F.lit(1)).alias("company_count"))
    total = F.sum("company_count").over(Window.partitionBy())
    return g.select("risk_level", "company_count", pct(col("company_count"), total).alias("percentage")).orderBy(order)


def company_rollup(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """All-time and D(days) statistics per company_id as stored (one pass).

    One conditional aggregation replaces several grouped scans of tickets.
    """
    as_of = parse_as_of(as_of)
    recent = V.since(V.day_cutoff(as_of, days))
    cols = ["company_id", "created_at", "status", "category", "sla_breached", "resolution_time_hours",
            "first_response_time_minutes", "nps_score", "csat_score"]
    return t.tickets_once(columns=cols).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("status") == "OPEN").alias("open_tickets"),
        count_if(col("status") == "CLOSED").alias("closed_tickets"),
        count_if(V.is_complaint()).alias("complaints"),
        count_if(col("sla_breached")).alias("sla_breaches"),
        mean_double(col("resolution_time_hours")).alias("avg_resolution_hours"),
        mean_double(col("first_response_time_minutes"), integral=True).alias("avg_first_response_minutes"),
        mean_double(col("nps_score"), integral=True).alias("avg_nps"),
        F.min("nps_score").cast("double").alias("min_nps"),
        F.max("nps_score").cast("double").alias("max_nps"),
        F.count("nps_score").alias("nps_response_count"),
        mean_double(col("csat_score")).alias("avg_csat"),
        F.min("csat_score").cast("double").alias("min_csat"),
        F.max("csat_score").cast("double").alias("max_csat"),
        F.count("csat_score").alias("csat_response_count"),
        count_if(recent).alias("tickets_recent"),
        count_if(recent & (col("status") == "OPEN")).alias("open_recent"),
        count_if(recent & V.is_complaint()).alias("complaints_recent"),
        mean_double(F.when(recent, col("nps_score")), integral=True).alias("avg_nps_recent"),
    )


def top_companies_by_volume(t: Tables, k: int = 20) -> DataFrame:
    r = company_rollup(t).select("company_id", "total_tickets", "open_tickets", "avg_nps", "avg_csat")
    j = t.companies.join(r, "company_id", "left").fillna(0, subset=["total_tickets", "open_tickets"])
    return j.select("company_id", "company_name", "segment", "company_size", "total_tickets", "open_tickets",
                    "avg_nps", "avg_csat", "churn_risk_score").orderBy(
        col("total_tickets").desc(), col("company_id")).limit(k)


def high_risk_companies(t: Tables, min_risk: float = V.HIGH_RISK, k: Optional[int] = None) -> DataFrame:
    r = company_rollup(t).select("company_id", "total_tickets", "complaints", "sla_breaches", "avg_nps")
    comp = t.companies.filter(col("churn_risk_score") > F.lit(min_risk))
    j = comp.join(r, "company_id", "left").fillna(0, subset=["total_tickets", "complaints", "sla_breaches"])
    out = j.select("company_id", "company_name", "segment", "churn_risk_score", "total_tickets", "complaints",
                   "sla_breaches", "avg_nps").orderBy(col("churn_risk_score").desc(), col("company_id"))
    return out.limit(k) if k is not None else out


def recent_ticket_activity(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    g = _window(t, as_of, days).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("tickets_last_30_days"),
        count_if(col("status") == "OPEN").alias("open_last_30_days"),
        count_if(V.is_complaint()).alias("complaints_last_30_days"),
        mean_double(col("nps_score"), integral=True).alias("avg_nps_last_30_days"),
    )
    return g.orderBy("company_id")


def company_satisfaction(t: Tables) -> DataFrame:
    return company_rollup(t).select(
        "company_id", "avg_nps", "min_nps", "max_nps", "avg_csat", "min_csat", "max_csat",
        "nps_response_count", "csat_response_count").orderBy("company_id")


def _resolution_metric_cols() -> list[Column]:
    return [
        ratio(col("closed_tickets") * 100, col("total_tickets")).alias("resolution_rate"),
        ratio(col("sla_breaches") * 100, col("total_tickets")).alias("sla_breach_rate"),
    ]


def resolution_metrics(t: Tables) -> DataFrame:
    r = company_rollup(t)
    return r.select("company_id", "total_tickets", "closed_tickets", _resolution_metric_cols()[0],
                    "avg_resolution_hours", "avg_first_response_minutes", "sla_breaches",
                    _resolution_metric_cols()[1]).orderBy("company_id")


def _flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (a NULL metric gives 0)."""
    return F.when(cond, 1).otherwise(0)


def churn_risk_flags(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """Every company with risk level, rollup metrics and four 0/1 flags."""
    r = company_rollup(t, as_of, days)
    has_recent = col("tickets_recent") > 0
    r = r.select(
        "company_id", "total_tickets", *_resolution_metric_cols(), "avg_resolution_hours", "avg_nps", "avg_csat",
        F.when(has_recent, col("tickets_recent")).alias("tickets_last_30_days"),
        F.when(has_recent, col("complaints_recent")).alias("complaints_last_30_days"),
    )
    j = t.companies.join(r, "company_id", "left")
    return j.select(
        "company_id", "company_name", "segment", "company_size", "status", "churn_risk_score",
        F.coalesce(V.risk_level(col("churn_risk_score")), F.lit("Low")).alias("risk_level"),
        "total_tickets", "resolution_rate", "sla_breach_rate", "avg_resolution_hours", "avg_nps", "avg_csat",
        "tickets_last_30_days", "complaints_last_30_days",
        _flag(col("avg_nps") < 5).alias("low_nps_flag"),
        _flag(col("avg_csat") < 3).alias("low_csat_flag"),
        _flag(col("sla_breach_rate") > 20).alias("high_sla_breach_flag"),
        _flag(col("complaints_last_30_days") > 5).alias("high_complaints_flag"),
    ).orderBy("company_id")


def risk_level_summary(t: Tables, as_of=None) -> DataFrame:
    f = churn_risk_flags(t, as_of)
    g = f.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("company_count"),
        mean_double(col("total_tickets"), integral=True).alias("avg_tickets"),
        F.avg("avg_nps").alias("avg_nps"),
        F.avg("sla_breach_rate").alias("avg_sla_breach_rate"),
        F.sum("low_nps_flag").cast("bigint").alias("companies_with_low_nps"),
        F.sum("high_sla_breach_flag").cast("bigint").alias("companies_with_high_sla_breach"),
    )
    return g.orderBy(V.risk_level_rank(col("risk_level")))


def repeat_issues(t: Tables, as_of=None, company_id: Optional[str] = None, days: int = 90, min_n: int = 3) -> DataFrame:
    """Subcategories seen at least ``min_n`` times in T(days) per company, with repeats.

    A ticket repeats when an earlier ticket of the same company has the same
    non-null subcategory: ``created_at`` above the group's first ``created_at``.
    The first-seen time per group is an aggregate, not a self-join.
    """
    as_of = parse_as_of(as_of)
    base = t.tickets if company_id is None else t.tickets.filter(col("company_id") == company_id)
    first_seen = (base.filter(col("subcategory").isNotNull())
                  .groupBy("company_id", "subcategory").agg(F.min("created_at").alias("first_at")))
    cond = V.since(V.instant_cutoff(as_of, days))
    if company_id is not None:
        cond = cond & (col("company_id") == company_id)
    w = t.tickets_once(cond).select("ticket_id", "company_id", "subcategory", "created_at", "resolution_time_hours")
    j = w.join(first_seen, ["company_id", "subcategory"], "left")
    g = j.groupBy("company_id", "subcategory").agg(
        F.count(F.lit(1)).alias("occurrences"),
        mean_rounded(col("resolution_time_hours"), 2).alias("avg_resolution_hours"),
        count_if(col("created_at") > col("first_at")).alias("repeat_count"),
    ).filter(col("occurrences") >= min_n)
    return g.orderBy(col("company_id"), col("occurrences").desc(), col("subcategory").asc_nulls_last())


def portfolio_week(t: Tables, as_of=None, days: int = 7, top_k: int = 5) -> DataFrame:
    """One row on the whole portfolio over T(days), with the top problems."""
    tk = (_window(t, as_of, days, instant=True)
          .join(t.companies.select("company_id"), "company_id", "left_semi")
          .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    kpis = tk.agg(
        F.count(F.lit(1)).alias("total_tickets_week"),
        F.count_distinct("company_id").alias("companies_with_tickets"),
        count_if(col("priority") == "CRITICAL").alias("critical_tickets"),
        count_if(col("sla_breached")).alias("sla_violations"),
        mean_rounded(F.when(V.is_resolved(), col("resolution_time_hours")), 2).alias("avg_resolution_hours"),
        mean_rounded(col("csat_score"), 2).alias("avg_csat"),
        count_if(V.is_negative()).alias("negative_sentiment_count"),
    )
    probs = tk.groupBy("subcategory").agg(F.count(F.lit(1)).alias("occurrence_count"),
                                          mean_double(col("csat_score")).alias("avg_satisfaction"))
    rank = F.row_number().over(Window.orderBy(col("occurrence_count").desc(), col("subcategory").asc_nulls_last()))
    fields = ["subcategory", "occurrence_count", "avg_satisfaction"]
    arr = (probs.withColumn("r", rank).filter(col("r") <= top_k)
           .agg(F.sort_array(F.collect_list(F.struct("r", *fields))).alias("a"))
           .select(F.transform("a", lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias("top_problems")))
    return one_row(kpis, arr)


def portfolio_health(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    tk = _window(t, as_of, days, instant=True).join(t.companies.select("company_id"), "company_id", "left_semi")
    per_company = tk.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(col("priority") == "CRITICAL").alias("crit"),
        count_if(col("sla_breached")).alias("breached"),
        mean_rounded(col("csat_score"), 2).alias("company_csat"),
    )
    comp = t.companies.agg(F.count(F.lit(1)).alias("total_companies"),
                           count_if(col("churn_risk_score") > V.HIGH_RISK).alias("at_risk_companies"))
    agg = per_company.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tickets_30d"),
        F.coalesce(F.sum("crit"), F.lit(0)).cast("bigint").alias("critical_tickets_30d"),
        F.coalesce(F.sum("breached"), F.lit(0)).cast("bigint").alias("total_sla_breaches"),
        F.avg("company_csat").alias("portfolio_avg_csat"),
    )
    return one_row(comp, agg)


AT_RISK_RULES = ("any", "critical_or_complaints", "complaints_or_breaches", "complaints_and_breaches")


def at_risk_accounts(t: Tables, as_of=None, rule: str = "critical_or_complaints", days: int = 30) -> DataFrame:
    if rule not in AT_RISK_RULES:
        raise ValueError(f"rule must be one of {AT_RISK_RULES}")
    per_company = _window(t, as_of, days, instant=True).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("tickets_last_30d"),
        count_if(col("priority") == "CRITICAL").alias("critical_tickets_30d"),
        count_if(V.is_complaint()).alias("complaints_30d"),
        count_if(col("sla_breached")).alias("sla_breached_tickets_30d"),
    )
    comp = t.companies.filter(col("churn_risk_score") > V.HIGH_RISK).select("company_id", "company_name", "churn_risk_score")
    counts = ["tickets_last_30d", "critical_tickets_30d", "complaints_30d", "sla_breached_tickets_30d"]
    j = comp.join(per_company, "company_id", "left").fillna(0, subset=counts)
    crit, compl, br = col("critical_tickets_30d") > 0, col("complaints_30d") >= 2, col("sla_breached_tickets_30d") > 0
    cond = {"any": F.lit(True), "critical_or_complaints": crit | compl,
            "complaints_or_breaches": compl | br, "complaints_and_breaches": compl & br}[rule]
    return j.filter(cond).select("company_id", "company_name", "churn_risk_score", *counts).orderBy(
        col("churn_risk_score").desc(), col("company_id"))


def churn_by_segment(t: Tables) -> DataFrame:
    g = t.companies.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_companies"),
        mean_double(col("churn_risk_score")).alias("avg_risk"),
        count_if(col("churn_risk_score") > V.HIGH_RISK).alias("high_risk_count"),
    )
    return g.orderBy(col("avg_risk").desc_nulls_last(), col("segment").asc_nulls_last())


def daily_briefing(t: Tables, as_of=None, days: int = 7, k: int = 5) -> DataFrame:
    """The data behind the daily management briefing, as one nested row.

    ``summary`` holds the weekly-summary metrics; ``top_issues`` the ``k`` most
    frequent issues of the window; ``riskiest_companies`` the ``k`` ACTIVE
    companies with the highest churn score; ``busiest_agents`` the ``k`` ACTIVE
    agents with most active tickets; ``critical_open`` the count of active
    CRITICAL tickets and ``oldest_critical`` the ``k`` oldest of them.  Every
    list is a top-k of an aggregate, so the row stays small.
    """
    as_of_dt = parse_as_of(as_of)
    summary = weekly_summary(t, as_of_dt, days).select(F.struct(*SUMMARY_COLUMNS).alias("summary"))

    def top_list(df: DataFrame, order: list[Column], fields: list[str], name: str) -> DataFrame:
        ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order))).filter(col("_r") <= k)
        arr = ranked.agg(F.sort_array(F.collect_list(F.struct("_r", *fields))).alias("_a"))
        return arr.select(F.transform("_a", lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias(name))

    issues = top_list(top_issues(t, as_of_dt, days, k=None),
                      [col("ticket_count").desc(), col("category").asc_nulls_last(), col("subcategory").asc_nulls_last()],
                      ["category", "subcategory", "ticket_count", "percentage"], "top_issues")
    risky = top_list(t.companies.filter((col("status") == "ACTIVE") & col("churn_risk_score").isNotNull()),
                     [col("churn_risk_score").desc(), col("company_id")],
                     ["company_id", "company_name", "churn_risk_score"], "riskiest_companies")
    load = t.tickets_once(V.is_active() & col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("active_tickets"))
    agents = t.agents.filter(col("status") == "ACTIVE").join(load, "agent_id", "left").fillna(0, subset=["active_tickets"])
    busy = top_list(agents, [col("active_tickets").desc(), col("agent_id")],
                    ["agent_id", "agent_name", "team", "active_tickets"], "busiest_agents")
    crit = t.tickets_once(V.is_active() & (col("priority") == "CRITICAL"))
    crit_n = crit.agg(F.count(F.lit(1)).alias("critical_open"))
    oldest = top_list(crit.withColumn("hours_open", hours_between(col("created_at"), V.ts(as_of_dt))),
                      [col("created_at"), col("ticket_id")],
                      ["ticket_id", "company_id", "created_at", "hours_open", "agent_id"], "oldest_critical")
    row = one_row(one_row(one_row(one_row(one_row(summary, issues), risky), busy), crit_n), oldest)
    return row.select(V.ts(as_of_dt).alias("as_of"), "summary", "top_issues", "riskiest_companies",
                      "busiest_agents", "critical_open", "oldest_critical")
