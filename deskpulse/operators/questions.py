"""Analyst questions: period comparisons, emerging issues, cohorts, workload,
training needs, detractors, dormant accounts, customer timelines, account
screening and metric breakdowns.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, mean_double, with_group_mean
from deskpulse.operators.reports import SUMMARY_COLUMNS, summary_metrics
from deskpulse.sources.tables import Tables

col = F.col


def period_comparison(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """Weekly-summary metrics of this period and the one before, with differences."""
    as_of = parse_as_of(as_of)
    cur_start = V.day_cutoff(as_of, days)
    prev_start = V.day_cutoff(as_of, 2 * days)
    tk = t.tickets_once(V.since(prev_start)).withColumn(
        "period", F.when(V.since(cur_start), F.lit("current")).otherwise(F.lit("previous")))
    # One pass; each period's metrics come from the same aggregation.
    per = tk.groupBy("period").agg(*summary_metrics())
    grid = t.tickets.sparkSession.createDataFrame([("current",), ("previous",)], "period string")
    per = grid.join(per, "period", "left").fillna(0, subset=[c for c in SUMMARY_COLUMNS if not c.startswith("avg")])
    long = per.select("period", *[col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS]).unpivot(
        ["period"], SUMMARY_COLUMNS, "metric", "value")
    wide = long.groupBy("metric").agg(
        F.max(F.when(col("period") == "current", col("value"))).alias("current_value"),
        F.max(F.when(col("period") == "previous", col("value"))).alias("previous_value"))
    order = F.array_position(F.array(*[F.lit(c) for c in SUMMARY_COLUMNS]), col("metric"))
    return wide.select("metric", "current_value", "previous_value",
                       (col("current_value") - col("previous_value")).alias("difference")).orderBy(order)


def emerging_issues(t: Tables, as_of=None, weeks: int = 8) -> DataFrame:
    """Last complete week against the mean of the ``weeks`` before, with a
    least-squares forecast for the next week.  Missing weeks count as 0."""
    as_of = parse_as_of(as_of)
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    this_monday = midnight - timedelta(days=midnight.weekday())
    first = this_monday - timedelta(weeks=weeks + 1)
    n = weeks + 1
    tk = t.tickets_once(V.since(first) & (col("created_at") < V.ts(this_monday)) & col("subcategory").isNotNull())
    x = (F.floor((F.unix_seconds("created_at") - F.lit(int(first.timestamp()))) / F.lit(7 * 86400)) + 1).cast("int")
    counts = tk.groupBy("subcategory", x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    # Sums over the zero-filled grid follow from the non-zero cells:
    # Σc, Σxc and the last week's count; Σx and Σx² are constants.
    g = counts.groupBy("subcategory").agg(
        F.sum("c").alias("sc"), F.sum(col("x") * col("c")).alias("sxc"),
        F.coalesce(F.sum(F.when(col("x") == n, col("c"))), F.lit(0)).alias("this_week"))
    sx = n * (n + 1) / 2.0
    sxx = n * (n + 1) * (2 * n + 1) / 6.0
    denom = n * sxx - sx * sx
    slope = (F.lit(float(n)) * col("sxc") - F.lit(sx) * col("sc")) / F.lit(denom)
    intercept = (col("sc") - slope * F.lit(sx)) / F.lit(float(n))
    prior = (col("sc") - col("this_week")).cast("double") / F.lit(float(weeks))
    return g.select(
        "subcategory", col("this_week").cast("bigint").alias("this_week"), prior.alias("prior_mean"),
        F.when(prior > 0, col("this_week") / prior).alias("ratio"),
        slope.alias("slope"), intercept.alias("intercept"),
        (intercept + F.lit(float(n + 1)) * slope).alias("forecast_next"),
    ).orderBy(col("ratio").desc_nulls_last(), col("subcategory"))


COHORTS = ("escalated", "slow", "cancelled_company")


def cohort_patterns(t: Tables, cohort: str = "escalated", dims: Sequence[str] = ("priority", "category", "channel"),
                    slow_hours: float = 72) -> DataFrame:
    """Rate and lift of a ticket cohort per value of each dimension."""
    tk = t.tickets_once()
    if cohort == "escalated":
        flag = V.is_true("escalated")
    elif cohort == "slow":
        flag = F.coalesce(col("resolution_time_hours") >= slow_hours, F.lit(False))
    elif cohort == "cancelled_company":
        cancelled = t.companies.filter(col("status") == "CANCELLED").select("company_id").withColumn("_c", F.lit(True))
        tk = tk.join(cancelled, "company_id", "left")
        flag = F.coalesce(col("_c"), F.lit(False))
    else:
        raise ValueError(f"cohort must be one of {COHORTS}")
    base = tk.select(*[col(d).cast("string").alias(d) for d in dims], flag.alias("_in"))
    long = base.unpivot(["_in"], list(dims), "dimension", "value")
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("tickets"),
                                               count_if(col("_in")).alias("cohort_tickets"))
    # Each dimension splits all tickets (NULL is a value), so the overall
    # totals are sums over any one dimension's rows of the small grouped table.
    per_dim = Window.partitionBy("dimension")
    j = (g.withColumn("_all", F.sum("tickets").over(per_dim))
         .withColumn("_in_all", F.sum("cohort_tickets").over(per_dim)))
    rate = col("cohort_tickets").cast("double") / col("tickets").cast("double")
    overall_rate = col("_in_all").cast("double") / col("_all").cast("double")
    order = F.array_position(F.array(*[F.lit(d) for d in dims]), col("dimension"))
    return j.select("dimension", "value", "tickets", "cohort_tickets", rate.alias("rate"),
                    F.when(overall_rate > 0, rate / overall_rate).alias("lift")).orderBy(
        order, col("value").asc_nulls_last())


def workload_balance(t: Tables) -> DataFrame:
    """Active tickets per ACTIVE agent against team and specialization means."""
    load = t.tickets_once(V.is_active() & col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("active_tickets"))
    agents = t.agents.filter(col("status") == "ACTIVE").select("agent_id", "agent_name", "team", "specialization")
    j = agents.join(load, "agent_id", "left").fillna(0, subset=["active_tickets"])
    j = with_group_mean(j, "team", "active_tickets", "team_mean")
    j = with_group_mean(j, "specialization", "active_tickets", "specialization_mean")
    return j.select("agent_id", "agent_name", "team", "specialization", "active_tickets", "team_mean",
                    "specialization_mean",
                    F.when(col("team_mean") != 0, col("active_tickets") / col("team_mean")).alias("load_vs_team")
                    ).orderBy("agent_id")


def training_gaps(t: Tables, min_n: int = 5) -> DataFrame:
    """Agent and category pairs rated below the category's mean CSAT."""
    rated = t.tickets_once(col("csat_score").isNotNull())
    cat = rated.groupBy("category").agg(mean_double(col("csat_score")).alias("category_avg_csat"))
    pair = rated.filter(col("agent_id").isNotNull()).groupBy("agent_id", "category").agg(
        F.count(F.lit(1)).alias("rated_tickets"), mean_double(col("csat_score")).alias("agent_avg_csat"))
    j = (pair.filter(col("rated_tickets") >= min_n)
         .join(t.agents.select("agent_id", "agent_name", "team"), "agent_id")
         .join(cat, "category")
         .filter(col("agent_avg_csat") < col("category_avg_csat")))
    return j.select("agent_id", "agent_name", "team", "category", "rated_tickets", "agent_avg_csat",
                    "category_avg_csat", (col("category_avg_csat") - col("agent_avg_csat")).alias("gap")).orderBy(
        col("gap").desc(), "agent_id", "category")


def detractors(t: Tables, as_of=None, days: int = 30) -> DataFrame:
    """Customers with a detractor NPS (0–6) in D(days) and the issues involved."""
    as_of = parse_as_of(as_of)
    tk = t.tickets_once(V.since(V.day_cutoff(as_of, days)) & (col("nps_score") >= 0) & (col("nps_score") <= 6))
    g = tk.groupBy("customer_id").agg(
        F.max(F.struct("created_at", "ticket_id", "company_id")).alias("_latest"),
        F.count(F.lit(1)).alias("detractor_tickets"),
        F.min("nps_score").alias("min_nps"),
        F.array_sort(F.collect_set("subcategory")).alias("subcategories"))
    names = t.customers_once(columns=["customer_name"])
    return g.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", col("_latest.company_id").alias("company_id"), "detractor_tickets",
        "min_nps", "subcategories").orderBy(col("detractor_tickets").desc(), "customer_id")


def dormant_companies(t: Tables, as_of=None, days: int = 60) -> DataFrame:
    """Companies without a ticket in D(days), with their last ticket date."""
    as_of = parse_as_of(as_of)
    last = t.tickets.groupBy("company_id").agg(F.max("created_at").alias("last_ticket_date"))
    j = t.companies.join(last, "company_id", "left").filter(
        col("last_ticket_date").isNull() | (col("last_ticket_date") < V.ts(V.day_cutoff(as_of, days))))
    days_since = F.datediff(V.as_of_date(as_of), F.to_date("last_ticket_date"))
    return j.select("company_id", "company_name", "status", "churn_risk_score", "last_ticket_date",
                    days_since.cast("int").alias("days_since_last_ticket")).orderBy(
        col("days_since_last_ticket").desc_nulls_first(), "company_id")


def customer_journey(t: Tables, customer_id: Optional[str] = None) -> DataFrame:
    """A customer's tickets and messages as one timeline with gaps in hours.

    Events are numbered in two levels so no task has to sort a customer's
    whole history: per (customer, UTC day) a small window numbers the day's
    events, and a per-customer running sum over the daily counts (one row per
    active day) gives each day's offset.  The gap of a day's first event
    looks back to the last event of the customer's previous active day.
    """
    tk = t.tickets_once(None if customer_id is None else col("customer_id") == F.lit(customer_id),
                        ["customer_id", "created_at", "subject"])
    tickets = tk.select("customer_id", col("created_at").alias("event_time"), F.lit("ticket").alias("event_type"),
                        col("ticket_id").alias("event_id"), "ticket_id", F.lit(None).cast("string").alias("author_type"),
                        col("subject").alias("detail"))
    msgs = (t.interactions_once(columns=["ticket_id", "interaction_timestamp", "author_type", "message"])
            .join(tk.select("ticket_id", "customer_id"), "ticket_id")
            .select("customer_id", col("interaction_timestamp").alias("event_time"),
                    F.lit("message").alias("event_type"), col("interaction_id").alias("event_id"), "ticket_id",
                    "author_type", col("message").alias("detail")))
    ev = tickets.unionByName(msgs).withColumn("_day", F.to_date("event_time"))
    days = ev.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.max("event_time").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.select("customer_id", "_day",
                       (F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) - col("_n")).alias("_offset"),
                       F.lag("_last").over(by_day).alias("_prev_day_last"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy(
        "event_time", F.when(col("event_type") == "ticket", 0).otherwise(1), "event_id")
    ev = (ev.withColumn("_r", F.row_number().over(in_day)).withColumn("_prev", F.lag("event_time").over(in_day))
          .join(days, ["customer_id", "_day"]))
    prev = F.coalesce(col("_prev"), col("_prev_day_last"))
    gap = (F.unix_micros("event_time") - F.unix_micros(prev)) / F.lit(3_600_000_000.0)
    return ev.select("customer_id", (col("_offset") + col("_r")).cast("bigint").alias("seq"), "event_time",
                     "event_type", "event_id", "ticket_id", "author_type", "detail", gap.alias("gap_hours")
                     ).orderBy("customer_id", "seq")


def screen_companies(t: Tables, as_of=None, where: Optional[Column] = None,
                     order_by: Optional[Sequence[Column]] = None, k: Optional[int] = 20) -> DataFrame:
    """Filter and rank accounts on their ticket metrics."""
    as_of = parse_as_of(as_of)
    w = V.since(V.instant_cutoff(as_of, 30))
    per = t.tickets_once().groupBy("company_id").agg(count_if(col("status") == "OPEN").alias("open_tickets"),
                                                     count_if(w).alias("tickets_last_30d"))
    j = t.companies.join(per, "company_id", "left").fillna(0, subset=["open_tickets", "tickets_last_30d"])
    j = j.filter(col("open_tickets") > 0 if where is None else where)
    order = order_by or [col("monthly_transaction_volume").desc_nulls_last(), col("company_id")]
    out = j.select("company_id", "company_name", "segment", "company_size", "status", "monthly_transaction_volume",
                   "churn_risk_score", "open_tickets", "tickets_last_30d").orderBy(*order)
    return out.limit(k) if k is not None else out


def ticket_breakdown(t: Tables, as_of=None, dims: Sequence[str] = ("segment", "category"),
                     where: Optional[Column] = None, days: Optional[int] = 30) -> DataFrame:
    """Weekly-summary metrics by any ticket or company columns.

    Company columns are attached with a left join (unknown companies give
    NULL); tickets are aggregated after the filter.
    """
    as_of = parse_as_of(as_of)
    tk = t.tickets_once(V.since(V.day_cutoff(as_of, days)) if days is not None else None)
    comp_cols = [d for d in dims if d in t.companies.columns and d not in tk.columns]
    if comp_cols:
        tk = tk.join(t.companies.select("company_id", *comp_cols), "company_id", "left")
    if where is not None:
        tk = tk.filter(where)
    g = tk.groupBy(*dims).agg(*summary_metrics())
    return g.orderBy(*[col(d).asc_nulls_last() for d in dims])
