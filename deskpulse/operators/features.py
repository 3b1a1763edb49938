"""Company churn features: per-company aggregates, the feature table, the
training sets, the snapshot store and feature statistics.

All ticket feature groups are aggregate expressions over one
``groupBy("company_id")``, so the full feature table needs one ticket scan and
one shuffle of (partially aggregated) tickets, whatever the number of groups.
Each look-back window is an independent conditional aggregate, so a company
that went quiet in the last 30 days still keeps its 60- and 90-day values.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime, timedelta
from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, mean_double, round_half_up
from deskpulse.operators.reports import message_counts
from deskpulse.sources.tables import Tables

col = F.col

# --- feature groups ---------------------------------------------------------------

def volume_aggs() -> list[Column]:
    st, pr, cat = col("status"), col("priority"), col("category")
    return [
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(st == "OPEN").alias("tickets_open"),
        count_if(st == "CLOSED").alias("tickets_closed"),
        count_if(st == "PENDING_CUSTOMER").alias("tickets_pending_customer"),
        count_if(st == "RESOLVED").alias("tickets_resolved"),
        count_if(pr == "HIGH").alias("tickets_high_priority"),
        count_if(pr == "MEDIUM").alias("tickets_medium_priority"),
        count_if(pr == "LOW").alias("tickets_low_priority"),
        count_if(pr == "CRITICAL").alias("tickets_critical"),
        count_if(cat == "COMPLAINT").alias("tickets_complaint"),
        count_if(cat == "TECHNICAL").alias("tickets_technical"),
        count_if(cat == "FINANCIAL").alias("tickets_financial"),
        count_if(col("sla_breached")).alias("tickets_sla_breached"),
        count_if(col("escalated")).alias("tickets_escalated"),
        F.sum("reopened_count").cast("bigint").alias("total_reopened_count"),
        count_if(F.array_contains(col("tags"), "CHURN_RISK")).alias("tickets_churn_risk_tag"),
    ]


def satisfaction_aggs() -> list[Column]:
    s = col("sentiment")
    return [
        mean_double(col("nps_score"), integral=True).alias("avg_nps_score"),
        F.min("nps_score").cast("double").alias("min_nps_score"),
        F.max("nps_score").cast("double").alias("max_nps_score"),
        F.count("nps_score").alias("nps_responses_count"),
        mean_double(col("csat_score")).alias("avg_csat_score"),
        F.min("csat_score").cast("double").alias("min_csat_score"),
        F.max("csat_score").cast("double").alias("max_csat_score"),
        F.count("csat_score").alias("csat_responses_count"),
        count_if(s == "VERY_NEGATIVE").alias("sentiment_very_negative_count"),
        count_if(s == "NEGATIVE").alias("sentiment_negative_count"),
        count_if(s == "NEUTRAL").alias("sentiment_neutral_count"),
        count_if(s == "POSITIVE").alias("sentiment_positive_count"),
        count_if(s == "VERY_POSITIVE").alias("sentiment_very_positive_count"),
    ]


def timing_aggs(as_of: datetime) -> list[Column]:
    res, resp = col("resolution_time_hours"), col("first_response_time_minutes")
    d = V.as_of_date(as_of)
    return [
        mean_double(res).alias("avg_resolution_time_hours"),
        F.max(res).cast("double").alias("max_resolution_time_hours"),
        F.min(res).cast("double").alias("min_resolution_time_hours"),
        F.stddev_samp(res.cast("double")).alias("std_resolution_time_hours"),
        mean_double(resp, integral=True).alias("avg_first_response_time_minutes"),
        F.max(resp).cast("double").alias("max_first_response_time_minutes"),
        F.datediff(d, F.to_date(F.max("created_at"))).alias("days_since_last_ticket"),
        F.datediff(d, F.to_date(F.min("created_at"))).alias("days_since_first_ticket"),
    ]


WINDOW_DAYS = (30, 60, 90)


def window_aggs(as_of: datetime, windows: Sequence[int] = WINDOW_DAYS) -> list[Column]:
    out = []
    for n in windows:
        w = V.since(V.day_cutoff(as_of, n))
        out += [
            count_if(w).alias(f"tickets_last_{n}_days"),
            count_if(w & (col("status") == "OPEN")).alias(f"tickets_open_last_{n}_days"),
            count_if(w & col("sla_breached")).alias(f"tickets_sla_breached_last_{n}_days"),
            count_if(w & V.is_complaint()).alias(f"tickets_complaint_last_{n}_days"),
            mean_double(F.when(w, col("nps_score")), integral=True).alias(f"avg_nps_last_{n}_days"),
            mean_double(F.when(w, col("csat_score"))).alias(f"avg_csat_last_{n}_days"),
        ]
    return out


def trend_aggs(as_of: datetime) -> list[Column]:
    recent = V.since(V.day_cutoff(as_of, 30))
    prev = V.since(V.day_cutoff(as_of, 60)) & (col("created_at") < V.ts(V.day_cutoff(as_of, 30)))
    return [count_if(recent).alias("tickets_recent_30"), count_if(prev).alias("tickets_previous_30")]


def trend_value() -> Column:
    """(recent − previous) ÷ previous as a fraction; 0 when previous is 0."""
    p = col("tickets_previous_30")
    return F.when(p > 0, (col("tickets_recent_30") - p).cast("double") / p.cast("double")).otherwise(F.lit(0.0))


# Ticket columns the feature groups read (every fact column but the texts).
FEATURE_TICKET_COLUMNS = ["company_id", "created_at", "status", "priority", "category", "tags",
                          "resolution_time_hours", "first_response_time_minutes", "sla_breached", "nps_score",
                          "csat_score", "sentiment", "escalated", "reopened_count"]


def _per_company(t: Tables, aggs: list[Column], columns=None) -> DataFrame:
    return t.tickets_once(columns=columns).groupBy("company_id").agg(*aggs)


def volume_features(t: Tables) -> DataFrame:
    return _per_company(t, volume_aggs()).orderBy("company_id")


def satisfaction_features(t: Tables) -> DataFrame:
    return _per_company(t, satisfaction_aggs()).orderBy("company_id")


def timing_features(t: Tables, as_of=None) -> DataFrame:
    return _per_company(t, timing_aggs(parse_as_of(as_of))).orderBy("company_id")


def window_features(t: Tables, as_of=None, windows: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    return _per_company(t, window_aggs(parse_as_of(as_of), windows)).orderBy("company_id")


def trend_feature(t: Tables, as_of=None) -> DataFrame:
    g = _per_company(t, trend_aggs(parse_as_of(as_of)))
    return g.select("company_id", "tickets_recent_30", "tickets_previous_30",
                    trend_value().alias("ticket_volume_trend_pct")).orderBy("company_id")


def interaction_features(t: Tables) -> DataFrame:
    """Mean and max messages per ticket, over a company's tickets with messages."""
    per_ticket = t.tickets_once().select("ticket_id", "company_id").join(message_counts(t), "ticket_id")
    return per_ticket.groupBy("company_id").agg(
        mean_double(col("interaction_count"), integral=True).alias("avg_interactions_per_ticket"),
        F.max("interaction_count").alias("max_interactions_per_ticket"),
    ).orderBy("company_id")


def customer_features(t: Tables) -> DataFrame:
    return t.customers_once(columns=["company_id", "role"]).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("role").alias("distinct_customer_roles"),
    ).orderBy("company_id")


# --- the feature table ----------------------------------------------------------------

COMPANY_COLUMNS = ["company_id", "company_name", "segment", "company_size", "status", "churn_risk_score",
                   "monthly_transaction_volume", "contract_start_date"]

# Columns that are counts: 0 (not NULL) for a company without such rows.
# Recency and rating statistics stay NULL.
ZERO_FILLED = (
    [a for a in ["total_tickets", "tickets_open", "tickets_closed", "tickets_pending_customer", "tickets_resolved",
                 "tickets_high_priority", "tickets_medium_priority", "tickets_low_priority", "tickets_critical",
                 "tickets_complaint", "tickets_technical", "tickets_financial", "tickets_sla_breached",
                 "tickets_escalated", "total_reopened_count", "tickets_churn_risk_tag",
                 "nps_responses_count", "csat_responses_count", "sentiment_very_negative_count",
                 "sentiment_negative_count", "sentiment_neutral_count", "sentiment_positive_count",
                 "sentiment_very_positive_count", "tickets_recent_30", "tickets_previous_30",
                 "total_customers", "distinct_customer_roles", "max_interactions_per_ticket"]]
    + [f"tickets{p}_last_{n}_days" for n in WINDOW_DAYS for p in ("", "_open", "_sla_breached", "_complaint")]
)
ZERO_FILLED_DOUBLE = ["ticket_volume_trend_pct", "avg_interactions_per_ticket"]


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def company_features(t: Tables, as_of=None) -> DataFrame:
    """One row per company: attributes, every feature group, seven ratios and
    the snapshot time ``feature_timestamp``.

    Only companies, customers, tickets and messages that existed at ``as_of``
    count; a ticket's status, ratings and tags are those it has today.

    Ratios are 0 unless their denominator is positive: CLOSED, breach,
    complaint, urgent and negative shares of all tickets (0–1), tickets per
    day as a customer and tickets per customer.
    """
    as_of = parse_as_of(as_of)
    t = t.created_by(V.ts(as_of))
    aggs = volume_aggs() + satisfaction_aggs() + timing_aggs(as_of) + window_aggs(as_of) + trend_aggs(as_of)
    tick = _per_company(t, aggs, FEATURE_TICKET_COLUMNS).withColumn("ticket_volume_trend_pct", trend_value())
    inter = interaction_features(t)
    cust = customer_features(t)
    comp = t.companies.select(*COMPANY_COLUMNS)
    j = comp.join(tick, "company_id", "left").join(inter, "company_id", "left").join(cust, "company_id", "left")
    j = j.fillna(0, subset=ZERO_FILLED).fillna(0.0, subset=ZERO_FILLED_DOUBLE)
    days_as_customer = F.datediff(V.as_of_date(as_of), col("contract_start_date"))
    j = j.withColumn("days_as_customer", days_as_customer)
    total = col("total_tickets")
    return j.select(
        "*",
        _safe_ratio(col("tickets_closed"), total).alias("resolution_rate"),
        _safe_ratio(col("tickets_sla_breached"), total).alias("sla_breach_rate"),
        _safe_ratio(col("tickets_complaint"), total).alias("complaint_rate"),
        _safe_ratio(col("tickets_high_priority") + col("tickets_critical"), total).alias("urgent_ticket_rate"),
        _safe_ratio(col("sentiment_negative_count") + col("sentiment_very_negative_count"), total)
        .alias("negative_sentiment_rate"),
        _safe_ratio(total, col("days_as_customer")).alias("tickets_per_day"),
        _safe_ratio(total, col("total_customers")).alias("tickets_per_customer"),
        V.ts(as_of).alias("feature_timestamp"),
    )


SIMPLE_FEATURES = ["total_tickets", "tickets_open", "avg_nps_score", "avg_csat_score", "tickets_sla_breached",
                   "tickets_complaint", "tickets_negative"]


def label_of(score: Column) -> Column:
    """The churn label: 1 when the score is above 0.70, 0 otherwise, NULL without score."""
    return F.when(score.isNull(), F.lit(None).cast("int")).when(score > V.HIGH_RISK, 1).otherwise(0)


def simple_features(t: Tables) -> DataFrame:
    """Every company with the seven simple features (zero-filled) and its label."""
    per = _per_company(t, [
        F.count(F.lit(1)).alias("total_tickets"),
        count_if(col("status") == "OPEN").alias("tickets_open"),
        mean_double(col("nps_score"), integral=True).alias("avg_nps_score"),
        mean_double(col("csat_score")).alias("avg_csat_score"),
        count_if(col("sla_breached")).alias("tickets_sla_breached"),
        count_if(V.is_complaint()).alias("tickets_complaint"),
        count_if(V.is_negative()).alias("tickets_negative"),
    ])
    j = t.companies.select("company_id", "company_name", "churn_risk_score").join(per, "company_id", "left")
    return j.select("company_id", "company_name",
                    *[F.coalesce(col(c).cast("double"), F.lit(0.0)).alias(c) for c in SIMPLE_FEATURES],
                    label_of(col("churn_risk_score")).alias("label"))


def training_set_simple(t: Tables) -> DataFrame:
    """Companies with a score: seven zero-filled features and the 0/1 label."""
    return simple_features(t).filter(col("label").isNotNull()).select(
        "company_id", *SIMPLE_FEATURES, "label").orderBy("company_id")


# Inputs of the full model: never the score (it defines the label), the status
# or the CHURN_RISK tag count (both derived from the score).
LEAKY = {"churn_risk_score", "status", "tickets_churn_risk_tag"}
NON_FEATURES = {"company_id", "company_name", "feature_timestamp", "contract_start_date", "segment",
                "company_size", "label"}


def training_set_full(features: DataFrame) -> DataFrame:
    """The feature table with its label, leaky columns removed."""
    keep = [c for c in features.columns if c not in LEAKY]
    return features.select(*keep, label_of(col("churn_risk_score")).alias("label")).filter(col("label").isNotNull())


def feature_catalogue(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Name, type, group and description of every column of the feature table."""
    def group(name: str) -> str:
        if name.startswith(("avg_nps", "min_nps", "max_nps", "avg_csat", "min_csat", "max_csat", "sentiment",
                            "nps_", "csat_")):
            return "satisfaction"
        if "_last_" in name or name.startswith("tickets_recent") or name.startswith("tickets_previous") \
                or name == "ticket_volume_trend_pct":
            return "window"
        if "resolution_time" in name or "response_time" in name or name.startswith("days_since"):
            return "timing"
        if "interactions" in name:
            return "interaction"
        if name in ("total_customers", "distinct_customer_roles"):
            return "customer"
        if name.endswith("_rate") or name.startswith("tickets_per"):
            return "ratio"
        if name in COMPANY_COLUMNS or name in ("days_as_customer", "feature_timestamp"):
            return "company"
        return "volume"

    rows = [(f.name, f.dataType.simpleString(), group(f.name), f.name.replace("_", " "))
            for f in features.schema.fields]
    return spark.createDataFrame(rows, "feature string, data_type string, feature_group string, description string")


# --- snapshot store ----------------------------------------------------------------------

def write_snapshot(features: DataFrame, store: str) -> None:
    """Write one feature snapshot into a store partitioned by ``feature_date``.

    Dynamic partition overwrite replaces only the snapshot being written, so
    a rerun for the same date is idempotent and other dates are kept.
    """
    (features.withColumn("feature_date", F.to_date("feature_timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feature_date").parquet(store))


def read_features(spark: SparkSession, store: str, at, company_ids: Optional[Iterable[str]] = None) -> DataFrame:
    """Features of each company as they stood at ``at``: its latest snapshot
    with ``feature_timestamp <= at``.  Partition pruning skips later dates."""
    at = parse_as_of(at)
    snaps = spark.read.parquet(store).filter(col("feature_date") <= F.lit(at.date())) \
        .filter(col("feature_timestamp") <= V.ts(at))
    if company_ids is not None:
        snaps = snaps.filter(col("company_id").isin(list(company_ids)))
    latest = snaps.groupBy("company_id").agg(F.max("feature_timestamp").alias("feature_timestamp"))
    return snaps.join(latest, ["company_id", "feature_timestamp"], "left_semi").orderBy("company_id")


# --- statistics ---------------------------------------------------------------------------

SUMMARY_GROUPS = {"total_tickets": "volume", "tickets_open": "volume", "avg_nps_score": "satisfaction",
                  "avg_csat_score": "satisfaction", "tickets_sla_breached": "volume", "tickets_complaint": "volume",
                  "tickets_negative": "volume", "label": "target"}


def _long(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    return df.select(*id_cols, *[col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(id_cols), list(columns), "feature", "value")


def feature_summary(df: DataFrame, groups: dict = SUMMARY_GROUPS, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max per feature.

    Quartiles use ``percentile_approx`` (rank error about 1/accuracy), the rest
    is exact; the unpivoted table is aggregated by feature with partial
    aggregation, so the work is distributed however many rows there are.
    """
    cols = list(groups)
    g = _long(df, cols).groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    grp = F.create_map(*[x for k, v in groups.items() for x in (F.lit(k), F.lit(v))])
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), col("feature"))
    return g.select("feature", grp[col("feature")].alias("feature_group"), "count", "mean", "stddev", "min",
                    col("_q")[0].alias("p25"), col("_q")[1].alias("p50"), col("_q")[2].alias("p75"),
                    "max").orderBy(order)


def null_report(df: DataFrame, k: Optional[int] = 10) -> DataFrame:
    """Null count and share per column, non-zero only, largest first."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[count_if(col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "null_count").filter(col("null_count") > 0)
    out = long.select("column_name", "null_count",
                      round_half_up(F.try_divide(col("null_count").cast("decimal(20,0)") * 100, col("_rows")), 2)
                      .alias("null_pct")).orderBy(col("null_count").desc(), col("column_name"))
    return out.limit(k) if k is not None else out


DRIFT_FEATURES = ["tickets_last_30_days", "tickets_open_last_30_days", "tickets_sla_breached_last_30_days",
                  "tickets_complaint_last_30_days"]


def _window_counts(tickets: DataFrame, start: Column, end: Optional[Column]) -> DataFrame:
    w = col("created_at") >= start
    if end is not None:
        w = w & (col("created_at") < end)
    return tickets.groupBy("company_id").agg(
        count_if(w).alias(DRIFT_FEATURES[0]),
        count_if(w & (col("status") == "OPEN")).alias(DRIFT_FEATURES[1]),
        count_if(w & col("sla_breached")).alias(DRIFT_FEATURES[2]),
        count_if(w & V.is_complaint()).alias(DRIFT_FEATURES[3]),
    )


def feature_drift(t: Tables, as_of=None, baseline_as_of=None, days: int = 30, threshold: float = 0.15) -> DataFrame:
    """Mean shift of the 30-day window features between two snapshot dates, in
    baseline standard deviations; ``drifted`` when above ``threshold``.

    The baseline snapshot (default: one month before the as-of date) sees only
    tickets created before its date and covers the companies that had one.
    """
    as_of = parse_as_of(as_of)
    a_date = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    if baseline_as_of is None:
        y, m = (a_date.year, a_date.month - 1) if a_date.month > 1 else (a_date.year - 1, 12)
        b_date = a_date.replace(year=y, month=m, day=min(a_date.day, monthrange(y, m)[1]))
    else:
        b_date = parse_as_of(baseline_as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    tk = t.tickets_once()
    cur = _window_counts(tk, V.ts(a_date - timedelta(days=days)), None)
    base = _window_counts(tk.filter(col("created_at") < V.ts(b_date)),
                          V.ts(b_date - timedelta(days=days)), V.ts(b_date))
    cs = _long(cur, DRIFT_FEATURES).groupBy("feature").agg(F.avg("value").alias("current_mean"))
    bs = _long(base, DRIFT_FEATURES).groupBy("feature").agg(F.avg("value").alias("baseline_mean"),
                                                            F.stddev_samp("value").alias("baseline_stddev"))
    j = cs.join(bs, "feature", "full_outer")
    drift = F.when(col("baseline_stddev") > 0,
                   F.abs(col("current_mean") - col("baseline_mean")) / col("baseline_stddev"))
    order = F.array_position(F.array(*[F.lit(c) for c in DRIFT_FEATURES]), col("feature"))
    return j.select("feature", "current_mean", "baseline_mean", "baseline_stddev", drift.alias("drift"),
                    F.coalesce(drift > threshold, F.lit(False)).alias("drifted")).orderBy(order)


CORR_VARS = ["churn_risk_score", "total_tickets", "avg_nps_score", "tickets_complaint"]


def pairwise_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, NULLs dropped pair
    by pair; NULL when fewer than two pairs or a variance is 0.

    One global aggregate computes all pairs (partial sums on every executor);
    the 16-row result is reshaped from that single row.
    """
    aggs = []
    for a in names:
        for b in names:
            both = col(a).isNotNull() & col(b).isNotNull()
            x, y = F.when(both, col(a).cast("double")), F.when(both, col(b).cast("double"))
            aggs += [F.count(x).alias(f"n|{a}|{b}"),
                     F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"c|{a}|{b}")]
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                               col(f"`n|{a}|{b}`").alias("n"), col(f"`c|{a}|{b}`").alias("corr"))
                      for a in names for b in names])
    out = row.select(F.explode(pairs).alias("p")).select("p.*")
    corr = F.when(col("n") < 2, F.lit(None).cast("double")).when(
        (col("var_a") == col("var_b")) & col("corr").isNotNull(), F.lit(1.0)).otherwise(col("corr"))
    return out.select("var_a", "var_b", "n", corr.alias("corr"))


def correlations(t: Tables) -> DataFrame:
    per = _per_company(t, [F.count(F.lit(1)).alias("total_tickets"),
                           mean_double(col("nps_score"), integral=True).alias("avg_nps_score"),
                           count_if(V.is_complaint()).alias("tickets_complaint")])
    j = t.companies.select("company_id", "churn_risk_score").join(per, "company_id", "left").fillna(
        0, subset=["total_tickets", "tickets_complaint"])
    return pairwise_correlations(j, CORR_VARS)


def risk_factors(t: Tables, min_risk: float = V.HIGH_RISK) -> DataFrame:
    per = _per_company(t, [F.count(F.lit(1)).alias("n"),
                           count_if(V.is_complaint()).alias("tickets_complaint"),
                           count_if(col("sla_breached")).alias("breached"),
                           count_if(V.is_negative()).alias("negative"),
                           mean_double(col("nps_score"), integral=True).alias("avg_nps_score")])
    comp = t.companies.filter(col("churn_risk_score") > F.lit(min_risk)).select("company_id", "company_name")
    j = comp.join(per, "company_id", "left").fillna(0, subset=["n", "tickets_complaint", "breached", "negative"])
    return j.select("company_id", "company_name", "tickets_complaint",
                    _safe_ratio(col("breached"), col("n")).alias("sla_breach_rate"),
                    _safe_ratio(col("negative"), col("n")).alias("negative_sentiment_rate"),
                    "avg_nps_score").orderBy(col("tickets_complaint").desc(), col("company_id"))
