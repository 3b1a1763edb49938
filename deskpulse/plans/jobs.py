"""One job per report, lookup, feature and model step.

Each job takes ``(spark, path)``: it reads the support tables stored as
``{path}/{table}.parquet``, runs one operator with its default parameters at
the session's as-of instant (``deskpulse.as_of``), and returns a lazy
DataFrame.  Jobs that store results write under
:func:`deskpulse.config.output_root`.
"""

from __future__ import annotations

import hashlib
import os
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import output_root, session_as_of, use_utc
from deskpulse.operators import actions as N
from deskpulse.operators import breaches as B
from deskpulse.operators import entities as L
from deskpulse.operators import features as FE
from deskpulse.operators import history as H
from deskpulse.operators import matching as MT
from deskpulse.operators import model as M
from deskpulse.operators import quality as Q
from deskpulse.operators import questions as QN
from deskpulse.operators import reports as R
from deskpulse.operators import snapshots as SN
from deskpulse.operators import text as TX
from deskpulse.plans import sql_api
from deskpulse.sources import catalog as CAT
from deskpulse.sources import csv_io as CSV
from deskpulse.sources import merge as MG
from deskpulse.sources.tables import Tables, read_if_stored, read_tables, written
from deskpulse.streaming import jobs as ST


def tables(spark: SparkSession, path: str) -> Tables:
    """Table handles for ``path``; files are listed anew, so added data counts."""
    use_utc(spark)
    return read_tables(spark, path)


def _run(op, spark: SparkSession, path: str, **kw) -> DataFrame:
    return op(tables(spark, path), session_as_of(spark), **kw)


def _run_static(op, spark: SparkSession, path: str, **kw) -> DataFrame:
    return op(tables(spark, path), **kw)


# --- reports -------------------------------------------------------------------

def weekly_summary(spark, path): return _run(R.weekly_summary, spark, path)
def top_issues(spark, path): return _run(R.top_issues, spark, path)
def volume_trend(spark, path): return _run(R.volume_trend, spark, path)
def churn_watchlist(spark, path): return _run(R.churn_watchlist, spark, path)
def churn_actions(spark, path): return _run(R.churn_actions, spark, path)
def sla_compliance(spark, path): return _run(R.sla_compliance, spark, path)
def sla_breaches(spark, path): return _run(R.sla_breaches, spark, path)
def resolution_by_priority(spark, path): return _run_static(R.resolution_by_priority, spark, path)
def agent_performance(spark, path): return _run(R.agent_performance, spark, path)
def team_performance(spark, path): return _run(R.team_performance, spark, path)
def top_agents_by_csat(spark, path): return _run(R.top_agents_by_csat, spark, path)
def sentiment_trend(spark, path): return _run(R.sentiment_trend, spark, path)
def sentiment_by_category(spark, path): return _run(R.sentiment_by_category, spark, path)
def nps_distribution(spark, path): return _run(R.nps_distribution, spark, path)
def net_promoter_score(spark, path): return _run(R.net_promoter_score, spark, path)
def csat_by_category(spark, path): return _run(R.csat_by_category, spark, path)
def channel_performance(spark, path): return _run(R.channel_performance, spark, path)
def interaction_effort(spark, path): return _run(R.interaction_effort, spark, path)
def long_conversations(spark, path): return _run(R.long_conversations, spark, path)
def segment_patterns(spark, path): return _run(R.segment_patterns, spark, path)
def reopened_tickets(spark, path): return _run(R.reopened_tickets, spark, path)
def reopen_rates(spark, path): return _run(R.reopen_rates, spark, path)
def recent_tickets(spark, path): return R.recent_tickets(tables(spark, path), 10, session_as_of(spark))
def urgent_queue(spark, path): return _run(R.urgent_queue, spark, path)
def critical_open_counts(spark, path): return _run_static(R.critical_open_counts, spark, path)
def weekday_pattern(spark, path): return _run(R.weekday_pattern, spark, path)
def status_priority_matrix(spark, path): return _run(R.status_priority_matrix, spark, path)
def executive_snapshot(spark, path): return _run(R.executive_snapshot, spark, path)
def executive_report(spark, path): return _run(R.executive_report, spark, path)
def risk_distribution(spark, path): return _run_static(R.risk_distribution, spark, path)
def top_companies_by_volume(spark, path): return _run_static(R.top_companies_by_volume, spark, path)
def high_risk_companies(spark, path): return _run_static(R.high_risk_companies, spark, path)
def recent_ticket_activity(spark, path): return _run(R.recent_ticket_activity, spark, path)
def company_satisfaction(spark, path): return _run_static(R.company_satisfaction, spark, path)
def resolution_metrics(spark, path): return _run_static(R.resolution_metrics, spark, path)
def churn_risk_flags(spark, path): return _run(R.churn_risk_flags, spark, path)
def risk_level_summary(spark, path): return _run(R.risk_level_summary, spark, path)
def repeat_issues(spark, path): return _run(R.repeat_issues, spark, path)
def portfolio_week(spark, path): return _run(R.portfolio_week, spark, path)
def portfolio_health(spark, path): return _run(R.portfolio_health, spark, path)
def at_risk_accounts(spark, path): return _run(R.at_risk_accounts, spark, path)
def churn_by_segment(spark, path): return _run_static(R.churn_by_segment, spark, path)


# --- history ---------------------------------------------------------------------

def agent_reply_times(spark, path): return _run_static(H.agent_reply_times, spark, path)
def backlog_history(spark, path): return _run(H.backlog_history, spark, path)
def explain_nps_change(spark, path): return _run(H.explain_nps_change, spark, path)
def company_health_trend(spark, path): return _run(H.company_health_trend, spark, path)
def detect_incidents(spark, path): return H.detect_incidents(tables(spark, path))


# --- entity lookups (None = every entity) ------------------------------------------


# Sample arguments used when a lookup job runs without its own: a partial
# company name and a ticket id; override with the session settings
# ``deskpulse.lookup.name`` and ``deskpulse.lookup.ticket_id``.
DEFAULT_LOOKUP_NAME = "market"
DEFAULT_LOOKUP_TICKET = "TKT000000000002"


def _lookup_name(spark) -> str:
    return spark.conf.get("deskpulse.lookup.name", DEFAULT_LOOKUP_NAME)


def _lookup_ticket(spark) -> str:
    return spark.conf.get("deskpulse.lookup.ticket_id", DEFAULT_LOOKUP_TICKET)


def get_company_id_by_name(spark, path): return L.get_company_id_by_name(tables(spark, path), _lookup_name(spark))
def get_company_all_tickets(spark, path): return L.get_company_all_tickets(tables(spark, path), None, session_as_of(spark))
def get_ticket_by_id(spark, path): return L.get_ticket_by_id(tables(spark, path), None)
def get_ticket_interactions(spark, path): return L.get_ticket_interactions(tables(spark, path), None)
def get_ticket_full_conversation(spark, path): return L.get_ticket_full_conversation(tables(spark, path), None)
def get_company_info(spark, path): return L.get_company_info(tables(spark, path), None, session_as_of(spark))
def get_company_tickets_summary(spark, path): return L.get_company_tickets_summary(tables(spark, path), None)
def get_customer_info(spark, path): return L.get_customer_info(tables(spark, path), None, session_as_of(spark))
def get_agent_info(spark, path): return L.get_agent_info(tables(spark, path), None, session_as_of(spark))
def company_overview_by_name(spark, path): return L.company_overview_by_name(tables(spark, path), _lookup_name(spark))


def publish_sql_functions(spark, path):
    """Make the lookups callable from SQL and show how many rows each returns."""
    return sql_api.describe_functions(spark, tables(spark, path), session_as_of(spark), _lookup_name(spark))


# --- next best action ---------------------------------------------------------------

def similar_tickets(spark, path): return N.similar_tickets(tables(spark, path), _lookup_ticket(spark))
def recommend_for_queue(spark, path): return N.recommend_for_queue(tables(spark, path))
def proven_solutions(spark, path): return N.proven_solutions(tables(spark, path))
def rank_solutions(spark, path): return N.rank_solutions(tables(spark, path))
def best_agents(spark, path): return N.best_agents(tables(spark, path), session_as_of(spark))
def expected_resolution(spark, path): return N.expected_resolution(tables(spark, path))
def match_tickets_by_text(spark, path): return MT.match_tickets_by_text(tables(spark, path))


# --- features ---------------------------------------------------------------------------


def volume_features(spark, path): return FE.volume_features(tables(spark, path))
def satisfaction_features(spark, path): return FE.satisfaction_features(tables(spark, path))
def timing_features(spark, path): return FE.timing_features(tables(spark, path), session_as_of(spark))
def window_features(spark, path): return FE.window_features(tables(spark, path), session_as_of(spark))
def trend_feature(spark, path): return FE.trend_feature(tables(spark, path), session_as_of(spark))
def interaction_features(spark, path): return FE.interaction_features(tables(spark, path))
def customer_features(spark, path): return FE.customer_features(tables(spark, path))
def company_features(spark, path): return FE.company_features(tables(spark, path), session_as_of(spark))
def training_set_simple(spark, path): return FE.training_set_simple(tables(spark, path))
def feature_summary(spark, path): return FE.feature_summary(FE.training_set_simple(tables(spark, path)))
def null_report(spark, path): return FE.null_report(tables(spark, path).tickets)
def feature_drift(spark, path): return FE.feature_drift(tables(spark, path), session_as_of(spark))
def correlations(spark, path): return FE.correlations(tables(spark, path))
def risk_factors(spark, path): return FE.risk_factors(tables(spark, path))


def _store(spark, path: str, name: str) -> str:
    """Folder for a stored result of the data set at ``path``."""
    tag = hashlib.sha1(path.encode()).hexdigest()[:10]
    return os.path.join(output_root(spark), tag, name)


def build_churn_features(spark, path):
    """Write the feature table, the labelled training table and the feature
    catalogue (each replaced on rerun); return the stored feature table."""
    t = tables(spark, path)
    feats = FE.company_features(t, session_as_of(spark))
    target = _store(spark, path, "company_churn_features")
    feats.write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    FE.training_set_full(stored).write.mode("overwrite").parquet(_store(spark, path, "company_churn_training_data"))
    FE.feature_catalogue(spark, stored).write.mode("overwrite").parquet(_store(spark, path, "churn_feature_metadata"))
    return stored


def refresh_churn_features(spark, path):
    """Add (or replace) the as-of snapshot in the feature store and rewrite the
    training table from it; earlier snapshots stay.  Returns the snapshot dates and their row counts."""
    t = tables(spark, path)
    store = _store(spark, path, "feature_store")
    feats = FE.company_features(t, session_as_of(spark))
    FE.write_snapshot(feats, store)
    FE.training_set_full(feats).write.mode("overwrite").parquet(_store(spark, path, "company_churn_training_data"))
    return (spark.read.parquet(store).groupBy("feature_date", "feature_timestamp")
            .agg(F.count(F.lit(1)).alias("companies")).orderBy("feature_date"))


def read_features(spark, path):
    """Store snapshots for the as-of date and 30 days earlier, then read every
    company's features as they stood one day before the as-of date."""
    t = tables(spark, path)
    as_of = session_as_of(spark)
    store = _store(spark, path, "feature_store")
    for when in (as_of - timedelta(days=30), as_of):
        FE.write_snapshot(FE.company_features(t, when), store)
    return FE.read_features(spark, store, as_of - timedelta(days=1))


def backfill_feature_snapshots(spark, path):
    """Store the monthly snapshots of the past year (each replaced on rerun, others kept)
    and rewrite the monthly training table from the newest; return the stored snapshots."""
    t = tables(spark, path)
    dates = SN.month_starts(session_as_of(spark))
    stored = SN.store_snapshots(SN.monthly_snapshots(t, dates), _store(spark, path, "monthly_snapshots"))
    SN.labelled_snapshot(stored, t.companies, dates[-1]).write.mode("overwrite").parquet(
        _store(spark, path, "monthly_training_data"))
    return stored


# --- churn model --------------------------------------------------------------------------

def _training_data(spark, path):
    """The labelled companies and a name for exactly these rows: their number
    and the sum of their hashes.  What is derived from them is stored under
    that name, so it is reused only while the data stay the same."""
    rows = FE.training_set_simple(tables(spark, path))
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return rows, hashlib.sha1(f"{n}:{total}".encode()).hexdigest()[:16]


def _split(spark, path):
    """The labelled train/test split, stored as a table under the output root:
    model passes re-read it instead of recomputing its lineage, and a lost
    executor only costs a re-read."""
    rows, name = _training_data(spark, path)
    target = _store(spark, path, f"churn_split/{name}")
    stored = read_if_stored(spark, target)
    if stored is None:
        M.stratified_split(rows).write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target)
    return stored


def stratified_split(spark, path): return _split(spark, path).select("company_id", "label", "split").orderBy("company_id")


def _model(spark, path):
    """The churn forest for the labelled companies at ``path``: loaded when
    stored for the same rows, else trained on the train split and saved.  Its
    test metrics are written last and mark it as complete."""
    name = _training_data(spark, path)[1]
    target = _store(spark, path, f"models/churn_forest/{name}")
    metrics = _store(spark, path, f"models/churn_forest_metrics/{name}")
    if read_if_stored(spark, metrics) is not None:
        return PipelineModel.load(target)
    split = _split(spark, path)
    model = M.train_churn_model(split.filter(F.col("split") == "train").drop("split"))
    model.write().overwrite().save(target)
    test = M.predict(model, split.filter(F.col("split") == "test"))
    M.classification_report(test).write.mode("overwrite").parquet(metrics)
    return PipelineModel.load(target)


def train_churn_model(spark, path):
    model = _model(spark, path)
    return M.predict(model, _split(spark, path).filter(F.col("split") == "test")).orderBy("company_id")


def select_churn_model(spark, path):
    """Search the model on the full feature table (train split only) and store
    the best pipeline; returns the ranked trials."""
    t = tables(spark, path)
    target = _store(spark, path, "churn_full_split")
    full = FE.training_set_full(FE.company_features(t, session_as_of(spark)))
    M.stratified_split(full).write.mode("overwrite").parquet(target)
    train = spark.read.parquet(target).filter(F.col("split") == "train").drop("split")
    best, trials = M.select_churn_model(train, preset="full")
    best.write().overwrite().save(_store(spark, path, "models/churn_selected"))
    return trials


def predict_sla_breaches(spark, path):
    """Train the breach model on finished tickets, save it with its test metrics, and score
    the test and active tickets with the saved model."""
    inputs = written(B.breach_inputs(tables(spark, path), session_as_of(spark)), "breach-inputs")
    B.train_breach_model(inputs).write().overwrite().save(_store(spark, path, "models/sla_breach"))
    scored = written(B.score_tickets(PipelineModel.load(_store(spark, path, "models/sla_breach")), inputs), "breach-scores")
    B.breach_metrics(scored).write.mode("overwrite").parquet(_store(spark, path, "models/sla_breach_metrics"))
    return scored


def score_companies(spark, path):
    t = tables(spark, path)
    scored = M.score_companies(_model(spark, path), FE.simple_features(t), session_as_of(spark))
    target = _store(spark, path, "company_churn_predictions")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy("company_id")


def feature_importance(spark, path): return M.feature_importance(_model(spark, path), spark)


# --- text ----------------------------------------------------------------------------


def ticket_conversations(spark, path):
    """Build the transcripts and store them as the ``ticket_conversations`` table
    (rows and schema replaced); return the stored table."""
    conv = TX.ticket_conversations(tables(spark, path), session_as_of(spark))
    return CAT.publish(conv, _store(spark, path, ""), "ticket_conversations").orderBy("ticket_id")


def ticket_text(spark, path): return TX.ticket_text(tables(spark, path))
def score_sentiment(spark, path): return TX.score_sentiment(tables(spark, path))
def summarize_conversations(spark, path): return TX.summarize_conversations(tables(spark, path), session_as_of(spark))


def classify_tickets(spark, path):
    labelled, held_out = TX.held_out_split(TX.ticket_category_text(tables(spark, path)))
    return TX.classify_tickets(labelled, held_out)[1].orderBy("ticket_id")


# --- quality ------------------------------------------------------------------------------

def table_counts(spark, path): return Q.table_counts(tables(spark, path))
def validate_support_data(spark, path): return Q.validate_support_data(tables(spark, path))
def value_distribution(spark, path): return Q.value_distribution(tables(spark, path))
def dataset_profile(spark, path): return Q.dataset_profile(tables(spark, path))
def mask_customers(spark, path): return Q.mask_customers(tables(spark, path).customers)


# --- sources and sinks ------------------------------------------------------------------------

def ingest_ticket_files(spark, path):
    """Load the landing rows into a tickets table under the output root."""
    use_utc(spark)
    raw = spark.read.parquet(f"{path.rstrip('/')}/ticket_landing.parquet")
    return CSV.ingest_ticket_files(raw, _store(spark, path, "ingest"))


def merge_ticket_updates(spark, path):
    """Merge the landing rows into the tickets and return the new version of the table."""
    t = tables(spark, path)
    raw = spark.read.parquet(f"{path.rstrip('/')}/ticket_landing.parquet")
    return MG.merge_ticket_updates(t.tickets, raw, _store(spark, path, "merged_tickets"))


def export_csv(spark, path):
    t = tables(spark, path)
    return CSV.export_csv(t.tickets, _store(spark, path, "export/tickets_csv"))


def load_support_tables(spark, path):
    return CAT.load_support_tables(tables(spark, path), _store(spark, path, "support_tables"))


def cluster_tables(spark, path):
    return CAT.cluster_tables(tables(spark, path), _store(spark, path, "clustered"))


def publish_analysis_tables(spark, path):
    """Save churn actions, weekly agent performance and the weekly summary,
    stamped with the analysis date; return the stored churn actions."""
    t = tables(spark, path)
    as_of = session_as_of(spark)
    root = _store(spark, path, "analysis")
    stamp = as_of.date()
    CAT.publish(R.agent_performance(t, as_of, days=7, include_idle=True), root, "agent_performance_weekly", stamp=stamp)
    CAT.publish(R.weekly_summary(t, as_of), root, "weekly_summary", stamp=stamp)
    out = CAT.publish(R.churn_actions(t, as_of), root, "churn_risk_analysis", stamp=stamp)
    return out.orderBy(F.col("churn_risk_score").desc(), F.col("total_tickets_30d").desc(), F.col("company_id"))


# --- streams -------------------------------------------------------------------------------------

def stream_paths(spark, path, name):
    """Sink (or table) folder and checkpoint folder of a stream job."""
    base = _store(spark, path, f"streams/{name}")
    return os.path.join(base, "sink"), os.path.join(base, "_checkpoint")


def ingest_interaction_stream_from(spark, path, source, files_per_batch=1):
    """Drain the message files under ``source`` into the interactions table."""
    use_utc(spark)
    sink, chk = stream_paths(spark, path, "ticket_interactions")
    schema = spark.read.parquet(f"{path.rstrip('/')}/ticket_interactions.parquet").schema
    ST.ingest_interaction_stream(spark, source, sink, chk, schema, files_per_batch)
    return spark.read.parquet(sink)


def stream_critical_alerts_from(spark, path, source, files_per_batch=1):
    """Drain the ticket files under ``source`` into the alerts table."""
    t = tables(spark, path)
    sink, chk = stream_paths(spark, path, "critical_alerts")
    ST.stream_critical_alerts(spark, source, t.companies, sink, chk, t.tickets.schema, files_per_batch)
    return spark.read.parquet(sink).orderBy("ticket_id")


def stream_volume_trend_from(spark, path, source, files_per_batch=1):
    """Drain the ticket files under ``source`` into the daily volume table."""
    t = tables(spark, path)
    table, chk = stream_paths(spark, path, "daily_volume")
    ST.stream_volume_trend(spark, source, table, chk, t.tickets.schema, files_per_batch)
    return ST.read_volume_table(spark, table)


# --- analyst questions -------------------------------------------------------------------


def period_comparison(spark, path): return QN.period_comparison(tables(spark, path), session_as_of(spark))
def emerging_issues(spark, path): return QN.emerging_issues(tables(spark, path), session_as_of(spark))
def cohort_patterns(spark, path): return QN.cohort_patterns(tables(spark, path))
def workload_balance(spark, path): return QN.workload_balance(tables(spark, path))
def training_gaps(spark, path): return QN.training_gaps(tables(spark, path))
def detractors(spark, path): return QN.detractors(tables(spark, path), session_as_of(spark))
def dormant_companies(spark, path): return QN.dormant_companies(tables(spark, path), session_as_of(spark))
def customer_journey(spark, path): return QN.customer_journey(tables(spark, path))
def screen_companies(spark, path): return QN.screen_companies(tables(spark, path), session_as_of(spark))
def ticket_breakdown(spark, path): return QN.ticket_breakdown(tables(spark, path), session_as_of(spark))


def daily_briefing(spark, path): return R.daily_briefing(tables(spark, path), session_as_of(spark))
