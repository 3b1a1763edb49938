"""Physical-plan properties of every batch job."""

import inspect
import os

import pytest

from deskpulse.plans import jobs

# Jobs that write stores, train models or run streams are checked elsewhere.
SKIP = {"tables", "build_churn_features", "refresh_churn_features", "read_features", "train_churn_model",
        "select_churn_model", "score_companies", "feature_importance", "ingest_ticket_files", "export_csv",
        "load_support_tables", "cluster_tables", "publish_analysis_tables", "ticket_conversations",
        "stratified_split", "classify_tickets", "backfill_feature_snapshots",
        "predict_sla_breaches", "merge_ticket_updates", "written"}
BATCH_JOBS = sorted(n for n, f in vars(jobs).items()
                    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                    and not n.endswith("_from") and n not in SKIP and n != "stream_paths")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["weekly_summary", "top_issues", "sla_compliance", "agent_performance",
                                  "sentiment_trend", "channel_performance", "portfolio_week"])
def test_time_window_reaches_the_scan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan
