"""The SLA breach model: quality on later tickets, no use of outcomes, and odd tables."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from deskpulse.config import parse_as_of
from deskpulse.operators import breaches as B
from deskpulse.plans import jobs
from deskpulse.sources.tables import read_tables

AS_OF = parse_as_of("2026-01-15 12:00:00")


def test_breaches_are_told_apart(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    scored = jobs.predict_sla_breaches(spark, path)
    rows = scored.toPandas()
    assert set(rows["split"]) == {"test", "active"} and rows["ticket_id"].is_unique
    assert rows["probability"].between(0, 1).all() and rows[rows["split"] == "active"]["label"].isna().all()
    metrics = B.breach_metrics(scored).first()
    assert metrics["breaches"] >= 100 and metrics["auc"] >= 0.70


def test_outcomes_of_test_tickets_change_nothing(spark, sf001):
    t = read_tables(spark, sf001)
    model = B.train_breach_model(B.breach_inputs(t, AS_OF))
    late = F.col("created_at") >= "2025-12-16"
    changed = t.tickets.withColumns({
        "closed_at": F.when(late, F.lit(None)).otherwise(F.col("closed_at")), "sla_breached": F.col("sla_breached") != late,
        "tags": F.when(~late, F.col("tags")), "nps_score": F.when(~late, F.col("nps_score")), "updated_at": F.when(~late, F.col("updated_at"))})
    inputs = [B.breach_inputs(x, AS_OF) for x in (t, replace(t, tickets=changed))]
    first, second = ({r["ticket_id"]: r["probability"] for r in B.score_tickets(model, x).collect()} for x in inputs)
    assert first and first == second
    trained = B.train_breach_model(inputs[1])
    assert {r["ticket_id"]: pytest.approx(r["probability"]) for r in B.score_tickets(trained, inputs[0]).collect()} == first


@pytest.mark.parametrize("where, expected", [("false", 0.5), ("sla_breached or status = 'OPEN'", 1.0)])
def test_without_both_outcomes_the_share_is_given(spark, sf001, where, expected):
    t = read_tables(spark, sf001)
    inputs = B.breach_inputs(replace(t, tickets=t.tickets.filter(f"status = 'OPEN' or ({where})")), AS_OF)
    scored = B.score_tickets(B.train_breach_model(inputs), inputs)
    assert {r["probability"] for r in scored.select("probability").distinct().collect()} == {expected}
    assert B.breach_metrics(scored).first()["auc"] is None
