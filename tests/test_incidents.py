"""Incidents on a table made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta
from types import SimpleNamespace

from deskpulse.operators import history

START = datetime(2025, 3, 1)


def incidents(spark, rows):
    """Rows: hours after the start, subcategory, company."""
    tickets = [("TECHNICAL", code, company, START + timedelta(hours=hour, minutes=k % 60)) for k, (hour, code, company) in enumerate(rows)]
    tickets = spark.createDataFrame(tickets, "category string, subcategory string, company_id string, created_at timestamp")
    found = history.detect_incidents(SimpleNamespace(tickets_once=lambda columns: tickets.select(*columns))).collect()
    return sorted(((r["started_at"] - START).total_seconds() / 3600, (r["ended_at"] - START).total_seconds() / 3600,
                   r["tickets"], r["companies"], r["peak_tickets"], r["baseline"]) for r in found)


def test_neighbouring_hours_are_one_incident(spark):
    burst = [(672, "A", c) for c in "xyz"] + [(673, "A", c) for c in "xyzwx"] + [(675, "A", c) for c in "xyz"]
    assert incidents(spark, [(0, "A", "x"), *burst]) == [(672, 674, 8, 4, 5, 1 / 672), (675, 676, 3, 3, 3, 8 / 672)]


def test_no_incident_without_history_companies_or_code(spark):
    early = [(671, "A", c) for c in "xyz"]
    few = [(700, "B", c) for c in "xyxyxy"]
    no_code = [(700, None, c) for c in "xyz"]
    assert incidents(spark, [(0, "A", "x"), *early, *few, *no_code]) == [] == incidents(spark, [])


def test_usual_volume_is_no_incident(spark):
    usual = [(hour, "A", "x") for hour in range(672)]
    assert incidents(spark, usual + [(672, "A", c) for c in "xyz"]) == []
    assert [r[2] for r in incidents(spark, usual + [(672, "A", c) for c in "xyzw"])] == [4]
