"""Monthly snapshots are built for a limited number of companies at a time."""

from __future__ import annotations

from datetime import datetime, timezone

from deskpulse.operators import snapshots as SN
from deskpulse.sources.tables import read_tables


def test_companies_of_a_task_are_limited(spark, sf001, monkeypatch):
    t, dates = read_tables(spark, sf001), SN.month_starts(datetime(2026, 1, 15, tzinfo=timezone.utc))
    whole = SN.monthly_snapshots(t, dates)
    monkeypatch.setattr(SN, "COMPANIES_PER_TASK", 20)
    parts = SN.monthly_snapshots(t, dates)
    tasks = t.companies.count() // 20 + 1
    assert tasks > 8
    # both the sums and the companies they are joined with
    assert parts._jdf.queryExecution().executedPlan().toString().count(f", {tasks}), REPARTITION_BY_NUM") >= 2
    assert parts.count() == whole.count() and parts.exceptAll(whole).isEmpty()
