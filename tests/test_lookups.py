"""Lookups of one entity: SQL functions, Python calls and all-entities runs agree."""

from __future__ import annotations

import os
import re

import pytest
from deskpulse.plans import jobs

AS_OF = "2026-01-15 12:00:00"


def test_published_functions_return_the_rows_of_the_lookups(spark, sf001):
    found = {r["function_name"]: (r["all_rows"], r["example_rows"]) for r in jobs.publish_sql_functions(spark, sf001).collect()}
    assert len(found) == 9
    for name, (every, example) in found.items():
        if name != "get_company_id_by_name":
            assert every == getattr(jobs, name)(spark, sf001).count() > example >= 0
    assert found["get_company_id_by_name"] == (jobs.tables(spark, sf001).companies.count(), jobs.get_company_id_by_name(spark, sf001).count())
    assert spark.sql("SELECT * FROM get_company_info('no such id')").isEmpty()


@pytest.mark.parametrize("job", [jobs.get_ticket_by_id, jobs.get_company_all_tickets])
def test_repeats_are_removed_without_moving_texts(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [interaction_id#" in plan
    assert not re.search(r"Aggregate \[[^\]]*\bmessage#", plan)
