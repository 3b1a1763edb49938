"""Properties: partitioning does not change results; rounding is exact half up."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.functions.stats import mean_rounded, pct
from deskpulse.operators import features as FE
from deskpulse.operators import reports as R
from deskpulse.plans import jobs
from deskpulse.sources.tables import Tables
from tests.helpers import same


def _shuffled(t: Tables, n: int) -> Tables:
    return Tables(t.companies.repartition(n), t.customers.repartition(n), t.agents.repartition(n),
                  t.tickets.repartition(n), t.interactions.repartition(n), t.lexicon)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = jobs.tables(spark, sf001)
    s = _shuffled(t, 5)
    as_of = "2026-01-15 12:00:00"
    for op in (R.weekly_summary, R.churn_watchlist, R.segment_patterns, R.repeat_issues):
        assert op(t, as_of).collect() == op(s, as_of).collect()
    a = FE.company_features(t, as_of).orderBy("company_id").collect()
    b = FE.company_features(s, as_of).orderBy("company_id").collect()
    assert len(a) == len(b)
    # Sums of doubles (e.g. a standard deviation) may differ in the last bits
    # with summation order; every other value must be equal.
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float) or isinstance(y[k], float):
                assert same(x[k], y[k], tol=1e-12), k
            else:
                assert x[k] == y[k], k


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=100, max_value=500), min_size=1, max_size=40), st.integers(0, 3))
def test_mean_rounds_half_up_exactly(spark, cents, extra_nulls):
    values = [Decimal(c) / 100 for c in cents]
    rows = [(v,) for v in values] + [(None,)] * extra_nulls
    df = spark.createDataFrame(rows, "v decimal(3,2)")
    got = df.agg(mean_rounded(F.col("v"), 2).alias("m")).first().m
    want = float((sum(values) / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 10_000))
def test_percentage_rounds_half_up_exactly(spark, part, whole):
    got = spark.range(1).select(pct(F.lit(part), F.lit(whole)).alias("p")).first().p
    want = float((Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want
