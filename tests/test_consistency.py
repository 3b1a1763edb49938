"""Composite queries against the queries they are built from, and against
plain Python over the same rows (sf0.01)."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from deskpulse.functions import vocab as V
from deskpulse.plans import jobs
from tests.helpers import same


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_executive_report_reuses_summary_and_issues(spark, sf001):
    rep = rows(jobs.executive_report(spark, sf001))[0]
    summ = rows(jobs.weekly_summary(spark, sf001))[0]
    assert all(same(rep[k], v) for k, v in summ.items())
    top = rows(jobs.top_issues(spark, sf001))[:5]
    assert [x["category"] for x in rep["top_issues"]] == [x["category"] for x in top]
    assert [x["ticket_count"] for x in rep["top_issues"]] == [x["ticket_count"] for x in top]
    want = [a for a, hit in [("SLA_BREACHES", rep["sla_breaches"] > 10),
                             ("LOW_CSAT", rep["avg_csat"] is not None and rep["avg_csat"] < 3.5),
                             ("CRITICAL_TICKETS", rep["critical_in_window"] > 5),
                             ("HIGH_CHURN_RISK", rep["high_risk_companies"] > 5)] if hit]
    assert rep["alerts"] == want


def test_period_comparison_current_equals_weekly_summary(spark, sf001):
    cmp_ = {r["metric"]: r for r in rows(jobs.period_comparison(spark, sf001))}
    summ = rows(jobs.weekly_summary(spark, sf001))[0]
    for k, v in summ.items():
        assert same(cmp_[k]["current_value"], None if v is None else float(v))
        if cmp_[k]["current_value"] is not None and cmp_[k]["previous_value"] is not None:
            assert same(cmp_[k]["difference"], cmp_[k]["current_value"] - cmp_[k]["previous_value"])


def test_company_overview_is_first_match_summary(spark, sf001):
    first = rows(jobs.get_company_id_by_name(spark, sf001))[0]["company_id"]
    over = rows(jobs.company_overview_by_name(spark, sf001))
    summ = [r for r in rows(jobs.get_company_tickets_summary(spark, sf001)) if r["company_id"] == first]
    assert over == summ


def test_churn_actions_follow_the_rules(spark, sf001):
    acts = rows(jobs.churn_actions(spark, sf001))
    watch = rows(jobs.churn_watchlist(spark, sf001))
    assert [a["company_id"] for a in acts] == [w["company_id"] for w in watch]
    for a in acts:
        s = float(a["churn_risk_score"])
        if s > 0.8 and a["complaints"] >= 2:
            want = V.ACTION_IMMEDIATE
        elif s > 0.7 and a["urgent_tickets"] >= 3:
            want = V.ACTION_URGENT
        elif s > 0.6 and a["avg_csat"] is not None and a["avg_csat"] < 3.0:
            want = V.ACTION_HIGH
        elif a["sla_breaches"] >= 2:
            want = V.ACTION_MEDIUM
        else:
            want = V.ACTION_MONITOR
        assert a["recommended_action"] == want


def test_risk_level_summary_from_flags(spark, sf001):
    flags = rows(jobs.churn_risk_flags(spark, sf001))
    got = {r["risk_level"]: r for r in rows(jobs.risk_level_summary(spark, sf001))}
    by = defaultdict(list)
    for f in flags:
        by[f["risk_level"]].append(f)
    for level, fs in by.items():
        g = got[level]
        assert g["company_count"] == len(fs)
        nps = [f["avg_nps"] for f in fs if f["avg_nps"] is not None]
        assert same(g["avg_nps"], sum(nps) / len(nps) if nps else None)
        assert g["companies_with_low_nps"] == sum(f["low_nps_flag"] for f in fs)


def test_value_distribution_shares(spark, sf001):
    t = jobs.tables(spark, sf001)
    vd = rows(jobs.value_distribution(spark, sf001))
    tickets = {r["ticket_id"]: r for r in rows(t.tickets.select("ticket_id", "status"))}
    want = Counter(r["status"] for r in tickets.values())
    got = {r["value"]: r["row_count"] for r in vd if r["table_name"] == "tickets" and r["column_name"] == "status"}
    assert got == dict(want)
    for key in {(r["table_name"], r["column_name"]) for r in vd}:
        total = sum(r["percentage"] for r in vd if (r["table_name"], r["column_name"]) == key)
        assert abs(total - 100) < 0.1


def test_correlations_against_numpy(spark, sf001):
    got = {(r["var_a"], r["var_b"]): r for r in rows(jobs.correlations(spark, sf001))}
    t = jobs.tables(spark, sf001)
    comp = {r["company_id"]: r["churn_risk_score"] for r in rows(t.companies)}
    per = defaultdict(lambda: [0, [], 0])
    for r in rows(t.tickets.dropDuplicates(["ticket_id"])):
        p = per[r["company_id"]]
        p[0] += 1
        if r["nps_score"] is not None:
            p[1].append(r["nps_score"])
        p[2] += r["category"] == "COMPLAINT"
    vals = {c: (None if s is None else float(s), per[c][0] if c in per else 0,
                (sum(per[c][1]) / len(per[c][1])) if c in per and per[c][1] else None,
                per[c][2] if c in per else 0) for c, s in comp.items()}
    names = ["churn_risk_score", "total_tickets", "avg_nps_score", "tickets_complaint"]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            pairs = [(v[i], v[j]) for v in vals.values() if v[i] is not None and v[j] is not None]
            assert got[(a, b)]["n"] == len(pairs)
            x, y = np.array(pairs).T
            want = float(np.corrcoef(x, y)[0, 1]) if len(pairs) > 1 and x.std() > 0 and y.std() > 0 else None
            assert same(got[(a, b)]["corr"], want, tol=1e-9)


def test_feature_summary_exact_parts_and_quartile_ranks(spark, sf001):
    data = rows(jobs.training_set_simple(spark, sf001))
    for r in rows(jobs.feature_summary(spark, sf001)):
        v = sorted(float(d[r["feature"]]) for d in data if d[r["feature"]] is not None)
        assert r["count"] == len(v) and same(r["min"], v[0]) and same(r["max"], v[-1])
        assert same(r["mean"], float(np.mean(v)), tol=1e-9)
        assert same(r["stddev"], float(np.std(v, ddof=1)), tol=1e-9)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact = max(1, math.ceil(q * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[key]]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(v) + 1


def test_masked_customers_show_no_personal_values(spark, sf001):
    t = jobs.tables(spark, sf001)
    src = {r["customer_id"]: r for r in rows(t.customers)}
    for m in rows(jobs.mask_customers(spark, sf001)):
        s = src[m["customer_id"]]
        for c in ("email", "phone"):
            if s[c]:
                assert m[c] != s[c]
        if s["ssn"]:
            assert m["person_tax_id"] != s["ssn"] and re.sub(r"\D", "", m["person_tax_id"]) == re.sub(r"\D", "", s["ssn"])[-4:]
        assert all(len(w) == 2 and w.endswith(".") for w in m["customer_name"].split(" ") if w)
