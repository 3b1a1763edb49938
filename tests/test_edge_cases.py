"""Hand-built tables with odd rows: repeats, NULLs, ties and boundaries.

All names, ids, texts and numbers here are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from deskpulse.operators import entities as L
from deskpulse.operators import features as FE
from deskpulse.operators import model as M
from deskpulse.operators import quality as Q
from deskpulse.operators import questions as QN
from deskpulse.operators import reports as R
from deskpulse.sources import csv_io as CSV
from deskpulse.sources.tables import Tables

AS_OF = datetime(2026, 1, 15, 12, 0, 0)

TICKET_SCHEMA = ("ticket_id string, company_id string, customer_id string, agent_id string, created_at timestamp, "
                 "updated_at timestamp, closed_at timestamp, status string, priority string, category string, "
                 "subcategory string, channel string, subject string, description string, tags array<string>, "
                 "resolution_time_hours decimal(10,2), first_response_time_minutes int, sla_breached boolean, "
                 "nps_score int, csat_score decimal(3,2), sentiment string, escalated boolean, reopened_count int, "
                 "related_ticket_ids array<string>")
MSG_SCHEMA = ("interaction_id string, ticket_id string, interaction_timestamp timestamp, author_type string, "
              "author_id string, author_name string, message string, interaction_type string, channel string, "
              "attachments array<string>")
COMPANY_SCHEMA = ("company_id string, company_name string, tax_id string, segment string, company_size string, "
                  "contract_start_date date, monthly_transaction_volume decimal(15,2), status string, "
                  "churn_risk_score decimal(3,2), created_at timestamp")


def ticket(tid, company="C1", customer="U1", agent="A1", created=AS_OF - timedelta(days=1), status="CLOSED",
           priority="LOW", category="TECHNICAL", sub="CONNECTION_ERROR", hours=None, resp=None, breached=None,
           nps=None, csat=None, sentiment=None, escalated=None, reopened=None, subject="s", tags=None):
    return (tid, company, customer, agent, created, created, None, status, priority, category, sub, "EMAIL",
            subject, "d", tags, None if hours is None else Decimal(str(hours)), resp, breached, nps,
            None if csat is None else Decimal(str(csat)), sentiment, escalated, reopened, [])


def msg(iid, tid, ts, author="CUSTOMER", text="hello", itype="COMMENT"):
    return (iid, tid, ts, author, None, author.title(), text, itype, "EMAIL", [])


def bundle(spark, tickets, msgs=(), companies=None, customers=None, agents=None):
    companies = companies or [("C1", "Acme Market", "11-1111111", "RETAIL", "SMALL", None, Decimal("10.00"),
                               "ACTIVE", Decimal("0.80"), AS_OF)]
    customers = customers or [("U1", "C1", "Ann Lee", "ann@x.example", "123-45-6789", None, "+1-555-000-1234",
                               "OWNER", AS_OF)]
    agents = agents or [("A1", "Bo", "bo@x.example", "L1_SUPPORT", "GENERAL", None, Decimal("4.50"), 10, "ACTIVE", AS_OF)]
    return Tables(
        companies=spark.createDataFrame(companies, COMPANY_SCHEMA),
        customers=spark.createDataFrame(customers, "customer_id string, company_id string, customer_name string, "
                                                   "email string, ssn string, birth_date date, phone string, "
                                                   "role string, created_at timestamp"),
        agents=spark.createDataFrame(agents, "agent_id string, agent_name string, email string, team string, "
                                             "specialization string, hire_date date, avg_csat decimal(3,2), "
                                             "tickets_resolved int, status string, created_at timestamp"),
        tickets=spark.createDataFrame(list(tickets), TICKET_SCHEMA),
        interactions=spark.createDataFrame(list(msgs), MSG_SCHEMA),
        lexicon=spark.createDataFrame([("good", "en", 2), ("bad", "en", -2), ("ruim", "pt", -3), ("good", "pt", 1)],
                                      "term string, lang string, polarity int"),
    )


def test_weekly_summary_counts_repeats_once_and_rounds_half_up(spark):
    rows = [ticket("T1", csat=2.67, nps=7, status="CLOSED", hours=1.005),
            ticket("T1", csat=2.67, nps=7, status="CLOSED", hours=1.005),   # exact repeat
            ticket("T2", csat=2.68, nps=8, status="OPEN", hours=None),
            ticket("T3", created=AS_OF - timedelta(days=8), csat=1.0)]      # outside D(7)
    r = R.weekly_summary(bundle(spark, rows), AS_OF).first()
    assert r.total_tickets == 2 and r.open_tickets == 1 and r.closed_tickets == 1
    assert r.avg_csat == 2.68            # 2.675 rounds half up
    assert r.avg_nps == 7.5
    assert r.avg_resolution_hours == 1.01  # 1.005 exactly, half up


def test_empty_window_still_gives_one_row(spark):
    r = R.weekly_summary(bundle(spark, [ticket("T1", created=AS_OF - timedelta(days=30))]), AS_OF).collect()
    assert len(r) == 1 and r[0].total_tickets == 0 and r[0].avg_csat is None
    assert R.executive_snapshot(bundle(spark, [ticket("T1", created=AS_OF - timedelta(days=30))]), AS_OF).count() == 0


def test_day_and_instant_windows_differ(spark):
    # 30 days before midnight vs 30 days before the instant: a ticket at 06:00 on the cut day.
    between = datetime(2025, 12, 16, 6, 0, 0)
    b = bundle(spark, [ticket("T1", created=between, priority="CRITICAL")])
    assert R.recent_ticket_activity(b, AS_OF).first().tickets_last_30_days == 1     # D(30) includes it
    assert L.get_company_info(b, "C1", AS_OF).first().tickets_last_30d == 0         # T(30) excludes it


def test_nps_classes_and_out_of_range(spark):
    rows = [ticket(f"T{i}", nps=n) for i, n in enumerate([0, 6, 7, 8, 9, 10, 11, None])]
    got = {r.nps_category: (r.response_count, r.percentage) for r in R.nps_distribution(bundle(spark, rows), AS_OF).collect()}
    assert got == {"Promoter (9-10)": (2, 33.33), "Passive (7-8)": (2, 33.33), "Detractor (0-6)": (2, 33.33)}
    nps = R.net_promoter_score(bundle(spark, rows), AS_OF).first()
    assert (nps.responses, nps.promoters, nps.detractors, nps.nps) == (6, 2, 2, 0.0)


def test_severity_order_and_null_breach_flags(spark):
    rows = [ticket("T1", priority="LOW", status="RESOLVED", breached=None, hours=2),
            ticket("T2", priority="MEDIUM", status="RESOLVED", breached=False, hours=3),
            ticket("T3", priority="CRITICAL", status="RESOLVED", breached=True, hours=9),
            ticket("T4", priority="URGENT", status="RESOLVED", breached=True, hours=1)]
    out = R.sla_compliance(bundle(spark, rows), AS_OF).collect()
    assert [r.priority for r in out] == ["CRITICAL", "MEDIUM", "LOW", "URGENT"]
    low = out[2]
    assert (low.sla_breached, low.sla_met, low.sla_compliance_pct) == (0, 0, 0.0)
    assert out[3].sla_target_hours is None


def test_segment_weighted_average(spark):
    comps = [("C1", "a", "x", "RETAIL", "SMALL", None, None, "ACTIVE", Decimal("0.1"), AS_OF),
             ("C2", "b", "y", "RETAIL", "SMALL", None, None, "ACTIVE", Decimal("0.1"), AS_OF)]
    rows = [ticket("T1", company="C1")] + [ticket(f"T{i}", company="C2", category="COMPLAINT") for i in (2, 3, 4)]
    r = R.segment_patterns(bundle(spark, rows, companies=comps), AS_OF).first()
    assert (r.total_tickets, r.avg_tickets_per_company, r.ticket_weighted_avg) == (4, 2.0, 2.5)
    assert r.main_categories == "COMPLAINT, TECHNICAL"


def test_repeat_issues_against_brute_force(spark):
    random.seed(3)
    rows, raw = [], []
    for i in range(60):
        c = random.choice(["C1", "C2"])
        sub = random.choice(["A", "B", None])
        created = AS_OF - timedelta(days=random.randint(0, 150), minutes=random.randint(0, 3) * 0)
        rows.append(ticket(f"T{i:03d}", company=c, sub=sub, created=created, hours=random.choice([None, 1, 2])))
        raw.append((f"T{i:03d}", c, sub, created))
    rows.append(rows[0])  # exact repeat
    got = {(r.company_id, r.subcategory): (r.occurrences, r.repeat_count)
           for r in R.repeat_issues(bundle(spark, rows), AS_OF).collect()}
    cut = AS_OF - timedelta(days=90)
    want = {}
    for key in {(c, s) for _, c, s, _ in raw}:
        inwin = [x for x in raw if (x[1], x[2]) == key and x[3] >= cut]
        if len(inwin) >= 3:
            reps = sum(1 for x in inwin if key[1] is not None and any(
                y[3] < x[3] for y in raw if (y[1], y[2]) == key))
            want[key] = (len(inwin), reps)
    assert got == want


def test_mask_customers_hides_personal_data(spark):
    cust = [("U1", "C1", "Ann  Maria Lee", "ann.lee@mail.example", "123-45-6789", datetime(1990, 5, 1).date(),
             "+1 (555) 010-1234", "OWNER", AS_OF),
            ("U2", "C1", "Bo", "no-at-sign", None, None, None, None, AS_OF)]
    b = bundle(spark, [ticket("T1")], customers=cust)
    got = {r.customer_id: r for r in Q.mask_customers(b.customers).collect()}
    assert got["U1"].customer_name == "A. M. L."
    assert got["U1"].email == "a***@mail.example"
    assert got["U1"].person_tax_id == "***-**-6789"
    assert got["U1"].phone == "+* (***) ***-1234"
    assert got["U1"].birth_year == 1990
    assert got["U2"].email == "***" and got["U2"].person_tax_id is None


def test_ingest_typing_quarantine_and_rerun(spark, tmp_path):
    cols = CSV.TICKET_COLUMNS
    good = dict.fromkeys(cols, "")
    good.update(ticket_id="T1", company_id="C1", customer_id="U1", created_at="2026-01-10 08:00:00", status="OPEN",
                priority="high", category="TECHNICAL", channel="EMAIL", subject="Hi, \"quoted\"\nline",
                description="d", tags="A|B", resolution_time_hours="1.50", sla_breached="true", escalated="FALSE",
                nps_score="n/a", csat_score="4,5")
    bad = dict(good, ticket_id="T2", created_at="2026/01/10 08:00")
    rows = [tuple(r[c] for c in cols) + ("f1.csv", i + 2) for i, r in enumerate([good, bad])]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols) + ", source_file string, line_number int")
    out = CSV.ingest_ticket_files(raw, str(tmp_path / "ingest")).collect()
    assert [r.ticket_id for r in out] == ["T1"]
    r = out[0]
    assert r.priority == "high" and r.tags == ["A", "B"] and r.related_ticket_ids == []
    assert r.sla_breached is None and r.escalated is False and r.nps_score is None and r.csat_score is None
    assert r.resolution_time_hours == Decimal("1.50") and r.created_at == datetime(2026, 1, 10, 8, 0)
    q = spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).collect()
    assert [(x.ticket_id, x.line_number) for x in q] == [("T2", 3)] and "created_at" in q[0].reason
    assert CSV.ingest_ticket_files(raw, str(tmp_path / "ingest")).count() == 0


def test_export_then_ingest_round_trip(spark, tmp_path):
    rows = [ticket("T1", hours=3.5, csat=4.0, nps=9, breached=True, escalated=False, tags=["X", "Y"],
                   subject='comma, "quote" and\nnewline'),
            ticket("T2", agent=None, tags=[], subject="  padded  ")]
    b = bundle(spark, rows)
    CSV.export_csv(b.tickets, str(tmp_path / "csv"))
    raw = CSV.read_ticket_csv(spark, str(tmp_path / "csv")).withColumn("line_number", F.lit(0))
    back = {r.ticket_id: r for r in CSV.type_ticket_rows(raw).collect()}
    src = {r.ticket_id: r for r in b.tickets.collect()}
    for tid in src:
        for c in CSV.TICKET_COLUMNS:
            want = src[tid][c]
            if c in CSV.ARRAY_COLUMNS:
                want = want or []
            assert back[tid][c] == want, (tid, c, back[tid][c], want)


def test_stratified_split_exact_and_stable(spark):
    df = spark.createDataFrame([(f"K{i:05d}", int(i % 7 == 0)) for i in range(2000)], "company_id string, label int")
    s1 = {r.company_id: r.split for r in M.stratified_split(df).collect()}
    for lab in (0, 1):
        n = sum(1 for i in range(2000) if int(i % 7 == 0) == lab)
        k = sum(1 for i in range(2000) if int(i % 7 == 0) == lab and s1[f"K{i:05d}"] == "test")
        assert k == math.floor(0.2 * n + 0.5)
    s2 = {r.company_id: r.split for r in M.stratified_split(df.repartition(5)).collect()}
    assert s1 == s2


def scored_frame(spark, seed=1, n=300):
    random.seed(seed)
    rows = [(f"K{i}", random.randint(0, 1), round(random.random(), 2)) for i in range(n)]
    rows = [(k, y, p, int(p > 0.5)) for k, y, p in rows]
    return rows, spark.createDataFrame(rows, "company_id string, label int, probability double, prediction int")


def test_roc_auc_matches_pairwise_count(spark):
    rows, df = scored_frame(spark)
    pos = [p for _, y, p, _ in rows if y == 1]
    neg = [p for _, y, p, _ in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    roc = M.roc_curve(df).collect()
    assert all(abs(r.auc - want) < 1e-12 for r in roc)
    t = roc[len(roc) // 2].threshold
    assert abs(roc[len(roc) // 2].tpr - sum(p >= t for p in pos) / len(pos)) < 1e-12


def test_classification_report_and_confusion(spark):
    rows, df = scored_frame(spark, seed=2)
    cm = {(r.label, r.prediction): r.companies for r in M.confusion_matrix(df).collect()}
    assert cm == dict(Counter((y, pr) for _, y, _, pr in rows)) | {k: 0 for k in
                                                                  [(0, 0), (0, 1), (1, 0), (1, 1)] if k not in cm}
    rep = {r.class_label: r for r in M.classification_report(df).collect()}
    tp = cm[(1, 1)]
    assert abs(rep["1"].precision - tp / (tp + cm[(0, 1)])) < 1e-12
    assert abs(rep["accuracy"].f1_score - (tp + cm[(0, 0)]) / len(rows)) < 1e-12


def test_probability_histogram_covers_all(spark):
    rows, df = scored_frame(spark, seed=4)
    h = M.probability_histogram(df).collect()
    assert len(h) == 30 and sum(r.companies for r in h) == len(rows)


def test_customer_journey_against_python(spark):
    rows = [ticket("T1", created=AS_OF - timedelta(days=3)), ticket("T2", created=AS_OF - timedelta(days=1))]
    msgs = [msg("M1", "T1", AS_OF - timedelta(days=3)), msg("M2", "T1", AS_OF - timedelta(days=2, hours=1)),
            msg("M3", "T2", AS_OF - timedelta(hours=20)), msg("M3", "T2", AS_OF - timedelta(hours=20))]
    got = [(r.seq, r.event_id, r.gap_hours) for r in QN.customer_journey(bundle(spark, rows, msgs)).collect()]
    assert got == [(1, "T1", None), (2, "M1", 0.0), (3, "M2", 23.0), (4, "T2", 25.0), (5, "M3", 4.0)]


def test_validate_flags_dirty_rows(spark):
    rows = [ticket("T1"), ticket("T1"), ticket("T2", company="NOPE", subject="   "),
            (ticket("T3")[:6] + (AS_OF - timedelta(days=5),) + ticket("T3")[7:])]
    res = {r.check_name: r.failed_count for r in Q.validate_support_data(bundle(spark, rows)).collect()}
    assert res["dup_ticket_id"] == 1 and res["orphan_ticket_company"] == 1 and res["missing_subject"] == 1
    assert res["closed_before_created"] == 1 and res["all_checks"] == 4


def test_correlations_against_python(spark):
    random.seed(9)
    comps = [(f"C{i}", "n", "t", "RETAIL", "SMALL", None, None, "ACTIVE",
              Decimal(str(round(random.random(), 2))), AS_OF) for i in range(20)]
    rows = [ticket(f"T{j}", company=f"C{random.randint(0, 19)}", nps=random.choice([None, 3, 8]),
                   category=random.choice(["COMPLAINT", "TECHNICAL"])) for j in range(80)]
    got = {(r.var_a, r.var_b): (r.n, r.corr) for r in FE.correlations(bundle(spark, rows, companies=comps)).collect()}
    assert len(got) == 16
    n, c = got[("churn_risk_score", "total_tickets")]
    assert n == 20 and c == pytest.approx(got[("total_tickets", "churn_risk_score")][1])
    assert got[("total_tickets", "total_tickets")][1] == 1.0


def test_plans_push_filters_and_avoid_cartesian_products(spark, sf001):
    from deskpulse.plans import jobs
    plan = jobs.churn_watchlist(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    text = jobs.weekly_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "created_at" in text
    phys = jobs.weekly_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in phys or "PushedFilters" in phys


def test_daily_briefing_lists_are_bounded_and_ordered(spark):
    rows = [ticket(f"T{i}", status="OPEN", priority="CRITICAL", created=AS_OF - timedelta(hours=i)) for i in range(8)]
    r = R.daily_briefing(bundle(spark, rows), AS_OF).first()
    assert r.critical_open == 8
    assert [x.ticket_id for x in r.oldest_critical] == ["T7", "T6", "T5", "T4", "T3"]
    assert r.oldest_critical[0].hours_open == 7
    assert r.summary.total_tickets == 8 and len(r.riskiest_companies) == 1
