"""Data quality, profiling and privacy over the support tables.

Every check is a distributed aggregate (anti joins for orphans, grouped
counts for duplicate keys, conditional counts for missing fields); the
verdict is computed from the check rows, never collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if, mean_double, pct, ratio, with_scalars
from deskpulse.sources.tables import SUPPORT_TABLES, Tables

col = F.col

BLANK = r"(?U)^\s*$"


def _frames(t: Tables) -> dict[str, DataFrame]:
    return {"companies": t.companies, "customers": t.customers, "agents": t.agents, "tickets": t.tickets,
            "ticket_interactions": t.interactions}


def table_counts(t: Tables) -> DataFrame:
    """Stored row count of each support table, repeats included."""
    frames = _frames(t)
    parts = [frames[n].agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(n).alias("table_name"), "record_count")
             for n in SUPPORT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    vals = child.select(col(fk).alias("_v")).filter(col("_v").isNotNull()).distinct()
    return vals.join(parent.select(col(pk).alias("_v")), "_v", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _dups(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).filter(col("_c") > 1).agg(F.count(F.lit(1)).alias("n"))


CHECKS = ["orphan_customer_company", "orphan_ticket_company", "orphan_ticket_customer", "orphan_ticket_agent",
          "orphan_interaction_ticket", "dup_company_id", "dup_customer_id", "dup_agent_id", "dup_ticket_id",
          "dup_interaction_id", "missing_company_id", "missing_created_at", "missing_subject",
          "missing_description", "closed_before_created"]


def validate_support_data(t: Tables) -> DataFrame:
    """One row per check (failed_count, passed) and a final ``all_checks`` verdict."""
    c, cu, a, tk, m = t.companies, t.customers, t.agents, t.tickets, t.interactions
    results = {
        "orphan_customer_company": _orphans(cu, "company_id", c, "company_id"),
        "orphan_ticket_company": _orphans(tk, "company_id", c, "company_id"),
        "orphan_ticket_customer": _orphans(tk, "customer_id", cu, "customer_id"),
        "orphan_ticket_agent": _orphans(tk, "agent_id", a, "agent_id"),
        "orphan_interaction_ticket": _orphans(m, "ticket_id", tk, "ticket_id"),
    }
    for name, frame in (("company", c), ("customer", cu), ("agent", a), ("ticket", tk), ("interaction", m)):
        results[f"dup_{name}_id"] = _dups(frame, f"{name}_id")

    def blank(name: str) -> Column:
        return col(name).isNull() | col(name).cast("string").rlike(BLANK)

    once = tk.dropDuplicates(["ticket_id"])
    req = once.agg(
        count_if(blank("company_id")).alias("missing_company_id"),
        count_if(col("created_at").isNull()).alias("missing_created_at"),
        count_if(blank("subject")).alias("missing_subject"),
        count_if(blank("description")).alias("missing_description"),
        count_if(col("closed_at") < col("created_at")).alias("closed_before_created"),
    )
    parts = [df.select(F.lit(k).alias("check_name"), col("n").alias("failed_count")) for k, df in results.items()]
    parts.append(req.unpivot([], ["missing_company_id", "missing_created_at", "missing_subject", "missing_description",
                                  "closed_before_created"], "check_name", "failed_count"))
    checks = reduce(DataFrame.unionByName, parts)
    verdict = checks.agg(count_if(col("failed_count") > 0).alias("failed_count")).select(
        F.lit("all_checks").alias("check_name"), "failed_count")
    out = checks.unionByName(verdict)
    order = F.array_position(F.array(*[F.lit(x) for x in CHECKS + ["all_checks"]]), col("check_name"))
    return out.select("check_name", col("failed_count").cast("bigint").alias("failed_count"),
                      (col("failed_count") == 0).alias("passed")).orderBy(order)


PROFILED = [("tickets", "status"), ("tickets", "priority"), ("tickets", "category"), ("tickets", "channel"),
            ("tickets", "sentiment"), ("companies", "segment"), ("companies", "status"), ("agents", "team"),
            ("ticket_interactions", "author_type")]


def value_distribution(t: Tables, profiled=PROFILED) -> DataFrame:
    """Count and share of each value of the main categorical columns."""
    frames = {"tickets": t.tickets_once(), "companies": t.companies, "agents": t.agents,
              "ticket_interactions": t.interactions_once(columns=["author_type"])}
    parts = []
    for table in dict.fromkeys(n for n, _ in profiled):
        cols = [c for n, c in profiled if n == table]
        long = frames[table].select(*[col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "value")
        g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(g.withColumn("table_name", F.lit(table)))
    out = reduce(DataFrame.unionByName, parts)
    total = F.sum("row_count").over(Window.partitionBy("table_name", "column_name"))
    return out.select("table_name", "column_name", "value", "row_count",
                      pct(col("row_count"), total).alias("percentage")).orderBy(
        "table_name", "column_name", col("row_count").desc(), col("value").asc_nulls_last())


def dataset_profile(t: Tables) -> DataFrame:
    """One row of headline statistics over all dates."""
    tk = t.tickets_once()
    a = tk.agg(
        F.count(F.lit(1)).alias("tickets"),
        count_if(V.is_resolved()).alias("resolved_tickets"),
        F.sum(F.when(V.is_resolved(), col("resolution_time_hours"))).alias("_res_sum"),
        mean_double(col("csat_score")).alias("avg_csat"),
        mean_double(col("nps_score"), integral=True).alias("avg_nps"),
        count_if(col("sla_breached")).alias("_breached"),
        count_if(col("agent_id").isNotNull()).alias("assigned_tickets"),
        count_if(col("agent_id").isNull()).alias("unassigned_tickets"),
    )
    comp = t.companies.agg(F.count(F.lit(1)).alias("companies"),
                           count_if(col("churn_risk_score") > 0.6).alias("risky_companies"))
    msgs = (t.interactions_once(columns=["ticket_id"]).join(tk.select("ticket_id"), "ticket_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("messages")))
    row = with_scalars(with_scalars(a, comp), msgs)
    return row.select(
        "tickets", "resolved_tickets",
        F.try_divide(col("_res_sum").cast("double"), col("resolved_tickets").cast("double")).alias("avg_resolution_hours"),
        "avg_csat", "avg_nps", ratio(col("_breached") * 100, col("tickets")).alias("breach_rate_pct"),
        "companies", "risky_companies", "assigned_tickets", "unassigned_tickets", "messages",
        ratio(col("messages"), col("tickets")).alias("messages_per_ticket"))


# --- privacy ------------------------------------------------------------------------

# A digit that still has at least four digits after it.
DIGIT_BEFORE_LAST_FOUR = r"\d(?=(?:\D*\d){4})"


def mask_digits(c: Column) -> Column:
    """Every digit except the last four becomes '*'; other characters stay."""
    return F.regexp_replace(c, DIGIT_BEFORE_LAST_FOUR, "*")


def mask_email(c: Column) -> Column:
    """First character of the part before the last '@', '***', then '@' and
    the rest; a value without '@' becomes '***'."""
    domain = F.substring_index(c, "@", -1)
    first = F.left(F.left(c, F.length(c) - F.length(domain) - 1), F.lit(1))
    return F.when(c.isNull(), None).when(F.instr(c, "@") == 0, F.lit("***")).otherwise(
        F.concat(first, F.lit("***@"), domain))


def mask_name(c: Column) -> Column:
    """Initials: each space-separated word as its first character and '.'."""
    words = F.filter(F.split(c, " "), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.concat(F.substring(w, 1, 1), F.lit("."))), " ")


def mask_customers(customers: DataFrame) -> DataFrame:
    """Masked copy of the customer table; keys, role and dates stay usable."""
    return customers.select(
        "customer_id", "company_id", mask_name(col("customer_name")).alias("customer_name"),
        mask_email(col("email")).alias("email"), mask_digits(col("ssn")).alias("person_tax_id"),
        F.year("birth_date").alias("birth_year"), mask_digits(col("phone")).alias("phone"), "role", "created_at")
