"""Monthly company features as they stood at past dates, all from one pass over the tickets.

Every start, end and look-back date of the snapshots cuts time into slots. Tickets and
customers are summed per company and slot once; each snapshot then adds up the slots
before it. Twelve snapshots so cost one scan, and a company's tickets shrink to a few rows
before any snapshot is built.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.functions.stats import count_if
from deskpulse.operators.features import label_of
from deskpulse.sources.tables import Tables

col = F.col

#: Companies whose snapshots one task builds, each with a row per date in memory.
COMPANIES_PER_TASK = 20_000


def month_starts(as_of: datetime, months: int = 12) -> list[datetime]:
    """The first instants of the latest months up to `as_of`, oldest first."""
    last = as_of.year * 12 + as_of.month - 1
    return [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in range(last - months + 1, last + 1)]


def monthly_snapshots(t: Tables, dates: list[datetime]) -> DataFrame:
    """One row per date and company that existed then. Later rows change nothing: a ticket
    counts from its creation, its outcome (closing, breach, ratings) from its end."""
    cuts = sorted({d - timedelta(days=n) for d in dates for n in (0, 30, 90)})

    def slot(at: Column) -> Column:
        """How many cuts have passed at an instant; 0 without one."""
        return F.coalesce(sum((at >= V.ts(cut)).cast("int") for cut in cuts), F.lit(0))

    tickets = t.tickets_once(columns=["company_id", "created_at", "closed_at", "category", "sla_breached", "csat_score", "nps_score"])
    created = F.struct(slot(col("created_at")).alias("slot"), F.lit(True).alias("created"))
    ended = F.when(col("closed_at").isNotNull(), F.struct(
        slot(F.greatest("created_at", "closed_at")).alias("slot"), F.lit(False).alias("created")))
    is_new, is_end = col("e.created"), ~col("e.created")
    per_slot = (tickets.withColumn("e", F.explode(F.array_compact(F.array(created, ended)))).groupBy("company_id", "e.slot").agg(
        count_if(is_new).alias("tickets"), count_if(is_new & V.is_complaint()).alias("complaints"),
        F.max(F.when(is_new, F.to_date("created_at"))).alias("latest"), count_if(is_end).alias("closed"),
        count_if(is_end & col("sla_breached")).alias("breached"),
        F.sum(F.when(is_end, col("csat_score"))).alias("csat"), F.count(F.when(is_end, col("csat_score"))).alias("csat_n"),
        F.sum(F.when(is_end, col("nps_score"))).alias("nps"), F.count(F.when(is_end, col("nps_score"))).alias("nps_n")))
    customers = (t.customers_once(columns=["company_id", "created_at"]).groupBy("company_id", slot(col("created_at")).alias("slot"))
                 .agg(F.count(F.lit(1)).alias("customers")))
    snapshot = F.explode(F.array(*[F.struct(F.lit(d.date()).alias("date"), *[
        F.lit(cuts.index(d - timedelta(days=n)) + 1).alias(name) for name, n in (("end", 0), ("last_30", 30), ("last_90", 90))])
        for d in dates]))
    recent = {n: F.coalesce(F.sum(F.when(col("slot") >= col(f"s.last_{n}"), col("tickets"))), F.lit(0)) for n in (30, 90)}

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    # dates multiply the rows of a task, so its companies are limited, not the bytes it reads
    tasks = t.companies.count() // COMPANIES_PER_TASK + 1
    found = (per_slot.unionByName(customers, allowMissingColumns=True).repartition(tasks, "company_id").withColumn("s", snapshot)
             .filter(col("slot") < col("s.end")).groupBy("company_id", col("s.date").alias("snapshot_date")).agg(
        total("tickets").alias("total_tickets"), recent[30].alias("tickets_last_30_days"), recent[90].alias("tickets_last_90_days"),
        total("complaints").alias("tickets_complaint"), F.max("latest").alias("latest"), total("closed").alias("tickets_closed"),
        total("breached").alias("tickets_sla_breached"),
        F.try_divide(F.sum("csat"), F.sum("csat_n")).cast("double").alias("avg_csat_score"),
        F.try_divide(F.sum("nps").cast("double"), F.sum("nps_n")).alias("avg_nps_score"), total("customers").alias("total_customers")))
    existing = [F.when(col("created_at").isNull() | (col("created_at") < V.ts(d)), F.lit(d.date())) for d in dates]
    companies = t.companies.select("company_id", "created_at").repartition(tasks, "company_id").select("company_id", F.explode(F.array_compact(F.array(*existing))).alias("snapshot_date"))
    counts = ["total_tickets", "tickets_last_30_days", "tickets_last_90_days", "tickets_complaint", "tickets_closed",
              "tickets_sla_breached", "total_customers"]
    return companies.join(found, ["company_id", "snapshot_date"], "left").fillna(0, counts).select(
        "snapshot_date", "company_id", *counts[:4], F.date_diff("snapshot_date", "latest").alias("days_since_last_ticket"),
        *counts[4:6], "avg_csat_score", "avg_nps_score", "total_customers")


def store_snapshots(snapshots: DataFrame, store: str) -> DataFrame:
    """Write snapshots into a store with one folder per date. Dates written before are
    replaced, others stay. Returns the stored table."""
    (snapshots.repartition("snapshot_date", F.pmod(F.xxhash64("company_id"), F.lit(8))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(store))
    return snapshots.sparkSession.read.parquet(store).select(*snapshots.columns)


def labelled_snapshot(snapshots: DataFrame, companies: DataFrame, at: datetime) -> DataFrame:
    """The rows of one date with the churn label of each scored company."""
    labels = companies.select("company_id", label_of(col("churn_risk_score")).alias("label")).filter(col("label").isNotNull())
    return snapshots.filter(col("snapshot_date") == F.lit(at.date())).join(labels, "company_id")
