"""Storing the support tables and published results.

Tables are Parquet folders.  Column comments and PII tags travel in the
Spark schema's field metadata (``comment``, ``pii``), which Parquet keeps.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.stats import with_scalars
from deskpulse.sources.layout import z_ordered
from deskpulse.sources.tables import SUPPORT_TABLES, Tables

col = F.col

# Load order: parents before children.
LOAD_ORDER = ("companies", "agents", "customers", "tickets", "ticket_interactions")

# Personal data per table.
PII_COLUMNS = {
    "companies": ["tax_id"],
    "customers": ["customer_name", "email", "ssn", "birth_date", "phone"],
}

# Column comments: what each stored column holds.
COMMENTS = {
    "company_id": "company key", "company_name": "registered company name", "tax_id": "company tax id",
    "segment": "business segment", "company_size": "size band", "contract_start_date": "contract start",
    "monthly_transaction_volume": "monthly card volume", "status": "current status",
    "churn_risk_score": "churn risk score 0-1", "created_at": "row creation time (UTC)",
    "customer_id": "customer key", "customer_name": "customer full name", "email": "e-mail address",
    "ssn": "personal tax id", "birth_date": "date of birth", "phone": "phone number", "role": "role at company",
    "agent_id": "agent key", "agent_name": "agent full name", "team": "support team",
    "specialization": "agent specialization", "hire_date": "hire date", "avg_csat": "stored mean CSAT",
    "tickets_resolved": "stored resolved count", "ticket_id": "ticket key", "updated_at": "last change (UTC)",
    "closed_at": "resolution time (UTC)", "priority": "priority", "category": "issue category",
    "subcategory": "issue code", "channel": "contact channel", "subject": "ticket subject",
    "description": "ticket description", "tags": "ticket tags", "resolution_time_hours": "hours to resolve",
    "first_response_time_minutes": "minutes to first response", "sla_breached": "SLA target missed",
    "nps_score": "net promoter rating 0-10", "csat_score": "satisfaction rating 1-5",
    "sentiment": "ticket sentiment", "escalated": "escalated flag", "reopened_count": "times reopened",
    "related_ticket_ids": "related tickets", "interaction_id": "message key",
    "interaction_timestamp": "message time (UTC)", "author_type": "CUSTOMER, AGENT or SYSTEM",
    "author_id": "customer or agent id", "author_name": "author display name", "message": "message text",
    "interaction_type": "message type", "attachments": "attachment names",
}


def annotate(df: DataFrame, table: str) -> DataFrame:
    """Attach comment and PII metadata to every column."""
    pii = set(PII_COLUMNS.get(table, []))
    return df.select(*[col(c).alias(c, metadata={"comment": COMMENTS.get(c, c), "pii": c in pii})
                       for c in df.columns])


def load_support_tables(t: Tables, root: str, mode: str = "overwrite") -> DataFrame:
    """Store the five tables under ``root`` (parents first) and report the
    stored row counts.  ``overwrite`` replaces, ``append`` adds rows."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    frames = {"companies": t.companies, "customers": t.customers, "agents": t.agents, "tickets": t.tickets,
              "ticket_interactions": t.interactions}
    spark = t.companies.sparkSession
    for name in LOAD_ORDER:
        annotate(frames[name], name).write.mode(mode).parquet(os.path.join(root, name))
    parts = [spark.read.parquet(os.path.join(root, n)).agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(n).alias("table_name"), "record_count") for n in SUPPORT_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Filter columns per table: files are laid out so that a filter on any of them
# skips most files by their minimum and maximum.
CLUSTER_KEYS = {
    "companies": ["company_id", "status"],
    "customers": ["company_id", "customer_id"],
    "agents": ["agent_id", "team"],
    "tickets": ["created_at", "status", "priority", "company_id"],
    "ticket_interactions": ["ticket_id", "interaction_timestamp"],
}


def cluster_tables(t: Tables, root: str, partitions: Optional[int] = None) -> DataFrame:
    """Rewrite each table in Z-order of its filter columns, in ``partitions``
    files or in files sized by bytes, then report rows before and after plus
    per-column statistics."""
    frames = {"companies": t.companies, "customers": t.customers, "agents": t.agents, "tickets": t.tickets,
              "ticket_interactions": t.interactions}
    spark = t.companies.sparkSession
    reports = []
    for name, keys in CLUSTER_KEYS.items():
        df = frames[name]
        target = os.path.join(root, name)
        z_ordered(df, keys, partitions).write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target)
        scalar = [f.name for f in stored.schema.fields if f.dataType.simpleString() in (
            "string", "int", "bigint", "date", "timestamp", "boolean") or f.dataType.simpleString().startswith("decimal")]
        stats = stored.agg(F.count(F.lit(1)).alias("rows_after"),
                           *[F.count(col(c)).alias(f"nn_{c}") for c in scalar],
                           *[F.approx_count_distinct(c).alias(f"nd_{c}") for c in scalar])
        before = df.agg(F.count(F.lit(1)).alias("rows_before"))
        cols = F.array(*[F.struct(F.lit(c).alias("column_name"), (col("rows_after") - col(f"nn_{c}")).alias("null_count"),
                                  col(f"nd_{c}").alias("approx_distinct")) for c in scalar])
        rep = with_scalars(stats, before).select(F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("cluster_keys"),
                                             "rows_before", "rows_after", F.explode(cols).alias("s")).select(
            "table_name", "cluster_keys", "rows_before", "rows_after", "s.*")
        reports.append(rep)
    return reduce(DataFrame.unionByName, reports)


def publish(df: DataFrame, root: str, name: str, mode: str = "overwrite", stamp=None) -> DataFrame:
    """Save a result as a table folder, optionally stamped with ``analysis_date``;
    ``overwrite`` replaces rows and schema.  Returns the stored table."""
    if stamp is not None:
        df = df.withColumn("analysis_date", F.lit(stamp))
    target = os.path.join(root, name)
    df.write.mode(mode).parquet(target)
    return df.sparkSession.read.parquet(target)


def register_tables(spark, root: str, database: Optional[str] = None, analyze: bool = False) -> list[str]:
    """Register the stored support tables as external catalog tables.

    Column comments come from the stored field metadata; the personal-data
    columns are listed in the table property ``pii.columns``.  With
    ``analyze`` the catalog also gets row counts and column statistics of the
    filter columns (for the cost-based optimizer).  Returns the qualified
    table names.
    """
    names = []
    for table in LOAD_ORDER:
        name = f"{database}.{table}" if database else table
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=os.path.join(root, table), source="parquet")
        pii = ",".join(PII_COLUMNS.get(table, []))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('pii.columns' = '{pii}')")
        if analyze:
            spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(CLUSTER_KEYS[table])}")
        names.append(name)
    return names
