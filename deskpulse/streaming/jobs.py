"""Streaming jobs over file sources.

Each job reads new files of a folder (``maxFilesPerTrigger`` bounds a batch),
keeps its progress and state in a checkpoint folder and writes to a Parquet
sink.  A stopped job restarts from its checkpoint: the file source log and
the sink's commit log make every file count exactly once.  ``drain`` runs
with ``trigger(availableNow=True)`` and returns when the backlog is done.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions import vocab as V

col = F.col


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _wait(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_interaction_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                              files_per_batch: int = 1, drain: bool = True) -> StreamingQuery:
    """Append new message files to the interactions table, typed as declared.

    Rows are loaded as they are (repeats kept, late or orphan rows kept): the
    job loads files, it does not merge messages.
    """
    q = (_stream(spark, source, schema, files_per_batch).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    q = (q.trigger(availableNow=True) if drain else q).start(sink)
    if drain:
        _wait(q)
    return q


def critical_alerts(tickets: DataFrame, companies: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Critical active tickets, once per ticket, with the company's churn risk.

    Event time is ``coalesce(updated_at, created_at)``.  De-duplication keys on
    ``ticket_id`` alone, so a ticket alerts once however often (or late) its
    rows repeat; its state holds one key per alerting ticket.
    """
    ev = tickets.withColumn("event_time", F.coalesce(col("updated_at"), col("created_at")))
    alerts = (ev.withWatermark("event_time", lateness)
              .filter(V.is_active() & (col("priority") == "CRITICAL"))
              .dropDuplicates(["ticket_id"]))
    comp = companies.select("company_id", "company_name", "churn_risk_score")
    return alerts.join(comp, "company_id", "left").select(
        "ticket_id", "company_id", "company_name", "churn_risk_score", "priority", "status", "created_at",
        "event_time")


def stream_critical_alerts(spark: SparkSession, source: str, companies: DataFrame, sink: str, checkpoint: str,
                           schema, files_per_batch: int = 1, drain: bool = True) -> StreamingQuery:
    q = (critical_alerts(_stream(spark, source, schema, files_per_batch), companies)
         .writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    q = (q.trigger(availableNow=True) if drain else q).start(sink)
    if drain:
        _wait(q)
    return q


def daily_volume_updates(tickets: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Running (day, category) distinct-ticket counts as an update stream.

    Rows arrive in order of their last change, so the watermark is on the
    change time ``coalesce(updated_at, created_at)``, which is nearly
    monotone in arrival order; only rows older than the watermark by change
    time are dropped.  Repeated rows share ``ticket_id`` and change time, so
    de-duplicating on both removes them and lets that state expire.  The
    count state has one key per (day, category), a small and slowly growing
    set.
    """
    ev = tickets.withColumn("_changed", F.coalesce(col("updated_at"), col("created_at")))
    once = ev.withWatermark("_changed", lateness).dropDuplicates(["ticket_id", "_changed"])
    return (once.groupBy(F.to_date("created_at").alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("ticket_count")))


def stream_volume_trend(spark: SparkSession, source: str, table: str, checkpoint: str, schema,
                        files_per_batch: int = 1, drain: bool = True) -> StreamingQuery:
    """Maintain daily counts per category in ``table``.

    Every micro-batch writes its updated counts into ``{table}/updates``
    partitioned by batch id (a replayed batch overwrites its own partition);
    ``read_volume_table`` takes the latest count of each key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(os.path.join(table, "updates")))

    q = (daily_volume_updates(_stream(spark, source, schema, files_per_batch)).writeStream
         .outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write))
    q = (q.trigger(availableNow=True) if drain else q).start()
    if drain:
        _wait(q)
    return q


def read_volume_table(spark: SparkSession, table: str) -> DataFrame:
    """The current (day, category, ticket_count) rows: the latest update per key."""
    u = spark.read.parquet(os.path.join(table, "updates"))
    last = u.groupBy("day", "category").agg(F.max_by("ticket_count", "batch_id").alias("ticket_count"))
    return last.orderBy("day", "category")


def ingest_csv_stream(spark: SparkSession, table: str, source: str, sink: str, checkpoint: str,
                      locale: str = "en", files_per_batch: int = 1, drain: bool = True) -> StreamingQuery:
    """Continuously type new CSV files of a support table into its Parquet table.

    Files are read with the declared all-string layout (no inference) and the
    ingest typing rules; rows whose required fields do not survive typing go
    to ``{sink}_quarantine`` with their file and reason.  The file source log
    in the checkpoint makes a rerun or restart load each file once.  Returns
    the query writing the accepted rows.
    """
    from pyspark.sql import types as T

    from deskpulse.sources.csv_io import type_rows
    from deskpulse.sources.schemas import LOCALE_COLUMNS, SCHEMAS

    names = SCHEMAS[table].fieldNames()
    header = {v: k for k, v in LOCALE_COLUMNS[locale].items()}
    raw_schema = T.StructType([T.StructField(header.get(n, n), T.StringType()) for n in names])
    raw = (spark.readStream.schema(raw_schema)
           .options(header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, emptyValue="", maxFilesPerTrigger=files_per_batch)
           .csv(source))
    raw = raw.select(*[col(header.get(n, n)).alias(n) for n in names]).withColumn(
        "source_file", col("_metadata.file_path"))
    typed = type_rows(raw, table)
    # Two file sinks, each with its own checkpoint: the sink's commit log makes
    # a replayed batch write nothing twice.
    outputs = [
        (typed.filter(col("_reason").isNull()).select(*names), sink, os.path.join(checkpoint, "accepted")),
        (typed.filter(col("_reason").isNotNull()).select("source_file", col("_reason").alias("reason"), *names),
         sink + "_quarantine", os.path.join(checkpoint, "quarantine")),
    ]
    started = []
    for frame, path, chk in outputs:
        w = frame.writeStream.format("parquet").option("checkpointLocation", chk).outputMode("append")
        started.append((w.trigger(availableNow=True) if drain else w).start(path))
    if drain:
        for q in started:
            _wait(q)
    return started[0]
