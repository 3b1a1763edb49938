"""Ticket CSV ingest and export.

File format: UTF-8, header line, comma separated, ``"`` quotes with doubled
inner quotes, multi-line fields; timestamps ``yyyy-MM-dd HH:mm:ss`` (UTC),
empty string for NULL, booleans ``TRUE``/``FALSE``, arrays joined by ``|``.

Ingest keeps a log of loaded files next to the target table: a file already
in the log is never loaded again.  Rows are stored in one folder per file that a
load replaces as a whole, so a restart after a stop anywhere loads each row once.
Rows whose required fields do not survive typing go to a quarantine table
with their file, line number and reason.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.sources.schemas import LOCALE_COLUMNS, REQUIRED as TABLE_REQUIRED, SCHEMAS
from deskpulse.sources.tables import read_if_stored

col = F.col

TICKET_COLUMNS = [
    "ticket_id", "company_id", "customer_id", "agent_id", "created_at", "updated_at", "closed_at", "status",
    "priority", "category", "subcategory", "channel", "subject", "description", "tags", "resolution_time_hours",
    "first_response_time_minutes", "sla_breached", "nps_score", "csat_score", "sentiment", "escalated",
    "reopened_count", "related_ticket_ids",
]
TIMESTAMP_COLUMNS = ["created_at", "updated_at", "closed_at"]
BOOLEAN_COLUMNS = ["sla_breached", "escalated"]
INT_COLUMNS = ["first_response_time_minutes", "nps_score", "reopened_count"]
DECIMAL_COLUMNS = {"resolution_time_hours": "decimal(10,2)", "csat_score": "decimal(3,2)"}
ARRAY_COLUMNS = ["tags", "related_ticket_ids"]
REQUIRED = ["ticket_id", "company_id", "customer_id", "created_at", "status", "priority", "category", "channel",
            "subject", "description"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TICKET_COLUMNS])

TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INT_PATTERN = r"^-?\d+$"
DEC_PATTERN = r"^-?\d+(\.\d+)?$"


DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _typed(v: Column, dtype: T.DataType) -> Column:
    """One raw string typed by the ingest rules (``v`` is NULL for '')."""
    if isinstance(dtype, T.TimestampType):
        return F.when(v.rlike(TS_PATTERN), F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")))
    if isinstance(dtype, T.DateType):
        return F.when(v.rlike(DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))
    if isinstance(dtype, T.BooleanType):
        return F.when(v == "TRUE", F.lit(True)).when(v == "FALSE", F.lit(False))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(v.rlike(INT_PATTERN), v.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(v.rlike(DEC_PATTERN), v.try_cast(dtype))
    if isinstance(dtype, T.ArrayType):
        return F.when(v.isNull(), F.array().cast("array<string>")).otherwise(F.split(v, r"\|"))
    return v


def type_rows(raw: DataFrame, table: str) -> DataFrame:
    """Type raw string rows of ``table`` by its declared schema; adds
    ``_reason`` (NULL when accepted) naming required fields that came out NULL."""
    schema = SCHEMAS[table]
    typed = raw.select(*[_typed(_nonempty(col(f.name)), f.dataType).alias(f.name) for f in schema.fields],
                       *[c for c in raw.columns if c not in schema.fieldNames()])
    reason = F.array_compact(F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in TABLE_REQUIRED[table]]))
    return typed.withColumn("_reason", F.when(F.size(reason) > 0,
                                             F.concat(F.lit("missing or untypable: "), F.array_join(reason, ", "))))


def read_csv(spark: SparkSession, table: str, path: str, locale: str = "en") -> DataFrame:
    """Raw rows of a support table from CSV files: header, comma, ``"`` as quote
    and escape, multi-line fields, every column a string (no inference).
    Locale-specific headers are renamed to the canonical columns;
    ``source_file`` names each row's file."""
    names = [f.name for f in SCHEMAS[table].fields]
    header = {v: k for k, v in LOCALE_COLUMNS[locale].items()}
    raw_schema = T.StructType([T.StructField(header.get(n, n), T.StringType()) for n in names])
    raw = (spark.read.schema(raw_schema)
           .options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue=None, emptyValue="")
           .csv(path))
    raw = raw.select(*[col(header.get(n, n)).alias(n) for n in names])
    return raw.withColumn("source_file", col("_metadata.file_path"))


def format_csv_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` as the strings written to CSV (NULL as empty string)."""
    out = []
    for f in SCHEMAS[table].fields:
        v = col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            e = F.date_format(v, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DateType):
            e = F.date_format(v, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.BooleanType):
            e = F.when(v, F.lit("TRUE")).when(~v, F.lit("FALSE"))
        elif isinstance(f.dataType, T.ArrayType):
            e = F.array_join(v, "|")
        else:
            e = v.cast("string")
        out.append(F.coalesce(e, F.lit("")).alias(f.name))
    return df.select(*out)


def export_table_csv(df: DataFrame, table: str, path: str) -> DataFrame:
    """Write a support table in the ingest CSV format; returns the written strings."""
    rows = format_csv_rows(df, table)
    (rows.write.mode("overwrite")
     .options(header=True, quote='"', escape='"', emptyValue="", nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, encoding="UTF-8")
     .csv(path))
    return rows


def read_ticket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw ticket rows from CSV files (see :func:`read_csv`)."""
    return read_csv(spark, "tickets", path)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def type_ticket_rows(raw: DataFrame) -> DataFrame:
    """Type raw ticket rows (see :func:`type_rows`)."""
    return type_rows(raw, "tickets")


def ingest_files(raw: DataFrame, target: str, table: str = "tickets") -> DataFrame:
    """Load files not yet loaded into ``{target}/{table}``; quarantine bad rows.

    ``raw`` holds string rows with ``source_file`` (and ``line_number`` when
    known).  Returns the accepted rows of this run (empty on a rerun).
    """
    spark = raw.sparkSession
    if "line_number" not in raw.columns:
        raw = raw.withColumn("line_number", F.lit(None).cast("int"))
    log_path = os.path.join(target, "_loaded_files")
    loaded = read_if_stored(spark, log_path)
    if loaded is None:
        loaded = spark.createDataFrame([], "source_file string")
    new = raw.join(loaded.select("source_file").distinct(), "source_file", "left_anti")
    typed = type_rows(new, table)
    # Stage this run's rows first: the result must not be re-derived after the
    # file log has changed.
    stage = os.path.join(target, "_runs", uuid.uuid4().hex)
    typed.write.parquet(stage)
    staged = spark.read.parquet(stage)
    cols = SCHEMAS[table].fieldNames()
    accepted = staged.filter(col("_reason").isNull()).select(*cols)
    quarantine = staged.filter(col("_reason").isNotNull()).select(
        "source_file", "line_number", col("_reason").alias("reason"), *cols)
    # One folder per file, replaced as a whole: after a stop before the log is
    # written, the next run loads the same files into the same folders.
    load = F.sha1("source_file").alias("load")
    for rows, name in ((staged.filter(col("_reason").isNull()).select(*cols, load), table),
                       (quarantine.select("*", load), "quarantine")):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(os.path.join(target, name)))
    files = staged.select("source_file").distinct().withColumn("loaded_at", F.current_timestamp())
    files.write.mode("append").parquet(log_path)
    return accepted


def ingest_ticket_files(raw: DataFrame, target: str) -> DataFrame:
    """Load landing ticket rows into ``{target}/tickets`` (see :func:`ingest_files`)."""
    return ingest_files(raw, target, "tickets")


def format_ticket_csv(tickets: DataFrame) -> DataFrame:
    """Tickets as the 24 strings written to CSV (NULL as empty string)."""
    return format_csv_rows(tickets, "tickets")


def export_csv(tickets: DataFrame, path: str) -> DataFrame:
    """Write tickets in the ingest CSV format; returns the written strings."""
    return export_table_csv(tickets, "tickets", path)
