"""Merging landed ticket rows into the tickets table.

Each ticket keeps its latest version, taken whole from one row. The merged table is
written beside the current one; a line in the list of versions, added last, switches
readers over. A stop at any moment therefore leaves the old or the new table, complete.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.csv_io import TICKET_COLUMNS, type_ticket_rows
from deskpulse.sources.tables import once, read_if_stored

col = F.col
VERSIONS = "_versions"


def merge_latest(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every ticket of either input once, in its latest version.

    A row's version is the time of its last change, or of its creation. A landed row wins
    over a stored one of the same version; of landed rows the one with the greatest
    ``source_file``, then ``line_number`` wins. The landed rows are reduced first, and the
    stored ones move once, by ticket."""
    version = F.coalesce("updated_at", "created_at")
    newest = landed.groupBy("ticket_id").agg(
        F.max_by(F.struct(*TICKET_COLUMNS), F.struct(version, "source_file", "line_number")).alias("new"),
        F.max(version).alias("new_version"))
    own = once(stored, "ticket_id").select("ticket_id", F.struct(*TICKET_COLUMNS).alias("old"), version.alias("version"))
    kept = col("new").isNull() | (col("version") > col("new_version"))
    return own.join(newest, "ticket_id", "full_outer").select(F.when(kept, col("old")).otherwise(col("new")).alias("row")).select("row.*")


def write_version(tables: dict[str, DataFrame], root: str) -> None:
    """Write some tables as the next version under ``root``, then make it the current one.
    Earlier versions stay readable by their number."""
    spark = next(iter(tables.values())).sparkSession
    folder = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, folder, name))
    earlier = read_if_stored(spark, os.path.join(root, VERSIONS))
    last = earlier.agg(F.max("version")).first()[0] if earlier is not None else 0
    (spark.createDataFrame([(last + 1, folder)], "version long, folder string").coalesce(1)
     .write.mode("append").parquet(os.path.join(root, VERSIONS)))


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame | None:
    """A table of the current version, or of an earlier one; None if there is none."""
    versions = read_if_stored(spark, os.path.join(root, VERSIONS))
    if versions is None:
        return None
    if version is not None:
        versions = versions.filter(col("version") == version)
    found = versions.orderBy(col("version").desc()).first()
    return found and spark.read.parquet(os.path.join(root, found["folder"], table))


def merge_ticket_updates(stored: DataFrame, raw: DataFrame, root: str) -> DataFrame:
    """Merge raw landing rows into the stored tickets and switch to the result. Rows that
    can't be typed change nothing; they go to the ``quarantine`` table of the version with
    their file, line and reason. Returns the merged table."""
    typed = type_ticket_rows(raw)
    rejected = typed.filter(col("_reason").isNotNull()).select(
        "source_file", "line_number", col("_reason").alias("reason"), *TICKET_COLUMNS)
    merged = merge_latest(stored, typed.filter(col("_reason").isNull()))
    write_version({"quarantine": rejected, "tickets": merged}, root)
    return read_version(stored.sparkSession, root, "tickets")
