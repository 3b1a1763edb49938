"""Session-level settings shared by the jobs.

The library computes calendar days, weeks and weekdays in UTC, so jobs run with
``spark.sql.session.timeZone=UTC``.  Output locations come from the session:
``deskpulse.output.dir`` if set, else the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Snapshot instant of the bundled support data set; jobs take it from the
# session setting ``deskpulse.as_of`` when present.
DEFAULT_AS_OF = "2026-01-15 12:00:00"


def parse_as_of(as_of: str | datetime | None) -> datetime:
    """Return ``as_of`` as an aware UTC datetime."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def session_as_of(spark: SparkSession) -> datetime:
    return parse_as_of(spark.conf.get("deskpulse.as_of", DEFAULT_AS_OF))


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: day, week and weekday boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and models written by the jobs.

    Order: ``deskpulse.output.dir``; the folder named by ``spark.checkpoint.dir``;
    on a local master only, a fresh temporary folder that is then recorded in
    ``deskpulse.output.dir`` so later jobs of the session reuse it.
    """
    root = spark.conf.get("deskpulse.output.dir", None)
    if root:
        return root
    chk = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if chk:
        root = chk.rstrip("/") + "/deskpulse-" + uuid.uuid4().hex[:8]
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="deskpulse-")
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir or deskpulse.output.dir to a shared folder"
        )
    spark.conf.set("deskpulse.output.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session; set one under the output root only if unset."""
    chk = spark.sparkContext.getCheckpointDir()
    if chk:
        return chk
    path = os.path.join(output_root(spark), "_rdd_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path
