"""Results follow the stored data: added files, interrupted loads, past dates."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskpulse.functions import vocab as V
from deskpulse.operators import features as FE
from deskpulse.operators import model as M
from deskpulse.operators import quality as Q
from deskpulse.plans import jobs
from deskpulse.sources import csv_io as CSV
from deskpulse.sources.tables import Tables, read_if_stored, read_tables

TABLES = ("companies", "customers", "agents", "tickets", "ticket_interactions")


def test_added_files_count_in_the_same_session(spark, data_dir, tmp_path):
    small, large = (os.path.join(data_dir, sf) for sf in ("sf0.001", "sf0.01"))
    for name in TABLES:
        os.makedirs(tmp_path / f"{name}.parquet")
        shutil.copy(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet" / "a.parquet")
    path = str(tmp_path)
    before = jobs.stratified_split(spark, path).count()
    counted = {r["table_name"]: r["record_count"] for r in jobs.table_counts(spark, path).collect()}
    for name in TABLES:
        shutil.copy(f"{large}/{name}.parquet", tmp_path / f"{name}.parquet" / "b.parquet")
    after = {r["table_name"]: r["record_count"] for r in jobs.table_counts(spark, path).collect()}
    assert all(after[name] > counted[name] for name in counted)
    labelled = FE.training_set_simple(read_tables(spark, path)).count()
    assert jobs.stratified_split(spark, path).count() == labelled > before


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4])
def test_interrupted_load_loses_and_repeats_nothing(spark, data_dir, tmp_path, monkeypatch, stop_after):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticket_landing.parquet"))
    write, done = DataFrameWriter.parquet, []

    def stopping(self, *args, **kw):
        write(self, *args, **kw)
        done.append(1)
        if len(done) == stop_after:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError):
        CSV.ingest_ticket_files(raw, str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    CSV.ingest_ticket_files(raw, str(tmp_path))
    stored = [read_if_stored(spark, str(tmp_path / name)) for name in ("tickets", "quarantine")]
    assert sum(rows.count() for rows in stored if rows is not None) == raw.count()


def test_past_snapshot_sees_only_rows_of_its_time(spark, sf001):
    t, then = read_tables(spark, sf001), datetime(2025, 10, 1, 12)
    moment = V.ts(then)
    cut = Tables(t.companies.filter(F.col("created_at") <= moment), t.customers.filter(F.col("created_at") <= moment),
                 t.agents, t.tickets.filter(F.col("created_at") <= moment),
                 t.interactions.filter(F.col("interaction_timestamp") <= moment), t.lexicon)
    found, expected = FE.company_features(t, then), FE.company_features(cut, then)
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
    assert found.agg(F.sum("total_tickets")).first()[0] < t.tickets_once().count()


def test_drift_is_defined_for_every_day(spark, sf001):
    t = read_tables(spark, sf001)
    for day in range(365):
        FE.feature_drift(t, datetime(2025, 2, 1) + timedelta(days=day))
    assert FE.feature_drift(t, datetime(2025, 12, 31)).count() == 4


@pytest.mark.parametrize("partitions", [3, 17])
def test_area_under_the_curve_is_exact(spark, partitions):
    scored = spark.range(100_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(2**40)) / 2.0**40).alias("probability"),
        F.when(F.xxhash64("id", F.lit(1)) % 3 == 0, 1).otherwise(0).alias("label"))
    rows = scored.toPandas()
    ranks = rows["probability"].rank()
    p, n = rows["label"].sum(), (1 - rows["label"]).sum()
    exact = (ranks[rows["label"] == 1].sum() - p * (p + 1) / 2) / (p * n)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert M.roc_curve(scored).first()["auc"] == pytest.approx(exact, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_masked_email_starts_with_the_first_character(spark):
    rows = spark.createDataFrame([("@foo@bar.com",), ("@bar.com",), ("ann@bar.com",), ("none",)], "e string")
    assert [r[0] for r in rows.select(Q.mask_email(F.col("e"))).collect()] == [
        "@***@bar.com", "***@bar.com", "a***@bar.com", "***"]
