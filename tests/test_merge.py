"""Merging landed tickets: latest versions, ties, rejected rows and stops. Rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskpulse.plans import jobs
from deskpulse.sources import csv_io as CSV
from deskpulse.sources import merge as MG


def ticket(spark, key, updated, subject, **raw):
    row = dict.fromkeys(CSV.TICKET_COLUMNS, "") | {
        "ticket_id": key, "company_id": "C1", "customer_id": "U1", "created_at": "2025-05-01 08:00:00", "updated_at": updated,
        "status": "OPEN", "priority": "LOW", "category": "TECHNICAL", "channel": "CHAT", "subject": subject, "description": "d"} | raw
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in row))


def landing(*rows):
    out = None
    for k, (file, row) in enumerate(rows):
        row = row.withColumn("source_file", F.lit(file)).withColumn("line_number", F.lit(k + 2))
        out = row if out is None else out.unionByName(row)
    return out


@pytest.fixture(scope="module")
def stored(spark):
    rows = [ticket(spark, "T1", "2025-05-02 08:00:00", "old"), ticket(spark, "T1", "2025-05-02 08:00:00", "old"),
            ticket(spark, "T2", "2025-05-09 08:00:00", "newer than landed"), ticket(spark, "T3", "", "never changed"),
            ticket(spark, "t1", "", "other case")]
    raw = landing(*[("f", row) for row in rows])
    return CSV.type_ticket_rows(raw).select(*CSV.TICKET_COLUMNS).persist()


@pytest.fixture(scope="module")
def landed(spark):
    return landing(
        ("b.csv", ticket(spark, "T1", "2025-05-02 08:00:00", "tie, greater file")), ("a.csv", ticket(spark, "T1", "2025-05-02 08:00:00", "tie")),
        ("a.csv", ticket(spark, "T2", "2025-05-03 08:00:00", "late")), ("a.csv", ticket(spark, "T3", "", "same version", nps_score="9")),
        ("a.csv", ticket(spark, "T4", "2025-05-03 08:00:00", "line 6")), ("a.csv", ticket(spark, "T4", "2025-05-03 08:00:00", "line 7")),
        ("z.csv", ticket(spark, "T2", "2026-01-01 00:00:00", "rejected", created_at="yesterday"))).persist()


EXPECTED = {"T1": "tie, greater file", "T2": "newer than landed", "T3": "same version", "T4": "line 7", "t1": "other case"}


def test_latest_version_of_each_ticket(spark, stored, landed, tmp_path):
    merged = MG.merge_ticket_updates(stored, landed, str(tmp_path))
    assert merged.columns == CSV.TICKET_COLUMNS and merged.dtypes == stored.dtypes
    assert merged.count() == 5 and {r["ticket_id"]: r["subject"] for r in merged.collect()} == EXPECTED
    again = MG.merge_ticket_updates(merged, landed.orderBy(F.desc("line_number")), str(tmp_path))
    assert again.exceptAll(merged).isEmpty() and again.count() == 5
    bad = MG.read_version(spark, str(tmp_path), "quarantine").collect()
    assert [(r["source_file"], r["line_number"], "created_at" in r["reason"]) for r in bad] == [("z.csv", 8, True)]
    assert MG.read_version(spark, str(tmp_path), "tickets", 1).exceptAll(merged).isEmpty()


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_a_stop_leaves_a_whole_table(spark, stored, landed, tmp_path, monkeypatch, stop_after):
    root = str(tmp_path)
    MG.merge_ticket_updates(stored, landed.limit(0), root)
    write, done = DataFrameWriter.parquet, []

    def stopping(self, *args, **kw):
        write(self, *args, **kw)
        done.append(1)
        if len(done) == stop_after:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError):
        MG.merge_ticket_updates(stored, landed, root)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    found = {r["ticket_id"]: r["subject"] for r in MG.read_version(spark, root, "tickets").collect()}
    before = {"T1": "old", "T2": "newer than landed", "T3": "never changed", "t1": "other case"}
    assert found == (EXPECTED if stop_after == 3 else before)
    assert {r["ticket_id"]: r["subject"] for r in MG.merge_ticket_updates(stored, landed, root).collect()} == EXPECTED


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_tables_match_a_plain_version(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    best = {}
    for row in spark.read.parquet(f"{path}/tickets.parquet").collect():
        best[row["ticket_id"]] = ((row["updated_at"] or row["created_at"], False, "", 0), tuple(row))
    typed = CSV.type_ticket_rows(spark.read.parquet(f"{path}/ticket_landing.parquet")).filter("_reason is null")
    for row in typed.collect():
        order = (row["updated_at"] or row["created_at"], True, row["source_file"], row["line_number"])
        if row["ticket_id"] not in best or order > best[row["ticket_id"]][0]:
            best[row["ticket_id"]] = order, tuple(row[c] for c in CSV.TICKET_COLUMNS)
    found = jobs.merge_ticket_updates(spark, path).collect()
    assert len(found) == len(best) and {r["ticket_id"]: tuple(r) for r in found} == {k: row for k, (_, row) in best.items()}
