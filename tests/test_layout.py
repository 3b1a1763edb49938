"""Z-ordered files: no row changes, and a filter on any key skips most files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.plans import jobs
from deskpulse.sources.layout import range_starts, z_ordered

KEYS = ["created_at", "status", "priority", "company_id"]


def test_filters_on_any_key_skip_most_files(spark, sf001, tmp_path):
    tickets = jobs.tables(spark, sf001).tickets
    z_ordered(tickets, KEYS, 256).write.parquet(str(tmp_path / "tickets"))
    stored = spark.read.parquet(str(tmp_path / "tickets"))
    assert stored.exceptAll(tickets).count() == 0 and tickets.exceptAll(stored).count() == 0
    files = (stored.groupBy(F.input_file_name().alias("file"))
             .agg(*[f(key).alias(f"{name}_{key}") for key in KEYS for name, f in (("min", F.min), ("max", F.max))])).collect()
    assert len(files) > 200
    for key in KEYS:
        wanted = [row[0] for row in tickets.select(key).distinct().orderBy(F.xxhash64(key)).limit(20).collect()]
        read = sum(f[f"min_{key}"] <= value <= f[f"max_{key}"] for f in files for value in wanted)
        assert read < 0.5 * len(files) * len(wanted), key


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, 1), ("a", None), ("a", 1), ("a", 1)]])
def test_nulls_ties_and_empty_tables(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    assert sorted(map(str, z_ordered(df, ["a", "b"]).collect())) == sorted(map(str, df.collect()))


def test_ranges_hold_equal_shares():
    assert range_starts([]) == range_starts([None]) == range_starts([7, 7]) == []
    assert range_starts(list("aabbcc")) == ["b", "c"]
    assert range_starts(list(range(6400))) == list(range(100, 6400, 100))
