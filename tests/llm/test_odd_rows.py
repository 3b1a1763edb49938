"""Rows without an id and repeated rows in the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm import boilerplate, fill_in_middle, filter_audit, run_join

ROWS = [(None, "no id, " * 3), (5, "twice the same text"), (5, "twice the same text"), (None, None), (2, "Twice  the same\ttext")]


def test_audit_counts_repeated_rows_as_copies(spark):
    docs = spark.createDataFrame([(*row, None, 1) for row in ROWS], "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(5, None, 1), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (found["part"], found["kept"], found["removed"], found["good_lost"], found["toxic_lost"]) == ("", 4, 1, 1, 1)


@pytest.mark.parametrize("bits", [63, 1])  # with one bit, words share their hashes
def test_matrix_holds_every_word_once(spark, bits):
    docs = spark.createDataFrame([(1, "b a b"), (2, None), (3, "c a")], "doc_id long, text string").repartition(2)
    shards = filter_audit.term_matrix(docs, "text", bits, id=F.col("doc_id")).collect()
    counts = {}
    for shard in shards:
        starts, numbers = np.frombuffer(shard["starts"], np.int32), np.frombuffer(shard["counts"], np.int32)
        columns = np.frombuffer(shard["columns"], np.int64)
        for k, row in enumerate(shard["rows"]):
            own = slice(*starts[k:k + 2])
            counts[row["id"]] = dict(zip(columns[own].tolist(), numbers[own].tolist(), strict=True))
    assert len({column for row in counts.values() for column in row}) == 3
    assert (sorted(counts[1].values()), counts[2], sorted(counts[3].values())) == ([1, 2], {}, [1, 1])
    assert len(counts[1].keys() & counts[3].keys()) == 1


def test_joined_documents_without_id(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = run_join.join_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["runs"], r["component_id"]) for r in found if r["component_id"]) == [(2, 2, 2), (5, 2, 2), (5, 2, 2)]
    assert sorted(r["runs"] for r in found if r["component_id"] is None) == [0, 2]


def test_rearranged_texts_are_restored(spark):
    long = "word " * 50_000 + "end"
    docs = spark.createDataFrame([*ROWS, (9, long)], "doc_id long, text string").repartition(3)
    pieces = fill_in_middle.output_pieces(docs)
    assert pieces.agg(F.max(F.length("text"))).first()[0] < 10_000
    back = fill_in_middle.joined_texts(fill_in_middle.original_pieces(pieces)).collect()
    expected = sorted((str(k or ""), text or "") for k, text in [*ROWS, (9, long)])
    assert sorted((r["about"]["doc"] or "", r["text"]) for r in back) == expected


def test_many_repeated_lines_in_long_texts(spark):
    shared = [f"shared line {k}" for k in range(50_000)]
    rows = [(k, "\n".join(line for pair in zip(shared, [f"own {k} {n}" for n in range(50_000)]) for line in pair), f"site{k}")
            for k in range(11)]
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), removed="gone")
    found = {r["doc_id"]: (r["text"], r["gone"]) for r in found.collect()}
    assert found[0] == (rows[0][1], 0)
    assert all(found[k] == ("\n".join(f"own {k} {n}" for n in range(50_000)), 50_000) for k in range(1, 11))


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["_row", "row", "removed", "spans", "n_words", "search_0", "found", "hash", "drop", "lines", "document", "id"]
    rows = [(k, f"own text number {k} of this site\nshared note", "en", f"site{k}", 9, *names) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{name} string" for name in names))
    spark.createDataFrame([(1, "unrelated question")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        assert [tuple(r[name] for name in names) for r in found.collect()] == [tuple(names)] * 12, name


def test_shards_free_their_words_at_once():
    gc.collect()
    gc.disable()
    try:
        shard = filter_audit.Shard()
        shard.add(pa.array([1]), b"one two one")
        assert dict(shard.words) == {b"one": 0, b"two": 1}
        del shard
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_few_shards_share_a_file(spark):
    full = F.repeat(F.lit("one two "), filter_audit.SHARD_BYTES // 8)
    docs = spark.range(10).coalesce(1).select(F.col("id").alias("doc_id"), full.alias("text"))
    matrix = filter_audit.term_matrix(docs, "text", id=F.col("doc_id"))
    assert len(matrix.inputFiles()) == -(-10 // filter_audit.FILE_SHARDS)
