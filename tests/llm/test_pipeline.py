"""The corpus pipeline on a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilnorst", k=pick.randint(2, 8))) for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(k, f"{prose(k)}\nShared note of many sites", "en", f"site{k}") for k in range(12)]
    rows += [(20, prose(0, 200), "en", "a"), (21, prose(0, 200) + " more", "en", "b"), (22, None, None, None),
             (23, "", "en", "a"), (24, "123 --- 456", "en", "a"), (25, f"x {prose(99, 12)} y", "en", "a"),
             (None, prose(31), None, None)]
    docs = [(k, text, lang, site, None if text is None else len(text)) for k, text, lang, site in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(99, 12))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(12), 20, None}
    assert found[0]["text"].endswith("many sites") and found[5]["text"] == prose(5)
    assert all(r["n_chars"] == len(r["text"]) and len(r["ids"]) % 4 == 0 for r in found.values())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
