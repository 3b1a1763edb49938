"""The ready-made corpus jobs, column by column, against plain versions of what they compute.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece

from deskpulse.llm import queries
from deskpulse.llm.shared import read_model

SPACES = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilnorst", k=pick.randint(2, 8))) for _ in range(words))


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def made_up_texts() -> dict[int, str | None]:
    base, long = prose(1, 120), prose(2, 400)
    words = long.split()
    texts = [base, base, base.upper(), base.replace(base.split()[60], "Changed", 1), None, "", " \t\n", "two words", "Two WORDS ",
             "one", "# $5 & 100%", "SHOUTING " * 60, "same " * 70, "a <P> mark", "no break é日本😀 \x1c x\x85y ² ½", "²½ 12", long,
             " ".join(words[:395]), " ".join(words[:380]), " ".join(words[20:]), prose(3, 20_000), "x" * 5000, "a\x00b c\x0bd"]
    for n in range(30):  # a loose group, of which only some texts are near each other
        edited = list(words)
        for k in random.Random(n).sample(range(400), n % 9):
            edited[k] = f"edit{n}"
        texts.append(" ".join(edited))
    return dict(enumerate(texts, 3))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, ["en", "de", None][k % 3], ["a", "b", "", None][k % 4], None, "clash") for k, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    marks = [(k, k % 2, int(k % 3 == 0)) for k in texts if k % 5] + [(999, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("7", prose(1, 120).upper()), ("8", "Two, words!"), (None, "one"), ("9", None), ("10", "...")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(found, *columns: str) -> dict[int, tuple]:
    rows = found.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def test_piece_encoding(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model("piece_bpe_32k.model"))
    expected = {}
    for k, text in texts.items():
        ids = [library.bos_id(), *library.encode(text or ""), library.eos_id()]
        expected[k] = len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids))
    found = queries.piece_encoding(spark, folder)
    assert by_id(found, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    assert found._jdf.queryExecution().executedPlan().toString().count("both(text") == 1


def test_benchmark_overlap(spark, folder, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text: str | None) -> list[str]:
        return word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(row["text"])
        windows[row["item_id"]] = {tuple(own[k:k + 10]) for k in range(max(len(own) - 9, min(len(own), 1)))}
    expected = {}
    for k, text in texts.items():
        own, hit, items = words(text), set(), set()
        for item, wanted in windows.items():
            for size in {len(w) for w in wanted}:
                for at in range(len(own) - size + 1):
                    if tuple(own[at:at + size]) in wanted:
                        hit.update(range(at, at + size))
                        items.add(item)
        names = ",".join(sorted(i for i in items if i is not None))
        expected[k] = len(own), len(hit), len(items), sha(names), bool(hit)
    found = queries.benchmark_overlap(spark, folder)
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_language_of_texts_without_letters(spark, folder, texts):
    found = by_id(queries.language_prediction(spark, folder), "held_out", "lang_pred", "score")
    for k, text in texts.items():
        held_out, language, score = found[k]
        assert held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= score <= 1
        assert (language == "und") == (not any(c.isalpha() for c in text or ""))


def test_filter_interactions(spark, folder, texts):
    marks = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    expected, seen, removed = Counter(), set(), Counter()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    for k, text in sorted(texts.items()):
        text, part = text or "", ["a", "b", "", ""][k % 4]
        words = re.findall(SPACES, text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                key, now = (part, "".join(order), step), fails[letter] and not gone
                expected[*key, "redundant"] += fails[letter] and gone
                gone |= fails[letter]
                expected[*key, "kept"] += not gone
                expected[*key, "removed"] += now
                expected[*key, "unique_fails"] += fails[letter] and sum(fails.values()) == 1
                expected[*key, "good_lost"] += now and k in marks and marks[k]["quality"] == 1
                expected[*key, "toxic_lost"] += now and k in marks and marks[k]["toxic"] == 1
                removed[part, letter] += now
    rows = queries.filter_interactions(spark, folder).collect()
    assert len(rows) == 3 * 120 * 5
    for row in rows:
        key = row["part"], row["filter_order"], row["step"]
        assert {name: row[name] for name in names} == {name: expected[*key, name] for name in names}
        assert row["shapley"] == removed[row["part"], row["filter_order"][row["step"] - 1]]


def test_shared_run_components(spark, folder, texts):
    sets, component = {}, {k: k for k in texts}
    for k, text in texts.items():
        words = re.findall(SPACES, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    assert 15 < len(set(component.values())) < 35
    found = by_id(queries.shared_run_components(spark, folder), "n_shingles", "component_id")
    assert found == {k: (len(sets[k]), component[k]) for k in texts}


def test_fill_in_middle_texts(spark, folder, texts):
    expected = {}
    for k, text in texts.items():
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        a, b, plain, order = (int(sha(f"1:{k}")[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
            expected[k] = len(units), "plain", None, None, sha(text), sha(text)
        else:
            form = "spm" if order % 100 < 20 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected[k] = len(units), form, len(prefix), len(middle), sha(output), sha(text)
    assert {row[1] for row in expected.values()} == {"plain", "spm", "psm"}
    found = queries.fill_in_middle_texts(spark, folder)
    assert by_id(found, "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256") == expected


@pytest.mark.parametrize("job", [
    queries.piece_encoding, queries.token_file_roundtrip, queries.text_likelihood, queries.document_fingerprints,
    queries.benchmark_overlap, queries.near_duplicate_classes, queries.repeated_passage_removal, queries.language_prediction,
    queries.boilerplate_removal, queries.secret_spans, queries.filter_interactions, queries.shared_run_components,
    queries.fill_in_middle_texts])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
