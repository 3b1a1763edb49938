"""Removing passages of 400 or more bytes that occur anywhere else in the corpus.

Every 400-byte window whose text also starts at another place is removed, exactly, within
a document as well as across documents. No window is sent over the network: each one is
tied to its least-hashed short string (its anchor), which equal windows share, so a whole
run of neighbouring windows with one anchor is decided at once:

- the run's common core occurs only once: none of its windows is repeated;
- the run and all bytes around it occur again: every window is repeated;
- otherwise it is cut into shorter runs, at last into single windows.

All decisions are counts by hash, so a passage in a third of all documents costs each task
one row. Only documents with open runs are looked at again.

Bytes are those of the text in UTF-8, so what is kept may cut a character in two. Defined
results: a null text counts as empty; texts under 400 bytes are never changed; rows that
repeat a document are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.near_duplicates import GOLDEN, mix
from deskpulse.llm.shared import stored

LENGTH, ANCHOR = 400, 24
#: Windows of a run at each step of cutting, after whole runs.
STEPS = (32, 1)
BASE = 0x9E3779B97F4A7C15
RUNS = "row long, anchor int, first int, last int, core long, whole long"


class Bytes:
    """Hashes of any range of a text's bytes, from sums over its 8-byte strings."""

    powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) - 7
        if len(self.powers[0]) < n:
            Bytes.powers = tuple(np.cumprod(np.full(2 * n, base % 2**64, np.uint64)) for base in (BASE, pow(BASE, -1, 2**64)))
        grams = mix(np.ndarray((n,), "<u8", data, strides=(1,)) + GOLDEN)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * self.powers[0][:n])])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to its end (exclusive), at least 8 each."""
        return mix((self.sums[end - 7] - self.sums[start]) * self.powers[1][start] + (end - start).astype(np.uint64))


def window_anchors(own: Bytes, n: int) -> np.ndarray:
    """Place of the least-hashed short string (the first of several) in every window."""
    count, width = n - ANCHOR + 1, LENGTH - ANCHOR + 1
    keys = (own.sums[ANCHOR - 7:ANCHOR - 7 + count] - own.sums[:count]) * own.powers[1][:count]
    # the low half of a product mixes worst, so the place takes it over
    keys = (keys ^ (keys >> np.uint64(29))) * GOLDEN & np.uint64(0xFFFFFFFF00000000) | np.arange(count, dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - LENGTH + 1], ahead[width - 1:width + n - LENGTH])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def run_rows(row: int, own: Bytes, anchor: np.ndarray, first: np.ndarray, last: np.ndarray,
             core: np.ndarray) -> list[np.ndarray]:
    """Columns of runs of windows; a run's hash covers its bytes and its place by the anchor."""
    whole = mix(own.hash(first, last + LENGTH) + (anchor - first).astype(np.uint64) * GOLDEN)
    return [np.full(len(first), row), anchor, first, last, core.view(np.int64), whole.view(np.int64)]


def as_frame(parts: list[list[np.ndarray]]) -> pd.DataFrame:
    """The runs of several texts as one table."""
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
    return pd.DataFrame(dict(zip(["row", "anchor", "first", "last", "core", "whole"], columns, strict=True)))


def first_runs(row: int, text: str | None) -> list[np.ndarray] | None:
    """All windows of a text in runs that share an anchor."""
    data = (text or "").encode()
    if len(data) < LENGTH:
        return None
    own = Bytes(data)
    anchors = window_anchors(own, len(data))
    last = np.append(np.flatnonzero(np.diff(anchors)), len(anchors) - 1)
    first = np.append(0, last[:-1] + 1)
    anchor = anchors[first]
    return run_rows(row, own, anchor, first, last, own.hash(anchor, anchor + ANCHOR))


def shorter_runs(row: int, text: str, runs: list, width: int) -> list[np.ndarray]:
    """Runs cut where their distance from the anchor is a multiple of the width."""
    own = Bytes(text.encode())
    anchor, first, last = (np.array([run[c] for run in runs], np.int64) for c in ("anchor", "first", "last"))
    low, high = (anchor - last) // width, (anchor - first) // width
    parts = high - low + 1
    anchor, first, last = (np.repeat(x, parts) for x in (anchor, first, last))
    step = np.repeat(low, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    # bytes that all windows of the step have, also those that lie outside this run
    core = own.hash(anchor - step * width, anchor - step * width - width + 1 + LENGTH)
    core = mix(core + step.astype(np.uint64) * GOLDEN)
    return run_rows(row, own, anchor, np.maximum(first, anchor - step * width - width + 1),
                    np.minimum(last, anchor - step * width), core)


def decided(runs: DataFrame) -> DataFrame:
    """Runs whose core occurs again, with `repeated` if the whole run does."""
    cores = runs.groupBy("core").count().filter("count > 1").select("core")
    runs = runs.join(cores, "core", "left_semi")
    wholes = runs.groupBy("whole").count().filter("count > 1").select("whole", F.lit(True).alias("repeated"))
    return stored(runs.join(wholes, "whole", "left"), "runs")


def open_runs(runs: DataFrame) -> DataFrame:
    """Decided runs to be cut further, by row: those not repeated as a whole, and one of
    each repeated kind that shares a core with them."""
    single = runs.filter("repeated is null")
    kinds = (runs.filter("repeated").join(single.select("core").distinct(), "core", "left_semi")
             .groupBy("whole").agg(F.min(F.struct("row", "anchor", "first", "last")).alias("one")))
    return (single.select("row", "anchor", "first", "last").unionByName(kinds.select("one.*"))
            .groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")))


def find_repeats(docs: DataFrame) -> DataFrame:
    """For each `row` with repeated windows the ranges of their starts. `docs` has `row`
    and `text`."""
    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [first_runs(row, text) for row, text in zip(batch["row"], batch["text"], strict=True)]
            if parts := [part for part in parts if part is not None]:
                yield as_frame(parts)

    found = [decided(stored(docs.mapInPandas(start, RUNS), "first-runs"))]
    texts = docs
    for width in STEPS:
        def cut(batches: Iterator[pd.DataFrame], width: int = width) -> Iterator[pd.DataFrame]:
            for batch in batches:
                columns = batch["row"], batch["text"], batch["runs"]
                if parts := [shorter_runs(row, text, runs, width) for row, text, runs in zip(*columns, strict=True)]:
                    yield as_frame(parts)

        texts = stored(texts.select("row", "text").join(open_runs(found[-1]), "row").dropDuplicates(["row"]), "open-texts")
        found.append(decided(stored(texts.mapInPandas(cut, RUNS), "shorter-runs")))
    repeated = reduce(DataFrame.unionByName, (x.filter("repeated").select("row", "first", "last") for x in found))
    return repeated.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts"))


def covered(starts: list | None) -> list[tuple[int, int]]:
    """Byte ranges covered by windows, joined where they touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((x["first"], x["last"]) for x in (starts if starts is not None else [])):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], last + LENGTH)
        else:
            out.append((first, last + LENGTH))
    return out


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns to keep, `n_bytes`, `removed` (ranges of bytes, end exclusive) and
    `kept` (the remaining bytes)."""
    @F.pandas_udf("struct<n_bytes: long, removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut_out(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for whole, own in zip(texts, starts, strict=True):
            data, ranges = (whole or "").encode(), covered(own)
            edges = [0, *(x for span in ranges for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), [{"start": a, "end": b} for a, b in ranges], kept))
        return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])

    own = docs.select(F.struct(*keep).alias("own"), F.col(text).alias("text"), F.xxhash64(*keep, text).alias("row"))
    found = own.join(find_repeats(own.select("row", "text")), "row", "left")
    return found.select("own", cut_out("text", "starts").alias("cut")).select("own.*", "cut.*")
