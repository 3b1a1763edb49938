"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Texts of the same words are one class from the start, found by a plain aggregation. Each
different text becomes a set of its runs of five words. Runs arrive at the slots of a
signature as Poisson processes, and the first arrival of each slot is kept; a document
stops as soon as no run can arrive early enough any more. With equal rates, two signatures
agree in a slot with the Jaccard similarity of the sets, however often a text repeats a
phrase. A second signature has rates by the number of times a run occurs, and agrees with
the texts' probability Jaccard similarity.

Texts that share a band of slots of either signature are candidates. Within a band's bucket every text is
paired with the bucket's pivots, round by round: a text leaves once it is linked to them,
and the rest get new pivots, so large groups of copies cost one round and no bucket is cut
short. Pairs whose runs differ too much by their parity bits, a bound that loses no link,
go before their texts are read. A pair is a link if the exact Jaccard similarity of its
runs is 0.8 or more. Linked texts form classes (connected components, by repeated least
labels).

Defined results: a class is named by its least document id; texts without words, null ones
included, are never near anything else and form one class each; texts of one to four words
are near only if equal; letter case and white space don't matter.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.shared import Memo, held, stored

WORDS, SIMILARITY = 5, 0.8
#: A pair at the threshold shares one of 30 bands of 7 slots with a chance of 99.9 %.
BANDS, SLOTS = 30, 7
SIZE = BANDS * SLOTS
#: The first round pairs the texts of these bands with one pivot a bucket, which links most
#: copies of large groups; then buckets have so many pivots, and so many times more each round.
FIRST_BANDS, PIVOTS = 4, 8
#: Longs of 64 bits that hold whether each of 1,024 bins has an odd number of runs.
PARITY = 16
GOLDEN, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def word_hashes() -> Memo:
    """Hashes of words, remembered by each Python worker."""
    return held("word hashes", lambda: Memo(lambda word: int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * ODD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str]) -> np.ndarray:
    """Hashes of all runs of five words; of all words if there are fewer."""
    own = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(len(own) - WORDS + 1, min(len(own), 1)), np.uint64)
    for k in range(min(WORDS, len(own))):
        runs = mix(runs + GOLDEN) + own[k:k + len(runs)]
    return mix(runs)


def signature(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """ProbMinHash: for each slot the run that arrives first, in one row with equal weights
    and in one with those given (1 or more)."""
    first, winner = np.full(SIZE, np.inf), np.zeros(SIZE, np.uint64)
    arrive(runs, np.ones(len(runs)), first, winner)
    equal, heavy = winner.copy(), weights > 1
    # a higher weight only makes a run's own arrivals earlier, so the others need not run again
    arrive(runs[heavy], weights[heavy], first, winner)
    return np.stack([equal, winner])


def arrive(runs: np.ndarray, weights: np.ndarray, first: np.ndarray, winner: np.ndarray) -> None:
    """Enters the runs in the slots at which they arrive before the first so far."""
    now, seen = np.zeros(len(runs)), 0
    while len(runs):
        more = 1 + 1500 // len(runs)
        draw = mix(runs[:, None] + GOLDEN * np.arange(seen + 1, seen + more + 1, dtype=np.uint64))
        wait = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / weights[:, None]
        times = np.cumsum(np.hstack([now[:, None], wait]), axis=1)[:, 1:]
        slots = (mix(draw + GOLDEN) % np.uint64(SIZE)).astype(np.int64).ravel()
        order = np.argsort(-times.ravel(), kind="stable")  # of several writes to a slot the earliest arrival stays
        order = order[times.ravel()[order] < first[slots[order]]]
        first[slots[order]] = times.ravel()[order]
        winner[slots[order]] = np.repeat(runs, more)[order]
        now, seen = times[:, -1], seen + more
        early = now < first.max()
        runs, weights, now = runs[early], weights[early], now[early]


def parity(runs: np.ndarray) -> np.ndarray:
    """Bits that tell which bins hold an odd number of runs. Two texts differ in at least as
    many runs as bits."""
    odd = np.bincount((runs >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(text: str | None) -> tuple[bytes | None, int, np.ndarray | None, np.ndarray | None]:
    """Digest of a text's words, its number of different runs, their parity bits, and its
    different band hashes, those of equal weights first."""
    words = (text or "").lower().split()
    if not words:
        return None, 0, None, None
    digest = blake2b(" ".join(words).encode(), digest_size=16).digest()
    runs, counts = np.unique(shingles(words), return_counts=True)
    if len(words) <= WORDS:
        return digest, len(runs), None, None
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for slot in np.moveaxis(signature(runs, counts.astype(np.float64)).reshape(2, BANDS, SLOTS), 2, 0):
        bands = mix(bands + GOLDEN) + slot
    equal, weighted = mix(bands).view(np.int64)
    return digest, len(runs), parity(runs), np.concatenate([equal, np.setdiff1d(weighted, equal)])


@lru_cache(maxsize=64)
def run_set(text: str) -> np.ndarray:
    return np.unique(shingles(text.lower().split()))


def jaccard(a: str, b: str) -> float:
    """Share of common runs of five words."""
    x, y = run_set(a), run_set(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def components(links: DataFrame) -> DataFrame:
    """The least id connected to each id (`id`, `label`) of links in either direction."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        far = labels.select(F.col("id").alias("label"), F.col("label").alias("far"))
        new = labels.join(near, "id").join(far, "label").select(
            "id", F.least("label", "near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved"))
        new = stored(new, "labels")
        labels = new.select("id", "label")
        if new.filter("moved").isEmpty():
            return labels


def chosen_pivots(shared: DataFrame, tried: int, pivots: int) -> DataFrame:
    """The next pivots of each bucket that holds several classes. Only pivots are matched with
    these buckets: other members of a large group find them by their bucket anyway."""
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("central"), "id"))
    mixed = shared.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    return (shared.withColumn("rank", rank).filter(F.col("rank") <= pivots).filter(F.col("rank") > tried)
            .join(mixed.select("bucket"), "bucket", "left_semi"))


def candidates(shared: DataFrame, known: DataFrame | None, tried: int, pivots: int) -> DataFrame:
    """Pairs of a bucket's members with its pivots beyond those tried, unless both are
    known to be in one class or sure to be less similar than asked. Two texts that share
    several buckets meet in the one with the least hash only, but for the first round."""
    if known is not None:
        shared = shared.filter(F.col("size") > tried).join(known, "id", "left").withColumn("label", F.coalesce("label", "id"))
    else:
        shared = shared.withColumn("label", F.col("id"))
    chosen = chosen_pivots(shared, tried, pivots).select(
        "bucket", F.col("id").alias("pivot"), F.col("runs").alias("pivot_runs"), F.col("label").alias("pivot_label"),
        F.col("buckets").alias("pivot_buckets"), F.col("parity").alias("pivot_parity"))
    alike = F.least("runs", "pivot_runs") >= SIMILARITY * F.greatest("runs", "pivot_runs")
    differing = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("pivot_parity")[k])) for k in range(PARITY)), F.lit(0))
    alike &= differing * (1 + SIMILARITY) <= (1 - SIMILARITY) * (F.col("runs") + F.col("pivot_runs")) + 1e-6
    here = F.lit(True) if known is None else (
        F.array_min(F.array_intersect("buckets", "pivot_buckets")) == F.col("bucket"))
    return (shared.join(chosen, "bucket").filter((F.col("label") != F.col("pivot_label")) & alike & here)
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())


def row_id(doc_id: str, text: str) -> Column:
    """One number for each different pair of id and text."""
    return F.xxhash64(doc_id, text)


def link_texts(docs: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Classes (`id`, `label`) of linked texts (`id`, `runs`, `parity`, `bands`); None if no two share a band."""
    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([jaccard(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    members = texts.select("id", "runs", "parity", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = members.join(sizes, "bucket")
    central = shared.groupBy("id").agg(F.sum("size").alias("central"), F.collect_set("bucket").alias("buckets"))
    shared = stored(shared.join(central, "id"), "buckets")
    whole = stored(docs.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
    largest = shared.agg(F.max("size")).first()[0]
    if largest is None:
        return None

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = (pairs.join(whole.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(whole.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(pairs.filter(similarity("text_a", "text_b") >= SIMILARITY).select("a", "b"), "links")

    links = linked(candidates(shared.filter(F.col("band") < FIRST_BANDS), None, 0, 1))
    known, tried, pivots = components(links), 0, PIVOTS
    while tried < largest:
        found = linked(candidates(shared, known, tried, pivots))
        if not found.isEmpty():
            links = links.union(found)
            known = components(links)
        # buckets whose members are all of one class need no more pivots
        label = F.coalesce("label", "id")
        still_open = (shared.filter(F.col("size") > pivots).join(known, "id", "left").groupBy("bucket", "size")
                      .agg(F.min(label).alias("low"), F.max(label).alias("high")).filter("low < high"))
        largest = still_open.agg(F.max("size")).first()[0] or 0
        tried, pivots = pivots, pivots * PIVOTS
    return known


def find_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `row` (a number for id and text), `class_id` (least
    id of its class) and `first` (whether the row stands for its class)."""
    @F.pandas_udf("struct<digest: binary, runs: long, parity: array<long>, bands: array<long>>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(x) for x in texts], columns=["digest", "runs", "parity", "bands"])

    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), row_id(doc_id, text).alias("id"))
    rows = stored(own.select("doc", "id", sketched("text").alias("s")).select("doc", "id", "s.*"), "sketches")
    # a text without words is only like itself
    rows = rows.withColumn("digest", F.coalesce("digest", F.col("id").cast("string").cast("binary")))
    texts = stored(rows.groupBy("digest").agg(F.min(F.struct("doc", "id")).alias("least"), F.first("runs").alias("runs"),
                                              F.first("parity").alias("parity"), F.first("bands").alias("bands")), "classes")
    texts = texts.withColumn("id", F.col("least.id"))
    known = link_texts(own.select("id", "text"), texts.filter("bands is not null"))
    texts = texts.select("digest", "least", "id") if known is None else (
        texts.select("digest", "least", "id").join(known, "id", "left"))
    texts = texts.withColumn("label", F.coalesce("label", "id") if known is not None else F.col("id"))
    heads = texts.groupBy("label").agg(F.min("least").alias("head"))
    return (rows.select("doc", "id", "digest").join(texts.select("digest", "label"), "digest").join(heads, "label")
            .select(F.col("doc").alias(doc_id), F.col("id").alias("row"), F.col("head.doc").alias("class_id"),
                    (F.col("id") == F.col("head.id")).alias("first")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the least id."""
    first = find_classes(docs, doc_id, text).filter("first").select("row").distinct()
    own = docs.select(row_id(doc_id, text).alias("row"), F.struct(*docs.columns).alias("document"))
    return own.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
