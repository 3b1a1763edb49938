"""Documents joined by the word runs they share: an exact Jaccard join with PartEnum signatures.

A document is the set of its runs of three words. Two documents are linked if they share at
least 90 % of all runs that either has. Sizes fall into bands so that linked sets lie in the
same or in neighbouring ones. For each band the sizes bound by how many runs linked sets can
differ. The domain of runs is parted into groups, half as many as that bound, so one group
holds at most one differing run; each group has three parts, of which two must then agree.
A signature is what a set has in two of a group's three parts. Linked sets therefore always
share a signature, and others rarely do, as a signature covers a dozen runs.

Equal sets are joined first, by a plain aggregation. Of the sets with a common signature all
are compared with the most connected one, which links large groups of near copies in one
pass. Where a signature's sets are then still in several components, those outside the
largest one are compared with all others, so no link is lost. Sets differ in at least as
many runs as parity bits of theirs, so most of these pairs go before they become rows.

Defined results: texts without words, null ones included, have no runs and are linked with
nothing; texts of one or two words have one run, all of it; repeated rows are equal sets; a
component is named by its least document id (none if no member has one).
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.near_duplicates import GOLDEN, components, mix, row_id
from deskpulse.llm.shared import Memo, held, stored

WORDS, PERCENT = 3, 90
#: Parts of a group; signatures leave out one of them in turn.
PARTS = 3
#: Longs of 64 bits that hold whether each of 512 bins has an odd number of runs.
PARITY = 8


def word_hashes() -> Memo:
    """Hashes of words in bytes, remembered by each Python worker."""
    return held("word hashes in bytes", lambda: Memo(lambda word: int.from_bytes(blake2b(word, digest_size=8).digest(), "little")))


def band_ends() -> np.ndarray:
    """Largest set size of each band; sets that can be linked are at most one band apart."""
    ends = [0]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] + 1) * 100 // PERCENT)
    return np.array(ends)


BAND_ENDS = band_ends()


def run_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the different runs of three words; only ASCII letters change case."""
    words = (text or "").encode().lower().split()  # bytes are split at ASCII white space only
    own = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(len(own) - WORDS + 1, min(len(own), 1)), np.uint64)
    for k in range(min(WORDS, len(own))):
        runs = mix(runs + GOLDEN) + own[k:k + len(runs)]
    return np.unique(mix(runs))


def signatures(runs: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set, for links within its size band and up to the next."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs + GOLDEN))])
    found, band = [], int(np.searchsorted(BAND_ENDS, len(runs)))
    for upper in (band, band + 1):
        differing = (100 - PERCENT) * 2 * int(BAND_ENDS[upper]) // (100 + PERCENT)
        if differing == 0:  # only equal sets can be linked
            continue
        groups = differing // 2 + 1
        edges = np.arange(1, PARTS * groups, dtype=np.uint64) * np.uint64(2**64 // (PARTS * groups))
        parts = np.diff(sums[np.concatenate([[0], np.searchsorted(runs, edges), [len(runs)]])]).reshape(groups, PARTS)
        place = np.arange(PARTS * groups, dtype=np.uint64).reshape(groups, PARTS) + np.uint64(upper << 40)
        found.append(mix(parts.sum(axis=1, keepdims=True) - parts + mix(place + GOLDEN)).ravel())
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity(runs: np.ndarray) -> np.ndarray:
    """Bits that tell which bins hold an odd number of runs."""
    odd = np.bincount((runs >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(text: str | None) -> tuple:
    """Digest and size of a text's set of runs, its parity bits and its signatures."""
    runs = run_set(text)
    if not len(runs):
        return None, 0, None, None
    return blake2b(runs.tobytes(), digest_size=16).digest(), len(runs), parity(runs), signatures(runs).view(np.int64)


@lru_cache(maxsize=64)
def recent_set(text: str) -> np.ndarray:
    return run_set(text)


def linked(a: str, b: str) -> bool:
    """Whether two texts share enough of their runs."""
    x, y = recent_set(a), recent_set(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= PERCENT * (len(x) + len(y) - common)


def alike(a: str, b: str) -> Column:
    """Whether sets with sizes `a`.n and `b`.n may be linked."""
    return PERCENT * F.greatest(f"{a}.n", f"{b}.n") <= 100 * F.least(f"{a}.n", f"{b}.n")


def central_pairs(members: DataFrame) -> DataFrame:
    """Each member of a signature's sets with the one that shares most with all others."""
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    centers = (members.join(central, "id").groupBy("signature")
               .agg(F.max(F.struct("central", "id", "n")).alias("p")).select("signature", "p.id", "p.n"))
    return (members.alias("m").join(centers.alias("c"), "signature")
            .filter((F.col("m.id") != F.col("c.id")) & alike("m", "c")).select(*ordered("m.id", "c.id")).distinct())


def ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def remaining_pairs(members: DataFrame, sets: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a signature's sets in different components, as far as they can be linked."""
    members = members.join(known, "id", "left").withColumn("label", F.coalesce("label", "id"))
    labels = members.groupBy("signature", "label").agg(F.count("*").alias("sets"))
    mixed = (labels.groupBy("signature").agg(F.count("*").alias("labels"), F.max(F.struct("sets", "label")).alias("top"))
             .filter("labels > 1").select("signature", F.col("top.label").alias("top")))
    members = stored(members.join(mixed, "signature").join(sets.select("id", "parity"), "id"), "mixed-signatures")
    few = members.filter(F.col("label") != F.col("top"))
    differing = sum((F.bit_count(F.col("m.parity")[k].bitwiseXOR(F.col("f.parity")[k])) for k in range(PARITY)), F.lit(0))
    near = alike("m", "f") & (differing * (100 + PERCENT) <= (100 - PERCENT) * (F.col("m.n") + F.col("f.n")))
    once = (F.col("m.label") == F.col("m.top")) | (F.col("f.id") < F.col("m.id"))
    return (few.alias("f").join(members.alias("m"), "signature").filter((F.col("f.label") != F.col("m.label")) & once & near)
            .select(*ordered("f.id", "m.id")).distinct())


def link_sets(docs: DataFrame, sets: DataFrame, signed: DataFrame, bits: DataFrame) -> DataFrame:
    """Components (`id`, `label`) of linked sets (`id`, `row`, `n`) by signature rows (`id`,
    `signature`) and parity bits (`row`, `parity`)."""
    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(x, y) for x, y in zip(a, b, strict=True)], dtype="bool")

    shared = stored(signed.groupBy("signature").count().filter("count > 1").withColumnRenamed("count", "size"), "shared-signatures")
    members = stored(signed.join(shared, "signature").join(sets.select("id", "n"), "id"), "members")
    wanted = members.select("id").distinct().join(sets, "id").select("id", "row")
    texts = stored(docs.join(wanted, "row").select("id", "text").dropDuplicates(["id"]), "texts")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(pairs.filter(verified("text_a", "text_b")).select("a", "b"), "links")

    first = links(central_pairs(members))
    rest = links(remaining_pairs(members, sets.join(bits, "row"), components(first)))
    return components(first.union(rest))


def join_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `runs` (different runs of three words) and
    `component_id`, the least id of the documents it is linked to, directly or through others."""
    @F.pandas_udf("struct<digest: binary, n: long, parity: array<long>, signatures: array<long>>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(x) for x in texts], columns=["digest", "n", "parity", "signatures"])

    own = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), row_id(doc_id, text).alias("row"))
    rows = stored(own.select("doc", "row", sketched("text").alias("s")).select("doc", "row", "s.*"), "run-sets")
    sets = stored(rows.filter("digest is not null").groupBy("digest").agg(
        F.min("doc").alias("least"), F.min("row").alias("row"), F.min("n").alias("n"))
        .withColumn("id", F.monotonically_increasing_id()), "different-sets")
    signed = rows.select("row", "signatures").join(sets.select("id", "row"), "row").select(
        "id", F.explode("signatures").alias("signature"))
    bits = rows.select("row", "parity").dropDuplicates(["row"])
    found = sets.join(link_sets(own.select("row", "text"), sets, signed, bits), "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    heads = found.groupBy("label").agg(F.min("least").alias("component_id"))
    heads = found.select("digest", "label").join(heads, "label").select("digest", "component_id")
    return rows.select("doc", "n", "digest").join(heads, "digest", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("runs"),
        F.when(F.col("digest").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id"))
