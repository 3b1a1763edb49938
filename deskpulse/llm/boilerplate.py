"""Removing lines that many sites repeat: licence notes, menus, cookie banners.

A line's spread is the number of different sites that use it. Each line hash gets a
HyperLogLog sketch of its sites; sketches of all tasks merge in the aggregation, so a
line on a million pages costs one small sketch per task. Only lines whose estimate lies
near the threshold are counted exactly. A boilerplate line stays in its first document
(lowest id) and goes from all others, so no wording is lost from the corpus.

Defined results: lines are compared without surrounding white space; blank lines are
never removed; rows without a site count as no site; a null text stays null; equal rows
are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
#: Sketch size (log2 of its registers), and the share around the threshold that is counted exactly.
SKETCH_BITS, NEAR = 12, 0.1
#: All white space, carriage returns, tabs and no-break spaces included.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def trimmed(text: Column | str) -> Column:
    """A text without surrounding white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def text_lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """One row per non-blank line with hashes of the line and of its document's text."""
    line = trimmed("line")
    return (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("whole"), F.col(site).alias("site"),
                        F.split(text, "\n").alias("lines"))  # hashed before lines become rows, so once
            .select("doc", "whole", "site", F.posexplode("lines").alias("at", "line"))
            .filter(line != "")
            .select("doc", "whole", "site", "at", F.xxhash64(line).alias("hash"), F.crc32(line).alias("check")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines on at least `min_sites` sites, with their first place."""
    key = ["hash", "check"]
    spread = (lines.groupBy(*key)
              .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                   F.min(F.struct("doc", "whole", "at")).alias("first"))
              .withColumn("sites", F.hll_sketch_estimate("sites"))
              .filter(F.col("sites") >= min_sites * (1 - NEAR)))
    near = spread.filter(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (lines.select(*key, "site").dropna().join(near.select(*key), key, "left_semi").distinct()
             .groupBy(*key).count().filter(F.col("count") >= min_sites))
    return (spread.filter(F.col("sites") > min_sites * (1 + NEAR)).select(*key, "first")
            .unionByName(near.join(exact, key, "left_semi").select(*key, "first")))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, doc_id: str = "doc_id", text: str = "text",
                       site: str = "source", removed: str | None = None) -> DataFrame:
    """The documents without repeated boilerplate lines; `removed` names an added column
    with the number of lines taken from each."""
    lines = text_lines(docs, doc_id, text, site)
    place = F.struct("doc", "whole", "at")
    drop = (lines.join(widespread_lines(lines, min_sites), ["hash", "check"])
            .filter(~place.eqNullSafe(F.col("first")))
            .groupBy("doc", "whole").agg(F.collect_set("at").alias("drop")))
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    found = own.join(drop, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("whole")), "left").select(
        "row", "drop", F.when(F.col("drop").isNotNull(), F.split(F.col("row")[text], "\n")).alias("lines"))
    columns = [F.coalesce(kept_lines("lines", "drop"), F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if c != removed]
    if removed:
        columns.append(F.coalesce(F.size("drop"), F.lit(0)).alias(removed))
    return found.select(*columns)


def kept_lines(lines: str, drop: str) -> Column:
    """A text from its lines without those of the given numbers, which are left out by a hash set."""
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
    return F.array_join(F.transform(numbers, lambda k: F.get(lines, k)), "\n")
