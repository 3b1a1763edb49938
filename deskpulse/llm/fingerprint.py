"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every run of five words is hashed once. The top bits of the hash choose one of 128 bins,
and each bin keeps its least hash. An empty bin borrows from a filled one: each bin ranks
all others in an order of its own, and takes the first filled one (optimal
densification). Only the low eight bits of each bin are stored, eight bins to a long.

Two fingerprints agree in a bin with the likeness of the texts plus a chance of 1/256;
`likeness` corrects for that chance.

Defined results: null and blank texts share the fingerprint of no words; a text of one to
four words counts as one run; white space and letter case don't matter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.shared import stored

WORDS, BINS, BITS = 5, 128, 8
LANES = 64 // BITS
LOW_BITS = sum(1 << BITS * k for k in range(LANES))
#: Stands for a missing document id.
NO_ID = -2**63


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` repeats it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def bin_of(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (BINS - 1).bit_length())


def shingle_hashes(text: Column) -> Column:
    """One hash for each run of five words; texts of fewer words have one."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda own: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own) - WORDS, F.lit(0))),
        lambda at: F.xxhash64(*(F.get(own, at + k) for k in range(WORDS)))))


def least_by_bin(hashes: Column) -> Column:
    """The least hash of each bin that has any."""
    return let(F.sort_array(hashes), lambda own: F.filter(
        own, lambda x, at: (at == 0) | (bin_of(x) != bin_of(F.get(own, at - 1)))))


def filled_bins(least: Column) -> Column:
    """A hash for every bin, empty ones filled from others."""
    def borrowed(slot: Column, own: Column) -> Column:
        ranked = F.transform(own, lambda x: F.struct(F.xxhash64(slot, bin_of(x)), x.alias("x")))
        return F.array_min(ranked)["x"]

    def all_bins(own: Column, bins: Column) -> Column:
        slots = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        return F.transform(slots, lambda slot: let(F.array_position(bins, slot), lambda at: F.when(
            at > 0, F.get(own, (at - 1).cast("int"))).otherwise(borrowed(slot, own))))

    return let(least, lambda own: let(F.transform(own, bin_of), lambda bins: all_bins(own, bins)))


def fingerprint(text: Column | str) -> Column:
    """The packed fingerprint of a whole text: an array of 16 longs."""
    text = F.col(text) if isinstance(text, str) else text

    def packed(own: Column) -> Column:
        lanes = [lambda at, k=k: F.shiftleft(F.get(own, at * LANES + k).bitwiseAND((1 << BITS) - 1), BITS * k)
                 for k in range(LANES)]
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // LANES - 1)),
                           lambda at: reduce(Column.bitwiseOR, [lane(at) for lane in lanes]))

    return let(filled_bins(least_by_bin(shingle_hashes(text))), packed)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common word runs (0 to 1) of the texts behind two fingerprints."""
    def fold(x: Column, shift: int) -> Column:
        return let(x, lambda y: y.bitwiseOR(F.shiftrightunsigned(y, shift)))

    def unequal(x: Column) -> Column:
        return F.bit_count(reduce(fold, (4, 2, 1), x).bitwiseAND(F.lit(LOW_BITS)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: unequal(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), ((1 - apart / BINS) - chance) / (1 - chance))


def as_text(packed: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def neighbours(keys: DataFrame) -> DataFrame:
    """Each different (id, whole, n) with the key before it in order of id, as `to_id`,
    `to_whole` and `to_n`; the first follows the last."""
    order, names = ["id", "whole", "n"], ["to_id", "to_whole", "to_n"]
    ranges = stored(keys.select(*order).distinct().repartitionByRange("id", "whole")
                    .withColumn("part", F.spark_partition_id()), "order")
    before = F.lag(F.struct(*order)).over(Window.partitionBy("part").orderBy(*order))
    # one row for each partition, so a small table
    last = ranges.groupBy("part").agg(F.max(F.struct(*order)).alias("last"))
    parts = Window.orderBy("part")
    end = F.last("last").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = last.select("part", F.coalesce(F.lag("last").over(parts), end).alias("carried"))
    found = ranges.withColumn("before", before).join(F.broadcast(last), "part")
    found = found.withColumn("before", F.coalesce("before", "carried"))
    return found.select("id", "whole", *(F.col("before")[a].alias(b) for a, b in zip(order, names, strict=True)))


def splice_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the start of the next one, as many characters as half of its own:
    `doc_id`, `text`, `next_text_start`, `key` and `next_key` (which name the two documents).
    Rows that repeat an id and its text are one document, and each gets the same result."""
    own = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("whole", F.xxhash64("text"))
    links = neighbours(own.select("id", "whole", F.char_length("text").alias("n")))
    heads = (own.join(links, ["id", "whole"])
             .select("to_id", "to_whole", F.struct("id", "whole").alias("next_key"),
                     F.substring("text", F.lit(1), F.floor(F.col("to_n") / 2).cast("int")).alias("head"))
             .groupBy(F.col("to_id").alias("id"), F.col("to_whole").alias("whole"))
             .agg(F.first("head").alias("next_text_start"), F.first("next_key").alias("next_key")))
    return own.join(heads, ["id", "whole"]).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", "next_text_start",
        F.struct("id", "whole").alias("key"), "next_key")
