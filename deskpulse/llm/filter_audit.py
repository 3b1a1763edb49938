"""How quality filters interact: what each removes, alone and after others, in every order.

The words of the corpus become a sparse document-term matrix. Each task turns its documents
into shards of compressed sparse rows over the shard's own words. One dictionary of the corpus
numbers the words by their hashes. It holds each word once, which shows the few words that
share a hash; those get numbers of their own. So a shard numbers its words by itself, and a
word in every document costs one row a shard, not one a document. Row sums (words) and nonzero
counts (different words) decide the filters on length and repetition.

Filters only look at a text, so all documents with the same text fail the same ones, but
for the filter on copies. Copies are therefore counted (all documents less one original
for each text), and no document is ever joined with its copies. From the number of
documents per group and set of failed filters follows what every filter removes at every
place of every order.

Defined results: a null text counts as empty; a null group as the empty string; of the
documents with the same text the one with the least id is the original (one without an id
only if no copy has one), all others are copies, repeated rows included; several labels of
a document count if one of them holds; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, permutations, repeat
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from deskpulse.llm.shared import stored

#: Filters by letter: too few words, too few different words, too many capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 50, 65, 5, "[#$%&*|]"
#: Bytes of text after which a shard is full.
SHARD_BYTES = 2 << 20
#: Shards in a file, all of which are in memory at once when it is written or read.
FILE_SHARDS = 4
#: Bits of a word's hash that number it, and the seed of Spark's own hash function.
NUMBER_BITS, SEED = 63, 42
SHARD = "rows array<struct<{row}>>, starts binary, columns binary, counts binary"


class Shard:
    """Compressed sparse rows of some documents over their own words."""

    def __init__(self) -> None:
        self.rows, self.size = [], 0
        self.starts, self.columns, self.counts = [0], [], []
        # a new word gets the next number; words that knew their own dict would outlive the shard
        self.words: defaultdict[bytes, int] = defaultdict(count().__next__)

    def add(self, row: pa.Array, text: bytes) -> None:
        found = Counter(text.split())  # bytes are split at ASCII white space only
        self.rows.append(row)
        self.size += len(text)
        self.columns.append(np.fromiter(map(self.words.__getitem__, found), np.int32, len(found)))
        self.counts.append(np.fromiter(found.values(), np.int32, len(found)))
        self.starts.append(self.starts[-1] + len(found))

    def batch(self) -> pa.RecordBatch:
        """The shard as one row, its columns being places in its words."""
        arrays = np.array(self.starts, np.int32), np.concatenate(self.columns), np.concatenate(self.counts)
        return pa.RecordBatch.from_arrays(
            [one_list(pa.concat_arrays(self.rows)), *(pa.array([x.tobytes()]) for x in arrays),
             one_list(pa.array(list(self.words), pa.binary()))],
            ["rows", "starts", "columns", "counts", "words"])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a task in shards of bounded size."""
    shard = Shard()
    for batch in batches:
        for k, text in enumerate(batch["text"].cast(pa.binary())):
            shard.add(batch["row"].slice(k, 1), text.as_py() or b"")
            if shard.size >= SHARD_BYTES:
                yield shard.batch()
                shard = Shard()
    if shard.rows:
        yield shard.batch()


def one_list(values: pa.Array) -> pa.ListArray:
    """The values as a column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def renumbered_words(words: DataFrame, bits: int = NUMBER_BITS) -> dict[bytes, int]:
    """Numbers below zero for the words whose hashes are the same. Of n different words about
    n * n / 2^64 pairs are: none in most corpora, a few among ten billion words."""
    dictionary = words.distinct().select("word", F.shiftrightunsigned(F.xxhash64("word"), 64 - bits).alias("number"))
    shared = [row["number"] for row in dictionary.groupBy("number").count().filter("count > 1").collect()]
    if not shared:
        return {}
    found = dictionary.filter(F.col("number").isin(shared)).collect()
    return {word: -k for k, word in enumerate(sorted(bytes(row["word"]) for row in found), 1)}


def number_words(words: list[bytes], renumbered: dict[bytes, int], bits: int = NUMBER_BITS) -> np.ndarray:
    """The number of each word in the dictionary of the corpus."""
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))
    numbers = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    if renumbered:
        numbers = np.array([renumbered.get(word, n) for word, n in zip(words, numbers.tolist(), strict=True)], np.int64)
    return numbers


def term_matrix(docs: DataFrame, text: str, bits: int = NUMBER_BITS, **row: Column) -> DataFrame:
    """The document-term matrix in shards: `rows` (the given columns of each document) and,
    packed, `starts` (32-bit integers), `columns` (numbers of words in the whole corpus, 64-bit)
    and `counts` (32-bit)."""
    docs = docs.select(F.col(text).alias("text"), F.struct(*[c.alias(name) for name, c in row.items()]).alias("row"))
    fields = field_list(docs.schema["row"].dataType)
    shards = stored(docs.mapInArrow(count_words, SHARD.format(row=fields) + ", words array<binary>"), "shards", FILE_SHARDS)
    renumbered = renumbered_words(shards.select(F.explode("words").alias("word")), bits)

    def number_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                shard = batch.slice(k, 1)
                numbers = number_words(shard["words"][0].values.to_pylist(), renumbered, bits)
                columns = numbers[np.frombuffer(shard["columns"][0].as_buffer(), np.int32)]
                yield pa.RecordBatch.from_arrays([shard["rows"], shard["starts"], pa.array([columns.tobytes()]), shard["counts"]],
                                                 ["rows", "starts", "columns", "counts"])

    return shards.mapInArrow(number_columns, SHARD.format(row=fields))


def field_list(struct: StructType) -> str:
    return ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in struct)


def row_totals(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with `words` (row sum) and `distinct_words` (nonzero count)."""
    fields = field_list(matrix.schema["rows"].dataType.elementType)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, columns, counts in zip(*batch.columns, strict=True):
                starts, counts = (np.frombuffer(x.as_buffer(), np.int32) for x in (starts, counts))
                if 8 * len(counts) != len(columns.as_buffer()):
                    raise ValueError("a shard's columns and counts differ in length")
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[starts]
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array(np.diff(sums)), pa.array(np.diff(starts).astype(np.int64))],
                    ["row", "words", "distinct_words"])

    return matrix.mapInArrow(totals, f"row struct<{fields}>, words long, distinct_words long").select("row.*", "words", "distinct_words")


def failed_filters(docs: DataFrame, doc_id: str, text: str, group: str) -> DataFrame:
    """Each document's `id`, `part`, `digest` of the text, and `failed`: one bit for each
    filter that its text fails, but for the one on copies."""
    whole = F.coalesce(text, F.lit(""))
    found = row_totals(term_matrix(
        docs, text, id=F.col(doc_id), part=F.coalesce(F.col(group).cast("string"), F.lit("")),
        digest=F.unhex(F.sha2(whole, 256)), symbols=whole.rlike(SYMBOLS),
        capitals=100 * F.regexp_count(whole, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.char_length(whole)))
    fails = [F.col("words") < MIN_WORDS, 100 * F.col("distinct_words") < MIN_DISTINCT_PERCENT * F.col("words"),
             F.col("capitals"), F.col("symbols")]
    return found.select("id", "part", "digest", sum(f.cast("int") * (1 << k) for k, f in enumerate(fails)).alias("failed"))


def failure_counts(rows: DataFrame) -> DataFrame:
    """Documents (`n`, `good`, `toxic`) per part and set of failed filters, copies included."""
    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *kind)).alias("first")).select("first.*")
    copies = F.col("failed").bitwiseOR(COPY).alias("failed")
    every = rows.select("part", copies, "good", "toxic", F.lit(1).alias("n"))
    originals = first.select("part", F.explode(F.array(
        F.struct("failed", F.lit(1).alias("n")), F.struct(copies, F.lit(-1).alias("n")))).alias("one"), "good", "toxic")
    return (every.union(originals.select("part", "one.failed", "good", "toxic", "one.n")).groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  group: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step
    keeps, removes and finds removed, and those that only its filter would remove."""
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic"))])
    rows = failed_filters(docs, doc_id, text, group).join(marks, "id", "left").fillna(0, ["good", "toxic"])
    counts = failure_counts(stored(rows, "failed-filters"))
    # what a step does depends on its filter and the set of those before it, not on their order
    steps = [(own, before) for own in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> own & 1]
    step = F.explode(F.array(*[F.struct(F.lit(1 << own).alias("own"), F.lit(before).alias("before")) for own, before in steps]))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(which: Column, n: Column | str = "n") -> Column:
        return F.sum(F.when(which, F.col(n) if isinstance(n, str) else n).otherwise(0)).cast("long")

    # of all orders, a document is removed by each filter it fails in an equal share
    share = F.col("n") * (factorial(len(FILTERS)) / F.bit_count("failed")).cast("long")
    found = counts.select("*", step.alias("step")).select("*", "step.*").groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), total(fails, share).alias("shapley"))
    orders = [("".join(order), k + 1, 1 << FILTERS.index(order[k]), sum(1 << FILTERS.index(f) for f in order[:k]))
              for order in permutations(FILTERS) for k in range(len(FILTERS))]
    table = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, own int, before int")
    return found.join(F.broadcast(table), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
