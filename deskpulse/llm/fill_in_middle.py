"""Texts rearranged for fill-in-the-middle training, and exactly restored.

A text is cut into units (runs of ASCII letters, and single other characters) at two places
that the document's id fixes, so prefix, middle and suffix never split a word. A repeatable
share of documents stays plain; the others become prefix, suffix, middle ("psm") or suffix,
prefix, middle ("spm"), each part after its mark.

No text is put together in memory. Documents are dealt as pieces of whole units, keyed by
document and place in the output; a secondary sort (repartitioning by document, sorting
within partitions by document and place) lets one task read each document's pieces in order,
whatever its length, and pass them to a running digest. To restore the text, the marks met
in the output tell each piece's original place, and pieces are sorted again within the
partition, without another shuffle.

Defined results: a null text counts as empty; empty texts and texts that hold a mark stay
plain; a null id counts as an empty one; repeated rows are documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before each part, in the order of the parts in the text.
PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
MARKS = [PREFIX, MIDDLE, SUFFIX]
ORDERS = {"psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
#: Percentage of documents that are rearranged, and of these the one that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Units in a piece, and pieces that a task hands on at once.
UNITS, ROWS = 1024, 1000

ABOUT = "struct<doc: string, units: long, form: string, prefix_chars: long, middle_chars: long>"
PIECE = f"row long, place long, text string, about {ABOUT}, output_sha256 string"


def unit_ends(text: str) -> np.ndarray:
    """Where the units of a text end, after a leading 0."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    inner = np.flatnonzero(~(letter[1:] & letter[:-1])) + 1
    return np.concatenate([[0], inner, [len(text)] if text else []]).astype(np.int64)


def arrange(doc: str | None, text: str, seed: int) -> tuple[dict, list[str]]:
    """What is known about a document, and its output in pieces."""
    ends = unit_ends(text)
    n = len(ends) - 1
    draw = hashlib.sha256(f"{seed}:{doc or ''}".encode()).hexdigest()
    first, second, rearranged, order = (int(draw[k:k + 8], 16) for k in range(0, 32, 8))
    cuts = [0, *sorted((first % (n + 1), second % (n + 1))), n]
    if not text or any(mark in text for mark in MARKS) or rearranged % 100 >= REARRANGED:
        about = {"doc": doc, "units": n, "form": "plain", "prefix_chars": None, "middle_chars": None}
        return about, cut(text, ends, 0, n)
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    about = {"doc": doc, "units": n, "form": form, "prefix_chars": int(ends[cuts[1]]),
             "middle_chars": int(ends[cuts[2]] - ends[cuts[1]])}
    parts = {mark: cut(text, ends, *cuts[k:k + 2]) for k, mark in enumerate(MARKS)}
    return about, [piece for mark in ORDERS[form] for piece in (mark, *parts[mark])]


def cut(text: str, ends: np.ndarray, start: int, end: int) -> list[str]:
    """The units from start to end as pieces of many units."""
    return [text[ends[k]:ends[min(k + UNITS, end)]] for k in range(start, end, UNITS)]


def in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Piece rows as record batches of bounded length."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.struct(
        [("doc", pa.string()), ("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
         ("middle_chars", pa.int64())]), pa.string()]
    names = ["row", "place", "text", "about", "output_sha256"]
    while held := list(islice(rows, ROWS)):
        columns = zip(zip(*held, strict=True), types, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names)


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Sorted pieces, one document after the other, without holding a document."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    return groupby(rows, itemgetter(0))


def output_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """The rearranged documents as pieces, sorted by `row` (a number for each document) and
    `place`; each document's first piece, at place -1, is empty and tells `about` it."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row, doc, text in zip(*batch.columns, strict=True):
                    about, parts = arrange(doc.as_py(), text.as_py() or "", seed)
                    yield row.as_py(), -1, "", about, None
                    yield from ((row.as_py(), k, part, None, None) for k, part in enumerate(parts))
        return in_batches(rows())

    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("string").alias("doc"), F.col(text).alias("text"))
    return own.mapInArrow(pieces, PIECE).repartition("row").sortWithinPartitions("row", "place")


def original_pieces(pieces: DataFrame) -> DataFrame:
    """Sorted output pieces put back in their original order, without marks; each document's
    first piece gains the digest of the output."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row, parts in by_document(batches):
                about, digest, section = next(parts)[3], hashlib.sha256(), 0
                for _, place, text, _, _ in parts:
                    digest.update(text.encode())
                    if about["form"] != "plain" and text in MARKS:
                        section = MARKS.index(text)
                    else:
                        yield row, section << 40 | place, text, None, None
                yield row, -1, "", about, digest.hexdigest()
        return in_batches(rows())

    return pieces.mapInArrow(restore, PIECE).sortWithinPartitions("row", "place")


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document: `row`, what is known `about` it, and the digests of its output
    and of the text restored from it."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row, parts in by_document(batches):
                _, _, _, about, output = next(parts)
                restored = hashlib.sha256()
                for part in parts:
                    restored.update(part[2].encode())
                yield row, 0, restored.hexdigest(), about, output
        return in_batches(rows())

    return original_pieces(pieces).mapInArrow(digest, PIECE).select(
        "row", "about", "output_sha256", F.col("text").alias("restored_sha256"))


def joined_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its pieces joined: `row`, `about` and `text`."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((row, 0, "".join(part[2] for part in parts), about, None)
                          for row, parts in by_document(batches) for about in [next(parts)[3]])

    return pieces.mapInArrow(join, PIECE).select("row", "about", "text")
