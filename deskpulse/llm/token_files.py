"""Token ids in seekable files: one zstandard frame for each document.

A file is a row of independent frames, each with its own checksum: one per document
(ids as little-endian unsigned 32-bit integers), one with the document ids, and a
trailing seek table in a skippable frame that any zstandard reader passes over.
A reader fetches the table first and then decompresses only the frames it wants.

Files are cut from documents sorted by id. Each task writes a file under a new name,
and only the names in the manifest count, which Spark commits once: files of failed or
repeated attempts are never read.

Defined results: a null text has no ids but the end id; documents without an id are
kept, first in order; repeated ids are kept side by side.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.shared import MEMO_CHARS, Memo

#: Words remembered per Python worker (about 200 bytes each, and as many from before).
MEMO_WORDS = 800_000
#: Characters of text whose words are looked up together.
CHUNK_CHARS = 4_000_000
#: A space that belongs to the word after it; no token reaches over its left side.
WORD_START = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")
#: A space as byte-level vocabularies write it, and marks that often end a word.
SPACE, MARKS = "Ġ", ".,;:!?"
#: Seekable zstandard: the skippable frame's number, the table's own, and its flag for checksums.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id.
NO_ID = -2**63


def stem(word: str) -> str:
    """A word without the mark that ends it, as letters and marks never share a token."""
    return word[:-1] if word[-1] in MARKS and word[:-1].isalpha() else word


class ByteEncoder:
    """A byte-level BPE tokenizer that remembers the words it has seen."""

    def __init__(self, model: bytes):
        self.library = Tokenizer.from_buffer(model)
        self.words = Memo(self.encode_word, MEMO_WORDS)
        self.texts = Memo(self.encode_text, 10_000)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        #: Whether a token starts with a space; in a row of words, each word's first one does.
        self.opens = np.array([self.library.id_to_token(i)[:1] == SPACE for i in range(self.library.get_vocab_size())])

    def encode_text(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, rest: str) -> bytes:
        """Packed ids of a space and the word after it."""
        head = stem(rest)
        return self.words[head] + self.texts[rest[-1]] if head != rest else self.encode_text(" " + rest)

    def learn(self, words: list[str]) -> None:
        """Remember new words, encoded in one call: half the work of single calls."""
        known, old = self.words, self.words.old
        new = [word for word in set(map(stem, words))
               if word not in known and word not in old and len(word) <= MEMO_CHARS and " " not in word]
        if new:
            ids = np.array(self.library.encode_batch_fast([" " + " ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            starts = (np.flatnonzero(self.opens[ids]) * 4).tolist()
            packed = ids.tobytes()
            for word, start, end in zip(new, starts, [*starts[1:], len(packed)], strict=True):
                self.words.remember(word, packed[start:end])

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        text = text or ""
        if any(token in text for token in self.special):
            return self.encode_text(text)
        first, *rest = WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        found = list(map(self.words.get, rest))
        if None in found:
            self.learn([word for word, ids in zip(rest, found, strict=True) if ids is None])
            found = map(self.words.__getitem__, rest)
        return b"".join([self.texts[first], *found])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each whole text, in chunks of bounded size."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self.encode_chunk(chunk)
                chunk, size = [], 0
        yield from self.encode_chunk(chunk)

    def encode_chunk(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text. Each different word is looked up once, however often it occurs."""
        simple = [" " in text and not LOOSE_SPACE.search(text) and not any(token in text for token in self.special) for text in texts]
        parts = pc.split_pattern(pa.array([text for text, plain in zip(texts, simple, strict=True) if plain], pa.string()), " ")
        found = parts.values.dictionary_encode()
        words, codes, bounds = found.dictionary.to_pylist(), found.indices.to_numpy(), parts.offsets.to_numpy()
        # a text's first word has no space before it
        opening = iter([words[code] for code in codes[bounds[:-1]]])
        packed = list(map(self.words.get, words))
        new = [k for k, ids in enumerate(packed) if ids is None]
        self.learn([words[k] for k in new if words[k]])
        for k in new:
            packed[k] = self.words[words[k]] if words[k] else b""
        ids, sizes = np.frombuffer(b"".join(packed), "<u4"), np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        lengths = sizes[codes]
        lengths[bounds[:-1]] = 0
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        rest = iter([ids[start:end].tobytes() for start, end in pairwise(ends[bounds].tolist())])
        for text, plain in zip(texts, simple, strict=True):
            yield self.texts[next(opening)] + next(rest) if plain else self.encode(text)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> ByteEncoder:
    """One encoder for each model and Python worker."""
    return ByteEncoder(model)


def encode(text: Column | str, model: bytes) -> Column:
    """The ids of each whole text as binary, little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder(model).encode_all(texts)), dtype=object)

    return encoded(text)


class FrameWriter:
    """Appends frames to an open file and ends it with the seek table."""

    def __init__(self, file):
        self.file, self.table = file, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.file.write(frame)
        self.table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.table, ENTRY).tobytes() + struct.pack("<IBI", len(self.table), CHECKSUMS, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class FrameReader:
    """Reads single frames of an open file by its seek table."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        self.table = np.frombuffer(file.read_at(count * ENTRY.itemsize, size - 9 - count * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, k: int) -> bytes:
        data = self.decompressor.decompress(self.file.read_at(int(self.table["packed"][k]), int(self.at[k])),
                                            max_output_size=int(self.table["size"][k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data


def write(docs: DataFrame, folder: str, model: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize whole documents into files of a new folder, in ascending order of id."""

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        name, writer, ids, tokens = f"{uuid.uuid4().hex}.ids.zst", None, [], 0
        for batch in batches:
            if writer is None and len(batch):
                writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            for key, packed in zip(batch["key"], encoder(model).encode_all(batch["text"]), strict=True):
                packed += struct.pack("<I", end_id)
                writer.add(packed)
                ids.append(key)
                tokens += len(packed) // 4
        if writer is not None:
            writer.add(np.array(ids, "<i8").tobytes())
            writer.close()
            yield pd.DataFrame({"file": [name], "first_id": [ids[0]], "last_id": [ids[-1]], "n_tokens": [tokens]})

    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    (rows.mapInPandas(written, "file string, first_id long, last_id long, n_tokens long")
     .write.parquet(f"{folder}/manifest"))


def read(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of a folder: `doc_id`, `start` (ids of all documents before it) and
    `ids` (packed, with the end id). With `wanted`, only their frames are decompressed."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"], strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    reader = FrameReader(file)
                    ids = np.frombuffer(reader.read(len(reader.table) - 1), "<i8")
                    starts = start + np.concatenate([[0], np.cumsum(reader.table["size"][:-1] // 4, dtype=np.int64)])
                    chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
                    for part in np.array_split(chosen, len(chosen) // 500 + 1):
                        yield pd.DataFrame({"doc_id": ids[part], "start": starts[part],
                                            "ids": [reader.read(k) for k in part]})

    # one row a file: a small table even for a very large corpus
    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest")
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if wanted is not None:
        files = files.filter(F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"),
                                      lambda x: x.between(F.col("first_id"), F.col("last_id"))))
    found = (files.select("file", "start").repartition(max(1, files.count()), "file")
             .mapInPandas(documents, "doc_id long, start long, ids binary"))
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
