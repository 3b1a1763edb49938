"""Finding benchmark questions and answers inside training documents.

All test items are normalised to lower-case words and cut into windows of ten
consecutive words; an item of fewer words is one window. One Aho-Corasick automaton over
all windows scans each document once, and the matches are mapped back to the words and
characters of the original text.

Words are runs of letters A-Z (in either case), digits and all characters beyond ASCII.
Defined results: a null or wordless text has no hits; a null or wordless item is never
found; items that share a window are all reported; items without an id are reported as null.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.shared import unused_name

WINDOW = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases letters and turns ASCII characters outside words into spaces.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of test items in one automaton; more items are searched for in several passes.
BLOCK_CHARS = 400_000

FOUND = "struct<words: long, spans: array<struct<item: string, first: int, last: int, start: int, end: int>>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class Windows:
    """The automaton over the windows of some test items."""

    def __init__(self, items: Iterable[tuple[str | None, str]], size: int = WINDOW):
        owners = defaultdict(set)
        for item, text in items:
            found = words(text)
            for k in range(max(1, len(found) - size + 1) if found else 0):
                owners[b" ".join(found[k:k + size]).decode()].add(item)
        self.matches = ahocorasick.Automaton()
        for window, names in owners.items():
            self.matches.add_word(f" {window} ", (window.count(" ") + 1, sorted(names, key=lambda name: (name is None, name or ""))))
        if owners:
            self.matches.make_automaton()

    def search(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words, and runs of words covered by an item's windows with
        their place in the text."""
        own = words(text)
        found = b" ".join(own).decode()
        hits = list(self.matches.iter(f" {found} ")) if found and len(self.matches) else []
        if not hits:
            return len(own), []
        places = [m.span() for m in WORD.finditer(text)]
        # word number by the position of the space after the word
        number, at = {}, 0
        for k, word in enumerate(found.split(" ")):
            at += len(word) + 1
            number[at] = k
        runs: dict[str | None, list[list[int]]] = defaultdict(list)
        for end, (length, names) in hits:
            last = number[end]
            for item in names:
                covered, first = runs[item], last - length + 1
                while covered and first <= covered[-1][1] + 1:
                    first = min(first, covered.pop()[0])
                covered.append([first, last])
        return len(own), [
            {"item": item, "first": first, "last": last, "start": places[first][0], "end": places[last][1]}
            for item, covered in runs.items() for first, last in covered]


@lru_cache(maxsize=8)
def windows(items: tuple[tuple[str | None, str], ...], size: int) -> Windows:
    """One automaton for each set of items and Python worker."""
    return Windows(items, size)


def find_items(text: Column | str, items: tuple[tuple[str | None, str], ...], size: int = WINDOW) -> Column:
    """Number of words of a text, and its spans that hold windows of some items."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        search = windows(items, size).search
        return pd.DataFrame([search(text) for text in texts], columns=["words", "spans"])

    return found(text)


def blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
           limit: int = BLOCK_CHARS) -> list[tuple[tuple[str | None, str], ...]]:
    """The test items in blocks of bounded size. A benchmark is a small, stated set; it
    passes the driver item by item, whatever its size."""
    out, size = [[]], 0
    items = benchmark.filter(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), text).distinct()
    for item, whole in items.toLocalIterator():
        if size + len(whole) > limit and out[-1]:
            out.append([])
            size = 0
        out[-1].append((item, whole))
        size += len(whole)
    return [tuple(block) for block in out]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", spans: str = "spans",
                   n_words: str = "n_words", size: int = WINDOW) -> DataFrame:
    """The documents with their number of words and the spans that hold text of test
    items: item id, first and last word (from 0), start and end character (end
    exclusive). Columns of those names are replaced."""
    found = {unused_name(docs, f"search_{k}"): find_items(text, items, size) for k, items in enumerate(blocks(benchmark))}
    docs, searches = docs.withColumns(found), list(found)
    return docs.withColumns({n_words: F.col(searches[0])["words"],
                             spans: F.concat(*(F.col(c)["spans"] for c in searches))}).drop(*searches)


def hit_words(spans: Column | str) -> Column:
    """Numbers of the words inside any span, each once."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Only the documents that hold no window of a test item."""
    spans, n_words = (unused_name(docs, name) for name in ("spans", "n_words"))
    found = find_benchmark(docs, benchmark, text, spans, n_words)
    return found.filter(F.size(spans) == 0).select(*docs.columns)
