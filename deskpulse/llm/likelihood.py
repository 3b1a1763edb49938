"""How likely each document is under a subword language model learned from the corpus.

A word can be cut into pieces of an existing vocabulary in many ways, and the model adds
up the probability of all of them: a forward recursion in log space over the lattice of
pieces. The vocabulary's own scores weight the cuts at first; one pass over the words of
all training documents then replaces them by expected counts of the pieces.

A word that training documents use is an arc of its own beside its pieces: both are mixed
by how often the corpus shows a new word (Witten-Bell), so the model grows with the corpus.

The lattice is solved once for each different word. Documents are dealt into blocks, each
block asks for the values of its own words, and the sums are taken where the texts are.

Text is lower-cased (A-Z) and split at ASCII white space, and one end follows the last
word. Next to the model's score stands a plain word-frequency baseline. Defined results:
a null or blank text is just the end; without training documents all words are unknown.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from math import log

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.shared import stored

SPACE = "▁"
LOWER = bytes(range(256)).lower()
#: Larger blocks ask for fewer words in all, but hold more text in memory at once.
BLOCK_DOCS = 2000
#: Added to the count of each word, and to the expected count of each piece.
WORD_PRIOR, PIECE_PRIOR = 0.1, 0.1


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


class Lattice:
    """The pieces of a vocabulary, found in many words at once."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size, self.end = library.get_piece_size(), library.eos_id()
        self.matches, self.byte_id = ahocorasick.Automaton(), {}
        self.lengths, self.known = np.zeros(self.size, np.int64), np.zeros(sys.maxunicode + 1, bool)
        rank = np.zeros(self.size)
        for i in range(self.size):
            piece = library.id_to_piece(i)
            rank[i] = max(0.0, -library.get_score(i))
            if library.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                rank[i] = self.size
            elif not library.is_control(i) and not library.is_unknown(i):
                self.matches.add_word(piece, i)
                self.lengths[i] = len(piece)
                if len(piece) == 1:
                    self.known[ord(piece)] = True
        self.matches.make_automaton()
        # scores of a merged vocabulary are ranks, and frequency falls with the rank
        weight = 1 / (rank + 10)
        self.first_weights = np.log(weight / weight.sum())

    def likelihood(self, words: Iterable[str], weights: np.ndarray) -> np.ndarray:
        """Log probability of each word, over all ways to cut it."""
        arcs = Arcs(self, words)
        return arcs.forward(weights)[arcs.last]

    def expect(self, words: Iterable[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected number of each piece in `counts` uses of the words."""
        return Arcs(self, words).expect(counts, weights)


class Arcs:
    """All pieces in some words as arcs between places, each word with places of its own.

    Arcs are in order of the distance from the start of their word to their end, so that
    one step of a recursion serves all words. Characters outside the vocabulary are arcs
    that stand for their bytes, with numbers after those of the pieces."""

    def __init__(self, own: Lattice, words: Iterable[str]):
        words = [SPACE + word for word in words]
        text, sizes = "".join(words), np.array([len(word) for word in words], np.int64)
        found = np.fromiter(chain.from_iterable(own.matches.iter(text)), np.int64).reshape(-1, 2)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        strange = np.flatnonzero(~own.known[points])
        characters, number = np.unique(points[strange], return_inverse=True)
        self.spelled = [[own.byte_id[b] for b in chr(c).encode()] for c in characters]
        piece = np.concatenate([found[:, 1], own.size + number])
        end = np.concatenate([found[:, 0] + 1, strange + 1])
        start = end - np.concatenate([own.lengths[found[:, 1]], np.ones(len(strange), np.int64)])
        word_of = np.repeat(np.arange(len(words)), sizes)
        word, offset = word_of[start], np.cumsum(sizes) - sizes
        distance = end - offset[word]
        order = np.lexsort((word, distance))
        order = order[(word == word_of[end - 1])[order]]  # no piece reaches into the next word
        self.last = offset + np.arange(len(words)) + sizes
        self.piece, self.start, self.end = piece[order], (start + word)[order], (end + word)[order]
        self.places = len(text) + len(words)
        # each place's arcs lie together, and so do the places of one distance
        self.groups = np.flatnonzero(np.diff(self.end, prepend=-1))
        edges = np.flatnonzero(np.diff(distance[order][self.groups], prepend=0))
        self.steps = list(pairwise([*edges, len(self.groups)]))

    def values(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of each arc."""
        return np.concatenate([weights, [weights[ids].sum() for ids in self.spelled]])[self.piece]

    def arcs_of(self, low: int, high: int) -> slice:
        return slice(self.groups[low], self.groups[high] if high < len(self.groups) else len(self.end))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of what lies before each place, over all ways to cut it."""
        total, values = np.zeros(self.places), self.values(weights)
        for low, high in self.steps:
            own, groups = self.arcs_of(low, high), self.groups[low:high]
            paths = total[self.start[own]] + values[own]
            total[self.end[groups]] = np.logaddexp.reduceat(paths, groups - groups[0])
        return total

    def expect(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, from the last place of each word back to the first."""
        ahead, share = self.forward(weights), np.zeros(self.places)
        used = np.exp(ahead[self.start] + self.values(weights) - ahead[self.end])
        share[self.last] = counts
        for low, high in reversed(self.steps):
            own = self.arcs_of(low, high)
            used[own] *= share[self.end[own]]
            share[self.start[own]] += used[own]  # arcs with one end have different starts
        totals = np.bincount(self.piece, used, len(weights) + len(self.spelled))
        for ids, uses in zip(self.spelled, totals[len(weights):], strict=True):
            np.add.at(totals, ids, uses)
        return totals[:len(weights)]


@lru_cache(maxsize=2)
def lattice(model: bytes) -> Lattice:
    """One lattice for each vocabulary and Python worker."""
    return Lattice(model)


@dataclass
class Totals:
    """Size of the training text: documents, tokens with the ends, different tokens."""

    docs: int
    tokens: int
    distinct: int


def block_words(docs: DataFrame) -> DataFrame:
    """Each block's different words, once, with their uses in training documents."""
    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        seen, used = set(), Counter()
        for text, training in zip(rows["text"], rows["training"], strict=True):
            (used if training else seen).update(words(text))
        every = list(seen | used.keys())
        return pd.DataFrame({"block": rows["block"].iloc[0], "word": [w.decode() for w in every],
                             "count": np.array([used[w] for w in every], np.int64)})

    return docs.groupBy("block").applyInPandas(counted, "block long, word string, count long")


def piece_weights(counts: DataFrame, ends: int, model: bytes) -> np.ndarray:
    """Log probabilities of the pieces from their expected counts in the training words."""
    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lattice(model)
        totals = np.zeros(own.size)
        for batch in batches:
            totals += own.expect(batch["word"], batch["count"], own.first_weights)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"piece": used, "uses": totals[used]})

    # one row for each piece of the vocabulary, however large the corpus
    rows = (counts.filter("count > 0").mapInPandas(expected, "piece long, uses double")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
    own = lattice(model)
    totals = np.full(own.size, PIECE_PRIOR)
    totals[rows["piece"]] += rows["uses"]
    totals[own.end] += ends
    return np.log(totals / totals.sum())


def score_documents(docs: DataFrame, training: Column, model: bytes, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (word frequencies) and `score` (the model),
    both log10 probabilities of the whole text."""
    n_blocks = docs.count() // BLOCK_DOCS + 1
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"),
                        F.pmod(F.xxhash64(doc_id, text), F.lit(n_blocks)).alias("block"))
    asked = stored(block_words(dealt), "block-words")
    counts = stored(asked.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    size = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    ends = docs.filter(training).count()
    totals = Totals(ends, (size[0] or 0) + ends, size[1] + (ends > 0))
    weights = piece_weights(counts, ends, model)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(value=lattice(model).likelihood(batch["word"], weights))

    values = counts.mapInPandas(solved, "word string, count long, value double")
    answers = asked.select("block", "word").join(values, "word")
    floor = totals.tokens + WORD_PRIOR * (totals.distinct + 1)
    end_value = float(weights[lattice(model).end])

    def scored(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        place = {word.encode(): k for k, word in enumerate(found["word"])}
        # the last place is the end's
        count = np.append(found["count"].to_numpy(np.float64), totals.docs)
        value = np.append(found["value"].to_numpy(np.float64), end_value)
        base = np.log10((count + WORD_PRIOR) / floor)
        if totals.distinct:
            with np.errstate(divide="ignore"):
                value = np.logaddexp(np.log(count), np.log(totals.distinct) + value)
            value -= np.log(totals.tokens + totals.distinct)
        out = []
        for whole in texts["text"]:
            own = words(whole)
            at = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
            at = np.append(at, len(place))
            out.append((len(at), int((count[at] > 0).sum()), totals.tokens, base[at].sum(), value[at].sum() / log(10)))
        result = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return pd.concat([texts[["doc_id", "training"]].reset_index(drop=True), result], axis=1)

    kind = dict(docs.dtypes)[doc_id]
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(scored, f"doc_id {kind}, training boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double"))
