"""Exact SentencePiece encoding and decoding for byte-fallback BPE models.

The encoder never runs the merge queue over a text. It takes the longest piece at
each position from an Aho-Corasick scan and steps back to a shorter one whenever two
neighbours would not survive re-merging: a sequence of pieces is the BPE encoding
exactly if every neighbouring pair is. A bitfield remembers positions that cannot be
continued, so each is left at most once and the work is linear in the text.

No piece has a space mark after another character, so every word is encoded on its
own, and each Python worker remembers the words it has seen.

Defined results: a null text is encoded as the empty text (begin and end id only);
decoding null ids gives null.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.llm.shared import Memo, held

SPACE = "▁"
#: Stands for ids whose text depends on their neighbours; it is never valid UTF-8.
NO_TEXT = b"\xff"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCodec:
    """Encoder and decoder of one model; ids are packed as little-endian unsigned 32-bit."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        self.byte_id = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        if len(self.byte_id) != 256:
            raise ValueError("the model has no byte fallback")
        text = {i: library.id_to_piece(i) for i in range(size)
                if not special[i] and not library.is_byte(i) and not library.is_unused(i)}
        self.id = {piece: i for i, piece in text.items()}
        self.score = {piece: library.get_score(i) for i, piece in text.items()}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.id):
            raise ValueError("the model has pieces that reach over a space")
        #: Neighbouring characters that some piece holds; all others are always parted.
        self.joined = {piece[k:k + 2] for piece in self.id for k in range(len(piece) - 1)}
        self.characters = {piece for piece in self.id if len(piece) == 1}
        self.packed = {piece: pack([i]) for piece, i in self.id.items()}
        self.compatible = Memo(self.compare)
        # a piece that merging cannot build never occurs in an encoding
        pieces = {piece for piece in self.id if self.merge(piece) == [piece]}
        self.matches = ahocorasick.Automaton()
        for piece in pieces:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in pieces), None)
                        for piece in pieces}
        self.parts = Memo(self.encode_part)
        self.words = Memo(self.encode_word)
        self.raw = [b"" if library.is_control(i) else text[i].replace(SPACE, " ").encode() if i in text else NO_TEXT
                    for i in range(size)]
        for byte, i in self.byte_id.items():
            self.raw[i] = bytes([byte]) if byte != ord(" ") else NO_TEXT
        self.begin, self.end = (pack([i]) for i in (library.bos_id(), library.eos_id()))

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.score.get(a + b, -np.inf), -k)
                            for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def compare(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring pieces stay as they are when merged anew."""
        return self.merge(pair[0] + pair[1]) == [*pair]

    def longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position."""
        return next(self.matches.iter_long(text, at))[1]

    def encode_part(self, text: str) -> bytes:
        """Packed ids of a text whose neighbouring characters all occur in pieces."""
        if len(text) == 1:
            return self.packed.get(text) or pack([self.byte_id[b] for b in text.encode()])
        failed, found, at, piece = bytearray(len(text) // 8 + 1), [], 0, self.longest(text, 0)
        while at < len(text):
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not found or self.compatible[found[-1], piece]):
                    break
                piece = self.shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
            else:
                found.append(piece)
                at = end
                piece = self.longest(text, at) if at < len(text) else None
        return b"".join([self.packed[piece] for piece in found])

    def encode_word(self, rest: str) -> bytes:
        """Packed ids of a space mark and what follows it."""
        if rest.isalpha() and self.characters.issuperset(rest):
            return self.encode_part(SPACE + rest)
        first, *parts = self.split(SPACE + rest)
        head = self.encode_part(first) if len(first) > len(rest) else self.words[first[1:]]
        return b"".join([head, *map(self.parts.__getitem__, parts)])

    def split(self, text: str) -> list[str]:
        """Parts a text can be cut into, as no piece reaches over the cuts."""
        cuts = [0, *(k for k in range(1, len(text)) if text[k - 1:k + 1] not in self.joined), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text, with the begin and end id."""
        text = self.library.normalize(text or "")
        if SPACE * 2 in text or text[:1] != SPACE:
            ids = [self.words[x[1:]] if x[0] == SPACE else b"".join(map(self.parts.__getitem__, self.split(x))) for x in WORD.findall(text)]
        else:
            ids = map(self.words.__getitem__, text[1:].split(SPACE))
        return b"".join([self.begin, *ids, self.end])

    def decode(self, ids: bytes | None) -> str | None:
        """The text of packed ids, as the library decodes them."""
        if ids is None:
            return None
        ids = np.frombuffer(ids, "<u4").tolist()
        try:
            text = b"".join(map(self.raw.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            return self.library.decode(ids)
        return text[1:] if text[:1] == " " else text


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def codec(model: bytes) -> PieceCodec:
    """One codec for each model and Python worker."""
    return held(("pieces", model), lambda: PieceCodec(model))


def encode(text: Column | str, model: bytes) -> Column:
    """The ids of each whole text as binary, little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(codec(model).encode)

    return encoded(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of each document's packed ids."""

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(codec(model).decode)

    return decoded(ids)


def encode_and_decode(text: Column | str, model: bytes) -> Column:
    """The ids of each whole text as in `encode`, and the text they decode to, in one pass."""

    @F.pandas_udf("struct<ids: binary, text: string>")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = codec(model)
        ids = texts.map(own.encode)
        return pd.DataFrame({"ids": ids, "text": ids.map(own.decode)})

    return both(text)
