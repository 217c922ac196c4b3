"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can end its encoding. The
encoder stores that token per prefix. The encoding of the whole is read off
backwards, appended bytes only add prefixes, and an edit recomputes prefixes
until the old ones hold again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from chartfold.llm.texts import map_texts, slices

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same for texts of ASCII characters alone, which it splits in half the time.
ASCII_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII
)

#: Pieces and token pairs remembered per process, of each kind (about 50 MB together); a store starts anew when it is full.
REMEMBERED = 200_000

#: Bytes beyond which a piece is not remembered.
LONG_PIECE = 64


class Vocabulary:
    """Token bytes with their merge ranks, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._parts: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[int, bool] = {}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        #: Finds the tokens that end at each byte, longest first; each byte is one character to it.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or self.parts(rank):
                self.endings.add_word(token.decode("latin-1"), rank)
        self.endings.make_automaton()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file of lines, each a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that merging never makes."""
        if token not in self._parts:
            pieces = [bytes([b]) for b in self.tokens[token]]
            while len(pieces) > 2:
                rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
                if rank >= token:
                    break
                pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            self._parts[token] = (self.ranks[pieces[0]], self.ranks[pieces[1]]) if len(pieces) == 2 else None
        return self._parts[token]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joint bytes are encoded; kept in ``fits`` under one number, smaller than a tuple."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        apart = self.fits[left << 32 | right] = self._stay_apart(left, right)
        return apart

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges beside the boundary, latest first; no earlier merge may have crossed it."""
        tokens, ranks, parts = self.tokens, self.ranks, self._parts
        one, other, before = tokens[left], tokens[right], len(ranks) + max(left, right)
        while True:
            joint = one + other
            if joint in ranks and ranks[joint] < before:
                return False
            if left > right:
                if len(one) == 1:
                    return True
                before, left = left, parts[left][1]
                one = tokens[left]
            else:  # of equal merges the left one comes first, and so does one across the boundary
                if len(other) == 1:
                    return True
                before, right = right + 1, parts[right][0]
                other = tokens[right]


class PrefixEncoding:
    """The encoding of a growing or edited piece of text; ``last[i]`` ends the encoding of the first i + 1 bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Encode further bytes at the end; what is stored stays."""
        self.data += more
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``.

        Prefixes after the edit are recomputed until as many in a row as the
        longest token has bytes are as before; all later ones then are too.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start]
        self._extend(start + len(new))
        same = 0
        while len(self.last) < len(self.data):
            self._extend(len(self.last) + 1)
            known = len(self.last) - shift
            same = same + 1 if old[known - 1] == self.last[-1] else 0
            if same >= self.vocabulary.longest:
                self.last += old[known:]

    def _extend(self, stop: int) -> None:
        """Store the last token of every further prefix of up to ``stop`` bytes."""
        v, last = self.vocabulary, self.last
        fits, fit, lengths = v.fits.get, v.fit, v.lengths
        known = len(last)
        begin = max(0, known - v.longest)
        for at, token in v.endings.iter(self.data[begin:stop].decode("latin-1")):
            end = begin + at + 1
            if end > known:
                start = end - lengths[token]
                if start:
                    left = last[start - 1]
                    apart = fits(left << 32 | token)
                    if not (fit(left, token) if apart is None else apart):
                        continue
                last.append(token)
                known = end

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= self.vocabulary.lengths[found[-1]]
        return found[::-1]


class TextEncoder(dict):
    """Encodes whole texts, each piece of the split pattern separately.

    Maps short pieces to the bytes of their token ids, four for each, found when
    a piece is first asked for.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        super().__init__()
        self.vocabulary, self._split = vocabulary, regex.compile(pattern).findall
        self._split_ascii = ASCII_PATTERN.findall if pattern == PATTERN else self._split

    def encode(self, text: str) -> np.ndarray:
        pieces = self._split_ascii(text) if text.isascii() else self._split(text)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def __missing__(self, piece: str) -> bytes:
        data, v = piece.encode(), self.vocabulary
        ids = array("i", [v.ranks[data]] if data in v.ranks else PrefixEncoding(v, data).tokens()).tobytes()
        if len(data) <= LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(name: str) -> TextEncoder:
    """One per Python worker, which serves many tasks."""
    return TextEncoder(Vocabulary.read(SparkFiles.get(name)))


def _shared(df: DataFrame, ranks_path: str) -> str:
    """Send the vocabulary file (a megabyte) to all executors; its name there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encode_texts(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Append the token ids of every whole text as ``array<int>``.

    A null or empty text gives an empty list. Bytes that are not UTF-8 are read
    as the replacement character. Repeated rows are encoded alike.
    """
    name = _shared(df, ranks_path)

    def start():
        encoder = _encoder(name)
        return lambda texts: [[encoder.encode((t or b"").decode("utf-8", "replace")) for t in texts]]

    return map_texts(df, text, start, {ids: "array<int>"}, keep)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that the token ids stand for; a null list gives no bytes.

    Raises an error for an id that the vocabulary lacks.
    """
    import pyarrow as pa

    name = _shared(df, ranks_path)
    keep = [c for c in df.columns if c != decoded]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def run(batches):
        tokens = _encoder(name).vocabulary.tokens
        table = np.array([tokens.get(i) for i in range(max(tokens) + 1)], object)
        for batch in batches:
            for part in slices(batch):
                lists = part.column(keep.index(ids))
                values = [b"".join(table[row.values.to_numpy()]) if row.is_valid else b"" for row in lists]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.binary())], [*keep, decoded])

    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), f"`{decoded}` binary"])
    return df.select(*[f"`{c}`" for c in keep]).mapInArrow(run, schema)
