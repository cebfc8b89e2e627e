"""Byte-pair encoding by dynamic programming over prefixes.

Of all tokens that end a prefix, exactly one can be the last token of its encoding: the
one that forms a valid pair with the last token of what stands before it. So one token is
stored for each prefix and the encoding is read off backward. Appending bytes never
changes a stored token, and after an edit only the prefixes near it are computed again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.texts import text_slices, with_id
from tabldot.session import ship_package

#: How a text is divided before encoding; no token spans two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Results of each kind that a worker gathers before it drops those of before that it hasn't used since.
KEPT_RESULTS = 180_000


class _Remembered(dict):
    """Makes missing values, and holds at most twice KEPT_RESULTS: new ones, and older ones until they are used again."""

    older: dict = {}
    kept: int | None = None

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        if len(self) >= (self.kept or KEPT_RESULTS):
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class TokenTable:
    """A byte-pair vocabulary: each token's bytes, and the two tokens it is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.longest = max(map(len, ranks))
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                parts = self._merge_below(token, rank)
                if len(parts) != 2:
                    continue  # no sequence of merges ends in this token
                self.parts[rank] = (parts[0], parts[1])
                self.merged[parts[0], parts[1]] = rank
        self.valid = _ValidPairs(self)
        self._encoder: TextEncoder | None = None

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text (a character for each byte) by where they end, longest first."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or rank in self.parts:
                found.add_word(token.decode("latin-1"), (len(token), rank))
        found.make_automaton()
        return found

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Each token's bytes at the place of its rank; null where there is no such rank."""
        return pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.binary())

    def encoder(self) -> TextEncoder:
        """One encoder for all tasks of a worker process, so that each profits from the ones before."""
        if self._encoder is None:
            self._encoder = TextEncoder(self)
        return self._encoder

    def _merge_below(self, token: bytes, limit: int) -> list[int]:
        """The token's bytes after all merges of a lower rank than ``limit``."""
        parts = [self.ranks[token[i : i + 1]] for i in range(len(token))]
        while len(parts) > 1:
            best = min(
                (self.merged.get(pair, limit), at) for at, pair in enumerate(zip(parts, parts[1:]))
            )
            if best[0] >= limit:
                break
            parts[best[1] : best[1] + 2] = [best[0]]
        return parts

    def adjoins(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' bytes together gives just these two tokens.

        Undoes the merges of both, latest first, and looks for a merge across the border
        that would have come before the one undone.
        """
        a, b, undone, valid = left, right, len(self.bytes_of) + 1, True
        while True:
            if self.merged.get((a, b), undone) < undone:
                valid = False
                break
            a_parts, b_parts = self.parts.get(a), self.parts.get(b)
            if a_parts and (not b_parts or a > b):
                undone, a = a, a_parts[1]
            elif b_parts:
                # Of two equal merges the left one comes first, so this one counts as later.
                undone, b = b + 1, b_parts[0]
            else:
                break
        return valid


class _ValidPairs(_Remembered):
    """Pair of tokens -> whether they may stand side by side."""

    def __init__(self, table: TokenTable):
        self.table = table

    def make(self, pair: tuple[int, int]) -> bool:
        return self.table.adjoins(*pair)


class PrefixEncoding:
    """The encoding of a text that grows or changes: ``last[i]`` ends the prefix of i + 1 bytes."""

    def __init__(self, table: TokenTable, text: bytes = b""):
        self.table, self.text, self.last = table, b"", []
        self.append(text)

    def _extend(self, start: int, stop: int) -> None:
        """Store the last token of each prefix that ends behind ``start``, up to ``stop``."""
        last, valid, done = self.last, self.table.valid, start
        begin = max(0, start + 1 - self.table.longest)
        for at, (length, token) in self.table.finder.iter(self.text[begin:stop].decode("latin-1")):
            at += begin
            if at >= done and (length > at or valid[last[at - length], token]):
                last.append(token)
                done = at + 1

    def append(self, more: bytes) -> None:
        start = len(self.text)
        self.text += more
        self._extend(start, len(self.text))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` up to ``stop``.

        Behind the edit, computing ends once as many last tokens in a row are as before as
        the longest token has bytes: all later ones depend on these alone.
        """
        old = self.last[stop:]
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start:]
        same = 0
        for end in range(start + 1, len(self.text) + 1):
            self._extend(end - 1, end)
            behind = end - 1 - start - len(new)
            same = same + 1 if behind >= 0 and old[behind] == self.last[-1] else 0
            if same >= self.table.longest:
                self.last.extend(old[behind + 1 :])
                break

    def tokens(self) -> list[int]:
        found, end = [], len(self.text)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.table.bytes_of[found[-1]])
        return found[::-1]


class _Pieces(_Remembered):
    """Match of the split pattern -> its token ids as packed 32-bit integers."""

    def __init__(self, table: TokenTable):
        self.table = table

    def make(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.table.ranks.get(data)
        tokens = [whole] if whole is not None else PrefixEncoding(self.table, data).tokens()
        return array("i", tokens).tobytes()


class TextEncoder(_Remembered):
    """Encodes texts, and remembers what stands between two spaces and its packed ids.

    A space before a character that isn't white space always begins a match of the split
    pattern, so a text can be divided there before the pattern is applied.
    """

    def __init__(self, table: TokenTable):
        self.pieces, self.split = _Pieces(table), regex.compile(SPLIT_PATTERN).findall

    def make(self, stretch: str) -> bytes:
        text = " " + stretch
        found = self.split(text)
        return self.pieces.make(text) if len(found) == 1 else b"".join(map(self._piece, found))

    def _piece(self, piece: str) -> bytes:
        """A match that begins with a space is kept as the stretch behind it, so nothing is kept twice."""
        return self[piece[1:]] if piece[0] == " " else self.pieces[piece]

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self._piece, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text."""
        if _SPACE_BEFORE_SPACE.search(text):
            return self._packed(text)
        first, *others = text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, others))


_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")


def _encode(table: Broadcast, kept: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = table.value.encoder()
    encoder.kept = encoder.pieces.kept = table.value.valid.kept = kept
    for rows, texts in text_slices(batches, "text", 1 << 20):
        packed = [encoder.encode(t.decode()) for t in texts]
        offsets = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)], ["doc_id", "ids"]
        )


def _decode(table: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_bytes = table.value.token_bytes
    for rows in batches:
        for start in range(0, rows.num_rows, 64):
            part = rows.slice(start, 64)
            ids = part.column("ids")
            # Through the flat values, as a slice keeps those of all rows.
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            tokens = pa.ListArray.from_arrays(
                np.cumsum([0, *sizes], dtype=np.int32), token_bytes.take(ids.flatten())
            )
            decoded = pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)
            yield part.append_column("decoded", decoded)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual vocabulary in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_table(spark: SparkSession, ranks_path: str) -> Broadcast:
    """The vocabulary for the tasks; its size is that of the file, about a megabyte."""
    ship_package(spark)
    return spark.sparkContext.broadcast(TokenTable(read_ranks(ranks_path)))


def encode_texts(documents: DataFrame, table: Broadcast, kept_results: int | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text).

    ``ids`` are the token ids of the whole text without special tokens; a null text has
    none, as an empty one. Repeated rows each get their row. Other columns are ignored.
    ``kept_results``, by default ``KEPT_RESULTS``, trades a worker's memory for time.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, table, kept_results), with_id(rows, "ids array<int>"))


def decode_ids(encoded: DataFrame, table: Broadcast) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes its ids stand for as ``decoded``; null for null."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(partial(_decode, table), with_id(rows, "ids array<int>, decoded binary"))
