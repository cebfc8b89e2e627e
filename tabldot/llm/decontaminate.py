"""Benchmark passages in training documents, found with an FM-index per shard.

Every task reads its documents in shards of bounded size and indexes each shard: the
words' suffixes are sorted, the words before them form the Burrows-Wheeler transform, and
a wavelet matrix over that answers rank queries. All benchmark windows are then searched
backward together. Suffix positions are stored for every few words only; an occurrence
walks back to the next stored one. No document crosses the network.

Words that no benchmark item holds cannot be part of a window. They all share the
symbol 0, which ends a searchable stretch, as the end of a document does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.texts import ASCII_WORDS, text_slices, with_id
from tabldot.session import ship_package

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Every so many words of a shard, a suffix position is stored.
SAMPLE_STEP = 8


class RankedBits:
    """A bit vector that counts the set bits before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & mask)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """Counts how often any symbol occurs before any position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, RankedBits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        start = np.zeros_like(i)
        for bit, ones, n_zeros in self.levels:
            up, ones_i, ones_start = (symbol >> bit) & 1 == 1, ones.rank(i), ones.rank(start)
            i = np.where(up, n_zeros + ones_i, i - ones_i)
            start = np.where(up, n_zeros + ones_start, start - ones_start)
        return i - start


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of the words other than 0, sorted by the text that follows.

    Zeros sort before all words and among themselves by position, so no two suffixes tie.
    The sort doubles the compared length each time and keeps only what is still tied.
    """
    ends = words == 0
    n_ends = int(ends.sum())
    order = np.flatnonzero(~ends)
    order = order[np.argsort(words[order], kind="stable")]
    rank = np.cumsum(ends) - 1
    tied, key, group = order, words[order].astype(np.int64), np.full(len(order), n_ends)
    length, first = 0, np.zeros(len(order), np.int64)
    while len(tied):
        if length:
            key = group * len(words) + rank[tied + length]
            by = np.argsort(key)
            tied, key, group = tied[by], key[by], group[by]
            place = np.arange(len(tied))
            first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), place, 0))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        place = np.arange(len(tied))
        group = group + np.maximum.accumulate(np.where(new, place, 0)) - first
        rank[tied] = group
        again = ~(new & np.append(new[1:], True))
        tied, group = tied[again], group[again]
        length = 2 * length or 1
    order[rank[order] - n_ends] = order.copy()
    return order


class FmIndex:
    """Finds phrases in a sequence of word numbers that ends with 0; phrases hold no 0."""

    def __init__(self, words: np.ndarray, n_symbols: int):
        order = suffix_order(words)
        self.counts = np.bincount(words, minlength=n_symbols)
        self.counts[0] = 0
        self.first = np.cumsum(self.counts) - self.counts
        self.last = np.where(order > 0, words[order - 1], 0)
        ends = np.flatnonzero(words == 0)
        # Suffixes that begin with 0 sort first; of them only the words before are counted.
        self.ahead = np.bincount(words[ends[ends > 0] - 1], minlength=n_symbols)
        self.matrix = WaveletMatrix(self.last, n_symbols)
        sampled = (order % SAMPLE_STEP == 0) | (self.last == 0)
        self.sampled, self.positions = RankedBits(sampled), order[sampled]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.ahead[symbol] + self.matrix.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and row after the last of the suffixes that begin with each phrase."""
        final = phrases[np.arange(len(phrases)), lengths - 1]
        low, high = self.first[final], self.first[final] + self.counts[final]
        for back in range(2, phrases.shape[1] + 1):
            live = np.flatnonzero((low < high) & (lengths >= back))
            symbol = phrases[live, lengths[live] - back]
            low[live], high[live] = self._back(symbol, low[live]), self._back(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix."""
        found, todo, steps = np.empty_like(rows), np.arange(len(rows)), 0
        while len(todo):
            here = self.sampled.get(rows)
            found[todo[here]] = self.positions[self.sampled.rank(rows[here])] + steps
            todo, rows, steps = todo[~here], rows[~here], steps + 1
            rows = self._back(self.last[rows], rows)
        return found


class Phrases:
    """The distinct windows of a block of benchmark items, as word numbers; ``lengths`` counts their words."""

    def __init__(self, items: Iterator[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items, texts = [], [np.zeros(window, np.int32)]
        for item, text in items:
            words = (text or "").encode().translate(ASCII_WORDS).split()
            self.items.append(item)
            texts.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words), np.int32, len(words)))
        sizes = np.array([len(t) for t in texts[1:]], np.int64)
        n_windows = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        owners = np.repeat(np.arange(len(sizes)), n_windows)
        numbers = np.concatenate([*texts[1:], texts[0]])
        begin = np.cumsum(sizes) - sizes
        starts = begin[owners] + np.arange(len(owners)) - (np.cumsum(n_windows) - n_windows)[owners]
        lengths = np.minimum(window, sizes[owners])
        windows = np.lib.stride_tricks.sliding_window_view(numbers, window)[starts]
        windows[np.arange(window) >= lengths[:, None]] = 0
        rows = np.ascontiguousarray(windows).view(np.dtype((np.void, 4 * window))).ravel()
        _, first, which = np.unique(rows, return_index=True, return_inverse=True)
        self.windows, self.lengths = windows[first], lengths[first]
        pairs = np.unique(which * max(1, len(sizes)) + owners)
        self._owners, self._ends = pairs % max(1, len(sizes)), np.searchsorted(pairs, np.arange(1, len(first) + 1) * max(1, len(sizes)))

    def owners(self, window: int) -> np.ndarray:
        """Numbers of the items that hold a window."""
        return self._owners[self._ends[window - 1] if window else 0 : self._ends[window]]


def _cut(text: bytes, spans: list[dict]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    at = [m.span() for m in WORD.finditer(text)]
    kept, start = [], 0
    for span in spans:
        kept.append(text[start : at[span["start"]][0]])
        start = at[span["stop"] - 1][1]
    return b"".join([*kept, text[start:]]).decode("utf-8", "replace")


def _scan(
    phrases: Broadcast, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    known: Phrases = phrases.value
    number = known.vocabulary.get
    for rows, texts in text_slices(batches, "text", shard_bytes):
        parts = []
        for text in texts:
            words = text.translate(ASCII_WORDS).split()
            parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        n_words = np.array([len(p) for p in parts], np.int64)
        starts = np.cumsum(n_words + 1) - n_words - 1
        sequence = np.zeros(int((n_words + 1).sum()), np.int64)
        for start, part in zip(starts, parts):
            sequence[start : start + len(part)] = part
        del parts
        spans = rows.column("spans").to_pylist()
        items = rows.column("items").to_pylist()
        hit_docs = np.empty(0, np.int64)
        if len(known.windows) and sequence.any():
            index = FmIndex(sequence, len(known.vocabulary) + 1)
            low, high = index.search(known.windows, known.lengths)
            times = np.maximum(high - low, 0)
            which = np.repeat(np.arange(len(times)), times)
            at = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which])
            docs = np.searchsorted(starts, at, side="right") - 1
            hit_docs = np.unique(docs)
            for doc, window in np.unique(np.stack([docs, which]), axis=1).T:
                items[doc].extend(known.items[i] for i in known.owners(window) if known.items[i] is not None)
            change = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + known.lengths[which], -1)
        for doc in hit_docs:
            part = np.cumsum(change[starts[doc] : starts[doc] + n_words[doc] + 1]) > 0
            for span in spans[doc]:
                part[span["start"] : span["stop"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]])))
            spans[doc] = [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
            items[doc] = sorted(set(items[doc]))
        out = [rows.column("doc_id"), rows.column("text"), pa.array(n_words), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(out, ["doc_id", "text", "n_words", "spans", "items"])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def find_passages(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    cut: bool = False,
    shard_bytes: int = 12 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """(doc_id, text, n_words, spans, items) for every row of ``documents`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A
    document word is hit if it lies in an occurrence of ``window`` consecutive words of a
    benchmark item (item_id, text), or of a whole item that has fewer. ``spans`` are the
    merged runs of hit words as word numbers from ``start`` up to ``stop``; ``items`` are the
    sorted ids of the items found. With ``cut``, the spans are taken out of ``text``.

    A null text has no words and stays null. Items with a null id are searched but not
    listed. Repeated rows each get their row. Other columns are ignored.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text; each further block
    is another pass in the same tasks.
    """
    ship_package(spark)
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    found = documents.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(n_blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases(map(tuple, part.toLocalIterator()), window))
        found = found.mapInArrow(
            partial(_scan, phrases, shard_bytes),
            with_id(documents, "text string, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"),
        )
    if cut:
        found = found.mapInArrow(_without_spans, found.schema)
    return found


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts, spans = rows.column("text").to_pylist(), rows.column("spans").to_pylist()
        left = [_cut(t.encode(), s) if s else t for t, s in zip(texts, spans)]
        yield rows.set_column(1, "text", pa.array(left, pa.string()))
