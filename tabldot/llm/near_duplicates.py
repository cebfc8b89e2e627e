"""Near-duplicate documents by SimHash and a hierarchical index in Gray-code order.

Two fingerprints that differ in at most three of 64 bits agree on at least one of their
four 16-bit blocks. So every distinct fingerprint is dealt out four times, each time
rotated to begin with another block, and fingerprints that share the block meet. If too
many share it, the same argument holds for four parts of the bits behind it: such a group is
dealt out again, until every group is small enough for one task. Fingerprints
arrive sorted by Gray rank. There the fingerprints that share leading bits stand
together: each such run is a node of a tree that holds the shared bits once. Pairs of
nodes are compared from the top, adding up differences, and a pair of nodes is given up
with all that lies below it as soon as the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.components import connected_components
from tabldot.llm.texts import ASCII_LOWER, text_slices, with_id
from tabldot.session import ship_package, work_dir

PARTS = 4
NODE_BITS = 4
#: Fingerprints that may share leading bits in one task; larger groups are dealt out again.
GROUP_ROWS = 1 << 14
#: Fingerprints searched at once, besides the rest of a group.
ROWS_AT_ONCE = 100_000
#: Pairs of nodes compared at once.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half the hashes set it."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text", 16 << 20):
        bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit pattern in the reflected Gray code, as a long that sorts in that order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def _joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after the groups of each pair of rows are merged; the smallest label stays."""
    parent = np.arange(labels.max() + 1)
    a, b = labels[left], labels[right]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, above := parent[parent]):
            parent = above
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent[labels]


def near_groups(bits: np.ndarray, max_distance: int, shared: int = 64 // PARTS) -> np.ndarray:
    """A label for each fingerprint; those linked that share their first ``shared`` bits have the same.

    ``bits`` are distinct unsigned patterns in Gray order.
    """
    step = np.bitwise_count(bits[1:] ^ bits[:-1]) <= max_distance
    labels = np.concatenate([[0], np.cumsum(~step)])
    depths = [*range(shared, 64, NODE_BITS), 64]
    prefixes = [bits >> np.uint64(64 - depth) for depth in depths]
    starts = [np.flatnonzero(np.concatenate([[True], p[1:] != p[:-1]])) for p in prefixes]
    top = np.arange(len(starts[0]))
    # The deepest pairs come first, so that few wait and links found spare later comparisons.
    waiting = [(0, top, top, np.zeros(len(top), np.int64))]
    while waiting:
        level, left, right, apart = waiting.pop()
        if depths[level] == 64:
            labels = _joined(labels, left, right)
            continue
        # A node whose rows are all linked already needs no look inside, nor at its equals.
        low, high = np.minimum.reduceat(labels, starts[level]), np.maximum.reduceat(labels, starts[level])
        open_ = (low[left] != high[left]) | (low[right] != high[right]) | (low[left] != low[right])
        left, right, apart = left[open_], right[open_], apart[open_]
        if not len(left):
            continue
        prefix, below = prefixes[level + 1], starts[level + 1]
        first = np.append(np.searchsorted(below, starts[level]), len(below))
        n_left, n_right = np.diff(first)[left], np.diff(first)[right]
        ends = np.cumsum(n_left * n_right)
        now = max(1, int(np.searchsorted(ends, PAIRS_AT_ONCE, "right")))
        if now < len(left):
            waiting.append((level, left[now:], right[now:], apart[now:]))
        pairs = np.repeat(np.arange(now), (n_left * n_right)[:now])
        place = np.arange(len(pairs)) - (ends - n_left * n_right)[pairs]
        a = first[left[pairs]] + place // n_right[pairs]
        b = first[right[pairs]] + place % n_right[pairs]
        new_bits = np.uint64(2 ** (depths[level + 1] - depths[level]) - 1)
        apart = apart[pairs] + np.bitwise_count((prefix[below[a]] ^ prefix[below[b]]) & new_bits)
        near = (apart <= max_distance) & (a <= b)
        waiting.append((level + 1, a[near], b[near], apart[near]))
    return labels


def _links(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each fingerprint to the first of its group; rows come in order of ``shared``, ``way`` and Gray rank."""

    def search(rows: np.ndarray) -> pa.RecordBatch:
        shared, way, turned, bits = rows
        starts = np.flatnonzero(np.concatenate([[True], (shared[1:] != shared[:-1]) | (way[1:] != way[:-1])]))
        pairs = []
        for start, end in zip(starts, [*starts[1:], len(bits)]):
            own = bits[start:end]
            labels = near_groups(turned[start:end].view(np.uint64), max_distance, int(shared[start]))
            _, first, group = np.unique(labels, return_index=True, return_inverse=True)
            pairs.append(np.stack([own, own[first[group]]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if rows.shape[1] < ROWS_AT_ONCE:
            continue
        shared, way, turned, _ = rows
        prefix = turned.view(np.uint64) >> (64 - shared).astype(np.uint64)
        same = (shared == shared[-1]) & (way == way[-1]) & (prefix == prefix[-1])
        cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield search(rows[:, :cut])
            rows = rows[:, cut:]
    if rows.shape[1]:
        yield search(rows)


def deal_out(spark: SparkSession, distinct: DataFrame) -> DataFrame:
    """(shared, way, prefix, turned, bits): groups in which all near pairs of ``distinct`` (bits) meet.

    Rows of a group have ``shared``, ``way`` and ``prefix`` in common, the latter being the first
    ``shared`` bits of ``turned``. ``turned`` has the fingerprint's bits in an order that ``way``
    stands for. No group has more than ``GROUP_ROWS`` rows.
    """
    folder = work_dir(spark, "groups")
    rows = distinct.select("bits", F.lit(0).cast("long").alias("way"), F.col("bits").alias("turned"))
    small, shared = [], 0
    while True:
        free = 64 - shared
        width, behind = free // PARTS, F.lit((1 << free) - 1 if shared else -1).cast("long")
        own = F.col("turned").bitwiseAND(behind)
        turns = [
            F.col("turned").bitwiseAND(F.bitwise_not(behind))
            .bitwiseOR(F.shiftleft(own, k * width).bitwiseAND(behind))
            .bitwiseOR(F.shiftrightunsigned(own, free - k * width) if k else F.lit(0).cast("long"))
            for k in range(PARTS)
        ]
        shared += width
        rows = rows.select("bits", "way", F.posexplode(F.array(*turns)).alias("part", "turned")).select(
            F.lit(shared).cast("long").alias("shared"),
            (F.col("way") * PARTS + F.col("part")).alias("way"),
            F.shiftrightunsigned("turned", 64 - shared).alias("prefix"),
            "turned", "bits",
        )
        sizes = rows.groupBy("way", "prefix").agg(F.count("*").alias("n"))
        sizes.where(F.col("n") > GROUP_ROWS).select("way", "prefix").write.parquet(f"{folder}/{shared}")
        large = spark.read.parquet(f"{folder}/{shared}")
        if not large.take(1):
            return reduce(DataFrame.unionByName, small, rows)
        # Broadcast, as a join by key would gather each large group in one task.
        small.append(rows.join(F.broadcast(large), ["way", "prefix"], "left_anti"))
        rows = rows.join(F.broadcast(large), ["way", "prefix"], "left_semi")


def near_links(spark: SparkSession, distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links that connect all of ``distinct`` (bits) at most ``max_distance`` bits apart."""
    return (
        deal_out(spark, distinct)
        .repartition("shared", "way", "prefix")
        .withColumn("rank", gray_rank(F.col("turned")))
        .sortWithinPartitions("shared", "way", "rank")
        .select("shared", "way", "turned", "bits")
        .mapInArrow(partial(_links, max_distance), "a long, b long")
    )


def near_duplicates(
    spark: SparkSession, documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``documents`` (doc_id, text).

    ``bits`` is the 64-bit fingerprint. Fingerprints at most ``max_distance`` (0 to 3) bits
    apart are linked, and ``component_id`` is the smallest doc_id reachable over links.
    A null text or one without words has fingerprint 0 and is linked like any other.
    Repeated rows each get their row. A null doc_id is never a component's id unless
    all its members are null. Other columns are ignored.
    """
    if not 0 <= max_distance < PARTS:
        raise ValueError("max_distance must be 0 to 3: four blocks find at most three differing bits")
    ship_package(spark)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    folder = work_dir(spark, "fingerprints")
    rows.mapInArrow(partial(_fingerprints, shingle_words), with_id(rows, "bits long")).write.parquet(folder)
    marked = spark.read.parquet(folder)

    folder = work_dir(spark, "distinct")
    marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).write.parquet(folder)
    distinct = spark.read.parquet(folder)
    links = near_links(spark, distinct, max_distance)
    groups = connected_components(spark, links).withColumnRenamed("node", "bits")
    members = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    # Written first, so that the join can split a group of very many fingerprints.
    folder = work_dir(spark, "components")
    members.groupBy("component").agg(F.min("first_id").alias("component_id")).write.parquet(folder)
    ids = spark.read.parquet(folder)
    return marked.join(members.join(ids, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )
