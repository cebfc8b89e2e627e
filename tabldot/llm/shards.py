"""A uniform shuffle of documents into shards of exact sizes.

Where each document goes must be as if all were shuffled together, yet no task may see
them all. So the documents are dealt into blocks by a hash. How many documents of each block go to
each shard is drawn first, from the hypergeometric law that a full shuffle would
follow. Each block is then put in random order and cut by these counts, and each shard is put in
random order again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_BLOCK, MOST_BLOCKS = 4096, 1 << 16


def communication_matrix(blocks: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Documents of each block (row) that go to each shard; shard sizes differ by one at most."""
    draw = np.random.default_rng(seed)
    total = sum(blocks)
    left = np.full(n_shards, total // n_shards, np.int64)
    left[draw.permutation(n_shards)[: total % n_shards]] += 1
    counts = np.zeros((len(blocks), n_shards), np.int64)
    for row, size in zip(counts, blocks):
        # One shard after another, by the marginal laws.
        rest = int(left.sum())
        for shard in range(n_shards):
            rest -= int(left[shard])
            row[shard] = _draw(draw, int(left[shard]), rest, size)
            size -= int(row[shard])
        left -= row
    return counts


def _draw(draw: np.random.Generator, good: int, bad: int, size: int) -> int:
    """A hypergeometric number, for urns of any size."""
    if size == 0 or good == 0:
        return 0
    if bad == 0:
        return size
    return int(draw.hypergeometric(good, bad, size)) if max(good, bad) < 10**9 else draw_around_mode(draw, good, bad, size)


def draw_around_mode(draw: np.random.Generator, good: int, bad: int, size: int) -> int:
    """A hypergeometric number from sums of its probabilities.

    Each follows from its neighbour by a simple ratio. Those further than 12 standard deviations
    from the mode add up to less than a double can hold beside 1.
    """
    total = good + bad
    mode = (size + 1) * (good + 1) // (total + 2)
    spread = math.sqrt(size * (good / total) * (bad / total) * (total - size) / max(1, total - 1))
    low, high = max(0, size - bad, mode - int(12 * spread) - 12), min(good, size, mode + int(12 * spread) + 12)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((size - k) / (bad - size + k + 1))
    weights = np.cumsum(np.append(0, steps))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + min(int(np.searchsorted(sums, draw.random() * sums[-1], side="right")), high - low)


def shuffle_into_shards(spark: SparkSession, documents: DataFrame, n_shards: int = 16, seed: int = 17) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents`` (doc_id, text).

    Shards are numbered from 0 and their row counts differ by one at most. ``slot`` is the place
    within the shard, from 0 without gaps. ``size`` is the text's UTF-8 length plus 1 and
    ``text_crc32`` its checksum; a null text counts as empty. Rows that share a doc_id may go to
    different shards. The same rows and seed give the same shards. Other columns are ignored.
    """
    total = documents.count()
    n_blocks = min(MOST_BLOCKS, max(1, math.ceil(total / ROWS_PER_BLOCK)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mixed = lambda part: F.xxhash64(F.lit(f"{seed}/{part}"), F.col("doc_id").cast("string"), F.col("text_crc32"))
    rows = (
        documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("block", F.pmod(mixed("block"), F.lit(n_blocks)).cast("int"))
    )
    sizes = [0] * n_blocks
    for block, size in rows.groupBy("block").count().collect():
        sizes[block] = size
    ends = communication_matrix(sizes, n_shards, seed).cumsum(1).tolist()
    cuts = spark.createDataFrame(list(enumerate(ends)), "block int, ends array<long>")

    in_block = W.partitionBy("block").orderBy(mixed("first"), "doc_id", "text_crc32", "size")
    dealt = (
        rows.withColumn("place", F.row_number().over(in_block))
        .join(cuts, "block")
        .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("place"))))
        .select("doc_id", "size", "text_crc32", "shard", F.pmod(mixed("part"), F.lit(n_blocks)).cast("int").alias("part"))
    )
    # A shard is ordered in parts, so that its size doesn't limit how many tasks share the work.
    parts = dealt.groupBy("shard", "part").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")
    in_part = W.partitionBy("shard", "part").orderBy(mixed("second"), "doc_id", "text_crc32", "size")
    return (
        dealt.withColumn("place", F.row_number().over(in_part) - 1)
        .join(parts.select("shard", "part", before.alias("before")), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
