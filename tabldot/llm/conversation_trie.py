"""The prefix trie of conversations: what conversations share from their first turn on.

Every sequence of turns that some conversation begins with is a node. Its key is a hash
of all its turns, each mixed with its place, so keys can be added up piece by piece. Conversations
are first grouped by blocks of several turns. Where all that reach a block go through the
same one, the nodes within it have the same members as its end, and nothing is compared. Only
where blocks that follow the same turns differ are they taken apart, turn by turn, to
find where they part. What is grouped there are distinct blocks, not conversations.

A conversation *owns* the nodes of which it is the smallest member. These reach from some
depth to its end, so one number for each conversation tells what it shares. Sums over the
members of a node then give what lies below it, without walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabldot.session import ship_package, work_dir

NODE = ["depth", "p", "q"]
#: Turns added up at once; a longer conversation is shared by several tasks.
TURNS_AT_ONCE = 4096
IDS_AT_ONCE = 4096


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _running(rows: DataFrame, part: str, order: list[str], totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Running totals of each conversation, itself included; ``totals`` has a value and "+" or "^" for each name.

    ``part`` numbers pieces of a conversation in order. They are added up apart and then
    joined, so that no task needs to see all of a long one.
    """
    add = {"+": F.sum, "^": F.bit_xor}
    join = {"+": lambda a, b: a + b, "^": lambda a, b: a.bitwiseXOR(b)}
    ahead = W.partitionBy("conv_id").orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    within = W.partitionBy("conv_id", part).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    parts = rows.groupBy("conv_id", part).agg(*[add[kind](value).alias(f"{name}_part") for name, (value, kind) in totals.items()])
    earlier = parts.select(
        "conv_id", part,
        *[F.coalesce(add[kind](f"{name}_part").over(ahead), F.lit(0)).alias(f"{name}_ahead") for name, (_, kind) in totals.items()],
    )
    own = rows.select("*", *[add[kind](value).over(within).alias(f"{name}_own") for name, (value, kind) in totals.items()])
    return own.join(earlier, ["conv_id", part]).select(
        *rows.columns, *[join[kind](F.col(f"{name}_ahead"), F.col(f"{name}_own")).alias(name) for name, (_, kind) in totals.items()]
    )


def _numbered_turns(spark: SparkSession, turns: DataFrame, folder: str) -> DataFrame:
    """(conv_id, depth, p, q, up_p, up_q, size, upto): each turn's node, the one above it, its bytes and those so far."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(n), role, text).alias(c) for n, c in ((1, "s"), (2, "t"))],
        F.octet_length(text).cast("long").alias("size"),
    )
    order = ["turn", "s", "t"]
    # Stored, as the parts must stay the same.
    ranged = _stored(spark, rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), f"{folder}/ranged")
    placed = _running(ranged, "part", order, {"depth": (F.lit(1), "+")}).select(
        "conv_id", "depth", "size", F.xxhash64("depth", "s", "t").alias("own_p"), F.xxhash64("depth", "t", "s").alias("own_q"),
        F.floor(F.col("depth") / TURNS_AT_ONCE).alias("stretch"),
    )
    totals = {"p": (F.col("own_p"), "^"), "q": (F.col("own_q"), "^"), "upto": (F.col("size"), "+")}
    return _running(placed, "stretch", ["depth"], totals).select(
        "conv_id", *NODE, F.col("p").bitwiseXOR(F.col("own_p")).alias("up_p"), F.col("q").bitwiseXOR(F.col("own_q")).alias("up_q"),
        "size", "upto",
    )


def _by_node(blocks: DataFrame, merge: dict) -> DataFrame:
    """What distinct blocks say of their members, for every node; only blocks marked ``parts`` are compared turn by turn."""
    turns = blocks.select("parts", F.explode("turns").alias("x"), *merge).select("parts", "x.*", *merge)
    key = [c for c in turns.columns if c not in ("parts", *merge)]
    merged = turns.where("parts").groupBy(*key).agg(*[how(name).alias(name) for name, how in merge.items()])
    return turns.where("not parts").select(*key, *merge).unionByName(merged)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which arrive in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    rows.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(rows)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])


def conversation_trie(
    spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4
) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with.

    ``turns`` has (conv_id, turn, role, text), conv_id being a whole number. A conversation's turns
    are ordered by ``turn``, null first; rows with the same ``turn`` all count, in an order that depends on
    their content only. A null role or text is empty. ``conversations`` (conv_id) may name more
    conversations, which have no turns. Rows without conv_id and other columns are ignored.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256):
    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with the node's
    ``depth`` turns. The root has depth 0, no parent and all conversations. ``n_leaves`` counts the nodes without
    children from here on. ``saved_tokens`` are the bytes of text that need not be read again from
    here on if each node is read once. ``ends_sha256`` is a digest of the conversations that end here: their ids
    in ascending order, joined by commas. Without conversations there are no rows.
    """
    ship_package(spark)
    folder = work_dir(spark, "conversation-trie")
    numbered = _stored(spark, _numbered_turns(spark, turns, folder), f"{folder}/turns")
    node = F.struct(*NODE)
    fields = F.struct(*NODE, "up_p", "up_q", "size", (F.col("upto") - F.col("size")).alias("before"))
    blocks = _stored(
        spark,
        numbered.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block"))
        .agg(F.sort_array(F.collect_list(fields)).alias("turns"))
        .select("conv_id", F.element_at("turns", -1).alias("last"), "turns")
        .select("conv_id", *[F.col(f"last.{c}") for c in NODE], "turns"),
        f"{folder}/blocks",
    )
    ends = numbered.groupBy("conv_id").agg(F.max(F.struct(*NODE, "upto")).alias("end"))
    if conversations is not None:
        ends = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "full")
    zero = F.struct(*[F.lit(0).cast("long").alias(c) for c in (*NODE, "upto")])
    ends = _stored(spark, ends.select("conv_id", F.coalesce("end", zero).alias("end")).select("conv_id", "end.*"), f"{folder}/ends")

    # Distinct blocks, and whether others follow the same turns.
    distinct = blocks.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    above = [F.col("turns")[0][c].alias(c) for c in ("up_p", "up_q")]
    distinct = _stored(spark, distinct.select("*", *above), f"{folder}/distinct")
    parting = _stored(spark, distinct.groupBy("up_p", "up_q").count().where("count > 1").select("up_p", "up_q", F.lit(True).alias("parts")), f"{folder}/parting")
    distinct = _stored(
        spark, distinct.join(parting, ["up_p", "up_q"], "left").withColumn("parts", F.coalesce("parts", F.lit(False))).drop("up_p", "up_q"),
        f"{folder}/marked",
    )
    root = [F.lit(0).cast("long").alias(c) for c in NODE]
    no_turn = [*root, *[F.lit(None).cast("long").alias(c) for c in ("up_p", "up_q")], *[F.lit(0).cast("long").alias(c) for c in ("size", "before")]]
    nodes = _by_node(distinct, {"n_convs": F.sum, "conv_id": F.min}).unionByName(
        ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(*no_turn, "n_convs", "conv_id")
    )
    nodes = _stored(spark, nodes, f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(
        F.count("*").alias("n_children")
    )
    nodes = _stored(spark, nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), f"{folder}/families")

    # Bytes of each conversation that lie in nodes of others, and whether it owns a leaf.
    owners = nodes.groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared"), F.max_by("n_children", "depth").alias("below")
    )
    shares = _stored(
        spark,
        ends.join(owners, "conv_id", "left").select(
            "conv_id", F.coalesce("shared", "upto").alias("shared"), F.coalesce((F.col("below") == 0).cast("long"), F.lit(0)).alias("leaf")
        ),
        f"{folder}/shares",
    )
    sums = [F.sum("shared").alias("all_shared"), F.sum("leaf").alias("n_leaves"), F.min(F.struct("conv_id", "shared")).alias("owner")]
    by_block = blocks.select("conv_id", *NODE).join(shares, "conv_id").groupBy(*NODE).agg(*sums)
    below = _by_node(
        distinct.select(*NODE, "turns", "parts").join(by_block, NODE), {"all_shared": F.sum, "n_leaves": F.sum, "owner": F.min}
    ).select(*NODE, "all_shared", "n_leaves", "owner").unionByName(shares.agg(*sums).select(*root, "all_shared", "n_leaves", "owner"))

    digests = (
        ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
        .mapInArrow(_digests, "depth long, p long, q long, ends_sha256 string")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("conv_id").alias("parent_conv_id"))
    others = F.col("all_shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * F.col("before")
    return (
        nodes.join(below, NODE).join(digests, NODE, "left").join(parents, ["depth", "up_p", "up_q"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", others.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
