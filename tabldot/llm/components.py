"""Connected components of a link table by alternating star contraction.

Every step is a grouped minimum and a join. A node with very many links is combined before
the shuffle. The minimums are written before they are joined: only then can Spark split such a
node's links over several tasks, as a join with an aggregate of the same exchange is never split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.session import work_dir


Store = Callable[[DataFrame, str], DataFrame]


def _large_star(links: DataFrame, store: Store) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = store(both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least")), "large")
    return (
        both.where("low > high")
        .join(least, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame, store: Store) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = store(links.groupBy("high").agg(F.min("low").alias("least")), "small")
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of one ordered type).

    The component is its smallest node. Loops, repeated links, either direction and null
    ends are allowed; a link with a null end is ignored. Every step's links are written to the shared work
    folder, which cuts the lineage and survives lost executors.
    """
    a, b = links.columns
    folder = work_dir(spark, "components")
    current = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct()
    before, step = None, 0

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}-{step}")
        return spark.read.parquet(f"{folder}/{name}-{step}")

    while True:
        current = store(current, "links")
        # The sum of hashes identifies the set of links: once a step leaves it alone, all are stars.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before, step = now, step + 1
        current = _small_star(store(_large_star(current, store), "moved"), store)
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
