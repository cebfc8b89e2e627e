"""Reading the tables and writing them back without row-level updates.

Plain Parquet has no UPDATE or MERGE, so every "update" here is a rewrite of the
``menu_date`` partitions it touches: the new contents of those dates are staged to a
separate folder first (so the read of the old table finishes before anything is
replaced), then copied over with dynamic partition overwrite. Other dates are never
opened for writing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.session import exists, folders_in, remove_own, touch
from tabldot.sources import schemas

PARTITION_COLUMN = "menu_date"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, columns in declared order)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a table stored at ``path`` with the declared schema of ``name``."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table (``create+replace``)."""
    df.write.mode("overwrite").parquet(path)


def by_date(df: DataFrame) -> DataFrame:
    """Group rows by ``menu_date`` before a partitioned write, so each date gets few files.

    A rebalance rather than a plain repartition: adaptive execution splits a date that
    holds a large share of the rows over several tasks and merges small dates, so one
    busy day never lands in a single writer.
    """
    return df.hint("rebalance", PARTITION_COLUMN)


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write a new table partitioned by ``menu_date`` (replaces whatever was at ``path``)."""
    by_date(df).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)


def ensure_table(spark: SparkSession, path: str, name: str) -> None:
    """Create an empty partitioned table with the declared schema if none exists; never wipes rows."""
    if exists(spark, path):
        return
    empty = spark.createDataFrame([], schemas.TABLES[name])
    empty.write.mode("ignore").partitionBy(PARTITION_COLUMN).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table partitioned by ``menu_date``."""
    df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def rewrite_dates(new_rows: DataFrame, path: str) -> None:
    """Replace only the ``menu_date`` partitions present in ``new_rows``.

    ``new_rows`` must hold the complete new contents of each date it mentions (including
    rows carried over unchanged). The rows are first written beside the table, which
    finishes every read of ``path`` before any partition of it is replaced. If the run stops
    while partitions are replaced, that copy is still whole, and the next run puts it in place
    with :func:`finish_rewrites`. An empty frame replaces nothing.
    """
    spark = new_rows.sparkSession
    staged = f"{path.rstrip('/')}_rewrites/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    new_rows.write.parquet(staged)
    _replace_dates(spark, staged, path)
    remove_own(spark, staged)


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Put in place what a stopped run had written beside the table, oldest first."""
    for staged in folders_in(spark, f"{path.rstrip('/')}_rewrites"):
        if exists(spark, f"{staged}/_SUCCESS") and not exists(spark, f"{staged}/_DONE"):
            _replace_dates(spark, staged, path)
            touch(spark, f"{staged}/_DONE")


def _replace_dates(spark: SparkSession, staged: str, path: str) -> None:
    (
        by_date(spark.read.parquet(staged))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def date_list(df: DataFrame) -> list:
    """The distinct ``menu_date`` values of ``df`` on the Spark driver.

    Their number is bounded by the calendar (one per day touched), not by the data, so a
    filter ``menu_date IN (...)`` built from them prunes partitions at the scan -- which a
    join against an unfiltered frame of dates does not.
    """
    return sorted(r[0] for r in df.select(PARTITION_COLUMN).distinct().collect())


def on_dates(df: DataFrame, dates: list) -> DataFrame:
    return df.where(F.col(PARTITION_COLUMN).isin(dates)) if dates else df.limit(0)
