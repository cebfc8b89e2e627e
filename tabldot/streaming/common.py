"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.sources import schemas, tables


def file_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``root`` (new files arrive over time).

    ``<name>*.parquet`` may be files or folders of files, as Spark writes them."""
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{root.rstrip('/')}/{name}*.parquet")
    )


def log_batch(batch: DataFrame, log_path: str, batch_id: int, partition: str | None = None) -> None:
    """Store a micro-batch under its id; a replay of the same batch overwrites it exactly."""
    rows = batch.withColumn("batch_id", F.lit(batch_id))
    parts = [partition, "batch_id"] if partition else ["batch_id"]
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(log_path))


def seed_copy(spark: SparkSession, source: DataFrame, path: str) -> None:
    """Write ``source`` to ``path`` partitioned by menu_date, once."""
    from tabldot.session import exists
    if not exists(spark, f"{path}/_SUCCESS"):
        tables.write_partitioned(source, path)
