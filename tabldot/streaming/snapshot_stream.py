"""Keeping the menu snapshot current while page captures arrive as files.

Per micro-batch: parse the captures and log what was found (partitioned by menu_date and batch
id, so replays overwrite), take the branch days (DAYs) the batch touches, choose the pages that
count from *all* logged pages of those DAYs, and rewrite those dates of the output table. So every
capture is parsed once, and the log holds no html. Only if different htmls tie for a page are
the files read again that its batches came from; these must still be there then.

A DAY that yields snapshot rows gets them; a rejected DAY, or one producing no rows, falls back
to the rows the stored snapshot held before the stream started (kept as an untouched base copy),
which is exactly what the batch refresh over the whole capture table leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.plans import captures as cap
from tabldot.sources import tables
from tabldot.sources.schemas import MENU_COLUMNS, PAGE_CAPTURES
from tabldot.streaming.common import file_stream, log_batch, seed_copy

DAY = ["branch_id", "menu_date"]


def refresh_days(wh, find_pages, branches: DataFrame, base: DataFrame, current: DataFrame, days: DataFrame) -> None:
    """Build ``days`` anew from their parsed pages and rewrite their dates in the output table."""
    from tabldot.jobs import build_snapshot

    snapshot = build_snapshot(wh, days, branches, find_pages=find_pages)
    produced = snapshot.select(*DAY).distinct()
    fallback = base.join(days, DAY, "left_semi").join(produced, DAY, "left_anti")
    new_days = snapshot.select(*MENU_COLUMNS).unionByName(fallback.select(*MENU_COLUMNS))
    others = current.join(days, DAY, "left_anti")
    tables.rewrite_dates(others.select(*MENU_COLUMNS).unionByName(new_days), wh.table("menus"))


def run_snapshot_stream(wh, files_per_trigger: int = 1, source_root: str | None = None) -> DataFrame:
    spark = wh.spark
    root = source_root or wh.root
    branches = tables.read_table(spark, wh.root, "branches")
    base_path = wh.table("menus_base")
    seed_copy(spark, tables.read_table(spark, wh.root, "menus"), base_path)
    seed_copy(spark, tables.read_path(spark, base_path, "menus"), wh.table("menus"))
    tables.finish_rewrites(spark, wh.table("menus"))
    pages_log, files_log = wh.table("pages_log"), wh.table("files_log")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return  # a file without rows; if it comes first, there is no log to read yet
        log_batch(batch.select("source_file").distinct(), files_log, batch_id)
        log_batch(cap.parse_captures(batch, branches), pages_log, batch_id, partition="menu_date")
        log = spark.read.parquet(pages_log)
        days = log.where(F.col("batch_id") == batch_id).select(*DAY).distinct()
        dates = tables.date_list(days)
        if not dates:
            return
        pages = tables.on_dates(log, dates).join(days, DAY, "left_semi")

        def reread(tied: DataFrame) -> DataFrame:
            batches = cap.with_keys(pages, tied).select("batch_id").distinct()
            files = spark.read.parquet(files_log).join(batches, "batch_id", "left_semi").select("source_file").distinct()
            captures = spark.read.schema(PAGE_CAPTURES).parquet(*[r["source_file"] for r in files.toLocalIterator()])
            return cap.capture_facts(tables.on_dates(captures, dates), branches)

        base = tables.on_dates(tables.read_path(spark, base_path, "menus"), dates)
        current = tables.on_dates(tables.read_path(spark, wh.table("menus"), "menus"), dates)
        refresh_days(wh, lambda keep: cap.latest_of(pages.drop("batch_id"), reread, keep), branches, base, current, days)

    query = (
        file_stream(spark, root, "page_captures", files_per_trigger)
        .select("*", F.col("_metadata.file_path").alias("source_file"))
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", wh.table("_checkpoints/snapshot"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_path(spark, wh.table("menus"), "menus").select(*MENU_COLUMNS)
