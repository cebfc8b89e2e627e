"""Closing polls from reactions that arrive as files.

The output starts as the batch collector's result with no reactions at all (every
closable poll closed with no votes). Each micro-batch logs its reactions under its batch
id, then re-collects only the polls whose messages it touches, from every reaction logged
so far for those messages, and rewrites those polls' dates. Repeated reactions in
different batches count once because ballots are built from distinct rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.plans import voting as vote
from tabldot.sources import tables
from tabldot.sources.schemas import REACTIONS, VOTE_COLUMNS
from tabldot.streaming.common import file_stream, log_batch, seed_copy

POLL = ["branch_id", "created_at"]


def run_close_stream(wh, updated_at=None, files_per_trigger: int = 1, source_root: str | None = None) -> DataFrame:
    spark = wh.spark
    root = source_root or wh.root
    updated_at = updated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    posted = tables.read_table(spark, wh.root, "posted")
    users = tables.read_table(spark, wh.root, "users")
    base_path = wh.table("votes_base")
    seed_copy(spark, tables.read_table(spark, wh.root, "votes"), base_path)
    base = tables.read_path(spark, base_path, "votes")
    no_reactions = spark.createDataFrame([], REACTIONS)
    seed_copy(spark, vote.close_polls(base, posted, no_reactions, users, updated_at), wh.table("votes"))
    tables.finish_rewrites(spark, wh.table("votes"))
    log_path = wh.table("reactions_log")
    polls = vote.closable_polls(base, posted).select(*POLL, "menu_date", F.col("message_id").alias("message_ts"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select("branch_id", "message_ts").distinct()
        touched = polls.join(messages, ["branch_id", "message_ts"], "left_semi")
        keys = touched.select(*POLL)
        dates = tables.date_list(touched)
        if not dates:
            return  # no reaction of this batch belongs to a poll that can be closed
        # Logged by the poll's day, so that a batch reads no more than the days it touches.
        days = polls.select("branch_id", "message_ts", "menu_date").distinct()
        log_batch(batch.join(days, ["branch_id", "message_ts"]), log_path, batch_id, partition="menu_date")
        logged = tables.on_dates(spark.read.parquet(log_path), dates).select(*REACTIONS.fieldNames())
        reactions = logged.join(messages, ["branch_id", "message_ts"], "left_semi")
        base_rows = tables.on_dates(base, dates).join(keys, POLL, "left_semi")
        results = vote.Collection(base_rows, posted, reactions, users).results(updated_at)
        recollected = vote.apply_results(base_rows, results)
        current = tables.on_dates(tables.read_path(spark, wh.table("votes"), "votes"), dates)
        others = current.join(keys, POLL, "left_anti")
        rows = others.select(*VOTE_COLUMNS).unionByName(recollected.select(*VOTE_COLUMNS))
        tables.rewrite_dates(rows, wh.table("votes"))

    query = (
        file_stream(spark, root, "reactions", files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", wh.table("_checkpoints/close"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_path(spark, wh.table("votes"), "votes").select(*VOTE_COLUMNS)
