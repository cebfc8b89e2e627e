"""A whole lunch morning as one run: snapshot, calories, polls, announcements, votes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.plans import calories as cal_plan
from tabldot.plans import captures as cap
from tabldot.plans import compose as comp
from tabldot.plans import voting as vote
from tabldot.plans.checks import column_checks, write_checked
from tabldot.sources import tables

DAY = ["branch_id", "menu_date"]


def _instant(value):
    return value or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def daily_lunch_run(wh, created_at=None, seed=0) -> DataFrame:
    """Refresh the snapshot from the captures, rebuild calories (checked), compose and
    announce one poll per accepted branch day (from the refreshed table, so an accepted day
    whose pages yield no rows keeps its stored rows); returns the composed meals.

    Each step stages its output before the next reads it, so a re-run after a stop redoes
    the same work: the snapshot replaces the same branch days and a poll stored for the same
    branch, instant and day is not appended twice.
    """
    from tabldot.jobs import append_polls, build_snapshot

    spark = wh.spark
    created_at = _instant(created_at)
    captures = tables.read_table(spark, wh.root, "page_captures")
    branches = tables.read_table(spark, wh.root, "branches")
    snapshot, accepted = build_snapshot(wh, captures, branches, with_accepted=True)
    stored = wh.stored("menus")
    tables.rewrite_dates(cap.refreshed_dates(stored, snapshot), wh.table("menus"))
    menus = tables.read_path(spark, wh.table("menus"), "menus")

    lookup = cal_plan.calorie_lookup(menus)
    staged = wh.staging("calories")
    failed = write_checked(lookup, staged, column_checks(cal_plan.REQUIRED))
    lookup = spark.read.parquet(staged)
    if not failed:
        tables.replace_table(lookup, wh.table("calories"))
    calories = spark.read.parquet(wh.table("calories")) if _has(wh, "calories") else lookup

    meals = comp.poll_meals(menus, created_at, accepted, seed, calories)
    staged = wh.staging("meals")
    meals.write.mode("overwrite").parquet(staged)
    meals = spark.read.parquet(staged)
    append_polls(wh, meals)
    comp.announcements(meals, branches).write.mode("overwrite").parquet(wh.table("announcements"))
    return meals.select(*comp.COMPOSE_COLUMNS)


def _has(wh, name) -> bool:
    from tabldot.session import exists
    return exists(wh.spark, f"{wh.table(name)}/_SUCCESS")


def captures_to_winners(wh, created_at=None, updated_at=None, seed=0) -> DataFrame:
    """Compose the captured days' polls, collect the votes on them and return their winners.

    The message of a day's poll is the greatest one in ``day_posts``, its votes lie in
    ``day_reactions``. Polls without a message stay open. Polls stored before are untouched.
    A run repeated with the same ``created_at`` collects its own polls again, so it returns the
    same winners, also when the first stopped after closing them.
    """
    from tabldot.jobs import staged_in

    spark = wh.spark
    created_at = _instant(created_at)
    days = daily_lunch_run(wh, created_at, seed).select(*DAY).distinct()
    stored = wh.stored("votes")
    is_new = F.col("created_at") == F.lit(created_at)
    collected = ("message_ts", "responses", "tally", "summary", "updated_at")
    # The polls of a run share their instant; a microsecond for each day tells them apart.
    apart = F.timestamp_micros(F.unix_micros(F.lit(created_at).cast("timestamp")) + F.unix_date("menu_date"))
    polls = stored.where(is_new).join(days, DAY, "left_semi").withColumns(
        {"created_at": apart} | {c: F.lit(None).cast(stored.schema[c].dataType) for c in collected})
    posts = tables.read_table(spark, wh.root, "day_posts").withColumn("created_at", apart)
    collection = vote.Collection(
        polls, posts.select("branch_id", "created_at", "message_ts"), tables.read_table(spark, wh.root, "day_reactions"),
        tables.read_table(spark, wh.root, "users"), stage=staged_in(wh))
    w = F.col("winner")
    winners = staged_in(wh)(collection.per_poll().select(
        *DAY, F.size("meals").cast("bigint").alias("n_menus"), w["index"].alias("winner_index"),
        *[w[c].alias(c) for c in ("menu_slug", "type", "main_name", "main_option_id", "side_name", "side_option_id",
                                  "total_price", "menu_url")],
        w["votes"].alias("winner_votes"), "total_votes", (F.col("total_votes") == 0).alias("no_votes")), "winners")
    closed = vote.apply_results(polls, collection.results(_instant(updated_at))).withColumn(
        "created_at", F.lit(created_at).cast("timestamp"))
    touched = tables.on_dates(stored, tables.date_list(days))
    others = touched.join(days.withColumn("_new", F.lit(True)), DAY, "left").where(
        ~(is_new & F.coalesce("_new", F.lit(False)))).select(stored.columns)
    tables.rewrite_dates(others.unionByName(closed.select(stored.columns)), wh.table("votes"))
    return winners
