"""Reports that join stored polls back to the snapshot or the branch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.functions import polls as pf
from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP
from tabldot.plans.poll_history import poll_menu_items

ITEM = ["branch_id", "created_at", "index"]
MENU = ["branch_id", "menu_date", "menu_slug"]


def _matched(items: DataFrame, options: DataFrame, dish: list[str]) -> DataFrame:
    """``items`` left-joined to the options of their menu; a missing option id equals a missing one."""
    keys = [*MENU, *dish]
    other = options.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in options.columns if c not in keys])
    same = [items[k].eqNullSafe(other[f"_{k}"]) for k in keys]
    return items.join(other, same, "left").drop(*[f"_{k}" for k in keys])


def poll_snapshot_mismatches(votes: DataFrame, menus: DataFrame) -> DataFrame:
    """Stored meals whose main, side or price no longer match that day's snapshot.

    problem is the first that applies: 'main' (no available main row with the stored id
    and name), 'side' (likewise), 'price' (no matching main row whose base price plus the
    stored surcharges gives the stored total).
    """
    items = poll_menu_items(votes, distinct=True).select(
        *ITEM, *MENU, "main_option_id", "main_name", "main_extra_price",
        "side_option_id", "side_name", "side_extra_price", "total_price").distinct()
    available = menus.where(F.col("is_available"))
    mains = available.where(F.col("group_name") == MAIN_GROUP).select(
        *MENU, F.col("option_id").alias("main_option_id"), F.col("option_name").alias("main_name"),
        "menu_base_price", F.lit(True).alias("_m")).distinct()
    sides = available.where(F.col("group_name") == SIDE_GROUP).select(
        *MENU, F.col("option_id").alias("side_option_id"), F.col("option_name").alias("side_name"),
        F.lit(True).alias("_s")).distinct()
    # Without a base price a meal has no total either.
    unpriced = F.col("menu_base_price").isNull() & F.col("total_price").isNull()
    priced = unpriced | (F.abs(F.col("menu_base_price") + F.coalesce("main_extra_price", F.lit(0.0))
                   + F.coalesce("side_extra_price", F.lit(0.0)) - F.col("total_price")) < 1e-6)
    with_main = _matched(items, mains, ["main_option_id", "main_name"])
    per_item = with_main.groupBy(*ITEM, *MENU, "side_option_id", "side_name").agg(
        F.max(F.col("_m").isNotNull()).alias("main_found"),
        F.max(F.col("_m").isNotNull() & F.coalesce(priced, F.lit(False))).alias("price_ok"),
    )
    checked = _matched(per_item, sides, ["side_option_id", "side_name"])
    problem = (
        F.when(~F.col("main_found"), F.lit("main"))
        .when(F.col("_s").isNull(), F.lit("side"))
        .when(~F.col("price_ok"), F.lit("price"))
    )
    return checked.select(*ITEM[:2], "index", "menu_slug", problem.alias("problem")).where(F.col("problem").isNotNull())


def branch_activity(branches: DataFrame, menus: DataFrame, votes: DataFrame) -> DataFrame:
    """Per branch: snapshot coverage, polls composed / closed / open, distinct voters."""
    snap = menus.groupBy("branch_id").agg(
        F.countDistinct("menu_date").alias("n_snapshot_days"),
        F.min("menu_date").alias("first_snapshot"),
        F.max("menu_date").alias("last_snapshot"),
    )
    polls = votes.groupBy("branch_id").agg(
        F.countDistinct("created_at").alias("n_polls"),
        F.countDistinct(F.when(F.col("updated_at").isNotNull(), F.col("created_at"))).alias("n_closed"),
        F.countDistinct(F.when(F.col("updated_at").isNull(), F.col("created_at"))).alias("n_open"),
    )
    voters = votes.where(F.col("updated_at").isNotNull()).select(
        "branch_id", F.explode(pf.decode_responses(F.col("responses"))).alias("r")
    ).groupBy("branch_id").agg(F.countDistinct("r.user_id").alias("n_voters"))
    out = branches.select("branch_id").join(snap, "branch_id", "left").join(polls, "branch_id", "left") \
        .join(voters, "branch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "branch_id", F.coalesce("n_snapshot_days", zero).alias("n_snapshot_days"), "first_snapshot", "last_snapshot",
        F.coalesce("n_polls", zero).alias("n_polls"), F.coalesce("n_closed", zero).alias("n_closed"),
        F.coalesce("n_open", zero).alias("n_open"), F.coalesce("n_voters", zero).alias("n_voters"),
    )
