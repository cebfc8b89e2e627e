"""Repairs of what was stored: spellings and prices of old menus, and dishes of open polls that are gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabldot.functions import polls as pf
from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP
from tabldot.operators.picking import draw_key, pick_min
from tabldot.plans.calories import dish_kcal
from tabldot.plans.snapshot_reports import day_prices, with_norm
from tabldot.sources.schemas import POLL_MEAL

MENU = ["branch_id", "menu_date", "menu_slug"]
POLL = ["branch_id", "created_at"]
# A price this many times the usual one was read without its decimal point.
MISREAD = 20


def main_spellings(menus: DataFrame) -> DataFrame:
    """(option_name, spelling): names that should be written otherwise. Of names that differ in case
    or white space only, the one on most distinct rows is right; of equals, the lesser."""
    row = [F.xxhash64(F.lit(n), *[F.col(c) for c in menus.columns]) for n in (1, 2)]
    names = (
        menus.where(F.col("option_name").isNotNull()).select("option_name", *row).distinct()
        .groupBy("option_name").agg(F.count("*").alias("n"))
    )
    named = with_norm(names, "option_name")
    best = named.groupBy("norm").agg(F.min(F.struct(-F.col("n"), "option_name")).alias("best"))
    return named.join(best, "norm").select("option_name", F.col("best.option_name").alias("spelling")).where(
        "option_name != spelling")


def usual_prices(menus: DataFrame) -> DataFrame:
    """(menu_slug, month, usual): the lower median of a menu's day prices over all branches in a month."""
    return day_prices(menus).groupBy("menu_slug", F.trunc("menu_date", "month").alias("month")).agg(
        F.expr("percentile_disc(0.5) within group (order by price)").alias("usual"))


def clean_menu_history(menus: DataFrame, spellings: DataFrame, usual: DataFrame) -> DataFrame:
    """All of ``menus`` with one spelling per dish, hundredfold prices mended and repeated rows dropped."""
    price = F.col("menu_base_price")
    mended = F.when(price >= MISREAD * F.col("usual"), price / 100).otherwise(price)
    return (
        menus.withColumn("month", F.trunc("menu_date", "month"))
        .join(spellings, "option_name", "left").join(usual, ["menu_slug", "month"], "left")
        .withColumns({"option_name": F.coalesce("spelling", "option_name"), "menu_base_price": mended})
        .select(*menus.columns).distinct()
    )


def _text_key(menus: Column) -> Column:
    """Tells polls apart that share branch and instant."""
    return F.xxhash64(menus)


def lost_meals(votes: DataFrame, menus: DataFrame, seed=0) -> DataFrame:
    """Meals of open polls with a dish that can't be ordered any more, and what should replace them.

    Each lost dish gives way to a random one that its menu offers that day. If one of them
    can't be replaced, the whole meal stays. ``meal`` is the meal as it should stand, ``poll_key`` and
    ``place`` say where.
    """
    meals = votes.where(F.col("updated_at").isNull()).select(*POLL, "menu_date", "menus").distinct().select(
        *POLL, "menu_date", _text_key(F.col("menus")).alias("poll_key"),
        F.posexplode(pf.decode_menus(F.col("menus"))).alias("place", "meal"))
    options = menus.where(F.col("is_available") & F.col("group_name").isin(MAIN_GROUP, SIDE_GROUP)).select(
        *MENU, "group_name", "option_id", "option_name", "option_extra_price")
    offered = meals.withColumn("menu_slug", F.col("meal.menu_slug")).join(options, MENU, "left")
    fields = ["option_id", "option_name", "option_extra_price"]
    key = draw_key(seed, *POLL, "menu_date", "place", "group_name", *fields)
    complete = F.col("option_id").isNotNull() & F.col("option_name").isNotNull()
    results = []
    for dish, group in (("main", MAIN_GROUP), ("side", SIDE_GROUP)):
        own, stored = F.col("group_name") == group, F.col("meal")[dish]
        same = own & (F.col("option_id") == stored["option_id"]) & (F.col("option_name") == stored["name"])
        results += [(~F.max(F.coalesce(same, F.lit(False)))).alias(f"{dish}_gone"), pick_min(own & complete, key, *fields).alias(f"new_{dish}")]
    found = offered.groupBy(*POLL, "menu_date", "poll_key", "place").agg(F.first("meal").alias("meal"), *results).where(
        "main_gone or side_gone")
    can = [~F.col(f"{dish}_gone") | F.col(f"new_{dish}").isNotNull() for dish in ("main", "side")]
    found = found.withColumn("repaired", can[0] & can[1])

    meal, change, dishes = F.col("meal"), F.lit(0.0), {}
    for dish in ("main", "side"):
        new, old, replaced = F.col(f"new_{dish}"), meal[dish], F.col(f"{dish}_gone")
        dishes[dish] = F.when(replaced, F.struct(
            new["option_name"].alias("name"), new["option_id"].alias("option_id"), new["option_extra_price"].alias("extra_price"))).otherwise(old)
        extra = F.coalesce(new["option_extra_price"], F.lit(0.0)) - F.coalesce(old["extra_price"], F.lit(0.0))
        change = change + F.when(replaced, extra).otherwise(0.0)
    # Step by step, so that Spark computes each value once.
    found = found.withColumns(dishes | {"total_price": meal["total_price"] + change})
    for dish in ("main", "side"):
        found = found.withColumn(f"{dish}_kcal", dish_kcal(F.col(f"{dish}.name")))
    found = found.withColumn("approx_calories", (F.col("main_kcal") + F.col("side_kcal")).cast("bigint"))
    found = found.withColumn("label", pf.meal_label(
        meal["index"], meal["emoji"], meal["type"], F.col("main.name"), F.col("side.name"), F.col("total_price"), F.col("approx_calories")))
    changed = {*dishes, "total_price", "approx_calories", "label"}
    new_meal = F.struct(*[(F.col(c) if c in changed else meal[c]).alias(c) for c in POLL_MEAL.fieldNames()])
    return found.select(
        *POLL, "menu_date", "poll_key", "place", "main_gone", "side_gone", "repaired", F.when(F.col("repaired"), new_meal).otherwise(meal).alias("meal"))


def with_repairs(votes: DataFrame, lost: DataFrame) -> DataFrame:
    """``votes`` with the repaired meals in their polls. All other meals keep their text."""
    new = lost.where("repaired").groupBy(*POLL, "menu_date", "poll_key").agg(
        F.map_from_entries(F.collect_list(F.struct("place", F.to_json("meal")))).alias("new"))
    texts = F.from_json("menus", "array<string>")
    changed = F.transform(texts, lambda text, place: F.coalesce(F.col("new")[place], text, F.lit("null")))
    menus = F.when(F.col("new").isNotNull() & F.col("updated_at").isNull(), F.concat(F.lit("["), F.array_join(changed, ","), F.lit("]")))
    return votes.withColumn("poll_key", _text_key(F.col("menus"))).join(new, [*POLL, "menu_date", "poll_key"], "left").withColumn(
        "menus", F.coalesce(menus, "menus")).select(*votes.columns)


def repair_report(lost: DataFrame) -> DataFrame:
    m = F.col("meal")
    dish = [m[d][f].alias(f"{d}_{f}") for d in ("main", "side") for f in ("name", "option_id", "extra_price")]
    return lost.select(
        *POLL, "menu_date", m["index"].alias("index"), m["menu_slug"].alias("menu_slug"), "main_gone", "side_gone", "repaired",
        *dish, m["total_price"].alias("total_price"), m["approx_calories"].alias("approx_calories"), m["label"].alias("label"))
