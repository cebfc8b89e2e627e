"""Composition: every pick is a row of its menu group, picks do not depend on partitioning,
each poll has gapless indices and exactly one default."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabldot.plans import compose as comp
from tabldot.sources import tables


def test_picks_are_members(spark, data_dir):
    menus = tables.read_table(spark, f"{data_dir}/sf0.01", "menus")
    picks = comp.meal_picks(menus, seed=7)
    rows = menus.where("is_available").select(
        "branch_id", "menu_date", "menu_slug", "group_name", "option_id", "option_name", "option_extra_price")
    mains = rows.where(F.col("group_name") == "Ana Yemek Seçimi")
    bad = picks.join(mains, (picks.branch_id == mains.branch_id) & (picks.menu_date == mains.menu_date)
                     & (picks.menu_slug == mains.menu_slug) & picks.main_option_id.eqNullSafe(mains.option_id)
                     & (picks.main_name == mains.option_name)
                     & (picks.main_extra_price == mains.option_extra_price), "left_anti")
    assert bad.count() == 0


def test_picks_ignore_partitioning(spark, data_dir):
    menus = tables.read_table(spark, f"{data_dir}/sf0.01", "menus")
    a = comp.meal_picks(menus, seed=3)
    b = comp.meal_picks(menus.repartition(13, "option_id").sortWithinPartitions(F.rand(1)), seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = comp.meal_picks(menus, seed=4)
    assert a.exceptAll(c).count() > 0


def test_polls_have_one_default_and_gapless_index(spark, data_dir):
    menus = tables.read_table(spark, f"{data_dir}/sf0.01", "menus")
    meals = comp.compose_polls(menus, created_at=dt.datetime(2026, 7, 1, 8, 10))
    per_poll = meals.groupBy("branch_id", "menu_date").agg(
        F.count_if("is_default").alias("d"), F.count("*").alias("n"), F.max("index").alias("mx"),
        F.countDistinct("index").alias("k"))
    assert per_poll.where("d != 1 or n != mx or k != n").count() == 0
    labels = meals.where(~F.col("label").rlike(r"^\d+\. \S+ .+ — .+ \+ .+ \((\d+(\.\d{1,2})?|\?)₺ · ~\d+ kcal\)$"))
    assert labels.count() == 0


def test_default_falls_back_to_first_meal(spark, data_dir):
    menus = tables.read_table(spark, f"{data_dir}/sf0.01", "menus")
    no_chef = menus.where(F.col("menu_slug") != "online-ozel-menu")
    defaults = comp.default_meals(no_chef)
    assert defaults.where("has_chefs_choice").count() == 0
    meals = comp.compose_polls(no_chef).where("is_default")
    assert meals.where("index != 1").count() == 0


def test_money_text(spark):
    from tabldot.functions.polls import money_text
    df = spark.createDataFrame([(275.0,), (275.5,), (None,)], "x double")
    assert [r[0] for r in df.select(money_text(F.col("x"))).collect()] == ["275", "275.5", "?"]
