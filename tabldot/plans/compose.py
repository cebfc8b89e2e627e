"""Composing the day's poll: one random, priced, labelled meal per available menu type.

The picks, the base price and the menu link of every (branch, day, menu) come out of a
single aggregation over the snapshot. Calories are computed inline from the keyword rules
for the picked names -- equal to looking them up in a lookup built over the same snapshot
-- unless a stored calorie table is passed, which is then joined by exact dish name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabldot.functions import polls as pf
from tabldot.functions.constants import DEFAULT_KCAL, DEFAULT_SLUG, MAIN_GROUP, MOTTOS, SIDE_GROUP
from tabldot.operators.picking import draw_key, pick_min
from tabldot.plans.calories import dish_kcal

MENU = ["branch_id", "menu_date", "menu_slug"]
DAY = ["branch_id", "menu_date"]
PICK_FIELDS = ["option_id", "option_name", "option_extra_price"]


def _menu_rollup(menus: DataFrame, seed) -> DataFrame:
    """Per menu: the drawn main and side, the base price and the link (one shuffle)."""
    orderable = F.col("is_available") & F.col("group_name").isin(MAIN_GROUP, SIDE_GROUP)
    key = draw_key(seed, "branch_id", "menu_date", "menu_slug", "group_name", *PICK_FIELDS)
    is_main = orderable & (F.col("group_name") == MAIN_GROUP)
    is_side = orderable & (F.col("group_name") == SIDE_GROUP)
    return menus.groupBy(*MENU).agg(
        pick_min(is_main, key, *PICK_FIELDS).alias("main"),
        pick_min(is_side, key, *PICK_FIELDS).alias("side"),
        F.max("menu_base_price").alias("menu_base_price"),
        F.max(F.when(orderable, F.col("menu_url"))).alias("menu_url"),
    )


def meal_picks(menus: DataFrame, seed=0, with_menu_fields: bool = False) -> DataFrame:
    """One random main and one random side for every complete menu (both groups present).

    Without the menu fields only orderable rows matter, so they are filtered first and the
    predicate reaches the Parquet scan; the base price needs every row of the menu.
    """
    if not with_menu_fields:
        menus = menus.where(F.col("is_available") & F.col("group_name").isin(MAIN_GROUP, SIDE_GROUP))
    rolled = _menu_rollup(menus, seed).where(F.col("main").isNotNull() & F.col("side").isNotNull())
    cols = [
        *MENU,
        F.col("main.option_name").alias("main_name"),
        F.col("main.option_id").alias("main_option_id"),
        F.col("main.option_extra_price").alias("main_extra_price"),
        F.col("side.option_name").alias("side_name"),
        F.col("side.option_id").alias("side_option_id"),
        F.col("side.option_extra_price").alias("side_extra_price"),
    ]
    if with_menu_fields:
        cols += ["menu_base_price", "menu_url"]
    return rolled.select(*cols)


def total_price(base, main_extra, side_extra):
    """Base price plus both surcharges; NULL when the base is unknown, a NULL surcharge is 0."""
    return base + F.coalesce(main_extra, F.lit(0.0)) + F.coalesce(side_extra, F.lit(0.0))


def meal_prices(menus: DataFrame, seed=0) -> DataFrame:
    picks = meal_picks(menus, seed, with_menu_fields=True)
    return picks.select(
        *MENU, "menu_base_price", "main_extra_price", "side_extra_price",
        total_price(F.col("menu_base_price"), F.col("main_extra_price"), F.col("side_extra_price")).alias("total_price"),
    )


def with_calories(picks: DataFrame, calories: DataFrame | None = None) -> DataFrame:
    """Add ``main_kcal``, ``side_kcal`` and ``approx_calories`` to picked meals.

    Without ``calories`` the rules score the picked names directly. With a stored lookup the
    names are joined exactly (one value per name, 300 when absent).
    """
    if calories is None:
        main_kcal, side_kcal = dish_kcal(F.col("main_name")), dish_kcal(F.col("side_name"))
        out = picks.withColumn("main_kcal", main_kcal).withColumn("side_kcal", side_kcal)
    else:
        per_name = calories.where(F.col("dish").isNotNull()).groupBy("dish").agg(
            F.max("approx_calories").alias("kcal"))
        m = per_name.select(F.col("dish").alias("main_name"), F.col("kcal").alias("main_kcal"))
        s = per_name.select(F.col("dish").alias("side_name"), F.col("kcal").alias("side_kcal"))
        out = picks.join(m, "main_name", "left").join(s, "side_name", "left")
        out = out.withColumn("main_kcal", F.coalesce("main_kcal", F.lit(DEFAULT_KCAL)).cast("bigint"))
        out = out.withColumn("side_kcal", F.coalesce("side_kcal", F.lit(DEFAULT_KCAL)).cast("bigint"))
    return out.withColumn("approx_calories", (F.col("main_kcal") + F.col("side_kcal")).cast("bigint"))


def meal_calories(menus: DataFrame, seed=0, calories: DataFrame | None = None) -> DataFrame:
    meals = with_calories(meal_picks(menus, seed), calories)
    return meals.select(*MENU, "main_name", "side_name", "main_kcal", "side_kcal", "approx_calories")


def meal_ranges(menus: DataFrame) -> DataFrame:
    """Per complete menu: calorie and price range over every main x side combination.

    Rows are first reduced to the distinct dishes of each menu, and each name is scored once.
    """
    orderable = F.col("is_available") & F.col("group_name").isin(MAIN_GROUP, SIDE_GROUP)
    extra = F.coalesce(F.col("option_extra_price"), F.lit(0.0))
    dishes = menus.select(
        *MENU, "menu_base_price", extra.alias("_extra"),
        F.when(orderable, F.col("group_name")).alias("_part"), F.when(orderable, F.col("option_name")).alias("_name"),
    ).groupBy(*MENU, "_part", "_name").agg(
        F.min("_extra").alias("_least"), F.max("_extra").alias("_most"), F.max("menu_base_price").alias("_base"))
    names = dishes.select(F.col("_name").alias("_scored")).distinct().withColumn("_kcal", dish_kcal(F.col("_scored")))
    scored = dishes.join(names, F.col("_name").eqNullSafe(F.col("_scored")), "left")
    parts = []
    for part, group in (("main", MAIN_GROUP), ("side", SIDE_GROUP)):
        def of_part(column, group=group):
            return F.when(F.col("_part") == group, F.col(column))

        parts += [
            F.count(of_part("_part")).alias(f"n_{part}"), F.count(of_part("_name")).alias(f"{part}_names"),
            F.min(of_part("_kcal")).alias(f"{part}_lo"), F.max(of_part("_kcal")).alias(f"{part}_hi"),
            F.min(of_part("_least")).alias(f"{part}_xlo"), F.max(of_part("_most")).alias(f"{part}_xhi"),
        ]
    agg = scored.groupBy(*MENU).agg(*parts, F.max("_base").alias("base"))
    return agg.where((F.col("n_main") > 0) & (F.col("n_side") > 0)).select(
        *MENU,
        (F.col("main_lo") + F.col("side_lo")).cast("bigint").alias("min_kcal"),
        (F.col("main_hi") + F.col("side_hi")).cast("bigint").alias("max_kcal"),
        (F.col("base") + F.col("main_xlo") + F.col("side_xlo")).alias("min_price"),
        (F.col("base") + F.col("main_xhi") + F.col("side_xhi")).alias("max_price"),
        (F.col("main_names") * F.col("side_names")).cast("bigint").alias("n_combinations"),
    )


def _run_instant(created_at):
    if created_at is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return created_at


def poll_meals(menus: DataFrame, created_at=None, days: DataFrame | None = None, seed=0,
               calories: DataFrame | None = None) -> DataFrame:
    """One row per meal of every composed poll (the compose_polls result).

    ``days`` (optional) is a frame of (branch_id, menu_date) to compose for; ``created_at``
    is the run instant stamped on every poll (UTC, default now).
    """
    if days is not None:
        menus = menus.join(days.select(*DAY).distinct(), DAY, "left_semi")
    meals = with_calories(meal_picks(menus, seed, with_menu_fields=True), calories)
    rank = pf.type_rank(F.col("menu_slug"))
    per_day = Window.partitionBy(*DAY)
    numbered = meals.withColumn(
        "index", F.row_number().over(per_day.orderBy(rank, "menu_slug")).cast("bigint")
    ).withColumn("has_chefs_choice", F.max((F.col("menu_slug") == DEFAULT_SLUG).cast("int")).over(per_day) == 1)
    is_default = F.when(F.col("has_chefs_choice"), F.col("menu_slug") == DEFAULT_SLUG).otherwise(F.col("index") == 1)
    total = total_price(F.col("menu_base_price"), F.col("main_extra_price"), F.col("side_extra_price"))
    out = numbered.select(
        "branch_id",
        F.lit(_run_instant(created_at)).cast("timestamp").alias("created_at"),
        "menu_date", "index", "menu_slug",
        pf.menu_type(F.col("menu_slug")).alias("type"),
        pf.menu_emoji(F.col("menu_slug")).alias("emoji"),
        is_default.alias("is_default"),
        "main_name", "main_option_id", "main_extra_price",
        "side_name", "side_option_id", "side_extra_price",
        total.alias("total_price"), "approx_calories", "menu_url", "has_chefs_choice",
    )
    return out.withColumn(
        "label",
        pf.meal_label(F.col("index"), F.col("emoji"), F.col("type"), F.col("main_name"), F.col("side_name"),
                      F.col("total_price"), F.col("approx_calories")),
    )


COMPOSE_COLUMNS = [
    "branch_id", "created_at", "menu_date", "index", "menu_slug", "type", "emoji", "is_default",
    "main_name", "side_name", "total_price", "approx_calories", "menu_url", "label",
]


def compose_polls(menus: DataFrame, created_at=None, days=None, seed=0, calories=None) -> DataFrame:
    return poll_meals(menus, created_at, days, seed, calories).select(*COMPOSE_COLUMNS)


def poll_rows(meals: DataFrame) -> DataFrame:
    """Pack each poll's meals into one open ``votes`` row with ``menus`` as a JSON array.

    ``default`` is written only on the default meal (NULL fields are omitted from the JSON).
    """
    meal = F.struct(
        F.col("index"), F.col("emoji"), F.col("type"), F.col("menu_slug"),
        F.when(F.col("is_default"), F.lit(True)).alias("default"),
        F.struct(F.col("main_name").alias("name"), F.col("main_option_id").alias("option_id"),
                 F.col("main_extra_price").alias("extra_price")).alias("main"),
        F.struct(F.col("side_name").alias("name"), F.col("side_option_id").alias("option_id"),
                 F.col("side_extra_price").alias("extra_price")).alias("side"),
        F.col("total_price"), F.col("approx_calories"), F.col("menu_url"), F.col("label"),
    )
    packed = meals.groupBy("branch_id", "created_at", "menu_date").agg(
        F.array_sort(F.collect_list(meal)).alias("menus")
    )
    return packed.select(
        "branch_id", "created_at", "menu_date",
        F.lit(None).cast("string").alias("message_ts"),
        F.to_json("menus").alias("menus"),
        F.lit(None).cast("string").alias("responses"),
        F.lit(None).cast("string").alias("tally"),
        F.lit(None).cast("string").alias("summary"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )


def default_meals(menus: DataFrame, seed=0) -> DataFrame:
    meals = poll_meals(menus, None, None, seed)
    return meals.where(F.col("is_default")).select(
        "branch_id", "menu_date", F.col("menu_slug").alias("default_slug"), "has_chefs_choice"
    )


def motto_of(date_col, lines=None):
    """The motivation line of a date: lines[day of year mod count], 0-based."""
    lines = list(lines or MOTTOS)
    arr = F.array(*[F.lit(x) for x in lines])
    return F.element_at(arr, (F.dayofyear(date_col) % len(lines) + 1).cast("int"))


def daily_mottos(menus: DataFrame, lines=None) -> DataFrame:
    return menus.select("menu_date").distinct().select("menu_date", motto_of(F.col("menu_date"), lines).alias("motto"))


def announcements(meals: DataFrame, branches: DataFrame, lines=None) -> DataFrame:
    """The friendly announcement of every composed poll; every link in ``<url|label>`` form."""
    meal = F.struct(F.col("index"), F.col("label"), F.col("is_default"), F.col("emoji"), F.col("type"))
    polls = meals.groupBy("branch_id", "menu_date", "created_at").agg(
        F.array_sort(F.collect_list(meal)).alias("meals")
    )
    default = F.get(F.filter("meals", lambda m: m["is_default"]), 0)
    site = branches.select("branch_id", F.regexp_replace("base_url", "/+$", "").alias("site"))
    joined = polls.join(site, "branch_id", "left")
    labels = F.transform("meals", lambda m: m["label"])
    body = F.concat(
        F.array(
            F.concat(F.lit("🍽️ Bugünün öğle menüsü seçenekleri — "), F.date_format("menu_date", "yyyy-MM-dd"),
                     F.lit(" 🍽️")),
            F.concat(F.lit('"'), motto_of(F.col("menu_date"), lines), F.lit('"')),
            F.lit(""),
        ),
        labels,
        F.array(
            F.lit(""),
            F.concat(F.lit("Kendi seçimini yapmak istersen 👉 <"), F.coalesce("site", F.lit("")), F.lit("|menüye git>")),
            F.lit("(Kalori bilgileri yaklaşıktır.)"),
            F.lit(""),
            F.concat(F.lit("⏰ If you don't vote by 11:30, the default menu ("), default["emoji"], F.lit(" "),
                     default["type"], F.lit(") will be selected for you.")),
        ),
    )
    return joined.select(
        "branch_id", "menu_date", "created_at",
        F.array_join(body, "\n").alias("text"),
        F.size(body).cast("int").alias("n_lines"),
    )


def poll_announcements(menus: DataFrame, branches: DataFrame, created_at=None, seed=0, lines=None) -> DataFrame:
    return announcements(poll_meals(menus, created_at, None, seed), branches, lines)


# The motto rotation stated in SQL over a ``menus`` view.
DAILY_MOTTOS_SQL = (
    "SELECT DISTINCT menu_date, ["
    + ", ".join("'" + m.replace("'", "''") + "'" for m in MOTTOS)
    + f"][dayofyear(menu_date) % {len(MOTTOS)} + 1] AS motto FROM menus"
)
