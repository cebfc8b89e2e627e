"""The calorie lookup: one estimate per dish ever offered, rebuilt whole from the snapshot.

The keyword rules run once per distinct (dish, group), after the aggregation, never per
snapshot row; the aggregation itself is partial (map-side) and then final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.functions import calories as cal
from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP
from tabldot.plans.checks import not_null_checks


def orderable_rows(menus: DataFrame) -> DataFrame:
    """Available main and side rows (marker rows, promo groups and unknown availability out)."""
    return menus.where(F.col("is_available") & F.col("group_name").isin(MAIN_GROUP, SIDE_GROUP))


def score(df: DataFrame, dish_col: str = "dish") -> DataFrame:
    """Add protein/carb/standalone scores and the combined estimate for ``dish_col``."""
    name = cal.normalized_name(F.col(dish_col))
    scored = df.withColumn("_n", name)
    for component in cal.COMPONENTS:
        scored = scored.withColumn(f"{component}_kcal", cal.component_kcal(F.col("_n"), component))
    p, c, s = F.col("protein_kcal"), F.col("carb_kcal"), F.col("standalone_kcal")
    return scored.withColumn("approx_calories", cal.combine(p, c, s)).drop("_n")


def dish_kcal(dish):
    """The calorie estimate of a dish-name column, computed inline from the rules."""
    name = cal.normalized_name(dish)
    p, c, s = (cal.component_kcal(name, comp) for comp in cal.COMPONENTS)
    return cal.combine(p, c, s)


def calorie_lookup(menus: DataFrame) -> DataFrame:
    """One row per distinct (dish, group) offered as an available main or side, with the last
    day it was offered and its estimate. A NULL dish name forms one group of its own."""
    dishes = (
        orderable_rows(menus)
        .groupBy(F.col("option_name").alias("dish"), "group_name")
        .agg(F.max("menu_date").alias("menu_date"))
    )
    return score(dishes).select("menu_date", "dish", "group_name", "approx_calories")


# Columns of the lookup that may not be NULL.
REQUIRED = ["menu_date", "dish", "approx_calories"]


def calorie_checks(calories: DataFrame) -> DataFrame:
    """The lookup's declared not-null checks, one row per checked column."""
    return not_null_checks(calories, REQUIRED)


def dish_calorie_components(menus: DataFrame) -> DataFrame:
    """Per distinct non-NULL dish name: the three component scores and which one decided."""
    names = (
        orderable_rows(menus)
        .where(F.col("option_name").isNotNull())
        .select(F.col("option_name").alias("dish"))
        .distinct()
    )
    scored = score(names)
    return scored.select(
        "dish", "protein_kcal", "carb_kcal", "standalone_kcal", "approx_calories",
        cal.rule_source(F.col("protein_kcal"), F.col("carb_kcal"), F.col("standalone_kcal")).alias("rule_source"),
    )


def calorie_rule_hits(menus: DataFrame) -> DataFrame:
    """How many lookup rows each rule decides (``n_first``) and how many of those it counts in
    the final estimate (``n_used``); unused rules report 0."""
    lookup = calorie_lookup(menus)
    name = cal.normalized_name(F.col("dish"))
    ranked = lookup.select(
        *[cal.component_rule(name, comp).alias(f"{comp}_rule") for comp in cal.COMPONENTS],
        *[cal.component_kcal(name, comp).alias(f"{comp}_kcal") for comp in cal.COMPONENTS],
    )
    pc_positive = (F.col("protein_kcal") + F.col("carb_kcal")) > 0
    is_default = ~pc_positive & (F.col("standalone_kcal") == 0)
    hits = ranked.select(
        F.explode(
            F.array(
                F.struct(F.lit("protein").alias("component"), F.col("protein_rule").alias("rule_order"),
                         pc_positive.alias("used")),
                F.struct(F.lit("carb").alias("component"), F.col("carb_rule").alias("rule_order"),
                         pc_positive.alias("used")),
                F.struct(F.lit("standalone").alias("component"), F.col("standalone_rule").alias("rule_order"),
                         (~pc_positive).alias("used")),
                F.struct(F.lit("default").alias("component"),
                         F.when(is_default, F.lit(0)).otherwise(F.lit(-1)).alias("rule_order"),
                         is_default.alias("used")),
            )
        ).alias("h")
    ).select("h.*")
    counted = (
        hits.where((F.col("rule_order") > 0) | ((F.col("component") == "default") & (F.col("rule_order") == 0)))
        .groupBy("component", "rule_order")
        .agg(F.count("*").alias("n_first"), F.count_if("used").alias("n_used"))
    )
    spark = menus.sparkSession
    all_rules = spark.createDataFrame(
        [(r[0], r[1]) for r in cal.CALORIE_RULES] + [("default", 0)],
        "component string, rule_order int",
    )
    return all_rules.join(counted, ["component", "rule_order"], "left").select(
        "component", "rule_order",
        F.coalesce("n_first", F.lit(0)).cast("bigint").alias("n_first"),
        F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
    )


def _rules_sql() -> str:
    name = "lower(translate(dish, 'İI', 'ii'))"
    p = cal.sql_component(name, "protein", lambda r: r[2])
    c = cal.sql_component(name, "carb", lambda r: r[2])
    s = cal.sql_component(name, "standalone", lambda r: r[2])
    return f"""
WITH dishes AS (
  SELECT option_name AS dish, group_name, max(menu_date) AS menu_date
  FROM menus
  WHERE is_available AND group_name IN ('{MAIN_GROUP}', '{SIDE_GROUP}')
  GROUP BY option_name, group_name
), scored AS (
  SELECT menu_date, dish, group_name, {p} AS p, {c} AS c, {s} AS s FROM dishes
)
SELECT menu_date, dish, group_name,
       CAST(CASE WHEN p + c > 0 THEN p + c WHEN s > 0 THEN s ELSE 300 END AS BIGINT) AS approx_calories
FROM scored
"""


# The calorie lookup stated in SQL over a ``menus`` view, built from the same rule list.
CALORIE_LOOKUP_SQL = _rules_sql()
