"""Reports over the stored menu snapshot: options, dishes, prices, coverage and checks.

Every report aggregates with a partial (map-side) step before its shuffle; windows are
only used over already-aggregated rows and are partitioned by branch, menu or day.
"""

from __future__ import annotations

import math
import unicodedata
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP, TARGET_SLUGS
from tabldot.plans.calories import orderable_rows
from tabldot.plans.checks import table_checks
from tabldot.sources.schemas import MENU_COLUMNS

DAY = ["branch_id", "menu_date"]
MENU = ["branch_id", "menu_date", "menu_slug"]

ORDERABLE_COLUMNS = [
    "branch_id", "menu_date", "menu_slug", "menu_name", "menu_base_price", "menu_url",
    "group_name", "option_id", "option_name", "option_extra_price",
]


def orderable_options(menus: DataFrame, day=None) -> DataFrame:
    """Available main and side rows with the fields a poll is composed from; repeats kept."""
    rows = orderable_rows(menus)
    if day is not None:
        rows = rows.where(F.col("menu_date") == F.lit(day).cast("date"))
    return rows.select(*ORDERABLE_COLUMNS)


def count_options(menus: DataFrame, day=None) -> DataFrame:
    """Main-dish option rows with an option id, per branch, day and menu name."""
    rows = menus.where(F.col("group_name") == MAIN_GROUP)
    if day is not None:
        rows = rows.where(F.col("menu_date") == F.lit(day).cast("date"))
    return rows.groupBy("branch_id", "menu_date", "menu_name").agg(
        F.count("option_id").alias("free_opts")
    )


def dish_catalog(menus: DataFrame) -> DataFrame:
    """Every (dish, group) offered as an available main or side, with its offering span."""
    return (
        orderable_rows(menus)
        .where(F.col("option_name").isNotNull())
        .groupBy(F.col("option_name").alias("dish"), "group_name")
        .agg(
            F.min("menu_date").alias("first_offered"),
            F.max("menu_date").alias("last_offered"),
            F.countDistinct("branch_id", "menu_date").alias("n_days"),
            F.countDistinct("branch_id").alias("n_branches"),
            F.count("*").alias("n_rows"),
        )
    )


def menu_checks(menus: DataFrame) -> DataFrame:
    """The snapshot's declared checks: three not-null checks and the accepted slugs."""
    return table_checks(menus, ["menu_date", "menu_id", "menu_slug"], {"menu_slug": TARGET_SLUGS})


def snapshot_day_stats(menus: DataFrame) -> DataFrame:
    """Per stored branch day: rows, menus listed and offered, marker rows, repeats, mains, sides.

    Rows are first counted per distinct row (a partial aggregation that also collapses the
    repeats), then rolled up per day with those counts as weights.
    """
    per_row = menus.groupBy(*MENU_COLUMNS).agg(F.count("*").alias("_c"))
    is_marker = (~F.col("is_available")) & F.col("option_id").isNull() & F.col("option_name").isNull() \
        & F.col("group_name").isNull()
    c = F.col("_c")
    return per_row.groupBy(*DAY).agg(
        F.sum(c).alias("n_rows"),
        F.countDistinct("menu_slug").alias("n_menus"),
        F.countDistinct(F.when(F.col("is_available"), F.col("menu_slug"))).alias("n_available"),
        F.sum(F.when(is_marker, c).otherwise(0)).alias("n_markers"),
        (F.sum(c) - F.count("*")).alias("n_repeated"),
        F.sum(F.when(F.col("group_name") == MAIN_GROUP, c).otherwise(0)).alias("n_main"),
        F.sum(F.when(F.col("group_name") == SIDE_GROUP, c).otherwise(0)).alias("n_side"),
    ).select(*DAY, *[F.col(n).cast("bigint") for n in
                     ["n_rows", "n_menus", "n_available", "n_markers", "n_repeated", "n_main", "n_side"]])


def missing_snapshot_days(menus: DataFrame) -> DataFrame:
    """Weekdays strictly inside a branch's snapshot span with no snapshot for that branch.

    The candidate days come from each branch's own span (a calendar, not the data rows),
    and ``days_since_last`` is carried forward over the branch's days in date order.
    """
    days = menus.select(*DAY).distinct()
    spans = days.groupBy("branch_id").agg(F.min("menu_date").alias("lo"), F.max("menu_date").alias("hi"))
    candidates = spans.where(F.datediff("hi", "lo") > 1).select(
        "branch_id",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("menu_date"),
    ).where(F.dayofweek("menu_date").between(2, 6))
    missing = candidates.join(days, DAY, "left_anti")
    timeline = days.select(*DAY, F.col("menu_date").alias("seen")).unionByName(
        missing.select(*DAY, F.lit(None).cast("date").alias("seen"))
    )
    w = Window.partitionBy("branch_id").orderBy("menu_date").rowsBetween(Window.unboundedPreceding, -1)
    return (
        timeline.withColumn("prev_seen", F.max("seen").over(w))
        .where(F.col("seen").isNull())
        .select(*DAY, F.datediff("menu_date", "prev_seen").cast("int").alias("days_since_last"))
    )


def menu_id_changes(menus: DataFrame) -> DataFrame:
    """Each (slug, product id) pair with when and where it was seen."""
    pairs = menus.groupBy("menu_slug", "menu_id").agg(
        F.min("menu_date").alias("first_seen"),
        F.max("menu_date").alias("last_seen"),
        F.countDistinct("branch_id").alias("n_branches"),
    )
    per_slug = Window.partitionBy("menu_slug")
    return pairs.withColumn("n_ids_for_slug", F.count("menu_id").over(per_slug).cast("bigint"))


def day_prices(menus: DataFrame) -> DataFrame:
    """Base price of every (branch, menu, day): the greatest non-NULL base price of its rows."""
    return (
        menus.groupBy(*MENU)
        .agg(F.max("menu_base_price").alias("price"))
        .where(F.col("price").isNotNull())
    )


def base_price_changes(menus: DataFrame) -> DataFrame:
    """Days on which a menu's base price differs from its previous priced day."""
    w = Window.partitionBy("branch_id", "menu_slug").orderBy("menu_date")
    prices = day_prices(menus).select(
        *MENU, "price",
        F.lag("menu_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return prices.where(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        *MENU, "prev_date", "prev_price", "price", (F.col("price") - F.col("prev_price")).alias("change")
    )


def base_price_outliers(menus: DataFrame) -> DataFrame:
    """Branch day prices above five times or below a fifth of the lower median over branches."""
    prices = day_prices(menus)
    medians = prices.groupBy("menu_slug", "menu_date").agg(
        F.percentile_disc(F.lit(0.5), F.col("price")).alias("median")
    ) if hasattr(F, "percentile_disc") else prices.groupBy("menu_slug", "menu_date").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("median")
    )
    joined = prices.join(medians, ["menu_slug", "menu_date"])
    flagged = joined.where(
        (F.col("price") > F.col("median") * 5) | (F.col("price") * 5 < F.col("median"))
    )
    return flagged.select(
        "branch_id", "menu_slug", "menu_date", "price", "median",
        F.try_divide(F.col("price"), F.col("median")).alias("ratio"),
    )


def availability_rates(menus: DataFrame) -> DataFrame:
    """Per branch and menu: days listed, days actually offered, their ratio, last offered day."""
    offered = F.when(F.col("is_available"), F.col("menu_date"))
    agg = menus.groupBy("branch_id", "menu_slug").agg(
        F.countDistinct("menu_date").alias("n_listed"),
        F.countDistinct(offered).alias("n_available"),
        F.max(offered).alias("last_available"),
    )
    return agg.select(
        "branch_id", "menu_slug", "n_listed", "n_available",
        F.try_divide(F.col("n_available").cast("double"), F.col("n_listed")).alias("rate"),
        "last_available",
    )


def top_dishes_per_branch(menus: DataFrame, k: int = 10) -> DataFrame:
    """Each branch's ``k`` main dishes offered on the most days (ties by name)."""
    per_dish = (
        menus.where(F.col("is_available") & (F.col("group_name") == MAIN_GROUP) & F.col("option_name").isNotNull())
        .groupBy("branch_id", F.col("option_name").alias("dish"))
        .agg(F.countDistinct("menu_date").alias("n_days"))
    )
    w = Window.partitionBy("branch_id").orderBy(F.desc("n_days"), F.asc("dish"))
    return (
        per_dish.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("branch_id", F.col("rank").cast("int"), "dish", "n_days")
    )


def approx_distinct_dishes(menus: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct dish names offered per branch and month (HyperLogLog++)."""
    rows = orderable_rows(menus).where(F.col("option_name").isNotNull())
    return rows.groupBy("branch_id", F.trunc("menu_date", "month").alias("month")).agg(
        F.approx_count_distinct("option_name", rsd).alias("approx_dishes")
    )


def approx_hot_dishes(menus: DataFrame, share: float = 0.01) -> DataFrame:
    """Dish names filling at least ``share`` of all snapshot rows, with estimated row counts.

    Uses a frequent-items sketch: no count per name is kept or shuffled. The sketch's error is
    about 3.5 rows in as many as it tracks names, so that number follows from ``share``; a count
    is off by a tenth of the share or a thousandth of all rows, whichever is less.
    """
    error = min(0.1 * share, 0.001)
    tracked = min(1_000_000, 1 << math.ceil(math.log2(3.5 / error)))
    if 3.5 / tracked > 0.25 * share:
        raise ValueError("share is too small for a sketch; count the names instead")
    names = menus.where(F.col("option_name").isNotNull())
    most = math.ceil(2 / share)  # no more names can fill half the share
    found = names.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(option_name, {most}, {tracked})").alias("top"))
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= 0.75 * share * F.col("total")).select(
        F.col("t.item").alias("dish"), F.col("t.count").cast("bigint").alias("approx_rows"))


def _turkish_norm(names: pd.Series) -> pd.Series:
    def norm(s):
        if s is None:
            return None
        s = unicodedata.normalize("NFC", s).replace("I", "ı").replace("İ", "i").lower()
        return re.sub(r"\s+", " ", s).strip()

    return names.map(norm)


def with_norm(names: DataFrame, column: str) -> DataFrame:
    """``names`` with ``norm``, equal for spellings that differ in case or white space only.

    Unicode normalisation has no built-in Spark function, so it runs as a vectorized pandas
    UDF; call it once per distinct name.
    """
    return names.withColumn("norm", F.pandas_udf(_turkish_norm, "string")(F.col(column)))


def dish_variants(menus: DataFrame) -> DataFrame:
    """Dish spellings equal after NFC, Turkish lower-casing and white-space folding."""
    names = with_norm(
        orderable_rows(menus)
        .where(F.col("option_name").isNotNull())
        .groupBy(F.col("option_name").alias("raw"))
        .agg(F.count("*").alias("n")),
        "raw",
    )
    return (
        names.groupBy("norm")
        .agg(
            F.count("*").alias("n_spellings"),
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_spellings") >= 2)
        .select("norm", "n_spellings", "spellings", F.col("n_rows").cast("bigint"))
    )


def unscored_dishes(menus: DataFrame, as_of=None) -> DataFrame:
    """Names first offered on or after ``as_of`` (default: the latest snapshot day), which a
    lookup rebuilt the day before would not hold."""
    rows = orderable_rows(menus).where(F.col("option_name").isNotNull())
    cutoff = F.lit(as_of).cast("date") if as_of is not None else rows.select(F.max("menu_date")).scalar()
    per_name = rows.groupBy(F.col("option_name").alias("dish")).agg(
        F.min("menu_date").alias("first_offered"),
        F.countDistinct(F.when(F.col("menu_date") >= cutoff, F.col("branch_id"))).alias("n_branches"),
    )
    return per_name.where(F.col("first_offered") >= cutoff)


# --- the same reports stated in SQL over views named after the tables --------------------

ORDERABLE_OPTIONS_SQL = f"""
SELECT {', '.join(ORDERABLE_COLUMNS)} FROM menus
WHERE is_available AND group_name IN ('{MAIN_GROUP}', '{SIDE_GROUP}')
"""

COUNT_OPTIONS_SQL = f"""
SELECT branch_id, menu_date, menu_name, count(option_id) AS free_opts
FROM menus WHERE group_name = '{MAIN_GROUP}' GROUP BY ALL
"""

DISH_CATALOG_SQL = f"""
SELECT option_name AS dish, group_name, min(menu_date) AS first_offered, max(menu_date) AS last_offered,
       count(DISTINCT (branch_id, menu_date)) AS n_days, count(DISTINCT branch_id) AS n_branches,
       count(*) AS n_rows
FROM menus
WHERE is_available AND group_name IN ('{MAIN_GROUP}', '{SIDE_GROUP}') AND option_name IS NOT NULL
GROUP BY ALL
"""

MENU_ID_CHANGES_SQL = """
SELECT menu_slug, menu_id, min(menu_date) AS first_seen, max(menu_date) AS last_seen,
       count(DISTINCT branch_id) AS n_branches,
       count(*) OVER (PARTITION BY menu_slug) AS n_ids_for_slug
FROM menus GROUP BY menu_slug, menu_id
"""

AVAILABILITY_RATES_SQL = """
SELECT branch_id, menu_slug, count(DISTINCT menu_date) AS n_listed,
       count(DISTINCT menu_date) FILTER (WHERE is_available) AS n_available,
       (count(DISTINCT menu_date) FILTER (WHERE is_available)) / count(DISTINCT menu_date) AS rate,
       max(menu_date) FILTER (WHERE is_available) AS last_available
FROM menus GROUP BY ALL
"""

BASE_PRICE_CHANGES_SQL = """
WITH days AS (
  SELECT branch_id, menu_slug, menu_date, max(menu_base_price) AS price
  FROM menus GROUP BY ALL HAVING max(menu_base_price) IS NOT NULL
), ordered AS (
  SELECT *, lag(menu_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM days WINDOW w AS (PARTITION BY branch_id, menu_slug ORDER BY menu_date)
)
SELECT branch_id, menu_slug, menu_date, prev_date, prev_price, price, price - prev_price AS change
FROM ordered WHERE prev_date IS NOT NULL AND price <> prev_price
"""

TOP_DISHES_PER_BRANCH_SQL = f"""
WITH per_dish AS (
  SELECT branch_id, option_name AS dish, count(DISTINCT menu_date) AS n_days
  FROM menus WHERE is_available AND group_name = '{MAIN_GROUP}' AND option_name IS NOT NULL
  GROUP BY ALL
)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, dish, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY n_days DESC, dish) AS rank FROM per_dish
) WHERE rank <= 10
"""

MENU_CHECKS_SQL = f"""
SELECT *, violations = 0 AS passed FROM (
  SELECT 'not_null' AS "check", 'menu_date' AS "column", count(*) FILTER (WHERE menu_date IS NULL) AS violations
  FROM menus
  UNION ALL SELECT 'not_null', 'menu_id', count(*) FILTER (WHERE menu_id IS NULL) FROM menus
  UNION ALL SELECT 'not_null', 'menu_slug', count(*) FILTER (WHERE menu_slug IS NULL) FROM menus
  UNION ALL SELECT 'accepted_values', 'menu_slug',
    count(*) FILTER (WHERE menu_slug IS NOT NULL AND menu_slug NOT IN ({', '.join(repr(s) for s in TARGET_SLUGS)}))
  FROM menus
)
"""

SNAPSHOT_DAY_STATS_SQL = f"""
WITH per_row AS (SELECT *, count(*) AS c FROM menus GROUP BY ALL)
SELECT branch_id, menu_date, CAST(sum(c) AS BIGINT) AS n_rows, count(DISTINCT menu_slug) AS n_menus,
       count(DISTINCT menu_slug) FILTER (WHERE is_available) AS n_available,
       CAST(coalesce(sum(c) FILTER (WHERE NOT is_available AND option_id IS NULL AND option_name IS NULL
                                    AND group_name IS NULL), 0) AS BIGINT) AS n_markers,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeated,
       CAST(coalesce(sum(c) FILTER (WHERE group_name = '{MAIN_GROUP}'), 0) AS BIGINT) AS n_main,
       CAST(coalesce(sum(c) FILTER (WHERE group_name = '{SIDE_GROUP}'), 0) AS BIGINT) AS n_side
FROM per_row GROUP BY branch_id, menu_date
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH days AS (SELECT DISTINCT branch_id, menu_date FROM menus),
spans AS (SELECT branch_id, min(menu_date) AS lo, max(menu_date) AS hi FROM days GROUP BY ALL),
cand AS (
  SELECT branch_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS menu_date
  FROM spans WHERE hi - lo > 1
)
SELECT c.branch_id, c.menu_date,
       CAST(c.menu_date - (SELECT max(d.menu_date) FROM days d
                           WHERE d.branch_id = c.branch_id AND d.menu_date < c.menu_date) AS INTEGER) AS days_since_last
FROM cand c ANTI JOIN days USING (branch_id, menu_date)
WHERE isodow(c.menu_date) BETWEEN 1 AND 5
"""


OPTION = ["branch_id", "menu_slug", "group_name", "option_name"]


def option_price_changes(menus: DataFrame) -> DataFrame:
    """Days on which an option's surcharge differs from its previous offered day, per branch,
    menu, group and exact dish name (day surcharge: the greatest of its available rows)."""
    per_day = (
        menus.where(F.col("is_available") & F.col("option_name").isNotNull() & F.col("option_extra_price").isNotNull())
        .groupBy(*OPTION, "menu_date")
        .agg(F.max("option_extra_price").alias("extra_price"))
    )
    w = Window.partitionBy(*OPTION).orderBy("menu_date")
    lagged = per_day.select(
        *OPTION, "menu_date", "extra_price",
        F.lag("menu_date").over(w).alias("prev_date"), F.lag("extra_price").over(w).alias("prev_extra_price"))
    return lagged.where(F.col("prev_date").isNotNull() & (F.col("extra_price") != F.col("prev_extra_price"))).select(
        *OPTION, "menu_date", "prev_date", "prev_extra_price", "extra_price",
        (F.col("extra_price") - F.col("prev_extra_price")).alias("change"))


OPTION_PRICE_CHANGES_SQL = """
WITH days AS (
  SELECT branch_id, menu_slug, group_name, option_name, menu_date, max(option_extra_price) AS extra_price
  FROM menus WHERE is_available AND option_name IS NOT NULL AND option_extra_price IS NOT NULL GROUP BY ALL
), ordered AS (
  SELECT *, lag(menu_date) OVER w AS prev_date, lag(extra_price) OVER w AS prev_extra_price
  FROM days WINDOW w AS (PARTITION BY branch_id, menu_slug, group_name, option_name ORDER BY menu_date)
)
SELECT branch_id, menu_slug, group_name, option_name, menu_date, prev_date, prev_extra_price, extra_price,
       extra_price - prev_extra_price AS change
FROM ordered WHERE prev_date IS NOT NULL AND extra_price <> prev_extra_price
"""
