"""Reports over stored polls: decoded meals, ballots and tallies, winners and turnout.

The JSON columns are decoded with declared schemas; per-poll logic (winner, consistency)
runs with higher-order functions inside each row, so it needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabldot.functions import polls as pf

POLL = ["branch_id", "created_at"]


def closed(votes: DataFrame) -> DataFrame:
    """Distinct stored polls whose votes were collected."""
    return votes.distinct().where(F.col("updated_at").isNotNull())


def poll_menu_items(votes: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per meal of each poll's ``menus`` JSON; non-arrays give nothing."""
    rows = votes.distinct() if distinct else votes
    exploded = rows.select("branch_id", "created_at", "menu_date",
                           F.explode(pf.decode_menus(F.col("menus"))).alias("m"))
    m = F.col("m")
    return exploded.select(
        "branch_id", "created_at", "menu_date",
        m["index"].alias("index"), m["emoji"].alias("emoji"), m["type"].alias("type"),
        m["menu_slug"].alias("menu_slug"),
        F.coalesce(m["default"], F.lit(False)).alias("is_default"),
        m["main"]["name"].alias("main_name"), m["main"]["option_id"].alias("main_option_id"),
        m["main"]["extra_price"].alias("main_extra_price"),
        m["side"]["name"].alias("side_name"), m["side"]["option_id"].alias("side_option_id"),
        m["side"]["extra_price"].alias("side_extra_price"),
        m["total_price"].alias("total_price"), m["approx_calories"].alias("approx_calories"),
        m["menu_url"].alias("menu_url"), m["label"].alias("label"),
    )


def _slug_of_index(menus_arr, index):
    return F.get(F.filter(menus_arr, lambda m: m["index"] == index), 0)["menu_slug"]


def poll_response_items(votes: DataFrame) -> DataFrame:
    """One row per stored response (voter) of each distinct poll, with the chosen menu's slug."""
    rows = votes.distinct().select(
        "branch_id", "created_at", "menu_date",
        pf.decode_menus(F.col("menus")).alias("meals"),
        F.explode(pf.decode_responses(F.col("responses"))).alias("r"),
    )
    r = F.col("r")
    return rows.select(
        "branch_id", "created_at", "menu_date",
        r["user_id"].alias("user_id"), r["name"].alias("name"),
        r["choice_index"].alias("choice_index"), r["choice"].alias("choice"),
        _slug_of_index(F.col("meals"), r["choice_index"]).alias("choice_slug"),
    )


def poll_tally_items(votes: DataFrame) -> DataFrame:
    rows = votes.distinct().select(
        "branch_id", "created_at", "menu_date", F.explode(pf.decode_tally(F.col("tally"))).alias("t"))
    t = F.col("t")
    return rows.select("branch_id", "created_at", "menu_date", t["index"].alias("index"),
                       t["label"].alias("label"), t["votes"].alias("votes"))


def closed_poll_consistency(votes: DataFrame) -> DataFrame:
    """Internal agreement of every closed poll: tally vs responses, defaults, indices, summary."""
    rows = closed(votes).select(
        *POLL, "menu_date", "summary",
        pf.decode_menus(F.col("menus")).alias("meals"),
        F.coalesce(pf.decode_responses(F.col("responses")), F.array()).alias("resp"),
        pf.decode_tally(F.col("tally")).alias("tally"),
    )
    tally_ok = F.forall(
        "tally", lambda t: t["votes"] == F.size(F.filter("resp", lambda r: r["choice_index"] == t["index"]))
    ) & F.forall("resp", lambda r: F.exists("tally", lambda t: t["index"] == r["choice_index"]))
    meals = F.coalesce(F.col("meals"), F.array())
    n = F.size(meals)
    indices = F.array_sort(F.transform(meals, lambda m: m["index"]))
    gapless = F.when(n == 0, F.lit(True)).otherwise(
        F.coalesce(indices == F.sequence(F.lit(1).cast("bigint"), n.cast("bigint")), F.lit(False)))
    n_resp = F.size("resp")
    heading = F.concat(F.date_format("menu_date", "yyyy-MM-dd"), F.lit(" — "), n_resp.cast("string"), F.lit(" votes"))
    in_summary = F.coalesce(
        F.col("summary").startswith(heading) | ((n_resp == 0) & F.col("summary").startswith("No votes")),
        F.lit(False))
    return rows.select(
        *POLL,
        F.coalesce(tally_ok, F.lit(False)).alias("tally_matches"),
        F.size(F.filter(meals, lambda m: F.coalesce(m["default"], F.lit(False)))).cast("bigint").alias("n_defaults"),
        gapless.alias("indices_gapless"),
        in_summary.alias("total_in_summary"),
    )


def winner_of(candidates):
    """The winning entry of an array of struct(votes, is_default, index, ...): most votes,
    then the default among tied leaders, then the lowest index."""
    ranked = F.transform(
        candidates,
        lambda c: F.struct(
            F.coalesce(c["votes"], F.lit(0)).alias("v"), c["is_default"].cast("int").alias("d"),
            (-c["index"]).alias("ni"), c.alias("c"),
        ),
    )
    return F.array_max(ranked)["c"]


def winner_history(votes: DataFrame) -> DataFrame:
    """The winner of every closed poll, recovered from its stored tally and meals."""
    rows = closed(votes).select(
        *POLL, "menu_date",
        pf.decode_menus(F.col("menus")).alias("meals"),
        pf.decode_tally(F.col("tally")).alias("tally"),
    ).where(F.col("tally").isNotNull())
    # Every meal is a candidate, even one that the tally leaves out.
    candidates = F.transform(
        "meals",
        lambda m: F.struct(
            F.get(F.filter("tally", lambda t: t["index"] == m["index"]), 0)["votes"].alias("votes"),
            F.coalesce(m["default"], F.lit(False)).alias("is_default"),
            m["index"].alias("index"),
        ),
    )
    total = F.aggregate("tally", F.lit(0).cast("bigint"), lambda acc, t: acc + F.coalesce(t["votes"], F.lit(0)))
    with_winner = rows.withColumn("w", winner_of(candidates)).withColumn("total_votes", total)
    meal = F.get(F.filter("meals", lambda m: m["index"] == F.col("w")["index"]), 0)
    return with_winner.select(
        *POLL, "menu_date",
        F.col("w")["index"].alias("winner_index"),
        meal["menu_slug"].alias("winner_slug"), meal["type"].alias("winner_type"),
        F.col("total_votes").cast("bigint").alias("total_votes"),
        (F.col("total_votes") == 0).alias("no_votes"),
    )


def lunch_costs(votes: DataFrame) -> DataFrame:
    """Per branch and month, what the winning lunches cost one person.

    Of several polls for one day the newest counts. A winner without a stored price is
    counted in ``n_unpriced`` and left out of the prices.
    """
    prices = poll_menu_items(closed(votes), distinct=True).select(
        *POLL, "menu_date", F.col("index").alias("winner_index"), "total_price").distinct()
    won = winner_history(votes).distinct().join(prices, [*POLL, "menu_date", "winner_index"], "left")
    day = won.groupBy("branch_id", "menu_date").agg(F.max(F.struct("created_at", "total_price"))["total_price"].alias("price"))
    return day.groupBy("branch_id", F.trunc("menu_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"), F.count_if(F.col("price").isNull()).alias("n_unpriced"),
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.sum("price").alias("sum_price"))


def menu_type_win_rates(votes: DataFrame) -> DataFrame:
    """Per branch and menu: closed polls offering it, polls it won, its votes."""
    winners = winner_history(votes).select(*POLL, "winner_index")
    meals = poll_menu_items(closed(votes)).select(*POLL, "index", "menu_slug")
    tally = poll_tally_items(closed(votes)).select(*POLL, "index", "votes")
    offered = meals.join(winners, POLL).join(tally, [*POLL, "index"], "left")
    return offered.groupBy("branch_id", "menu_slug").agg(
        F.countDistinct("created_at").alias("n_offered"),
        F.countDistinct(F.when(F.col("index") == F.col("winner_index"), F.col("created_at"))).alias("n_won"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("n_votes"),
    ).select("branch_id", "menu_slug", "n_offered", "n_won",
             F.try_divide(F.col("n_won").cast("double"), F.col("n_offered")).alias("win_rate"), "n_votes")


def dish_pick_frequency(votes: DataFrame) -> DataFrame:
    """How often each dish was drawn into a poll as main or side, and how often its meal won."""
    meals = poll_menu_items(votes, distinct=True)
    winners = winner_history(votes).select(*POLL, F.col("winner_index").alias("index"), F.lit(True).alias("won"))
    marked = meals.join(winners, [*POLL, "index"], "left")
    roles = marked.select(
        "branch_id", F.coalesce("won", F.lit(False)).alias("won"),
        F.explode(F.array(
            F.struct(F.col("main_name").alias("dish"), F.lit("main").alias("role")),
            F.struct(F.col("side_name").alias("dish"), F.lit("side").alias("role")),
        )).alias("p"),
    )
    return roles.groupBy(F.col("p.dish").alias("dish"), F.col("p.role").alias("role")).agg(
        F.count("*").alias("n_picked"),
        F.count_if("won").alias("n_won"),
        F.countDistinct("branch_id").alias("n_branches"),
    )


def _closed_with_responses(votes: DataFrame) -> DataFrame:
    return closed(votes).withColumn("resp", pf.decode_responses(F.col("responses"))).where(F.col("resp").isNotNull())


def voter_participation(votes: DataFrame) -> DataFrame:
    """Turnout per branch and month of closed polls: polls, ballots, distinct voters."""
    polls = _closed_with_responses(votes).withColumn("month", F.trunc("menu_date", "month"))
    per_poll = polls.groupBy("branch_id", "month").agg(
        F.count("*").alias("n_polls"),
        F.sum(F.size("resp")).cast("bigint").alias("n_ballots"),
        F.count_if(F.size("resp") == 0).alias("n_no_vote_polls"),
    )
    voters = polls.select("branch_id", "month", F.explode("resp.user_id").alias("user_id")).groupBy(
        "branch_id", "month").agg(F.countDistinct("user_id").alias("n_voters"))
    out = per_poll.join(voters, ["branch_id", "month"], "left")
    return out.select(
        "branch_id", "month", "n_polls", "n_ballots",
        F.coalesce("n_voters", F.lit(0)).cast("bigint").alias("n_voters"), "n_no_vote_polls",
        F.try_divide(F.col("n_ballots").cast("double"), F.col("n_polls")).alias("avg_ballots"),
    )


def approx_distinct_voters(votes: DataFrame, rsd: float = 0.02) -> DataFrame:
    polls = _closed_with_responses(votes).withColumn("month", F.trunc("menu_date", "month"))
    voters = polls.select("branch_id", "month", F.explode("resp.user_id").alias("user_id"))
    counted = voters.groupBy("branch_id", "month").agg(F.approx_count_distinct("user_id", rsd).alias("approx_voters"))
    return polls.select("branch_id", "month").distinct().join(counted, ["branch_id", "month"], "left").select(
        "branch_id", "month", F.coalesce("approx_voters", F.lit(0)).cast("bigint").alias("approx_voters"))


def user_vote_history(votes: DataFrame, users: DataFrame) -> DataFrame:
    """Per voter: ballots cast, branches, first and last poll day, favourite menu, profile."""
    polls = _closed_with_responses(votes).withColumn("meals", pf.decode_menus(F.col("menus")))
    entries = polls.select("branch_id", "menu_date", "meals", F.explode("resp").alias("r")).select(
        "branch_id", "menu_date", F.col("r.user_id").alias("user_id"),
        _slug_of_index(F.col("meals"), F.col("r.choice_index")).alias("slug"),
    )
    per_slug = entries.where(F.col("slug").isNotNull()).groupBy("user_id", "slug").agg(F.count("*").alias("n"))
    favourite = per_slug.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("slug").alias("slug")))["slug"].alias("favourite_slug"))
    summary = entries.groupBy("user_id").agg(
        F.count("*").alias("n_votes"),
        F.countDistinct("branch_id").alias("n_branches"),
        F.min("menu_date").alias("first_vote"),
        F.max("menu_date").alias("last_vote"),
    )
    known = users.select("user_id", F.lit(True).alias("is_known")).distinct()
    return summary.join(favourite, "user_id", "left").join(known, "user_id", "left").select(
        "user_id", "n_votes", "n_branches", "first_vote", "last_vote", "favourite_slug",
        F.coalesce("is_known", F.lit(False)).alias("is_known"))


def approx_meal_calorie_quantiles(votes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stored meal calories per menu slug."""
    meals = poll_menu_items(votes, distinct=True).where(F.col("approx_calories").isNotNull())
    q = F.percentile_approx("approx_calories", [0.5, 0.9], accuracy)
    return meals.groupBy("menu_slug").agg(F.count("*").alias("n"), q.alias("q")).select(
        "menu_slug", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def duplicate_polls(votes: DataFrame) -> DataFrame:
    """Polls of branch days that hold two or more polls, marking the newest and open ones."""
    rows = votes.distinct()
    per_day = rows.groupBy("branch_id", "menu_date").agg(
        F.countDistinct("created_at").alias("n_polls"), F.max("created_at").alias("newest"))
    return rows.join(per_day.where(F.col("n_polls") >= 2), ["branch_id", "menu_date"]).select(
        "branch_id", "menu_date", "created_at", "n_polls",
        (F.col("created_at") == F.col("newest")).alias("is_newest"),
        F.col("updated_at").isNull().alias("is_open"),
    )


def stale_open_polls(votes: DataFrame, as_of=None, min_age: int = 1) -> DataFrame:
    """Open polls at least ``min_age`` days older than ``as_of`` (default: newest poll day)."""
    rows = votes.distinct()
    cutoff = F.lit(as_of).cast("date") if as_of is not None else rows.select(F.max("menu_date")).scalar()
    return rows.where(F.col("updated_at").isNull() & (F.date_add(F.col("menu_date"), min_age) <= cutoff)).select(
        "branch_id", "created_at", "menu_date", F.col("message_ts").isNotNull().alias("has_message"))


# --- the same reports stated in SQL over views named after the tables --------------------

DUPLICATE_POLLS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM votes),
days AS (
  SELECT branch_id, menu_date, count(DISTINCT created_at) AS n_polls, max(created_at) AS newest
  FROM rows GROUP BY ALL HAVING count(DISTINCT created_at) >= 2
)
SELECT r.branch_id, r.menu_date, r.created_at, d.n_polls, r.created_at = d.newest AS is_newest,
       r.updated_at IS NULL AS is_open
FROM rows r JOIN days d USING (branch_id, menu_date)
"""

VOTER_PARTICIPATION_SQL = """
WITH arr AS (
  SELECT DISTINCT branch_id, created_at, CAST(date_trunc('month', menu_date) AS DATE) AS month, responses
  FROM (SELECT DISTINCT * FROM votes WHERE updated_at IS NOT NULL)
  WHERE json_valid(responses) AND json_type(responses) = 'ARRAY'
), per_poll AS (
  SELECT branch_id, month, count(*) AS n_polls, CAST(sum(json_array_length(responses)) AS BIGINT) AS n_ballots,
         count(*) FILTER (WHERE json_array_length(responses) = 0) AS n_no_vote_polls
  FROM arr GROUP BY ALL
), voters AS (
  SELECT branch_id, month, count(DISTINCT u.user_id) AS n_voters
  FROM (SELECT branch_id, month, unnest(json_transform(responses, '[{"user_id":"VARCHAR"}]')) AS u FROM arr)
  GROUP BY ALL
)
SELECT p.branch_id, p.month, n_polls, n_ballots, CAST(coalesce(n_voters, 0) AS BIGINT) AS n_voters,
       n_no_vote_polls, n_ballots / n_polls AS avg_ballots
FROM per_poll p LEFT JOIN voters v USING (branch_id, month)
"""

STALE_OPEN_POLLS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM votes), cutoff AS (SELECT max(menu_date) AS d FROM rows)
SELECT branch_id, created_at, menu_date, message_ts IS NOT NULL AS has_message
FROM rows, cutoff WHERE updated_at IS NULL AND menu_date + 1 <= d
"""
