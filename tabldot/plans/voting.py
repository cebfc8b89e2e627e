"""Collecting votes: from reactions on poll messages to ballots, counts, winners and texts.

The flow for every pending poll at once:

  pending polls (+ posted message ids) -> closable polls with their decoded meals
  reactions -> one row per (message, emoji, user) -> matched to a poll's meal by keycap
  -> bots removed -> one vote per person -> counts per meal (zeros included)
  -> winner, summary, result message -> the poll row rewritten in place.

Joins are on (branch_id, message id) or the poll key (branch_id, created_at); every
aggregation is per poll or per (poll, user), so a poll with a huge number of reactions
is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabldot.functions import polls as pf
from tabldot.plans.poll_history import winner_of

POLL = ["branch_id", "created_at"]


def pending_polls(votes: DataFrame, posted: DataFrame) -> DataFrame:
    """Polls awaiting collection with the message id to read reactions from."""
    open_rows = votes.where(F.col("updated_at").isNull()).select(
        *POLL, "menu_date", "message_ts").distinct()
    posts = posted.groupBy(*POLL).agg(F.max("message_ts").alias("posted_ts"))
    joined = open_rows.join(posts, POLL, "left")
    message = F.coalesce("message_ts", "posted_ts")
    return joined.select(*POLL, "menu_date", message.alias("message_id"), message.isNotNull().alias("has_message"))


def closable_polls(votes: DataFrame, posted: DataFrame) -> DataFrame:
    """Pending polls that have a message id, with their stored meals decoded."""
    pending = pending_polls(votes, posted).where("has_message")
    menus = votes.where(F.col("updated_at").isNull()).select(*POLL, "menus").distinct()
    return pending.join(menus, POLL).select(
        *POLL, "menu_date", "message_id", pf.decode_menus(F.col("menus")).alias("meals"))


def latest_polls(votes: DataFrame, pending_only: bool = True) -> DataFrame:
    """Each branch's newest poll (optionally among uncollected ones only)."""
    rows = votes.where(F.col("updated_at").isNull()) if pending_only else votes
    per_branch = rows.groupBy("branch_id").agg(
        F.max(F.struct("created_at", "menus", "menu_date", "message_ts")).alias("top"),
        F.max("created_at").alias("newest"),
    )
    ties = rows.select("branch_id", "created_at", "menus", "menu_date", "message_ts").distinct() \
        .join(per_branch.select("branch_id", "newest"), "branch_id") \
        .where(F.col("created_at") == F.col("newest")).groupBy("branch_id").agg(F.count("*").alias("n_top"))
    return per_branch.join(ties, "branch_id").select(
        "branch_id", F.col("top.created_at").alias("created_at"), F.col("top.menu_date").alias("menu_date"),
        F.col("top.message_ts").alias("message_ts"), F.col("top.menus").alias("menus"),
        (F.col("n_top") == 1).alias("is_unique"),
    )


def unclosable_polls(votes: DataFrame, posted: DataFrame, as_of=None) -> DataFrame:
    """Pending polls with no known message id, and how old they are at ``as_of``
    (default: the newest poll day)."""
    pending = pending_polls(votes, posted)
    cutoff = F.lit(as_of).cast("date") if as_of is not None else votes.select(F.max("menu_date")).scalar()
    return pending.where(~F.col("has_message")).select(
        *POLL, "menu_date", F.datediff(cutoff, F.col("menu_date")).cast("int").alias("age_days"))


def record_message_ids(votes: DataFrame, posted: DataFrame) -> DataFrame:
    """The whole votes table with missing message ids filled from the posted messages."""
    posts = posted.groupBy(*POLL).agg(F.max("message_ts").alias("posted_ts"))
    filled = votes.join(posts, POLL, "left")
    return filled.select(
        *[F.coalesce("message_ts", "posted_ts").alias("message_ts") if c == "message_ts" else F.col(c)
          for c in votes.columns])


def flatten_reactions(reactions: DataFrame) -> DataFrame:
    """One row per (message, emoji, user) of the reaction snapshot, keycaps numbered."""
    users = reactions.select("branch_id", "message_ts", "emoji", F.explode("users").alias("user_id"))
    return users.where(F.col("user_id").isNotNull()).distinct().withColumn(
        "keycap_index", pf.keycap_index(F.col("emoji")))


def orphan_reactions(reactions: DataFrame, votes: DataFrame, posted: DataFrame) -> DataFrame:
    """Reaction messages that belong to no poll of their branch."""
    known = votes.select("branch_id", "message_ts").unionByName(posted.select("branch_id", "message_ts")) \
        .where(F.col("message_ts").isNotNull()).distinct()
    orphans = reactions.join(known, ["branch_id", "message_ts"], "left_anti")
    rows = orphans.groupBy("branch_id", "message_ts").agg(F.count("*").alias("n_rows"))
    users = orphans.select("branch_id", "message_ts", F.explode("users").alias("u")).groupBy(
        "branch_id", "message_ts").agg(F.countDistinct("u").alias("n_users"))
    return rows.join(users, ["branch_id", "message_ts"], "left").select(
        "branch_id", "message_ts", "n_rows", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"))


def person_name() -> Column:
    """The real name if there is one, else the handle, else the id."""
    real = F.when(F.col("real_name").isNotNull() & (F.col("real_name") != ""), F.col("real_name"))
    return F.coalesce(real, F.col("handle"), F.col("user_id"))


def vote_reminders(votes: DataFrame, posted: DataFrame, reactions: DataFrame, users: DataFrame, day=None) -> DataFrame:
    """Whom to remind of each poll with a message: people with a profile who voted in an earlier
    closed poll of the branch and have no valid vote in this one. ``day`` restricts the polls."""
    awaiting = votes.where(F.col("updated_at").isNull())
    if day is not None:
        awaiting = awaiting.where(F.col("menu_date") == F.lit(day).cast("date"))
    polls = pending_polls(awaiting, posted).where("has_message").select(*POLL, "menu_date", "message_id")
    # One row per person and branch; the days on which someone voted are as few as the calendar's.
    voters = (
        votes.where(F.col("updated_at").isNotNull())
        .select("branch_id", "menu_date", F.explode(pf.decode_responses(F.col("responses"))).alias("r"))
        .groupBy("branch_id", F.col("r.user_id").alias("user_id")).agg(F.collect_set("menu_date").alias("days"))
    )
    people = users.where(~F.col("is_bot")).select("user_id", "real_name", F.col("name").alias("handle"))
    voted = Collection(awaiting, posted, reactions, users).ballots().select(*POLL, "user_id")
    last = F.array_max(F.filter("days", lambda d: d < F.col("menu_date")))
    return (
        polls.join(voters.join(people, "user_id"), "branch_id").withColumn("last_voted", last)
        .where(F.col("last_voted").isNotNull()).join(voted, [*POLL, "user_id"], "left_anti")
        .select(*POLL, "menu_date", "message_id", "user_id", person_name().alias("name"), "last_voted")
    )


class Collection:
    """Every intermediate of one vote collection, built lazily from the four tables."""

    def __init__(self, votes, posted, reactions, users, policy: str = "lowest", stage=None):
        """``stage(df, name) -> df`` (optional) materialises an intermediate that several
        later steps read -- a written table or a checkpoint -- so it is computed once."""
        if policy not in ("lowest", "drop"):
            raise ValueError("policy must be 'lowest' or 'drop'")
        self.votes, self.posted, self.reactions, self.users = votes, posted, reactions, users
        self.policy = policy
        self._stage = stage
        self._memo: dict = {}

    # Intermediates read by several later steps; only these are staged.
    STAGED = ("polls", "per_user")

    def _keep(self, name, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            self._memo[name] = self._stage(df, name) if self._stage and name in self.STAGED else df
        return self._memo[name]

    def polls(self) -> DataFrame:
        return self._keep("polls", lambda: closable_polls(self.votes, self.posted))

    def poll_meals(self) -> DataFrame:
        return self._keep("poll_meals", self._poll_meals)

    def _poll_meals(self) -> DataFrame:
        """(poll, index) -> meal fields of every closable poll."""
        exploded = self.polls().select(*POLL, "menu_date", F.explode("meals").alias("m"))
        m = F.col("m")
        return exploded.select(
            *POLL, "menu_date", m["index"].alias("index"), m["label"].alias("label"),
            m["emoji"].alias("emoji"), m["type"].alias("type"), m["menu_slug"].alias("menu_slug"),
            F.coalesce(m["default"], F.lit(False)).alias("is_default"),
            m["main"]["name"].alias("main_name"), m["main"]["option_id"].alias("main_option_id"),
            m["side"]["name"].alias("side_name"), m["side"]["option_id"].alias("side_option_id"),
            m["total_price"].alias("total_price"), m["menu_url"].alias("menu_url"),
        )

    def bots(self) -> DataFrame:
        return self.users.where(F.col("is_bot")).select("user_id").distinct()

    def poll_reactions(self) -> DataFrame:
        return self._keep("poll_reactions", self._poll_reactions)

    def _poll_reactions(self) -> DataFrame:
        """Flattened reactions of closable polls' messages, bots removed."""
        messages = self.polls().select(*POLL, F.col("message_id").alias("message_ts"))
        flat = flatten_reactions(self.reactions)
        return flat.join(messages, ["branch_id", "message_ts"]).join(self.bots(), "user_id", "left_anti")

    def valid_choices(self) -> DataFrame:
        """Non-bot keycap reactions that name a meal of their poll."""
        meals = self.poll_meals().select(*POLL, F.col("index").alias("choice_index"), F.col("label").alias("choice"))
        reacted = self.poll_reactions().where(F.col("keycap_index").isNotNull()).select(
            *POLL, "user_id", F.col("keycap_index").cast("bigint").alias("choice_index"))
        return reacted.join(meals, [*POLL, "choice_index"])

    def per_user(self) -> DataFrame:
        return self._keep("per_user", self._per_user)

    def _per_user(self) -> DataFrame:
        return self.valid_choices().groupBy(*POLL, "user_id").agg(
            F.min("choice_index").alias("choice_index"),
            F.countDistinct("choice_index").alias("n_choices"),
            F.sort_array(F.collect_set("choice_index")).alias("indices"),
        )

    def multi_voters(self) -> DataFrame:
        return self.per_user().where(F.col("n_choices") >= 2).select(
            *POLL, "user_id", "n_choices", "indices", F.col("choice_index").alias("kept_index"))

    def ballots(self) -> DataFrame:
        return self._keep("ballots", self._ballots)

    def _ballots(self) -> DataFrame:
        """One vote per person and poll, named, with the chosen meal's label."""
        chosen = self.per_user()
        if self.policy == "drop":
            chosen = chosen.where(F.col("n_choices") == 1)
        labels = self.poll_meals().select(*POLL, F.col("index").alias("choice_index"), F.col("label").alias("choice"))
        profiles = self.users.select("user_id", "real_name", F.col("name").alias("handle"))
        named = chosen.join(labels, [*POLL, "choice_index"]).join(profiles, "user_id", "left")
        return named.select(*POLL, "user_id", person_name().alias("name"), "choice_index", "choice")

    def vote_counts(self) -> DataFrame:
        counts = self.ballots().groupBy(*POLL, "choice_index").agg(F.count("*").alias("n"))
        meals = self.poll_meals()
        return meals.join(counts.withColumnRenamed("choice_index", "index"), [*POLL, "index"], "left") \
            .withColumn("votes", F.coalesce("n", F.lit(0)).cast("bigint")).drop("n")

    def per_poll(self) -> DataFrame:
        return self._keep("per_poll", self._per_poll)

    def _per_poll(self) -> DataFrame:
        """One row per closable poll: its counted meals (sorted by index), total, winner."""
        meal = F.struct(
            F.col("index"), F.col("votes"), F.col("is_default"), F.col("label"), F.col("emoji"),
            F.col("type"), F.col("menu_slug"), F.col("main_name"), F.col("main_option_id"),
            F.col("side_name"), F.col("side_option_id"), F.col("total_price"), F.col("menu_url"),
        )
        grouped = self.vote_counts().groupBy(*POLL).agg(
            F.array_sort(F.collect_list(meal)).alias("counted"), F.sum("votes").alias("votes"))
        polls = self.polls().select(*POLL, "menu_date").join(grouped, POLL, "left")
        return polls.select(
            *POLL, "menu_date",
            F.coalesce("counted", F.array().cast(grouped.schema["counted"].dataType)).alias("meals"),
            F.coalesce("votes", F.lit(0)).cast("bigint").alias("total_votes"),
        ).withColumn("winner", winner_of(F.col("meals")))

    def poll_totals(self) -> DataFrame:
        totals = self.polls().select(*POLL, F.size(F.coalesce("meals", F.array())).cast("bigint").alias("n_menus"))
        counted = self.per_poll().select(*POLL, "total_votes")
        reacting = self.poll_reactions().groupBy(*POLL).agg(F.countDistinct("user_id").alias("n_reacting"))
        multi = self.multi_voters().groupBy(*POLL).agg(F.count("*").alias("n_multi"))
        out = totals.join(counted, POLL, "left").join(reacting, POLL, "left").join(multi, POLL, "left")
        total = F.coalesce("total_votes", F.lit(0)).cast("bigint")
        n_multi = F.coalesce("n_multi", F.lit(0)).cast("bigint")
        return out.select(
            *POLL, total.alias("total_votes"), (total == 0).alias("no_votes"), "n_menus",
            F.coalesce("n_reacting", F.lit(0)).cast("bigint").alias("n_reacting"),
            n_multi.alias("n_multi"), n_multi.alias("n_dropped_if_drop_policy"))

    def poll_winners(self) -> DataFrame:
        w = F.col("winner")
        return self.per_poll().select(
            *POLL, "menu_date", w["index"].alias("winner_index"), w["menu_slug"].alias("menu_slug"),
            w["type"].alias("type"), w["main_name"].alias("main_name"), w["main_option_id"].alias("main_option_id"),
            w["side_name"].alias("side_name"), w["side_option_id"].alias("side_option_id"),
            w["total_price"].alias("total_price"), w["menu_url"].alias("menu_url"),
            "total_votes", (F.col("total_votes") == 0).alias("no_votes"))

    def ranked_results(self) -> DataFrame:
        counts = self.vote_counts()
        w = Window.partitionBy(*POLL).orderBy(F.desc("votes"), F.asc("index"))
        winners = self.per_poll().select(*POLL, F.col("winner.index").alias("winner_index"))
        return counts.withColumn("rank", F.row_number().over(w).cast("int")).join(winners, POLL).select(
            *POLL, "index", "rank", "votes", (F.col("index") == F.col("winner_index")).alias("is_winner"))

    def summaries(self) -> DataFrame:
        polls = self.per_poll()
        ordered = F.array_sort(
            F.filter("meals", lambda m: m["votes"] > 0),
            lambda a, b: F.when(a["votes"] != b["votes"], F.when(a["votes"] > b["votes"], -1).otherwise(1))
            .otherwise(F.when(a["index"] < b["index"], -1).when(a["index"] > b["index"], 1).otherwise(0)),
        )
        items = F.array_join(
            F.transform(ordered, lambda m: F.concat_ws(" ", m["emoji"], m["type"], m["votes"].cast("string"))), " | ")
        w = F.col("winner")
        with_votes = F.concat(F.date_format("menu_date", "yyyy-MM-dd"), F.lit(" — "),
                              F.col("total_votes").cast("string"), F.lit(" votes\n"), items)
        no_votes = F.concat(F.lit("No votes — defaulting to the general menu ("), F.coalesce(w["emoji"], F.lit("")),
                            F.lit(" "), F.coalesce(w["type"], F.lit("")), F.lit(")"))
        return polls.select(*POLL, F.when(F.col("total_votes") > 0, with_votes).otherwise(no_votes).alias("summary"))

    def result_messages(self) -> DataFrame:
        polls = self.per_poll()
        ranked = F.array_sort(
            "meals",
            lambda a, b: F.when(a["votes"] != b["votes"], F.when(a["votes"] > b["votes"], -1).otherwise(1))
            .otherwise(F.when(a["index"] < b["index"], -1).when(a["index"] > b["index"], 1).otherwise(0)),
        )
        prefixes = F.transform(ranked, lambda m: F.struct(
            F.concat(F.coalesce(m["emoji"], F.lit("")), F.lit(" "), F.coalesce(m["type"], F.lit("")), F.lit(" — "),
                     F.coalesce(m["main_name"], F.lit("")), F.lit(" + "), F.coalesce(m["side_name"], F.lit("")),
                     F.lit(" ")).alias("p"),
            m["votes"].alias("v")))
        width = F.array_max(F.transform(prefixes, lambda x: F.length(x["p"])))
        lines = F.transform(prefixes, lambda x: F.concat(
            x["p"], F.repeat(F.lit("."), (width - F.length(x["p"]) + 3).cast("int")), F.lit(" "), x["v"].cast("string")))
        heading = F.concat(F.lit("🍽️ Öğle Yemeği sonuçları — "), F.date_format("menu_date", "yyyy-MM-dd"),
                           F.lit("  ("), F.col("total_votes").cast("string"), F.lit(" oy)"))
        w = F.col("winner")
        winner_line = F.concat(F.lit("Kazanan: "), F.coalesce(w["emoji"], F.lit("")), F.lit(" "),
                               F.coalesce(w["type"], F.lit("")))
        all_lines = F.concat(F.array(heading), lines, F.array(winner_line))
        return polls.select(
            *POLL, heading.alias("heading"), winner_line.alias("winner_line"),
            F.size(all_lines).cast("int").alias("n_lines"), F.array_join(all_lines, "\n").alias("text"))

    def results(self, updated_at) -> DataFrame:
        """Per closable poll: the new message id, responses, tally, summary and stamp."""
        ballot = F.struct("user_id", "name", "choice_index", "choice")
        responses = self.ballots().groupBy(*POLL).agg(F.collect_list(F.struct(F.col("user_id").alias("k"), ballot.alias("b"))).alias("rs"))
        per_poll = self.per_poll().join(self.summaries(), POLL).join(responses, POLL, "left")
        polls = self.polls().select(*POLL, "message_id")
        tally = F.transform("meals", lambda m: F.struct(m["index"].alias("index"), m["label"].alias("label"),
                                                         m["votes"].alias("votes")))
        resp = F.transform(F.array_sort(F.coalesce("rs", F.array())), lambda r: r["b"])
        return per_poll.join(polls, POLL).select(
            *POLL,
            F.col("message_id").alias("new_message_ts"),
            F.to_json(resp).alias("new_responses"),
            F.to_json(tally).alias("new_tally"),
            F.col("summary").alias("new_summary"),
            F.lit(updated_at).cast("timestamp").alias("new_updated_at"),
        )


def apply_results(votes: DataFrame, results: DataFrame) -> DataFrame:
    """The votes rows with each collected poll's open row(s) filled in; others unchanged."""
    marked = results.withColumn("_hit", F.lit(True))
    joined = votes.join(marked, POLL, "left")
    hit = F.col("_hit").isNotNull() & F.col("updated_at").isNull()

    def pick(col, new):
        return F.when(hit, F.col(new)).otherwise(F.col(col)).alias(col)

    return joined.select(
        "branch_id", "created_at", "menu_date",
        pick("message_ts", "new_message_ts"), "menus",
        pick("responses", "new_responses"), pick("tally", "new_tally"), pick("summary", "new_summary"),
        pick("updated_at", "new_updated_at"),
    )


def duplicate_poll_keys(votes: DataFrame) -> DataFrame:
    """Open poll keys held by more than one distinct row (the collector cannot tell them apart)."""
    return votes.where(F.col("updated_at").isNull()).distinct().groupBy(*POLL).agg(
        F.count("*").alias("n")).where(F.col("n") > 1)


def run_instant(updated_at):
    if updated_at is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return updated_at


def close_polls(votes, posted, reactions, users, updated_at=None, policy: str = "lowest") -> DataFrame:
    """The whole votes table after collecting every closable poll (no rows inserted)."""
    results = Collection(votes, posted, reactions, users, policy).results(run_instant(updated_at))
    return apply_results(votes, results)



# --- the same steps stated in SQL over views named after the tables ----------------------

PENDING_POLLS_SQL = """
WITH open_rows AS (
  SELECT DISTINCT branch_id, created_at, menu_date, message_ts FROM votes WHERE updated_at IS NULL
), posts AS (
  SELECT branch_id, created_at, max(message_ts) AS posted_ts FROM posted GROUP BY ALL
)
SELECT o.branch_id, o.created_at, o.menu_date, coalesce(o.message_ts, p.posted_ts) AS message_id,
       coalesce(o.message_ts, p.posted_ts) IS NOT NULL AS has_message
FROM open_rows o LEFT JOIN posts p USING (branch_id, created_at)
"""

FLATTEN_REACTIONS_SQL = """
SELECT DISTINCT branch_id, message_ts, emoji, user_id,
  CAST(CASE emoji WHEN 'one' THEN 1 WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4
    WHEN 'five' THEN 5 WHEN 'six' THEN 6 WHEN 'seven' THEN 7 WHEN 'eight' THEN 8 WHEN 'nine' THEN 9 END AS INTEGER)
    AS keycap_index
FROM (SELECT branch_id, message_ts, emoji, unnest(users) AS user_id FROM reactions)
WHERE user_id IS NOT NULL
"""

ORPHAN_REACTIONS_SQL = """
WITH known AS (
  SELECT branch_id, message_ts FROM votes WHERE message_ts IS NOT NULL
  UNION SELECT branch_id, message_ts FROM posted
), orphans AS (
  SELECT r.* FROM reactions r ANTI JOIN known k USING (branch_id, message_ts)
)
SELECT branch_id, message_ts, count(*) AS n_rows,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(o2.users) AS u FROM orphans o2
         WHERE o2.branch_id = o.branch_id AND o2.message_ts = o.message_ts)) AS n_users
FROM orphans o GROUP BY ALL
"""

LATEST_POLLS_SQL = """
WITH cand AS (
  SELECT DISTINCT branch_id, created_at, menu_date, message_ts, menus FROM votes WHERE updated_at IS NULL
), top AS (SELECT branch_id, max(created_at) AS newest FROM cand GROUP BY ALL),
ranked AS (
  SELECT c.*, count(*) OVER (PARTITION BY c.branch_id) AS n_top,
         row_number() OVER (PARTITION BY c.branch_id ORDER BY menus DESC, menu_date DESC, message_ts DESC) AS rn
  FROM cand c JOIN top t ON c.branch_id = t.branch_id AND c.created_at = t.newest
)
SELECT branch_id, created_at, menu_date, message_ts, menus, n_top = 1 AS is_unique FROM ranked WHERE rn = 1
"""

UNCLOSABLE_POLLS_SQL = f"""
WITH pending AS ({PENDING_POLLS_SQL})
SELECT branch_id, created_at, menu_date,
       CAST((SELECT max(menu_date) FROM votes) - menu_date AS INTEGER) AS age_days
FROM pending WHERE NOT has_message
"""

RECORD_MESSAGE_IDS_SQL = """
SELECT v.branch_id, v.created_at, v.menu_date, coalesce(v.message_ts, p.ts) AS message_ts, v.menus,
       v.responses, v.tally, v.summary, v.updated_at
FROM votes v LEFT JOIN (SELECT branch_id, created_at, max(message_ts) AS ts FROM posted GROUP BY ALL) p
  USING (branch_id, created_at)
"""
