"""Vote collection rules on a stored three-meal poll whose default is meal 2.

User ids, names and message ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tabldot.plans import voting as vote
from tabldot.sources import schemas

CREATED = dt.datetime(2026, 6, 1, 8, 10)
MEALS = [
    {"index": 1, "emoji": "🍗", "type": "Chicken", "menu_slug": "tavuklu-yemek-menu",
     "main": {"name": "A", "option_id": "1-1", "extra_price": 0}, "side": {"name": "B", "option_id": "2-1", "extra_price": 0},
     "total_price": 290, "approx_calories": 500, "menu_url": "u1", "label": "1. 🍗 Chicken — A + B (290₺ · ~500 kcal)"},
    {"index": 2, "emoji": "👨‍🍳", "type": "Chef's Choice", "menu_slug": "online-ozel-menu", "default": True,
     "main": {"name": "C", "option_id": "3-1", "extra_price": 0}, "side": {"name": "D", "option_id": "4-1", "extra_price": 0},
     "total_price": 275, "approx_calories": 600, "menu_url": "u2", "label": "2. 👨‍🍳 Chef's Choice — C + D (275₺ · ~600 kcal)"},
    {"index": 3, "emoji": "🥩", "type": "Meat", "menu_slug": "etli-yemek-menu",
     "main": {"name": "E", "option_id": "5-1", "extra_price": 0}, "side": {"name": "F", "option_id": "6-1", "extra_price": 0},
     "total_price": 300, "approx_calories": 700, "menu_url": "u3", "label": "3. 🥩 Meat — E + F (300₺ · ~700 kcal)"},
]
BOT = "UBOT"


def _tables(spark, reactions):
    votes = spark.createDataFrame(
        [(1, CREATED, CREATED.date(), "m1", json.dumps(MEALS), None, None, None, None)], schemas.VOTES)
    posted = spark.createDataFrame([], schemas.POSTED)
    seeded = [(1, "m1", e, [BOT]) for e in ("one", "two", "three")]
    rows = seeded + [(1, "m1", e, users) for e, users in reactions]
    react = spark.createDataFrame(rows, schemas.REACTIONS)
    users = spark.createDataFrame([(BOT, "Bot", "bot", True), ("a", "Ayşe ", "ayse", False), ("b", "", "bora", False)],
                                  schemas.USERS)
    return votes, posted, react, users


CASES = [
    ([], [0, 0, 0], 2),
    ([("three", ["a", "b"]), ("one", ["c"])], [1, 0, 2], 3),
    ([("one", ["a"]), ("two", ["b"])], [1, 1, 0], 2),
    ([("one", ["a"]), ("three", ["b"])], [1, 0, 1], 1),
    ([("one", ["a"]), ("three", ["a"])], [1, 0, 0], 1),
    ([("thumbsup", ["a"]), ("seven", ["b"])], [0, 0, 0], 2),
]


@pytest.mark.parametrize("reactions,tally,winner", CASES)
def test_tally_and_winner(spark, reactions, tally, winner):
    c = vote.Collection(*_tables(spark, reactions))
    counts = sorted((r["index"], r.votes) for r in c.vote_counts().collect())
    assert [v for _, v in counts] == tally
    (w,) = c.poll_winners().collect()
    assert w.winner_index == winner and w.no_votes == (sum(tally) == 0)


def test_drop_policy_removes_multi_voter(spark):
    c = vote.Collection(*_tables(spark, [("one", ["a"]), ("three", ["a"])]), policy="drop")
    assert sorted(r.votes for r in c.vote_counts().collect()) == [0, 0, 0]
    assert c.poll_winners().first().winner_index == 2


def test_names_and_no_vote_summary(spark):
    c = vote.Collection(*_tables(spark, [("one", ["a", "b", "zz"])]))
    names = {r.user_id: r.name for r in c.ballots().collect()}
    assert names == {"a": "Ayşe ", "b": "bora", "zz": "zz"}
    empty = vote.Collection(*_tables(spark, []))
    assert empty.summaries().first().summary == "No votes — defaulting to the general menu (👨‍🍳 Chef's Choice)"


def test_summary_and_result_message(spark):
    c = vote.Collection(*_tables(spark, [("three", ["a", "b"]), ("one", ["c"])]))
    assert c.summaries().first().summary == "2026-06-01 — 3 votes\n🥩 Meat 2 | 🍗 Chicken 1"
    msg = c.result_messages().first()
    assert msg.heading == "🍽️ Öğle Yemeği sonuçları — 2026-06-01  (3 oy)"
    assert msg.winner_line == "Kazanan: 🥩 Meat" and msg.n_lines == 5
    assert msg.text.split("\n")[1].startswith("🥩 Meat — E + F .") and msg.text.split("\n")[1].endswith(". 2")


def test_close_fills_only_the_open_poll(spark):
    votes, posted, react, users = _tables(spark, [("two", ["a"])])
    closed_row = (1, CREATED - dt.timedelta(days=1), (CREATED - dt.timedelta(days=1)).date(), "m0",
                  json.dumps(MEALS), "[]", "[]", "x", CREATED)
    votes = votes.unionByName(spark.createDataFrame([closed_row], schemas.VOTES))
    stamp = dt.datetime(2026, 6, 1, 11, 30)
    out = {r.created_at: r for r in vote.close_polls(votes, posted, react, users, stamp).collect()}
    new = out[CREATED]
    assert json.loads(new.responses) == [{"user_id": "a", "name": "Ayşe ", "choice_index": 2,
                                          "choice": MEALS[1]["label"]}]
    assert [t["votes"] for t in json.loads(new.tally)] == [0, 1, 0] and new.updated_at == stamp
    assert out[CREATED - dt.timedelta(days=1)].summary == "x"


def test_poll_without_message_stays_open(spark):
    votes, posted, react, users = _tables(spark, [("two", ["a"])])
    votes = votes.withColumn("message_ts", votes.message_ts.substr(0, 0).cast("string")).selectExpr(
        "branch_id", "created_at", "menu_date", "CAST(NULL AS STRING) AS message_ts", "menus", "responses", "tally",
        "summary", "updated_at")
    out = vote.close_polls(votes, posted, react, users, dt.datetime(2026, 6, 1, 11, 30)).collect()
    assert out[0].updated_at is None
    assert vote.pending_polls(votes, posted).first().has_message is False


def test_closed_polls_pass_consistency_checks(spark, data_dir):
    """Every poll the collector closes satisfies the stored-poll consistency laws."""
    from pyspark.sql import functions as F

    from tabldot.plans.poll_history import closed_poll_consistency
    from tabldot.sources import tables

    root = f"{data_dir}/sf0.01"
    stamp = dt.datetime(2026, 7, 1, 11, 30)

    def read(name):
        return tables.read_table(spark, root, name)

    closed = vote.close_polls(read("votes"), read("posted"), read("reactions"), read("users"), stamp)
    report = closed_poll_consistency(closed.where(F.col("updated_at") == stamp))
    assert report.count() > 0
    bad = report.where(~(F.col("tally_matches") & (F.col("n_defaults") == 1) & F.col("indices_gapless")
                         & F.col("total_in_summary")))
    assert bad.count() == 0


def test_collection_ignores_partitioning(spark, data_dir):
    from pyspark.sql import functions as F

    from tabldot.sources import tables

    root = f"{data_dir}/sf0.01"
    stamp = dt.datetime(2026, 7, 1, 11, 30)

    def read(name):
        return tables.read_table(spark, root, name)

    a = vote.close_polls(read("votes"), read("posted"), read("reactions"), read("users"), stamp)
    shuffled = read("reactions").repartition(7).sortWithinPartitions(F.rand(3))
    b = vote.close_polls(read("votes").repartition(5), read("posted"), shuffled, read("users"), stamp)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
