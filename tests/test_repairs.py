"""Repaired menu history, repaired open polls and vote reminders, against hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tabldot import jobs
from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP
from tabldot.plans import repairs, voting
from tabldot.sources import schemas, tables

DAY, AT = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 8)


def _menus(spark, rows):
    """Menu rows from (branch, day, slug, price, available, group, option id, name, extra)."""
    full = [
        (b, day, 5, slug, "Menu", "", price, "url", ok, 1, group, "", 1, True, option, name, "radio", extra, AT)
        for b, day, slug, price, ok, group, option, name, extra in rows
    ]
    return spark.createDataFrame(full, schemas.MENUS)


def test_clean_menu_history(spark, scratch):
    row = lambda branch, name, price=300.0, day=DAY, group=MAIN_GROUP: (branch, day, "s", price, True, group, "1", name, 0.0)
    rows = [
        row(1, "İnce Köfte"), row(1, "İnce Köfte"), row(2, "İnce Köfte"), row(1, "İNCE KÖFTE"), row(3, "ince  köfte", 30000.0, group="Promo"),
        row(4, "Pilav", 5999.0), row(5, "PİLAV", 6000.0), row(6, None, None), row(7, "Pilav", 30000.0, dt.date(2026, 8, 3)),
        row(8, "Pilav"), row(9, "Pilav"),
    ]
    _menus(spark, rows).write.parquet(f"{scratch}/menus.parquet")
    found = jobs.clean_menu_history(spark, scratch, warehouse=f"{scratch}/wh")
    assert sorted(map(str, (tuple(r) for r in found.select("branch_id", "option_name", "menu_base_price").collect()))) == sorted(map(str, [
        (1, "İnce Köfte", 300.0), (2, "İnce Köfte", 300.0), (3, "İnce Köfte", 300.0), (4, "Pilav", 5999.0), (5, "Pilav", 60.0),
        (6, None, None), (7, "Pilav", 30000.0), (8, "Pilav", 300.0), (9, "Pilav", 300.0),
    ]))
    assert tables.read_table(spark, scratch, "menus").count() == len(rows)
    assert tables.read_path(spark, f"{scratch}/wh/menu_history", "menus").count() == 9


def _poll(branch, meals, updated_at=None):
    return (branch, AT, DAY, "7.1", json.dumps(meals, ensure_ascii=False), None, None, None, updated_at)


def _meal(index, slug, main, side, **more):
    dish = lambda d: {"name": d[0], "option_id": d[1], "extra_price": d[2]}
    return {"index": index, "emoji": "🍗", "type": "T", "menu_slug": slug, "main": dish(main), "side": dish(side), "total_price": 310, "label": "old", **more}


def test_repair_open_polls(spark, scratch):
    main, side = ("Tavuk", "1", 10.0), ("Pilav", "2", None)
    kept, lost = _meal(1, "a", main, side, note="of its own"), _meal(2, "a", ("Balık", "9", 10.0), side, default=True)
    hopeless, unnamed = _meal(3, "b", main, ("Cacık", "2", 0.0)), _meal(4, "a", main, (None, "2", 5.0))
    meals = [kept, lost, hopeless, unnamed]
    votes = [_poll(1, meals), _poll(1, meals), _poll(2, [lost], AT)]
    spark.createDataFrame(votes, schemas.VOTES).write.parquet(f"{scratch}/votes.parquet")
    offer = lambda slug, group, dish, ok=True: (1, DAY, slug, 300.0, ok, group, dish[1], dish[0], dish[2])
    _menus(spark, [
        offer("a", MAIN_GROUP, main), offer("a", SIDE_GROUP, side), offer("a", SIDE_GROUP, (None, "3", 1.0)),
        offer("b", MAIN_GROUP, main), offer("b", SIDE_GROUP, side, ok=False), offer("a", "Promo", ("Balık", "9", 10.0)),
    ]).write.parquet(f"{scratch}/menus.parquet")
    wh = f"{scratch}/wh"
    found = {r["index"]: r for r in jobs.repair_open_polls(spark, scratch, warehouse=wh).collect()}
    assert {i: (r["main_gone"], r["side_gone"], r["repaired"]) for i, r in found.items()} == {
        2: (True, False, True), 3: (False, True, False), 4: (False, True, True)}
    assert (found[2]["main_name"], found[2]["main_option_id"], found[2]["total_price"]) == ("Tavuk", "1", 310.0)
    assert found[2]["label"].startswith("2. 🍗 T — Tavuk + Pilav (310₺ · ~")
    assert (found[3]["label"], found[3]["total_price"], found[4]["side_name"], found[4]["total_price"]) == ("old", 310.0, "Pilav", 305.0)
    stored = tables.read_path(spark, f"{wh}/votes", "votes").orderBy("branch_id").collect()
    assert len(stored) == 3 and json.loads(stored[2]["menus"]) == [lost] and stored[0] == stored[1]
    new = json.loads(stored[0]["menus"])
    assert (new[0], new[2]) == (kept, hopeless) and new[1]["default"] is True and new[1]["main"]["name"] == "Tavuk"
    again = jobs.repair_open_polls(spark, scratch, warehouse=wh).collect()
    assert [(r["index"], r["repaired"]) for r in again] == [(3, False)]


def test_replacements_come_from_the_menu_and_follow_the_seed(spark, data_dir):
    votes, menus = (tables.read_table(spark, f"{data_dir}/sf0.01", t) for t in ("votes", "menus"))
    # Every dish of the polls is taken off the menu for the test.
    others = menus.withColumn("option_id", F.concat("option_id", F.lit("-new")))
    rows = {seed: repairs.repair_report(repairs.lost_meals(votes, others, seed)).orderBy("branch_id", "created_at", "index").collect() for seed in (1, 2)}
    assert rows[1] != rows[2] and rows[1] == repairs.repair_report(repairs.lost_meals(votes.repartition(7), others.repartition(5), 1)).orderBy(
        "branch_id", "created_at", "index").collect()
    offered = {tuple(r) for r in others.where("is_available").select("branch_id", "menu_date", "menu_slug", "option_id", "option_name").collect()}
    fixed = [r for r in rows[1] if r["repaired"]]
    assert fixed and all((r["branch_id"], r["menu_date"], r["menu_slug"], r[f"{d}_option_id"], r[f"{d}_name"]) in offered for r in fixed for d in ("main", "side"))


def test_vote_reminders(spark):
    # People and their votes are made up for the test.
    meals = [_meal(1, "a", ("A", "1", 0.0), ("B", "2", 0.0))]
    answers = lambda *ids: json.dumps([{"user_id": i, "name": "n", "choice_index": 1, "choice": "c"} for i in ids])
    old = lambda branch, day, ids: (branch, AT - dt.timedelta(days=day), DAY - dt.timedelta(days=day), "m", "[]", answers(*ids), "[]", "", AT)
    votes = spark.createDataFrame([
        _poll(1, meals), _poll(1, meals), old(1, 9, ["u1", "u2", "u3", "bot", "gone"]), old(1, 5, ["u1"]), old(1, 0, ["u4"]), old(2, 3, ["u5"]),
        (1, AT, DAY - dt.timedelta(days=2), "m", "[]", "no array", None, None, AT),
    ], schemas.VOTES)
    reactions = spark.createDataFrame([(1, "7.1", "one", ["u2", "bot"]), (1, "7.1", "two", ["u3"]), (1, "7.1", "heart", ["u1"])], schemas.REACTIONS)
    users = spark.createDataFrame([*[(f"u{i}", " " if i == 1 else None, f"handle{i}", False) for i in range(1, 6)], ("bot", None, "b", True)], schemas.USERS)
    posted = spark.createDataFrame([], schemas.POSTED)
    found = voting.vote_reminders(votes, posted, reactions, users)
    rows = sorted(tuple(r) for r in found.select("branch_id", "message_id", "user_id", "name", "last_voted").collect())
    assert rows == [(1, "7.1", "u1", " ", DAY - dt.timedelta(days=5)), (1, "7.1", "u3", "handle3", DAY - dt.timedelta(days=9))]
    assert voting.vote_reminders(votes, posted, reactions, users, DAY).count() == 2
    assert voting.vote_reminders(votes, posted, reactions, users, DAY - dt.timedelta(days=1)).count() == 0
