"""Jobs of the day's poll and its reports, with rows worked out by hand.

Pages, dishes, votes and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tabldot.functions.constants import BREAD_GROUP, MAIN_GROUP, MOTTOS, SIDE_GROUP
from tabldot.plans import captures as cap
from tabldot.plans import checks
from tabldot.plans import compose as comp
from tabldot.plans import poll_history as hist
from tabldot.plans import snapshot_reports as reports
from tabldot.plans import voting as vote
from tabldot.plans.reconcile import poll_snapshot_mismatches
from tabldot.sources import schemas, tables

DAY, LATER = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
AT = dt.datetime(2026, 6, 1, 8, 10)
AFTER = AT + dt.timedelta(hours=2)
CHEF, CHICKEN, MEAT = "online-ozel-menu", "tavuklu-yemek-menu", "etli-yemek-menu"
SITE = "https://s.example"


def _rows(spark, schema, *rows, **fixed):
    """Rows from dicts; fields left out are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple((fixed | r).get(c) for c in names) for r in rows], schema)


def _menus(spark, *rows):
    return _rows(spark, schemas.MENUS, *rows, branch_id=1, menu_date=DAY, is_available=True)


def _option(slug, group, name, extra=0.0, base=200.0, **others):
    return {"menu_slug": slug, "group_name": group, "option_id": f"id {name}", "option_name": name,
            "option_extra_price": extra, "menu_base_price": base, "menu_url": f"{SITE}/{slug}"} | others


def _meal(index, slug, main="M", side="S", total=215.0, **others):
    dish = lambda name, extra: {"name": name, "option_id": f"id {name}", "extra_price": extra}
    return {"index": index, "menu_slug": slug, "main": dish(main, 10.0), "side": dish(side, 5.0), "total_price": total} | others


def _votes(spark, *rows):
    return _rows(spark, schemas.VOTES, *rows, branch_id=1, created_at=AT, menu_date=DAY, menus="[]")


def _set(frame, *columns):
    found = [tuple(r) for r in (frame.select(*columns) if columns else frame).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture()
def day(spark):
    """One dish a group, so that the draw has no choice; a chicken menu without price, a meat menu without sides."""
    return _menus(
        spark,
        _option(CHICKEN, MAIN_GROUP, "Izgara", 10.0, None), _option(CHICKEN, SIDE_GROUP, "Ayran", 5.0, None),
        _option(CHEF, MAIN_GROUP, "Köfte", 12.5), _option(CHEF, SIDE_GROUP, "Cacık", None, 210.0),
        _option(CHEF, MAIN_GROUP, "Kapalı", is_available=False), _option(CHEF, "Promosyon", "Kola", 1.0),
        _option(MEAT, MAIN_GROUP, "Kebap"),
    )


def test_meal_prices(day):
    assert _set(comp.meal_prices(day)) == {
        (1, DAY, CHICKEN, None, 10.0, 5.0, None), (1, DAY, CHEF, 210.0, 12.5, None, 222.5),
    }


def test_meal_calories_from_a_stored_lookup(spark, day):
    lookup = _rows(spark, schemas.CALORIES, {"dish": "Köfte", "approx_calories": 410}, {"dish": "cacık", "approx_calories": 90},
                   {"dish": "Ayran", "approx_calories": 70}, {"approx_calories": 5}, menu_date=DAY, group_name=MAIN_GROUP)
    assert _set(comp.meal_calories(day, calories=lookup)) == {
        (1, DAY, CHEF, "Köfte", "Cacık", 410, 300, 710), (1, DAY, CHICKEN, "Izgara", "Ayran", 300, 70, 370),
    }


def test_stored_meals_and_announcement(spark, day):
    lookup = _rows(spark, schemas.CALORIES, {"dish": "Köfte", "approx_calories": 410})
    meals = comp.poll_meals(day, AT, calories=lookup)
    (poll,) = comp.poll_rows(meals).collect()
    chef, chicken = json.loads(poll["menus"])
    assert (poll["branch_id"], poll["created_at"], poll["menu_date"]) == (1, AT, DAY)
    assert all(poll[c] is None for c in ("message_ts", "responses", "tally", "summary", "updated_at"))
    assert chef == {
        "index": 1, "emoji": "👨‍🍳", "type": "Chef's Choice", "menu_slug": CHEF, "default": True,
        "main": {"name": "Köfte", "option_id": "id Köfte", "extra_price": 12.5}, "side": {"name": "Cacık", "option_id": "id Cacık"},
        "total_price": 222.5, "approx_calories": 710, "menu_url": f"{SITE}/{CHEF}",
        "label": "1. 👨‍🍳 Chef's Choice — Köfte + Cacık (222.5₺ · ~710 kcal)",
    }
    assert (chicken["index"], chicken["type"], "default" in chicken, "total_price" in chicken) == (2, "Chicken", False, False)

    branches = _rows(spark, schemas.BRANCHES, {"branch_id": 1, "base_url": f"{SITE}//"})
    (text,) = comp.announcements(meals, branches).collect()
    lines = text["text"].split("\n")
    assert text["n_lines"] == len(lines) and DAY.isoformat() in lines[0]
    assert lines[1] == f'"{MOTTOS[DAY.timetuple().tm_yday % len(MOTTOS)]}"'
    assert lines[3:5] == [chef["label"], chicken["label"]]
    assert f"<{SITE}|menüye git>" in lines[6] and "(👨‍🍳 Chef's Choice)" in lines[-1]


def test_checks_count_violations(spark):
    menus = _menus(spark, {"menu_slug": "a"}, {"menu_slug": "b"}, {}, {"menu_date": None, "menu_slug": "a"})
    assert _set(checks.table_checks(menus, ["menu_date", "branch_id"], {"menu_slug": ["a"]})) == {
        ("not_null", "menu_date", 1, False), ("not_null", "branch_id", 0, True), ("accepted_values", "menu_slug", 1, False),
    }


def test_replaced_table_holds_only_new_rows(spark, scratch):
    path = f"{scratch}/calories"
    for dishes in (["old", "both"], ["both", "new"]):
        tables.replace_table(_rows(spark, schemas.CALORIES, *[{"dish": d} for d in dishes]), path)
    assert _set(tables.read_path(spark, path, "calories"), "dish") == {("both",), ("new",)}


def test_option_counts_and_new_dishes(spark):
    menus = _menus(
        spark,
        _option("a", MAIN_GROUP, "Old", menu_name="A"), _option("a", MAIN_GROUP, "Closed", menu_name="A", is_available=False),
        _option("a", MAIN_GROUP, "No id", menu_name="A", option_id=None), _option("a", SIDE_GROUP, "Side", menu_name="A"),
        _option("a", MAIN_GROUP, "Old", menu_name="A", menu_date=LATER), _option("a", SIDE_GROUP, "New", menu_name="A", menu_date=LATER),
        _option("a", SIDE_GROUP, "New", menu_name="B", menu_date=LATER, branch_id=2), _option("a", "Promosyon", "Promo", menu_date=LATER),
    )
    assert _set(reports.count_options(menus)) == {(1, DAY, "A", 2), (1, LATER, "A", 1)}
    assert _set(reports.unscored_dishes(menus), "dish", "first_offered", "n_branches") == {("New", LATER, 2)}


def test_base_price_outliers(spark):
    prices = {1: 200.0, 2: 210.0, 3: 1001.0, 4: 1000.0, 5: 39.0, 6: 40.0}
    menus = _menus(spark, *[_option("a", MAIN_GROUP, "x", base=p, branch_id=b) for b, p in prices.items()])
    # The lower median of six prices is the third, 200.
    assert _set(reports.base_price_outliers(menus)) == {
        (3, "a", DAY, 1001.0, 200.0, 1001.0 / 200.0), (5, "a", DAY, 39.0, 200.0, 39.0 / 200.0),
    }


def test_newest_polls_and_their_messages(spark):
    votes = _votes(
        spark, {"message_ts": "own"}, {"created_at": AFTER}, {"created_at": AFTER + dt.timedelta(1), "updated_at": AFTER},
        {"branch_id": 2}, {"branch_id": 2, "menus": '[{"index":1}]'}, {"branch_id": 3},
    )
    posted = _rows(spark, schemas.POSTED, {"created_at": AT, "message_ts": "other"}, {"created_at": AFTER, "message_ts": "m1"},
                   {"created_at": AFTER, "message_ts": "m2"}, branch_id=1)
    newest = ("branch_id", "created_at", "is_unique")
    assert _set(vote.latest_polls(votes), *newest) == {(1, AFTER, True), (2, AT, False), (3, AT, True)}
    assert (1, AFTER + dt.timedelta(1), True) in _set(vote.latest_polls(votes, pending_only=False), *newest)
    assert _set(vote.pending_polls(votes, posted), "branch_id", "created_at", "message_id") == {
        (1, AT, "own"), (1, AFTER, "m2"), (2, AT, None), (3, AT, None)}
    filled = vote.record_message_ids(votes, posted)
    assert filled.count() == votes.count() and filled.drop("message_ts").exceptAll(votes.drop("message_ts")).count() == 0
    assert {r[1] for r in _set(filled.where("branch_id = 1"), "created_at", "message_ts")} == {"own", "m2", None}


def test_stored_meals_against_the_snapshot(spark):
    good = [_option("a", MAIN_GROUP, "M"), _option("a", SIDE_GROUP, "S"), _option("a", MAIN_GROUP, "Closed", is_available=False)]
    menus = _menus(spark, *good, _option("b", MAIN_GROUP, "M", menu_date=LATER))
    meals = [_meal(1, "a"), _meal(2, "a", main="Closed"), _meal(3, "a", side="M"), _meal(4, "a", total=216.0),
             _meal(5, "b"), _meal(6, "a", main="Closed", side="M", total=1.0)]
    votes = _votes(spark, {"menus": json.dumps(meals)}, {"menus": json.dumps(meals)})
    assert _set(poll_snapshot_mismatches(votes, menus), "index", "problem") == {
        (2, "main"), (3, "side"), (4, "price"), (5, "main"), (6, "main")}


def test_user_vote_history(spark):
    menus = json.dumps([_meal(1, "b"), _meal(2, "a")])
    ballots = lambda **chosen: json.dumps([{"user_id": u, "name": u, "choice_index": i} for u, i in chosen.items()])
    closed = {"menus": menus, "updated_at": AFTER}
    votes = _votes(
        spark, closed | {"responses": ballots(ann=1, bob=2)}, closed | {"responses": ballots(ann=1, bob=2)},
        closed | {"branch_id": 2, "menu_date": LATER, "responses": ballots(ann=2)}, {"menus": menus, "responses": ballots(bob=1)},
    )
    users = _rows(spark, schemas.USERS, {"user_id": "ann"})
    assert _set(hist.user_vote_history(votes, users)) == {
        ("ann", 2, 2, DAY, LATER, "a", True), ("bob", 1, 1, DAY, DAY, "a", False)}


def _page(name, *options, choose="1"):
    inner = "".join(f'<div class="modifier-option"><input value="{i}"{o}><i class="custom-control-description">D{i}</i></div>' for i, o in enumerate(options))
    return f'<div class="modifierGrupModifierList" data-choose="{choose}"><b class="divider-h4">{name}</b><span>rule</span>{inner}</div>'


def test_cards_groups_and_their_audits(spark):
    card = lambda slug, number, price: f'<div class="food-item"><a data-prd-id="{number}" href="/product/{slug}"></a><h6 class="search-el">N{number}n</h6>{price}</div>'
    landing = "Token" + card(CHEF, 1, "275 ₺") + card("other-menu", 2, "275 TL") + card(CHEF, 3, "1.275,50 ₺") + card(MEAT, 4, "275 TL") + card(CHICKEN, 5, "₺9")
    free, dear = ' data-price="0"', ' data-price="12.5"'
    pages = {
        None: (SITE, landing),
        CHEF: (f"{SITE}/product/{CHEF}", _page(BREAD_GROUP, free) + _page(MAIN_GROUP, dear, ' data-price="12,5"', "") + _page("Promo")),
        MEAT: (f"{SITE}/product/{MEAT}", _page(BREAD_GROUP, free)),
        CHICKEN: (f"{SITE}/product/{CHICKEN}", _page(SIDE_GROUP)),
    }
    captures = _rows(spark, schemas.PAGE_CAPTURES, *[{"menu_slug": s, "final_url": u, "html": h} for s, (u, h) in pages.items()],
                     branch_id=1, menu_date=DAY, status=200, scraped_at=AT)
    branches = _rows(spark, schemas.BRANCHES, {"branch_id": 1, "branch_token": "Token", "base_url": SITE})
    run = cap.CaptureRun(captures, branches)
    # The last card of a slug counts, and only those of the daily menus. A price starts behind a thousands dot.
    assert _set(run.menu_cards(), "menu_slug", "menu_id", "menu_name", "menu_base_price") == {
        (CHEF, 3, "N3n", 275.5), (MEAT, 4, "N4n", None), (CHICKEN, 5, "N5n", None)}
    assert _set(run.option_groups(), "menu_slug", "group_index", "group_name", "n_options") == {
        (CHEF, 2, MAIN_GROUP, 3), (CHEF, 3, "Promo", 0), (CHICKEN, 1, SIDE_GROUP, 0)}
    assert _set(run.menu_availability(), "menu_slug", "is_available", "outcome", "n_option_rows") == {
        (CHEF, True, "options", 3), (MEAT, False, "no_groups", 0), (CHICKEN, True, "empty_groups", 0)}
    assert _set(cap.surcharge_formats(captures)) == {
        ("0", 0.0, False, 2), ("12.5", 12.5, False, 1), ("12,5", 0.0, True, 1), (None, 0.0, False, 1)}
    assert _set(cap.card_prices(captures)) == {
        ("N1n 275 ₺", 275.0, 1), ("N2n 275 TL", None, 1), ("N3n 1.275,50 ₺", 275.5, 1), ("N4n 275 TL", None, 1), ("N5n ₺9", None, 1)}
