"""Reports on captured pages, against hand-made pages and rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabldot import jobs
from tabldot.plans import captures as cap
from tabldot.plans.checks import column_checks, write_checked
from tabldot.sources import schemas

DAY, AT = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 8)
URL = "https://s.example/product/online-ozel-menu"


def _captures(spark, rows):
    return spark.createDataFrame([(b, DAY, slug, url, status, html, at) for b, slug, url, status, html, at in rows], schemas.PAGE_CAPTURES)


def _branches(spark):
    return spark.createDataFrame([(1, "B", "Branch 1", "https://s.example", None)], schemas.BRANCHES)


def test_missing_markup(spark):
    # Cards and groups made up for the test; each element is missing once or more.
    cards = [
        '<a data-prd-id="1" href="/other"></a><h6 class="search-el"></h6><p></p>275 ₺',
        '<a href="/x"></a><h6>no class</h6>275 TL',
    ]
    landing = "Branch 1" + "".join(f'<div class="food-item">{c}</div>' for c in cards)
    options = [
        '<input data-price="1.5"><i class="custom-control-description"></i>',
        '<input data-price="12,5"><i class="custom-control-description">A</i>',
        '<input>', "no input",
    ]
    group = lambda attrs, inner: f'<div class="modifierGrupModifierList" {attrs}>{inner}</div>'
    product = group('data-choose="2"', '<b class="divider-h4"></b>' + "".join(f'<div class="modifier-option">{o}</div>' for o in options))
    product += group('data-choose="x"', "Ekmek") + group("", '<b class="divider-h4">Ekmek Seçimi</b>')
    captures = _captures(spark, [
        (1, None, "https://s.example", 200, landing, AT), (1, "online-ozel-menu", URL, 200, product, AT),
        (1, "pilav-ustu-menu", "https://s.example/product/pilav-ustu-menu", 200, "<p>empty</p>", AT),
        (1, "etli-yemek-menu", "https://s.example", 200, product, AT),  # redirected
        (1, "tavuklu-yemek-menu", "https://s.example/product/tavuklu-yemek-menu", 404, product, AT),
        (2, None, "https://s.example", 200, landing, AT),  # of no known branch
        (1, "online-ozel-menu", URL, 200, "<p>an earlier capture</p>", AT - dt.timedelta(hours=1)),
    ])
    found = {r["element"]: (r["n_total"], r["n_missing"]) for r in cap.missing_markup(cap.latest_parsed(captures, _branches(spark))).collect()}
    assert found == {
        "landing_page": (1, 0), "product_page": (2, 1), "card_link": (2, 1), "card_name": (2, 1), "card_description": (2, 1),
        "card_price": (2, 1), "group_name": (3, 1), "group_choose": (3, 2), "option_input": (4, 1), "option_name": (4, 2),
        "option_price": (3, 2),
    }


def test_branch_guard_failures(spark):
    later = AT + dt.timedelta(minutes=5)
    captures = _captures(spark, [
        (1, None, "u", 200, "Branch 1", AT), (1, None, "u", 200, "BRANCH 1", later), (1, None, "u", 500, "other", later),
        (1, None, "u", 500, "other", later), (1, "online-ozel-menu", "u", 200, "other", later),
        (2, None, "u", 200, None, AT), (3, None, "u", 200, "aaa", AT), (3, None, "u", 200, "bbb", AT),
    ])
    branches = spark.createDataFrame([(i, "B", f"Branch {i}", "u", None) for i in (1, 2)], schemas.BRANCHES)
    found = sorted(tuple(r) for r in cap.branch_guard_failures(captures, branches).select(
        "branch_id", "scraped_at", "token_other_case", "is_latest").collect())
    assert found == [(1, later, False, True), (1, later, True, False), (2, AT, False, True), (3, AT, False, False), (3, AT, False, True)]


def test_checks_are_counted_while_writing(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (None, None)], "id int, kind string").repartition(2)
    checks = column_checks(["id", "kind"], {"kind": ["a", "c"]})
    assert write_checked(rows, f"{scratch}/rows", checks) == [("not_null", "id", 2), ("not_null", "kind", 1), ("accepted_values", "kind", 1)]
    assert spark.read.parquet(f"{scratch}/rows").count() == 3
    assert write_checked(rows.where("id = 1"), f"{scratch}/sound", checks) == []
    assert write_checked(rows.limit(0), f"{scratch}/empty", checks) == []


def test_a_failed_check_leaves_the_stored_menus_alone(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    wh = jobs.Warehouse(spark, root, scratch)
    before = wh.stored("menus").count()
    monkeypatch.setattr(cap, "snapshot_checks", lambda: [("made_up", "menu_id", F.col("menu_id").isNotNull())])
    with pytest.raises(ValueError, match="made_up"):
        jobs.snapshot_menus(spark, root, warehouse=scratch)
    assert wh.stored("menus").count() == before


def test_a_repeated_run_returns_the_same_winners(spark, data_dir, scratch):
    stamps = {"created_at": dt.datetime(2026, 8, 1, 9), "updated_at": dt.datetime(2026, 8, 1, 12)}
    runs = [sorted(map(str, jobs.captures_to_winners(spark, f"{data_dir}/sf0.01", warehouse=scratch, **stamps).collect())) for _ in range(2)]
    assert runs[0] == runs[1] != []
    votes = spark.read.parquet(f"{scratch}/votes").where(F.col("created_at") == stamps["created_at"])
    assert votes.groupBy("branch_id", "menu_date").count().where("count > 1").count() == 0
