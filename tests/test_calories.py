"""The calorie rules on hand-derived dish names (one per rule, plus the edge cases)."""

from __future__ import annotations

import datetime as dt

import pytest

from tabldot.plans import calories as cal
from tabldot.sources import schemas

# (dish, protein, carb, standalone, estimate)
DISHES = [
    ("Kuzu Tandır ve İç Pilav", 400, 300, 0, 700),
    ("Dana Kavurma ve Pirinç Pilavı", 350, 300, 0, 650),
    ("İzmir Köfte", 300, 0, 0, 300),
    ("Mangalda Tavuk ve Pirinç Pilavı", 260, 300, 0, 560),
    ("Kıymalı Lazanya", 300, 420, 0, 720),
    ("Kayseri Mantısı", 0, 480, 0, 480),
    ("Fırın Makarna", 0, 380, 0, 380),
    ("Bulgur Pilavı", 0, 240, 0, 240),
    ("Patates Salatası", 0, 250, 150, 250),
    ("Kuru Fasulye", 0, 0, 350, 350),
    ("Etli Nohut", 0, 0, 300, 300),
    ("Mercimek Çorbası", 0, 0, 280, 280),
    ("Karnıyarık", 0, 0, 280, 280),
    ("Etli Yaprak Sarma", 0, 0, 260, 260),
    ("Kabak Mücver", 0, 0, 320, 320),
    ("Fırın Sütlaç", 0, 0, 350, 350),
    ("Yayla Çorbası", 0, 0, 150, 150),
    ("Humus", 0, 0, 200, 200),
    ("Cacık", 0, 0, 100, 100),
    ("Çikolatalı Puding", 0, 0, 90, 90),
    ("Karışık Turşu", 0, 0, 150, 150),
    ("Tavuk Suyu Çorba", 260, 0, 150, 260),
    ("Et Sote", 350, 0, 0, 350),
    ("Poşet Çay", 350, 0, 0, 350),
    ("Ispanak", 0, 0, 0, 300),
    ("Su Böreği", 0, 0, 0, 300),
]


def _menus(spark, names, group="Ana Yemek Seçimi", available=True):
    day = dt.date(2026, 6, 1)
    rows = [(1, day, 100, "online-ozel-menu", "M", "", 275.0, "u", available, 1, group, "", 1, True,
             f"{i}-1", n, "radio", 0.0, dt.datetime(2026, 6, 1, 8)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, schemas.MENUS)


def test_dish_components(spark):
    menus = _menus(spark, [d[0] for d in DISHES])
    got = {r.dish: (r.protein_kcal, r.carb_kcal, r.standalone_kcal, r.approx_calories)
           for r in cal.dish_calorie_components(menus).collect()}
    for dish, p, c, s, kcal in DISHES:
        assert got[dish] == (p, c, s, kcal), dish


def test_lookup_keeps_groups_and_last_day(spark):
    menus = _menus(spark, ["Humus"]).unionByName(_menus(spark, ["Humus"], group="Yan Ürün Seçimi"))
    menus = menus.unionByName(_menus(spark, ["Humus"], group="Promosyon"))
    rows = cal.calorie_lookup(menus).collect()
    assert sorted(r.group_name for r in rows) == ["Ana Yemek Seçimi", "Yan Ürün Seçimi"]
    assert all(r.approx_calories == 200 and r.menu_date == dt.date(2026, 6, 1) for r in rows)


def test_unavailable_rows_are_not_catalogued(spark):
    assert cal.calorie_lookup(_menus(spark, ["Humus"], available=False)).count() == 0


def test_rule_hits_cover_every_rule(spark):
    hits = cal.calorie_rule_hits(_menus(spark, [d[0] for d in DISHES])).collect()
    assert len(hits) == 23
    by_rule = {(r.component, r.rule_order): (r.n_first, r.n_used) for r in hits}
    assert by_rule[("default", 0)] == (2, 2)
    assert by_rule[("standalone", 12)][0] >= 1
    # Patates Salatası: the salad rule matches but the carb component decides.
    assert sum(n for n, _ in by_rule.values()) >= len(DISHES)


@pytest.mark.parametrize("name", ["İç Pilav", "Iç Pilav"])
def test_capital_i_forms(spark, name):
    (row,) = cal.dish_calorie_components(_menus(spark, [name])).collect()
    assert row.carb_kcal == 300
