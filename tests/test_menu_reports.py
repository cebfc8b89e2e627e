"""Reports over menu snapshots, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from tabldot.functions.constants import MAIN_GROUP, SIDE_GROUP
from tabldot.plans import captures as cap
from tabldot.plans import compose as comp
from tabldot.plans.calories import dish_kcal
from tabldot.sources import schemas

DAY = dt.date(2026, 6, 1)


def _menus(spark, *rows):
    """Snapshot rows from dicts; fields left out are null but for the branch and the day."""
    full = [{"branch_id": 1, "menu_date": DAY, "is_available": True} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.MENU_COLUMNS) for r in full], schemas.MENUS)


def _option(slug, group, name, extra=0.0, base=200.0, **others):
    return {"menu_slug": slug, "group_name": group, "option_id": name, "option_name": name,
            "option_extra_price": extra, "menu_base_price": base} | others


def test_meal_ranges(spark):
    menus = _menus(
        spark,
        _option("a", MAIN_GROUP, "Tavuk", 10.0), _option("a", MAIN_GROUP, "Tavuk", 30.0),
        _option("a", MAIN_GROUP, "Xyz", None), _option("a", SIDE_GROUP, "Ayran", 5.0),
        _option("a", SIDE_GROUP, "Kapalı", 99.0, is_available=False),
        _option("b", MAIN_GROUP, "Tavuk"),
        _option("c", MAIN_GROUP, "Xyz", 1.0, None), _option("c", SIDE_GROUP, "Xyz", 2.0, None),
    )
    names = spark.createDataFrame([("Tavuk",), ("Xyz",), ("Ayran",)], "name string")
    kcal = dict(names.select("name", dish_kcal(names.name)).collect())
    mains = kcal["Tavuk"], kcal["Xyz"]
    found = {r["menu_slug"]: tuple(r)[3:] for r in comp.meal_ranges(menus).collect()}
    assert found == {
        "a": (min(mains) + kcal["Ayran"], max(mains) + kcal["Ayran"], 205.0, 235.0, 2),
        "c": (2 * kcal["Xyz"], 2 * kcal["Xyz"], None, None, 1),
    }


def test_recapture_changes(spark):
    stored = _menus(
        spark,
        _option("a", "g", "kept"), _option("a", "g", "kept"), _option("a", "g", "dearer", 5.0),
        _option("a", "g", "no price", None), _option("a", "g", "gone"),
        _option("b", "g", "only before"),
        _option("a", "g", "day without captures", menu_date=DAY + dt.timedelta(1)),
    )
    snapshot = _menus(
        spark,
        _option("a", "g", "kept", base=210.0), _option("a", "g", "dearer", 6.0, 210.0),
        _option("a", "g", "no price", None, 210.0), _option("a", "g", "new", base=210.0),
        {"menu_slug": "c", "is_available": False},
        _option("a", "g", "branch without history", branch_id=2),
    )
    found = {r["menu_slug"]: tuple(r)[3:] for r in cap.recapture_changes(stored, snapshot).collect()}
    assert found == {
        "a": (True, True, 200.0, 210.0, 3, 1, 1, 1),
        "b": (True, None, 200.0, None, 0, 0, 1, 0),
        "c": (None, False, None, None, 0, 0, 0, 0),
    }
    same = cap.recapture_changes(stored, stored).where("n_added + n_removed + n_repriced > 0")
    assert same.count() == 0
