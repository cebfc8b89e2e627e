"""Expressions over poll rows: JSON decoding and encoding, labels, types and texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabldot.functions.constants import KEYCAPS, MENU_TYPES
from tabldot.sources import schemas


def decode_array(text: Column, array_type) -> Column:
    """Parse a JSON array column; anything that is not a JSON array gives NULL."""
    return F.when(F.json_array_length(text).isNotNull(), F.from_json(text, array_type))


def decode_menus(text: Column) -> Column:
    return decode_array(text, schemas.POLL_MENUS)


def decode_responses(text: Column) -> Column:
    return decode_array(text, schemas.RESPONSES)


def decode_tally(text: Column) -> Column:
    return decode_array(text, schemas.TALLY)


def money_text(amount: Column) -> Column:
    """A lira amount without trailing zeros (``275``, ``275.5``); ``?`` when unknown."""
    return F.coalesce(F.call_function("format_number", amount, F.lit("0.##")), F.lit("?"))


def meal_label(index: Column, emoji: Column, type_: Column, main: Column, side: Column,
               total: Column, kcal: Column) -> Column:
    """``{index}. {emoji} {type} — {main} + {side} ({total}₺ · ~{kcal} kcal)``."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat(
        text(index), F.lit(". "), text(emoji), F.lit(" "), text(type_), F.lit(" — "),
        text(main), F.lit(" + "), text(side), F.lit(" ("), money_text(total), F.lit("₺ · ~"),
        F.coalesce(kcal.cast("string"), F.lit("?")), F.lit(" kcal)"),
    )


def _slug_lookup(slug: Column, pick: int) -> Column:
    expr = None
    for entry in MENU_TYPES:
        expr = F.when(slug == entry[0], F.lit(entry[pick])) if expr is None else expr.when(
            slug == entry[0], F.lit(entry[pick]))
    return expr


def menu_type(slug: Column) -> Column:
    """Display type of a menu slug (``Chicken`` for ``tavuklu-yemek-menu``)."""
    return _slug_lookup(slug, 1)


def menu_emoji(slug: Column) -> Column:
    return _slug_lookup(slug, 2)


def type_rank(slug: Column) -> Column:
    """Position of the slug in the poll's menu order (Chef's Choice first)."""
    expr = None
    for rank, entry in enumerate(MENU_TYPES):
        expr = F.when(slug == entry[0], F.lit(rank)) if expr is None else expr.when(
            slug == entry[0], F.lit(rank))
    return expr.otherwise(F.lit(len(MENU_TYPES)))


def keycap_index(emoji: Column) -> Column:
    """1..9 for the keycap reactions ``one``..``nine`` (exact, case-sensitive), else NULL."""
    position = F.array_position(F.array(*[F.lit(k) for k in KEYCAPS]), emoji)
    return F.when(position > 0, position.cast("int"))
