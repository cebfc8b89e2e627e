"""Explicit schemas of every table the jobs read or write, and of the JSON columns.

Reading with a declared schema keeps the plans stable (no inference pass over the files)
and pins the JSON shapes that the poll rows carry as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(
    ("branch_id", _L), ("branch_name", _S), ("branch_token", _S), ("base_url", _S), ("city", _S)
)

PAGE_CAPTURES = _schema(
    ("branch_id", _L),
    ("menu_date", T.DateType()),
    ("menu_slug", _S),
    ("final_url", _S),
    ("status", T.IntegerType()),
    ("html", _S),
    ("scraped_at", T.TimestampType()),
)

MENUS = _schema(
    ("branch_id", _L),
    ("menu_date", T.DateType()),
    ("menu_id", _L),
    ("menu_slug", _S),
    ("menu_name", _S),
    ("menu_description", _S),
    ("menu_base_price", _D),
    ("menu_url", _S),
    ("is_available", _B),
    ("group_index", _L),
    ("group_name", _S),
    ("group_rule", _S),
    ("group_choose", _L),
    ("group_required", _B),
    ("option_id", _S),
    ("option_name", _S),
    ("option_type", _S),
    ("option_extra_price", _D),
    ("scraped_at", T.TimestampType()),
)
MENU_COLUMNS = [f.name for f in MENUS.fields]
# The nine group and option columns that are NULL on an unavailable-menu marker row.
MARKER_NULL_COLUMNS = MENU_COLUMNS[9:18]

VOTES = _schema(
    ("branch_id", _L),
    ("created_at", T.TimestampType()),
    ("menu_date", T.DateType()),
    ("message_ts", _S),
    ("menus", _S),
    ("responses", _S),
    ("tally", _S),
    ("summary", _S),
    ("updated_at", T.TimestampType()),
)
VOTE_COLUMNS = [f.name for f in VOTES.fields]

POSTED = _schema(("branch_id", _L), ("created_at", T.TimestampType()), ("message_ts", _S))

REACTIONS = _schema(
    ("branch_id", _L), ("message_ts", _S), ("emoji", _S), ("users", T.ArrayType(_S, True))
)

DAY_POSTS = _schema(("branch_id", _L), ("menu_date", T.DateType()), ("message_ts", _S))

USERS = _schema(("user_id", _S), ("real_name", _S), ("name", _S), ("is_bot", _B))

CALORIES = _schema(
    ("menu_date", T.DateType()), ("dish", _S), ("group_name", _S), ("approx_calories", _L)
)

CAPTURE_QUARANTINE = _schema(
    ("branch_id", _L), ("menu_date", T.DateType()), ("reason", _S), ("reason_detail", _S), ("n_pages", _L)
)

TABLES = {
    "branches": BRANCHES,
    "page_captures": PAGE_CAPTURES,
    "menus": MENUS,
    "votes": VOTES,
    "posted": POSTED,
    "reactions": REACTIONS,
    "users": USERS,
    "day_posts": DAY_POSTS,
    "day_reactions": REACTIONS,
    "calories": CALORIES,
    "capture_quarantine": CAPTURE_QUARANTINE,
}

# --- JSON shapes carried by votes.menus / votes.responses / votes.tally -------------------

DISH = _schema(("name", _S), ("option_id", _S), ("extra_price", _D))

POLL_MEAL = _schema(
    ("index", _L),
    ("emoji", _S),
    ("type", _S),
    ("menu_slug", _S),
    ("default", _B),
    ("main", DISH),
    ("side", DISH),
    ("total_price", _D),
    ("approx_calories", _L),
    ("menu_url", _S),
    ("label", _S),
)
POLL_MENUS = T.ArrayType(POLL_MEAL, True)

RESPONSE = _schema(("user_id", _S), ("name", _S), ("choice_index", _L), ("choice", _S))
RESPONSES = T.ArrayType(RESPONSE, True)

TALLY_ENTRY = _schema(("index", _L), ("label", _S), ("votes", _L))
TALLY = T.ArrayType(TALLY_ENTRY, True)
