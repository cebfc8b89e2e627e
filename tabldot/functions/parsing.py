"""Reading numbers and slugs out of the raw strings a page yields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Unicode-aware regex engine sees it (no-break and other spaces included).
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# A price: digits with an optional single decimal part, then optional white space and the lira sign.
PRICE_PATTERN = r"([0-9]+(?:[.,][0-9]+)?)" + _WS + "*₺"
# A surcharge attribute: a plain decimal or exponent number.
SURCHARGE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_price(text: Column) -> Column:
    """Lira amount of the first price in ``text``: dots dropped, comma read as the decimal
    point; NULL when no price is found. ``'1.275,50 ₺'`` is 275.5 and ``'275.50 ₺'`` 27550."""
    found = F.regexp_extract(text, PRICE_PATTERN, 1)
    number = F.regexp_replace(F.regexp_replace(found, r"\.", ""), ",", ".")
    return F.when(found != "", number.try_cast("double"))


def read_surcharge(raw: Column) -> Column:
    """A ``data-price`` attribute as lira; NULL when missing, empty or unreadable (``'12,5'``)."""
    trimmed = F.regexp_replace(raw, f"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed.rlike(SURCHARGE_PATTERN), trimmed.try_cast("double"))


def parse_surcharge(raw: Column) -> Column:
    """A ``data-price`` attribute as lira; one that can't be read is 0.0."""
    return F.coalesce(read_surcharge(raw), F.lit(0.0))


def parse_choose(raw: Column) -> Column:
    """``data-choose`` as a count when it is all ASCII digits, else 1."""
    return F.coalesce(F.when(raw.rlike("^[0-9]+$"), raw.try_cast("bigint")), F.lit(1).cast("bigint"))


def slug_of(href: Column) -> Column:
    """Last path segment of a link after trailing slashes; a query string stays attached."""
    return F.substring_index(F.regexp_replace(F.coalesce(href, F.lit("")), "/+$", ""), "/", -1)


def strip_trailing_slashes(url: Column) -> Column:
    return F.regexp_replace(url, "/+$", "")


def product_url(base_url: Column, slug: Column) -> Column:
    """``{base}/product/{slug}`` with the base's trailing slashes removed."""
    return F.concat(strip_trailing_slashes(base_url), F.lit("/product/"), slug)
