"""Format-preserving pseudonyms for personal data in texts.

A value is checked, read as a number within the range its format allows, and moved by a
keyed permutation of that range (a Feistel network). So a card number becomes another
with a right check digit, a date another date, and equal values become equal pseudonyms
in every document, however they are written. Without the key nothing leads back.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabldot.llm.texts import text_slices, with_id
from tabldot.session import ship_package

ROUNDS = 8
#: Characters permuted as one number; longer runs are permuted piece by piece.
PIECE = 128
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers from 0 up to ``size``; ``back`` undoes it.

    The number is split into two digits of a base of about the root of ``size``. Each round
    adds a keyed hash of one digit to the other, so ``size`` may have 850 bits at most: the hash has
    512, and needs more than a digit. Results beyond the range go round again.
    """
    base = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, base)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right, left
            seen = f"{kind}/{size}/{turn}/{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(seen, key=key, digest_size=64).digest())
            left = (left - mixed if back else left + mixed) % base
            if not back:
                left, right = right, left
        value = left * base + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn digit that follows ``digits``."""
    weighted = [int(d) * (2 - at % 2) for at, d in enumerate(reversed(digits))]
    return str(-sum(w // 10 + w % 10 for w in weighted) % 10)


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def _card(found: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found[0])
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = len(digits) - 1
    new = str(permute(int(digits[:-1]), 10**body, key, "card")).zfill(body)
    return _refill(found[0], new + check_digit(new))


def _phone(found: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found["number"])
    if not 7 <= len(digits) <= 12:
        return None
    new = str(permute(int(digits), 10 ** len(digits), key, "phone")).zfill(len(digits))
    return found["country"] + _refill(found["number"], new)


def _address(found: re.Match, key: bytes) -> str | None:
    parts = list(map(int, found[0].split(".")))
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(parts), 2**32, key, "address")
    return ".".join(map(str, new.to_bytes(4)))


def _date(found: re.Match, key: bytes) -> str | None:
    a, b, c = re.findall(r"\d+", found[0])
    year_first = len(a) == 4
    # With the year last, a slash puts the month first and a dot or hyphen the day.
    order = "ymd" if year_first else "mdy" if "/" in found[0] else "dmy"
    part = dict(zip(order, map(int, (a, b, c))))
    try:
        day = date(part["y"], part["m"], part["d"]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    part = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
    return _refill(re.sub(r"\d+", "{}", found[0]).format(*(part[k] for k in order)), "".join(part[k] for k in order))


_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "digits": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
}
_RUNS = re.compile(
    r"(?P<hex>[0-9a-f]{32,})|(?P<HEX>[0-9A-F]{32,})|(?P<digits>[0-9]+)|(?P<lower>[a-z]+)|(?P<upper>[A-Z]+)|[^a-zA-Z0-9]+"
)


def _moved(text: str, alphabet: str, key: bytes, kind: str) -> str:
    value = 0
    for c in text:
        value = value * len(alphabet) + alphabet.index(c)
    value, digits = permute(value, len(alphabet) ** len(text), key, kind), []
    for _ in text:
        value, digit = divmod(value, len(alphabet))
        digits.append(alphabet[digit])
    return "".join(reversed(digits))


def _letters(found: re.Match, key: bytes) -> str | None:
    """Letters and digits of an e-mail address before its last dot, or of a secret, in their own alphabets."""
    text, new = found[0], []
    stop = text.rfind(".") if "@" in text else len(text)
    for run in _RUNS.finditer(text[:stop]):
        if run.lastgroup is None:
            new.append(run[0])
            continue
        alphabet = _ALPHABETS[run.lastgroup]
        new += [_moved(run[0][k : k + PIECE], alphabet, key, f"{run.lastgroup}/{run.start() + k}") for k in range(0, len(run[0]), PIECE)]
    return "".join(new) + text[stop:]


#: What is looked for, in order of precedence: (kind, pattern, replacement or None if not valid).
KINDS: list[tuple[str, str, Callable[[re.Match, bytes], str | None]]] = [
    # Looking behind keeps the search linear in long runs of letters.
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _letters),
    ("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])", _letters),
    ("date", r"(?<![\d.])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?!\.?\d)", _date),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    ("phone", r"(?P<country>\+\d{1,3}[ -]?)(?P<number>\(?\d[\d ().-]{5,14}\d)(?!\d)", _phone),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
]
_FINDERS = [(kind, re.compile(pattern), new) for kind, pattern, new in KINDS]
_NUMBER = re.compile(r"\d+")
_ANY = re.compile(r"@|\d[\d ().\-/]{5,}\d|[0-9a-fA-F]{32}")


def _valid(finder: re.Pattern, new: Callable, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and replacement of what ``finder`` finds and ``new`` accepts, from left to right.

    Other numbers may stand right before or behind a value. So if a match fails its check,
    shorter ones are tried that end with an earlier number in it, then those from its next number on.
    """
    at = 0
    while found := finder.search(text, at):
        start, at = found.span()
        if (value := new(found, key)) is None:
            ends = [n.end() for n in _NUMBER.finditer(text, start, at)]
            for at in reversed(ends):
                shorter = finder.fullmatch(text, start, at)
                if shorter and (value := new(shorter, key)) is not None:
                    break
            else:
                continue
        yield start, at, value


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every valid value replaced, and how many of each kind there were."""
    counts: dict[str, int] = {}
    if not _ANY.search(text):
        return text, counts
    # Parts already replaced are set aside, so that no later pattern looks into them.
    parts, done = [text], [False]
    for kind, finder, new in _FINDERS:
        next_parts, next_done = [], []
        for part, is_done in zip(parts, done):
            start = 0
            for first, end, value in [] if is_done else _valid(finder, new, part, key):
                next_parts += [part[start:first], value]
                next_done += [False, True]
                counts[kind] = counts.get(kind, 0) + 1
                start = end
            next_parts.append(part[start:])
            next_done.append(is_done)
        parts, done = next_parts, next_done
    return "".join(parts), counts


def _replace(key: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, "text", 8 << 20):
        found = [pseudonymise(t.decode(), key) for t in texts]
        new = [text if old.is_valid else None for old, (text, _) in zip(rows.column("text"), found)]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                pa.array(new, pa.string()),
                pa.array([list(c.items()) for _, c in found], pa.map_(pa.string(), pa.int64())),
            ],
            ["doc_id", "text", "replaced"],
        )


def pseudonymise_texts(spark: SparkSession, documents: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, replaced) for every row of ``documents`` (doc_id, text).

    Replaced are e-mail addresses, IPv4 addresses, phone numbers with a country code, card
    numbers with a right check digit, dates from 1900 to 2099 and hexadecimal secrets;
    ``replaced`` counts them by kind. Numbers that fail their check stay. A null text stays
    null. Repeated rows each get their row. Other columns are ignored.
    """
    ship_package(spark)
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_replace, key), with_id(rows, "text string, replaced map<string, long>"))
