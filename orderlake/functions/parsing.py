"""Parsing of raw text into typed values, without time zones and without errors.

Every parser returns null for text it cannot read, whether or not the session
runs in ANSI mode, so a bad cell never aborts a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import strip_white_space

# Order date layouts, tried in this order. Day-first layouts are always read
# day first; a date without a time means midnight.
ORDER_DATE_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy",
)

# Per layout: the whole-text pattern, and the 1-based character positions of
# year, month, day, hour, minute and second (None for a date alone).
_LAYOUT_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": (
        r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z",
        ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
    ),
    "yyyy-MM-dd": (r"\A\d{4}-\d{2}-\d{2}\z", ((1, 4), (6, 2), (9, 2), None, None, None)),
    "dd-MM-yyyy HH:mm:ss": (
        r"\A\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}\z",
        ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)),
    ),
    "dd-MM-yyyy": (r"\A\d{2}-\d{2}-\d{4}\z", ((7, 4), (4, 2), (1, 2), None, None, None)),
}


def _timestamp_from_layout(text: Column, layout: str) -> Column:
    """One anchored match decides the layout; the parts are then read at fixed
    positions, so a row costs one regular expression per layout tried."""
    pattern, positions = _LAYOUT_PATTERNS[layout]

    def part(pos) -> Column:
        if pos is None:
            return F.lit(0)
        return F.substring(text, pos[0], pos[1]).cast("int")

    year, month, day, hour, minute, second = (part(p) for p in positions)
    built = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # make_timestamp rolls second 60 into the next minute; a strict reader
    # rejects it, as it rejects year 0.
    return F.when(text.rlike(pattern), F.when((second < 60) & (year >= 1), built))


def parse_order_timestamp(col: Column, layouts=ORDER_DATE_LAYOUTS) -> Column:
    """Read the whole text with the first layout that fits, as timestamp_ntz.

    Only real calendar dates and times parse; anything else gives null.
    """
    return F.coalesce(*[_timestamp_from_layout(col, layout) for layout in layouts])


def parse_date(col: Column) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; any other text gives null."""
    ts = _timestamp_from_layout(col, "yyyy-MM-dd")
    return ts.cast("date")


def parse_decimal(col: Column, precision: int = 38, scale: int = 10) -> Column:
    """Read text as a decimal number after removing white space at both ends.

    Exponents are numbers (``1e2`` is 100); empty text, words, NaN and
    infinities give null.
    """
    return strip_white_space(col).try_cast(f"decimal({precision},{scale})")


NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def is_number(col: Column) -> Column:
    """Whether text is a decimal number of any size, white space at both ends
    aside; null stays null."""
    return strip_white_space(col).rlike(NUMBER)


def is_zero(col: Column) -> Column:
    """Whether text is a number that equals zero; null if it is no number."""
    return F.when(is_number(col), ~col.rlike(r"\A[^eE]*[1-9]"))


def is_negative(col: Column) -> Column:
    """Whether text is a number below zero; null if it is no number."""
    return F.when(is_number(col), strip_white_space(col).startswith("-") & ~is_zero(col))


def is_above(col: Column, bound: int) -> Column:
    """Whether text is a number above ``bound`` (under 10,000); null if it is no number."""
    text = strip_white_space(col)
    return F.when(is_number(col), F.coalesce(text.try_cast("decimal(38,34)") > bound, text.try_cast("double") > bound))


def truncate_to_int(number: Column) -> Column:
    """Truncate a decimal toward zero to an int; null when it does not fit."""
    return number.try_cast("int")
