"""Text repairs and checks, as JVM-side regular expressions.

Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` is ASCII-only, so
white space is spelled out as the Unicode White_Space code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITE_SPACE = f"[{WHITE_SPACE_CHARS}]"

# name@domain.tld over characters that are neither @ nor white space; matched
# against the whole text.
EMAIL_PATTERN = (
    rf"\A[^@{WHITE_SPACE_CHARS}]+@[^@{WHITE_SPACE_CHARS}]+"
    rf"\.[^@{WHITE_SPACE_CHARS}]+\z"
)


def strip_white_space(col: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(col, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_white_space(col) == F.lit(""), F.lit(True))


def title_case_letter_runs(col: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters (any script)
    and lower-case the rest; every other character is left unchanged.

    ``o'neil x-ray 3d`` becomes ``O'Neil X-Ray 3D``. A letter that has no upper or
    lower case of one character stays, so texts keep their length. Null gives null.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def single(letter: Column, other: Column) -> Column:
        return F.when(F.length(other) == 1, other).otherwise(letter)

    def rest(run: Column) -> Column:
        lower = F.lower(run)
        letters = F.transform(F.split(run, ""), lambda c: single(c, F.lower(c)))
        return F.when(F.length(lower) == F.length(run), lower).otherwise(F.array_join(letters, ""))

    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"\A\p{L}"),
            F.concat(single(F.substring(r, 1, 1), F.upper(F.substring(r, 1, 1))), rest(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def is_valid_email(col: Column) -> Column:
    """True when the whole text has the shape name@domain.tld; null is invalid."""
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))
