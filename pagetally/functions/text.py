"""Column expressions for log lines and page titles.

Every function returns a Spark ``Column`` built from built-in expressions, so
parsing and term extraction run inside whole-stage code generation on the
executors, with no Python per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates the fields of a log line: the characters Python's
# str.split() splits on. U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000 (not U+200B).
WHITESPACE_CODE_POINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D,
    0x1C, 0x1D, 0x1E, 0x1F, 0x20,
    0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)
WHITESPACE_CLASS = "".join(rf"\x{{{c:x}}}" for c in WHITESPACE_CODE_POINTS)

# A field is a maximal run of characters that are not white space.
FIELD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# An integer field: optional sign, ASCII digits, single underscores only
# between two digits (+7, -3, 007, 12_345). \z is the true end of the text. The
# repetition is possessive: Java matches it in a loop, not by recursion, so a
# field of any length is safe.
INTEGER_PATTERN = r"^[+-]?[0-9]+(?:_[0-9]+)*+\z"

# Title suffixes that mark an image file, compared in lower case.
IMAGE_SUFFIXES = (".jpg", ".png", ".gif")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value: Column | str) -> Column:
    """All white-space separated fields of a line, in order, as array<string>.

    White space at either end is ignored and runs of it count as one separator.
    Quotes and backslashes are ordinary characters. Every white-space
    character is first mapped to a plain space, so the split runs on one
    literal character (no regex per line); the empty pieces between adjacent
    separators and at the ends are then removed. This is several times cheaper
    than extracting the fields with ``regexp_extract_all``.
    """
    spaced = F.translate(_col(value), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def parse_integer(field: Column | str) -> Column:
    """The 64-bit integer a field spells, or null.

    Accepts an optional sign, ASCII digits and single underscores between
    digits; rejects decimals, exponents, hex, grouping commas, non-ASCII digits
    and values outside the signed 64-bit range.
    """
    text = _col(field)
    return F.when(
        text.rlike(INTEGER_PATTERN), F.replace(text, F.lit("_"), F.lit("")).try_cast("bigint")
    )


@cache
def foreign_digits() -> tuple[str, str]:
    """The decimal digits of all scripts but ASCII (category Nd), and the ASCII digit that each stands for."""
    digits = [c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def parse_count(field: Column | str) -> Column:
    """``parse_integer`` that takes decimal digits of any script, also mixed (５, ١٢).

    Superscripts and other numerals that are not decimal digits stay invalid.
    Only fields that plain digits do not explain are translated.
    """
    text = _col(field)
    foreign = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, *foreign_digits()))
    return F.coalesce(parse_integer(text), parse_integer(foreign))


def _keep_only(text: Column, runs: str) -> Column:
    """``text`` with every character outside the ``runs`` pattern deleted.

    Joining the extracted runs gives the same string as replacing everything
    else with nothing, at a fraction of ``regexp_replace``'s cost per row.
    """
    return F.array_join(F.regexp_extract_all(text, F.lit(runs), 0), "")


def lower_title(title: Column | str) -> Column:
    """Unicode lowercase, independent of locale (K-sign to k, dotted I to i + U+0307)."""
    return F.lower(_col(title))


def split_title(title: Column | str) -> Column:
    """Pieces between underscores, keeping empty pieces at the start, middle and end."""
    return F.split(_col(title), "_", -1)


def strip_non_alnum(title: Column | str) -> Column:
    """The lowercased title with every character outside a-z and 0-9 deleted."""
    return _keep_only(lower_title(title), "[a-z0-9]+")


def title_terms(title: Column | str) -> Column:
    """Normalised terms of a title as array<string>; null titles give null.

    Lowercase, split at every underscore, delete characters outside a-z and 0-9
    from each piece and drop the pieces left empty. Deleting every character
    outside [a-z0-9_] before splitting yields the same pieces with one regex
    call per title instead of one per piece; the split is on one literal
    character and ``array_remove`` stays in generated code.
    """
    kept = _keep_only(lower_title(title), "[a-z0-9_]+")
    return F.array_remove(F.split(kept, "_", -1), "")


def is_image_title(title: Column | str) -> Column:
    """True when a title ends in a dot and jpg, png or gif, in any letter case.

    Only the last four characters are lowercased, so long titles cost no more
    than short ones. Null titles give null, which filters treat as false.
    """
    return F.lower(F.substring(_col(title), -4, 4)).isin(*IMAGE_SUFFIXES)
