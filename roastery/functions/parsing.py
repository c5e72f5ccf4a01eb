"""Parsing of text fields delivered by the raw sources.

All raw fields arrive as text. These helpers turn them into codes and numbers
with built-in expressions only, so they stay inside whole-stage codegen.

A text *reads as a number* when, after stripping surrounding white space
(tabs and no-break spaces included), it is a finite decimal with an optional
sign and an optional exponent. ``NaN``, ``Infinity``, ``1,234``, ``1d``, the
empty text and NULL do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A finite decimal with optional sign, optional fraction and optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove white space of any kind (see ``WHITE_SPACE``) from both ends of a text.

    Most texts begin and end with a visible ASCII character. They are passed on
    as they are, since comparing every end with all kinds of white space is slow.
    """
    c = _col(c)
    clean = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def null_if_blank(c: Column | str) -> Column:
    """NULL for NULL, empty or all-blank text; otherwise the text unchanged."""
    c = _col(c)
    return F.when(strip_blanks(c) != "", c)


def normalize_code(c: Column | str) -> Column:
    """Strip surrounding white space and upper-case; empty becomes NULL."""
    s = F.upper(strip_blanks(c))
    return F.when(s != "", s)


def parse_stripped(stripped: Column | str) -> Column:
    """Double of an already stripped text that matches the decimal pattern, finite only.

    Pass a column reference (not an expression) so the text is stripped once
    in an earlier projection and referenced here.
    """
    stripped = _col(stripped)
    d = stripped.try_cast("double")
    ok = F.regexp_like(stripped, F.lit(_DECIMAL)) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(ok, d)


def reads_as_number(c: Column | str) -> Column:
    """True when the text is a finite decimal (see the module doc); NULL text gives false."""
    return parse_stripped(strip_blanks(c)).isNotNull()


def to_number(c: Column | str) -> Column:
    """The text as a double when it reads as a number, else NULL."""
    return parse_stripped(strip_blanks(c))


def to_whole(c: Column | str) -> Column:
    """The number truncated toward zero as a bigint; NULL when it does not read as a number."""
    return to_number(c).try_cast("bigint")


def to_whole_year(c: Column | str) -> Column:
    """A year: the number when it reads as a number with zero fraction ('2020.0'), else NULL."""
    return whole_year_of(to_number(c))


def whole_year_of(d: Column | str) -> Column:
    """A parsed number as a year when its fraction is zero, else NULL."""
    d = _col(d)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def split_point(c: Column | str) -> tuple[Column, Column]:
    """Split a ``"lat, lon"`` text at its first comma into two numbers.

    Each part is stripped and becomes a number when it reads as one, else
    NULL. No comma gives a NULL longitude; a NULL point gives two NULLs.
    There is no range check.
    """
    c = _col(c)
    pos = F.instr(c, ",")
    lat_text = F.when(pos > 0, F.substring_index(c, ",", 1)).otherwise(c)
    lon_text = F.when(pos > 0, c.substr(pos + 1, F.length(c)))
    return to_number(lat_text), to_number(lon_text)
