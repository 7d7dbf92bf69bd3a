"""Column expressions that read the space-delimited collision log format.

A log line is ``<tag> p1 p2 time`` (narrow) or the same followed by the centre,
velocity and radius of both spheres (wide).  Fields are separated by single
ASCII spaces: a tab or a non-breaking space is part of a token, and two
adjacent spaces make an empty token that shifts every later field.  Tokens are
read leniently: damaged values become NULL and never raise, whatever the ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positional field names of an event line, tokens 1 to 17 (token 0 is an unused tag).
EVENT_FIELDS = [
    "p1", "p2", "time",
    "p1x", "p1y", "p1z", "p1vx", "p1vy", "p1vz", "p1r",
    "p2x", "p2y", "p2z", "p2vx", "p2vy", "p2vz", "p2r",
]
CORE_FIELDS = EVENT_FIELDS[:3]
KINEMATIC_FIELDS = EVENT_FIELDS[3:]

# ASCII white space removed around a token before it is read as a number.
_SPACE_CHARS = " \t\r\n\x0b\x0c"
# A decimal number with optional sign, fraction and exponent, and the spelled-out
# special values (any case).  ``\z`` is the very end: ``$`` would also match before a line separator.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"^[+-]?nan\z"
_POS_INF = r"^[+]?inf(inity)?\z"
_NEG_INF = r"^-inf(inity)?\z"


def tokens(line: Column | str) -> Column:
    """Split a line on single ASCII spaces, keeping empty pieces."""
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)


def token_count(line: Column | str) -> Column:
    """Number of pieces of a line split on single spaces; a blank line has one."""
    return F.size(tokens(line)).cast("long")


def trim_token(token: Column) -> Column:
    """A token without surrounding ASCII white space (a trailing CR included)."""
    return F.btrim(token, F.lit(_SPACE_CHARS))


def number_from_trimmed(t: Column) -> Column:
    """Read a trimmed token as a double: decimal, exponent, nan and inf forms; else NULL.

    The pattern check keeps out forms a Java double parser would also accept
    (``1d``, hexadecimal); measured faster than character translation plus a
    failing cast.
    """
    low = F.lower(t)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(low.rlike(_NAN), F.lit(float("nan")))
        .when(low.rlike(_POS_INF), F.lit(float("inf")))
        .when(low.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def to_number(token: Column) -> Column:
    """Read one untrimmed token as a double; see ``number_from_trimmed``."""
    return number_from_trimmed(trim_token(token))


def token_at(toks: Column, name: str) -> Column:
    """The trimmed token of the named event field, NULL when missing."""
    return trim_token(F.get(toks, EVENT_FIELDS.index(name) + 1))


def is_blank(line: Column | str) -> Column:
    """True when the line holds nothing but white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.btrim(c, F.lit(_SPACE_CHARS)) == F.lit("")


def is_finite(x: Column | str) -> Column:
    """Not NULL, not NaN and not infinite."""
    c = F.col(x) if isinstance(x, str) else x
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_valid_event() -> Column:
    """An event with both particle ids and a finite time: the input of every analysis."""
    return F.col("p1").isNotNull() & F.col("p2").isNotNull() & is_finite("time")


def parse_id_text(text: Column | str) -> Column:
    """Read a particle id typed by a person: stray double quotes and white space removed."""
    c = F.col(text) if isinstance(text, str) else text
    return to_number(F.regexp_replace(c, '"', ""))
