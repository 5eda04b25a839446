"""Text helpers: numbers in text, title case, display names, missing-looking values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from precinctflow.rules import NULL_LIKE_PATTERN

# A plain decimal number, optionally signed, optionally with an exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A time of day written H:mm:ss or HH:mm:ss.
_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Text read as a finite double: trimmed decimal text counts; sentinels, NaN and infinities give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Text read as an int; anything that is not integer text gives NULL."""
    return _col(c).try_cast("int")


def valid_time_text(c: Column | str) -> Column:
    """The text when it is a valid time of day H:mm:ss, else NULL ('24:00:00' is not valid)."""
    c = _col(c)
    return F.when(c.rlike(_TIME), c)


def title_case_words(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest.

    Unlike `initcap`, leading punctuation is skipped: '(null)' becomes '(Null)'.
    """
    words = F.split(F.lower(_col(c)), " ", -1)

    def cap(w: Column) -> Column:
        head = F.regexp_extract(w, r"^([^\p{L}]*)", 1)
        first = F.regexp_extract(w, r"^[^\p{L}]*(\p{L})", 1)
        rest = F.regexp_extract(w, r"^[^\p{L}]*\p{L}(.*)$", 1)
        return F.concat(head, F.upper(first), rest)

    return F.array_join(F.transform(words, cap), " ")


def first_segment(c: Column | str, sep: str = "/") -> Column:
    """Text before the first `sep`, with outer whitespace (spaces, tabs) removed."""
    head = F.substring_index(_col(c), sep, 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def looks_missing(c: Column | str) -> Column:
    """True when the value is NULL or contains none, null or nan in any case."""
    c = _col(c)
    return c.isNull() | c.rlike(NULL_LIKE_PATTERN)
