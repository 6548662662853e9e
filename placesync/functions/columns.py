"""Scalar column functions of the gazetteer.

All of them build JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from placesync.schemas import COORDINATE_TYPE, NAMES_TYPE

ColumnOrName = Column | str

# Integer text: surrounding spaces, an optional sign, ASCII digits.
INT_TEXT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Date text: exactly YYYY-MM-DD (the calendar check is a cast).
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# What separates the words of a name.
NOT_IN_WORDS = r"[^\p{L}\p{Nd}]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_names() -> Column:
    """An empty `array<string>` literal."""
    return F.array().cast(NAMES_TYPE)


def hierarchy_key(*parts: ColumnOrName, sep: str = ".") -> Column:
    """Dotted region key such as 'CC.A1.A2'; NULL when any part is NULL.

    `concat` (not `concat_ws`) keeps the NULL rule, so a place with a missing
    code can never match a lookup row.
    """
    items: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            items.append(F.lit(sep))
        items.append(_col(p))
    return F.concat(*items)


def most_specific_name(*levels: ColumnOrName) -> Column:
    """The first non-NULL of the given levels, most specific first."""
    return F.coalesce(*[_col(c) for c in levels])


def fill_null(c: ColumnOrName, value: Column | str) -> Column:
    """`c`, or `value` where `c` is NULL. Empty strings and arrays stay."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(_col(c), v)


def split_list(c: ColumnOrName, sep: str = ",") -> Column:
    """Split at every separator, untrimmed, keeping empty items.

    NULL gives NULL and '' gives an empty array ('a,,b,' gives [a, '', b, '']).
    A bare `split('')` would give [''], hence the guard.
    """
    c = _col(c)
    return F.when(c == F.lit(""), empty_names()).otherwise(F.split(c, re.escape(sep), -1))


def split_list_or_empty(c: ColumnOrName, sep: str = ",") -> Column:
    """As `split_list`, but NULL also gives an empty array."""
    return F.coalesce(split_list(c, sep), empty_names())


def bad_int_text(c: ColumnOrName) -> Column:
    """True when non-NULL text is not a 32-bit integer (spaces around allowed)."""
    c = _col(c)
    good = c.rlike(INT_TEXT_PATTERN) & F.trim(c).try_cast("int").isNotNull()
    return c.isNotNull() & ~F.coalesce(good, F.lit(False))


def bad_date_text(c: ColumnOrName) -> Column:
    """True when non-NULL text is not a real calendar date written YYYY-MM-DD."""
    c = _col(c)
    good = c.rlike(DATE_TEXT_PATTERN) & c.try_cast("date").isNotNull()
    return c.isNotNull() & ~F.coalesce(good, F.lit(False))


def typed_int(c: ColumnOrName, what: str) -> Column:
    """Integer value of the text; fails the query on text `bad_int_text` flags."""
    c = _col(c)
    return F.when(bad_int_text(c), F.raise_error(F.concat(F.lit(f"cannot type {what} as int: "), c))).otherwise(
        F.trim(c).cast("int")
    )


def typed_date(c: ColumnOrName, what: str) -> Column:
    """Date value of YYYY-MM-DD text; fails the query on anything else."""
    c = _col(c)
    return F.when(bad_date_text(c), F.raise_error(F.concat(F.lit(f"cannot type {what} as date: "), c))).otherwise(
        c.cast("date")
    )


def to_coordinate(c: ColumnOrName) -> Column:
    """Double to decimal(38,18), rounded to 15 significant digits.

    This is how a float8 becomes numeric on insert, so 0.1 + 0.2 gives 0.3 and
    42.57952 stays exactly 42.57952. Coordinate equality downstream relies on it.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.14e", c).cast(COORDINATE_TYPE))


def audit_timestamp(c: ColumnOrName) -> Column:
    """A timestamp rounded to the nearest whole second, half a second up.

    Works on the wall-clock fields, so no time zone is involved.
    """
    t = _col(c).cast("timestamp_ntz") + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def name_trigrams(c: ColumnOrName) -> Column:
    """The distinct three-character pieces of a name's words, in alphabetical order.

    Words are runs of letters and digits of any script, in lower case. Each is
    padded by two spaces before and one after, so its start weighs more than
    its end. NULL gives NULL; a name without letters and digits gives an empty
    array. Case, punctuation, spacing and the order of words make no difference.
    """
    words = F.filter(F.split(F.lower(_col(c)), NOT_IN_WORDS), lambda w: w != F.lit(""))
    pieces = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.char_length(w) + 1), lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, F.lit(3))
        ),
    )
    return F.array_sort(F.array_distinct(F.flatten(pieces)))
