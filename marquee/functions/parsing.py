"""Parsing of the text the raw feeds deliver.

Each helper returns a Column built from Spark built-ins, so parsing stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A plain number: optional sign, digits with an optional point, optional
#: exponent, surrounding white space allowed.  `NaN`, `inf`, `12d`, paths and
#: thousands separators do not match.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"

#: Release-date layouts, tried in this order; each needs a four-digit year.
#: Slashes are month first, dashes day first.
RELEASE_DATE_LAYOUTS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
]

#: Element types of the two list columns of the attribute feed.
COUNTRY_ITEMS = T.ArrayType(T.StructType([
    T.StructField("iso_3166_1", T.StringType()),
    T.StructField("name", T.StringType()),
]))
LANGUAGE_ITEMS = T.ArrayType(T.StructType([
    T.StructField("iso_639_1", T.StringType()),
    T.StructField("name", T.StringType()),
]))


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(col: str | Column) -> Column:
    """Money text to double; anything that is not a plain number, or is too large for one, becomes 0."""
    c = _c(col)
    amount = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(amount) < float("inf")), amount).otherwise(F.lit(0.0))


def parse_release_date(col: str | Column) -> Column:
    """First layout in :data:`RELEASE_DATE_LAYOUTS` giving a real date, else null."""
    c = _c(col)
    return F.coalesce(*[
        F.when(c.rlike(pattern), F.try_to_date(c, layout))
        for pattern, layout in RELEASE_DATE_LAYOUTS
    ])


def parse_iso_date(col: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; anything else (empty text too) is null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def is_ascii_digits(col: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_c(col).rlike(r"\A[0-9]+\z"), F.lit(False))


def ascii_digit_id(col: str | Column) -> Column:
    """Id text made only of ASCII digits as bigint; null otherwise (or on overflow)."""
    c = _c(col)
    return F.when(is_ascii_digits(c), c.try_cast("long"))


def split_tokens(col: str | Column, trim: bool = True) -> Column:
    """Comma-separated names as an array: each token trimmed, blank ones dropped.

    ``trim=False`` keeps the spaces around names (so ``" Drama"`` and
    ``"Drama"`` stay different) and still drops blank tokens.
    """
    def strip(t):
        return F.regexp_replace(t, r"^\s+|\s+$", "")
    tokens = F.split(_c(col), ",")
    if trim:
        return F.filter(F.transform(tokens, strip), lambda t: t != "")
    return F.filter(tokens, lambda t: strip(t) != "")


def parse_list(col: str | Column, items: T.ArrayType) -> Column:
    """JSON-like list text with single- or double-quoted strings to an array.

    Text that does not parse (a bare ``None`` in it, for instance) gives null,
    which affects only its own row.  Python-style ``\\xNN`` escapes are read as
    the code point they name.
    """
    text = F.regexp_replace(_c(col), r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    return F.from_json(text, items, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def is_empty_list(col: str | Column) -> Column:
    """True for null list text or a ``[`` ``]`` pair with only white space between."""
    c = _c(col)
    return c.isNull() | c.rlike(r"\A\[\s*\]\z")


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(col), F.current_timezone()))


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def percent(part, whole):
    """100 * part / whole of two counts, rounded half up to 2 places once, in whole numbers; null if ``whole`` is 0."""
    some = F.nullif(whole.cast("decimal(30,0)"), F.lit(0))
    return (F.call_function("div", part.cast("decimal(30,0)") * 20000 + some, some * 2) / 100).cast("double")
