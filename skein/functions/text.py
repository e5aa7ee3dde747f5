"""Per-row text expressions, all built from Spark SQL functions.

Split rules follow the line-splitting convention used throughout the jobs:
leading and interior empty tokens are kept, trailing empty tokens are
dropped, an empty line yields one empty token and a line made only of
delimiters yields no token. ``\\s`` in Spark's (Java) regular expressions is
the ASCII whitespace set: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split modes in use: name -> (delimiter pattern, pattern for trailing delimiters).
SPLIT_MODES = {
    "space": (" ", " +\\z"),
    "ws": ("\\s", "\\s+\\z"),
    "ws_plus": ("\\s+", "\\s+\\z"),
}

# A strict 64-bit integer literal: optional sign, ASCII digits, nothing else.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_by_pattern(col, delimiter: str, trailing: str) -> Column:
    """Split ``col`` on regex ``delimiter`` with trailing empty tokens dropped."""
    c = _col(col)
    stripped = F.regexp_replace(c, trailing, "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def split_tokens(col, mode: str = "space") -> Column:
    """Tokens of a line under one of the split modes ``space``, ``ws``, ``ws_plus``."""
    if mode not in SPLIT_MODES:
        raise ValueError(f"unknown split mode {mode!r}; expected one of {sorted(SPLIT_MODES)}")
    delimiter, trailing = SPLIT_MODES[mode]
    return split_by_pattern(col, delimiter, trailing)


def split_fields(col, separator: str) -> Column:
    """Fields of a line split on a literal one-character separator such as ``#``."""
    import re

    sep = re.escape(separator)
    return split_by_pattern(col, sep, f"(?:{sep})+\\z")


def field(col, separator: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``col`` split on ``separator``; NULL if absent."""
    return F.get(split_fields(col, separator), index)


def first_token(col) -> Column:
    """First field of a line split on runs of ASCII whitespace.

    A line with leading whitespace has the empty first field, an empty line
    has the empty token, and a whitespace-only line has none (NULL).
    """
    c = _col(col)
    return F.when(c.rlike("\\A\\s+\\z"), F.lit(None).cast("string")).otherwise(
        F.regexp_extract(c, "\\A[^\\s]*", 0)
    )


def is_integer_text(col) -> Column:
    """True when ``col`` is an optional sign and ASCII digits that fit a signed long."""
    return parse_integer(col).isNotNull()


def parse_integer(col) -> Column:
    """Strictly parse a signed 64-bit integer; NULL for anything else.

    Leading zeros and a leading ``+`` are accepted; spaces, decimals,
    exponents, hex, grouping commas and non-ASCII digits are not.
    """
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def utf8_length(col) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(col))


def utf16_length(col) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(_col(col), "UTF-16BE")) / 2).cast("int")


def extract_field(df, col: str, separator: str | None, index: int, out: str = "field"):
    """Add field ``index`` of ``col`` as ``out``: split on ``separator``, or on
    runs of ASCII whitespace when ``separator`` is None (first field of a
    whitespace-only line is NULL)."""
    if separator is None:
        if index == 0:
            return df.withColumn(out, first_token(col))
        return df.withColumn(out, F.get(split_tokens(col, "ws_plus"), index))
    return df.withColumn(out, field(col, separator, index))


def filter_integers(df, col: str, out: str = "number", on_error: str = "drop"):
    """Rows whose ``col`` is a strict 64-bit integer, parsed into ``out``.

    ``on_error="drop"`` leaves other rows out; ``"fail"`` makes the job fail
    on the first such row, for inputs that must be clean.
    """
    parsed = df.withColumn(out, parse_integer(col))
    if on_error == "drop":
        return parsed.where(F.col(out).isNotNull())
    if on_error == "fail":
        return parsed.withColumn(
            out,
            F.when(F.col(out).isNotNull(), F.col(out)).otherwise(
                F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce(F.col(col), F.lit("NULL"))))
            ).cast("bigint"),
        )
    raise ValueError("on_error must be 'drop' or 'fail'")
