"""Text, byte and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_ascii_digits(c: str | Column, mask: str = "*") -> Column:
    """Replace each ASCII digit 0-9 with ``mask``; other characters stay.

    Non-ASCII digits (Arabic-Indic and the like) are kept on purpose, which is
    why this is a regex over ``[0-9]`` and not Spark's ``mask``.  Masking keeps
    the length in characters and is idempotent.
    """
    return F.regexp_replace(_col(c), "[0-9]", mask)


def space_tokens(c: str | Column) -> Column:
    """Lower-case a line and split it at each single space U+0020.

    Lower-casing uses Unicode's default full mapping without locale rules
    (a final capital sigma becomes final sigma, dotted capital I becomes i
    plus a combining dot).  Empty tokens before leading or inner spaces are
    kept, trailing empty tokens are dropped, an empty line gives one empty
    token and a line of only spaces gives none.  Tabs, newlines and
    punctuation stay inside tokens.  Null gives null.
    """
    low = F.lower(_col(c))
    # Only U+0020 is trimmed: rtrim's default trim character is the space.
    body = F.rtrim(low)
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def long_to_bytes(c: str | Column) -> Column:
    """A BIGINT as eight bytes, big-endian two's complement (1 -> 00..01)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))


def bytes_to_long(c: str | Column) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    # A negative target base makes conv read the 64 bits as signed.
    return F.conv(F.hex(_col(c)), 16, -10).cast("bigint")


def format_utc(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as wall-clock text in UTC, whatever the session zone."""
    wall_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall_utc, pattern)
