"""String expressions with the semantics the event feeds were written with.

All of these are built-in column expressions, so they stay in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (controls and space), stripped by a classic trim().
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_SIGNED_DIGITS = r"^-?[0-9]+\z"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(s: str | Column) -> Column:
    """Strip every character up to U+0020 from both ends.

    Spark's ``trim`` removes only spaces, so tabs and CR would survive it.
    """
    return F.regexp_replace(_c(s), _EDGE_CONTROLS, "")


def split_tokens(s: str | Column, separator: str = " ", regex: bool = False) -> Column:
    """Pieces between separators, trailing empty pieces dropped.

    Leading and inner empty pieces are kept; the empty string gives one empty
    piece; a string made only of separators gives none.  ``separator`` is a
    literal unless ``regex`` is true.
    """
    pattern = separator if regex else re.escape(separator)
    col = _c(s)
    # \z, not $: Java's $ also matches before a final line terminator.
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    pieces = F.split(stripped, pattern, -1)
    return (
        F.when(col.isNull(), F.lit(None))
        .when((stripped == "") & (col != ""), F.array().cast("array<string>"))
        .otherwise(pieces)
    )


def strict_long(s: str | Column) -> Column:
    """Decimal text (optional minus, ASCII digits) as BIGINT, else null.

    Values outside the 64-bit range give null rather than wrapping.
    """
    col = _c(s)
    return F.when(col.rlike(_SIGNED_DIGITS), col.try_cast("bigint"))


def strict_int(s: str | Column) -> Column:
    """Decimal text as INT, else null (also on 32-bit overflow)."""
    col = _c(s)
    return F.when(col.rlike(_SIGNED_DIGITS), col.try_cast("int"))


def utf8(b: str | Column) -> Column:
    """Bytes decoded as UTF-8 text."""
    return F.decode(_c(b), "UTF-8")
