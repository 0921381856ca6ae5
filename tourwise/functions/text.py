"""Text repair expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One well-formed UTF-8 character, written over the upper-case hex form of the bytes
# (RFC 3629: no overlong forms, no surrogates, nothing above U+10FFFF).
_CONT = "[89AB][0-9A-F]"
_UTF8_CHAR_HEX = "|".join([
    "[0-7][0-9A-F]",
    f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
    f"E0[AB][0-9A-F]{_CONT}",
    f"E[1-9A-CEF]{_CONT}{_CONT}",
    f"ED[89][0-9A-F]{_CONT}",
    f"F0[9AB][0-9A-F]{_CONT}{_CONT}",
    f"F[1-3]{_CONT}{_CONT}{_CONT}",
    f"F48[0-9A-F]{_CONT}{_CONT}",
])
# Walk the hex pairs from the start: keep a well-formed character, drop any other single byte.
_DROP_INVALID = rf"\G(?:({_UTF8_CHAR_HEX})|[0-9A-F]{{2}})"


def decode_utf8_lenient(c: Column) -> Column:
    """Bytes to text as UTF-8, removing every byte that is not part of a valid sequence.

    Valid input is a plain cast. Only invalid values take the byte walk, which keeps every
    valid character, a genuine U+FFFD included. Text input is passed through.
    """
    as_bytes = c.cast("binary")
    repaired = F.unhex(F.regexp_replace(F.hex(as_bytes), _DROP_INVALID, "$1")).cast("string")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.is_valid_utf8(as_bytes), as_bytes.cast("string"))
            .otherwise(repaired))


def trim_spaces(c: Column) -> Column:
    """Remove surrounding spaces (spaces only; tabs are kept)."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """NULL for ``''``; the value otherwise."""
    return F.nullif(c, F.lit(""))


def trimmed_or_null(c: Column) -> Column:
    """Trimmed text, NULL when that is blank."""
    return blank_to_null(trim_spaces(c))
