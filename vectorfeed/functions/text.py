"""Text helpers: decoding bytes, newline flattening, UTC timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8; each invalid sequence becomes U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def flatten_newlines(text: Column) -> Column:
    """Replace every line feed by one space; CR, tabs and all else stay (same length)."""
    return F.translate(text, "\n", " ")


def utf8_length(text: Column) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(text)


def utc_timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fraction]' in UTC, whatever the session time zone.

    The fraction of a second is shown only when it is not zero, without
    trailing zeros.
    """
    wall_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    base = F.date_format(wall_utc, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(micros == 0, base).otherwise(F.concat(base, F.lit("."), fraction))
