"""Per-row conversions used by the ingest jobs and the sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then decimal digits; no spaces, no exponent.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Publish times are read from their first 23 characters with this pattern, in
# UTC; whatever follows (a 'Z', an offset, more digits) is ignored.
PUBLISH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
PUBLISH_TIME_WIDTH = 23

BYTE_ORDER_MARK = "﻿"

# One CSV field after its comma: either a double-quoted field (quotes doubled inside) or a run
# of non-comma characters.  Possessive quantifiers keep long quoted fields
# from recursing in the regex engine.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Text to a 32-bit integer, or null unless it is sign-and-digits within range."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """Text to a 64-bit integer, or null unless it is sign-and-digits within range."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def epoch_ms_from_text(text: Column | str) -> Column:
    """Epoch milliseconds from the first 23 characters of a publish-time text, or null.

    The text is read as UTC whatever the session time zone: a zero offset is
    appended to the 23 characters before parsing.
    """
    head = F.substring(_col(text), 1, PUBLISH_TIME_WIDTH)
    return F.unix_millis(F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit(PUBLISH_TIME_FORMAT + "X")))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned period of ``seconds`` holding ``ts`` (an hour: 3600), as a timestamp.

    Computed on epoch seconds, so batch boundaries do not move with the
    session time zone.
    """
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(seconds)) * F.lit(seconds))


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column (sub-millisecond digits dropped)."""
    return F.unix_millis(_col(ts))


def strip_line_marks(line: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    line = _col(line)
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields, honouring double quotes.

    A quoted field loses its outer quotes and has doubled quotes undone; an
    unquoted field is kept as written.  Every field follows a comma once one is
    put before the line, so empty fields count wherever they stand.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?:[^"]++|"")*+"$'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def split_header(line: Column | str) -> Column:
    """Header names as written: the line split at every comma."""
    return F.split(_col(line), ",", -1)


def _plain(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def bracket_line(*cols: Column | str) -> Column:
    """Render values as ``[a, b, c]``; integers in plain decimal, nulls as ``null``."""
    parts = [_plain(_col(c)) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))


def labelled_line(label: str, *cols: Column | str) -> Column:
    """Render ``LABEL: [a, b]`` as printed by the changelog and aggregate taps."""
    return F.concat(F.lit(f"{label}: "), bracket_line(*cols))
