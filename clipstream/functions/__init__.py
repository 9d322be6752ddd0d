"""Column expressions: text-to-number and text-to-time conversion, CSV field
splitting, rendering of result lines and seeded random values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from clipstream.functions.columns import (
    INTEGER_TEXT,
    PUBLISH_TIME_FORMAT,
    bracket_line,
    csv_fields,
    epoch_ms,
    epoch_ms_from_text,
    labelled_line,
    split_header,
    strict_int,
    strict_long,
    strip_line_marks,
    utc_date,
    utc_floor,
)
from clipstream.functions.random import seeded_full_int, seeded_uniform_int

__all__ = [
    "INTEGER_TEXT",
    "PUBLISH_TIME_FORMAT",
    "bracket_line",
    "csv_fields",
    "epoch_ms",
    "epoch_ms_from_text",
    "labelled_line",
    "seeded_full_int",
    "seeded_uniform_int",
    "split_header",
    "strict_int",
    "strict_long",
    "strip_line_marks",
    "utc_date",
    "utc_floor",
]
