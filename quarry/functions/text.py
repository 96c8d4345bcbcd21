"""String handling that matches the line formats of the ingested files.

Spark's ``split`` is regex based and keeps trailing empty strings, and its
``trim`` only removes spaces; these helpers give the literal-delimiter,
drop-trailing-empties and control-character-trim behaviour the record
formats need.  Anchors use ``\\z`` because Java's ``$`` also matches before a
final line terminator such as ``\\r``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: what counts as blank padding around a line.
CONTROL_OR_SPACE = r"[\x00-\x20]"

INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(text: str) -> str:
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'")
               .replace("\r", "\\r").replace("\n", "\\n").replace("\t", "\\t"))
    return f"'{escaped}'"


def strip_trailing(c: Column | str, chars: str) -> Column:
    """Remove any run of the given characters from the end."""
    if isinstance(c, str):
        return F.expr(f"TRIM(TRAILING {_sql_literal(chars)} FROM `{c}`)")
    return F.regexp_replace(c, f"[{re.escape(chars)}]+\\z", "")


# Every character from U+0000 to U+0020, as a trim set.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_control(c: Column | str) -> Column:
    """Trim characters up to U+0020 (spaces, tabs, CR, ...) at both ends."""
    return F.btrim(col_of(c), F.lit(CONTROL_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text holds only characters up to U+0020."""
    return col_of(c).rlike(rf"^{CONTROL_OR_SPACE}*\z")


def split_keep_all(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping every piece (empty ones too)."""
    return F.split(col_of(c), re.escape(delimiter), -1)


def split_drop_trailing(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty pieces.

    Text made only of delimiters, or empty text, gives an empty array.
    """
    esc = re.escape(delimiter)
    stripped = (F.rtrim(col_of(c), F.lit(delimiter)) if len(delimiter) == 1
                else F.regexp_replace(col_of(c), f"(?:{esc})+\\z", ""))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1))


def is_integer_text(c: Column | str) -> Column:
    """Optionally signed decimal digits, nothing else."""
    return col_of(c).rlike(INTEGER_RE)


def is_decimal_text(c: Column | str) -> Column:
    """Optional sign, digits, optional fraction."""
    return col_of(c).rlike(DECIMAL_RE)


def int64_or_null(c: Column | str) -> Column:
    """The text as BIGINT when it is an integer within 64 bits, else null."""
    c = col_of(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def int32_or_null(c: Column | str) -> Column:
    """The text as INT when it is an integer within 32 bits, else null."""
    c = col_of(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def date_time_ntz(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into TIMESTAMP_NTZ, null if invalid.

    Built from the parts so the result never depends on the session zone.
    """
    c = col_of(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(DATE_TIME_RE),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                 part(12, 2), part(15, 2), part(18, 2)))


def date_time_instant(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text read as UTC into an instant
    (TIMESTAMP), null if invalid; event-time watermarks need instants."""
    c = col_of(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(DATE_TIME_RE),
        F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                             part(18, 2), F.lit("UTC")))
