"""Parsers for the three raw line formats, as column expressions.

Each format has three parts:

* ``*_is_valid``: one anchored regex over the whole line plus range checks
  on fields cut out with ``substring_index``.  It references only the line,
  so when a filter on it is pushed towards the scan nothing expensive is
  copied into the pushed condition.
* ``*_fields``: the typed fields, from a single split, applied after the
  filter (or to every line when writing records and quarantine together).
* ``*_reason``: the first rule a bad line breaks, for quarantines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import (
    col_of, int32_or_null, int64_or_null, is_blank, is_decimal_text, split_drop_trailing,
    split_keep_all, strip_trailing, trim_control)

# ---------------------------------------------------------------- access log
# ip#client#user#time#METHOD URL PROTOCOL#code#bytes
ACCESS_TEXT_FIELDS = ["ip", "client_id", "user_id", "date_time"]
ACCESS_RECORD_FIELDS = ["ip", "client_id", "user_id", "date_time", "method", "url",
                        "protocol", "response_code", "bytes"]
# Seven '#'-fields; the fifth holds exactly two spaces; the last two are integers.
ACCESS_LINE_RE = r"^[^#]*#[^#]*#[^#]*#[^#]*#[^ #]* [^ #]* [^ #]*#[+-]?[0-9]+#[+-]?[0-9]+\z"
# The same shape with numbers short enough to be in range by their digits
# alone (code below 10^9, bytes unsigned below 10^18): almost every line.
ACCESS_LINE_FAST_RE = (r"^[^#]*#[^#]*#[^#]*#[^#]*#[^ #]* [^ #]* [^ #]*"
                       r"#[+-]?0*[0-9]{1,9}#\+?0*[0-9]{1,18}\z")


def access_clean(line: Column | str = "line") -> Column:
    """The line without trailing carriage returns and spaces."""
    return strip_trailing(line, "\r ")


def access_is_valid(line: Column | str = "line") -> Column:
    """One regex proves most lines valid; long numbers get range checks."""
    clean = access_clean(line)
    code = F.substring_index(F.substring_index(clean, "#", -2), "#", 1)
    nbytes = F.substring_index(clean, "#", -1)
    checked = (F.coalesce(clean.rlike(ACCESS_LINE_RE), F.lit(False))
               & code.try_cast("int").isNotNull()
               & F.coalesce(nbytes.try_cast("bigint") >= 0, F.lit(False)))
    return F.coalesce(clean.rlike(ACCESS_LINE_FAST_RE), F.lit(False)) | checked


def _split_access(lines: DataFrame, line: str) -> DataFrame:
    """Stage the '#'-split and the request split as columns of their own, so
    every field reads them instead of repeating the split."""
    parts = split_keep_all(access_clean(line), "#")
    staged = lines.select("*", parts.alias("_f"))
    return staged.select("*", split_keep_all(F.get("_f", 4), " ").alias("_r"))


def access_fields() -> list[Column]:
    """The nine record fields, read from the staged splits."""
    out = [F.get("_f", i).alias(n) for i, n in enumerate(ACCESS_TEXT_FIELDS)]
    out += [F.get("_r", 0).alias("method"), F.get("_r", 1).alias("url"),
            F.get("_r", 2).alias("protocol"),
            int32_or_null(F.get("_f", 5)).alias("response_code"),
            int64_or_null(F.get("_f", 6)).alias("bytes")]
    return out


def access_reason(line: Column | str = "line") -> Column:
    """blank, fields (not seven '#'-fields), request (not three
    space-separated parts) or number (code not a 32-bit integer, bytes not a
    non-negative 64-bit integer); null for a valid line."""
    clean = access_clean(line)
    parts = split_keep_all(clean, "#")
    request = split_keep_all(F.get(parts, 4), " ")
    return (F.when(access_is_valid(line), F.lit(None).cast("string"))
            .when(F.coalesce(is_blank(clean), F.lit(True)), F.lit("blank"))
            .when(F.size(parts) != 7, F.lit("fields"))
            .when(F.size(request) != 3, F.lit("request"))
            .otherwise(F.lit("number")))


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with the nine fields (null when invalid) and ``reason``."""
    staged = _split_access(lines.select("*", access_reason(line_col).alias("reason")), line_col)
    valid = F.col("reason").isNull()
    named = [F.when(valid, f).alias(n) for f, n in zip(access_fields(), ACCESS_RECORD_FIELDS)]
    return staged.select(*lines.columns, *named, "reason")


def access_records(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Records of the valid lines only, with the ``keep`` columns first."""
    staged = _split_access(lines.where(access_is_valid(line_col)), line_col)
    return staged.select(*keep, *access_fields())


# ------------------------------------------------------- connection records
CONN_NUMERIC_FIELDS = [
    "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot", "failed_logins",
    "logged_in", "root_shell", "file_creations", "count", "srv_count", "serror_rate",
    "rerror_rate", "same_srv_rate", "diff_srv_rate", "dst_host_count", "dst_host_srv_count"]
CONN_CATEGORICAL_FIELDS = ["protocol", "service", "state"]
CONN_FIELD_COUNT = 23
# Feature order of the 19 numbers: duration, then the 18 above.
CONN_VECTOR_FIELDS = ["duration", *CONN_NUMERIC_FIELDS]
# number, three non-empty categories, 18 numbers, non-empty label, trailing commas.
# No part can end in two places, so possessive quantifiers match the same lines
# without keeping places to return to.
_FIELD = r"[+-]?+[0-9]++(?:\.[0-9]++)?+,"
CONN_LINE_RE = rf"^{_FIELD}[^,]++,[^,]++,[^,]++,(?:{_FIELD}){{18}}+[^,]++,*+\z"
# The same for Arrow, which never returns to earlier places.
_CONN_BYTES_RE = re.sub(r"(?<=[*+?}])\+", "", CONN_LINE_RE)


def connection_is_valid(line: Column | str = "line") -> Column:
    return F.coalesce(col_of(line).rlike(CONN_LINE_RE), F.lit(False))


def connection_fields() -> list[Column]:
    """duration, protocol, service, state, the 18 numbers and label, read
    from the staged split ``_f``."""
    # try_cast: a pushed-down predicate may reach these before the validity
    # filter, and ANSI casts would fail on a header or a '?' field.
    out = [F.get("_f", 0).try_cast("double").alias("duration"),
           F.get("_f", 1).alias("protocol"), F.get("_f", 2).alias("service"),
           F.get("_f", 3).alias("state")]
    out += [F.get("_f", 4 + j).try_cast("double").alias(n)
            for j, n in enumerate(CONN_NUMERIC_FIELDS)]
    out += [F.get("_f", 22).alias("label")]
    return out


def connection_reason(line: Column | str = "line") -> Column:
    """blank, header (first field ``duration``), fields (not 23 fields once
    trailing empty ones are dropped), number (field 1 or 5-22 not a decimal
    number) or category (field 2-4 or 23 empty); null for a valid line."""
    parts = split_drop_trailing(line, ",")
    numbers_ok = F.lit(True)
    for i in [0, *range(4, 22)]:
        numbers_ok = numbers_ok & F.coalesce(is_decimal_text(F.get(parts, i)), F.lit(False))
    return (F.when(connection_is_valid(line), F.lit(None).cast("string"))
            .when(F.coalesce(is_blank(line), F.lit(True)), F.lit("blank"))
            .when(F.get(parts, 0) == "duration", F.lit("header"))
            .when(F.size(parts) != CONN_FIELD_COUNT, F.lit("fields"))
            .when(~numbers_ok, F.lit("number"))
            .otherwise(F.lit("category")))


def parse_connection_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with typed fields (null when invalid) and ``reason``."""
    staged = lines.select("*", connection_reason(line_col).alias("reason"),
                          split_drop_trailing(line_col, ",").alias("_f"))
    valid = F.col("reason").isNull()
    names = ["duration", *CONN_CATEGORICAL_FIELDS, *CONN_NUMERIC_FIELDS, "label"]
    named = [F.when(valid, f).alias(n) for f, n in zip(connection_fields(), names)]
    return staged.select(*lines.columns, *named, "reason")


def connection_records(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Typed records of the valid lines, with the ``keep`` columns first.

    Tasks check and parse batches of lines.  Unlike a filter, this stays behind
    a shuffle that spreads the lines, so the few tasks that scan a large file
    don't check them all.
    """
    numbers = [0, *range(4, 22)]
    fields = ["duration", *CONN_CATEGORICAL_FIELDS, *CONN_NUMERIC_FIELDS, "label"]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # As bytes, since a field may hold any characters.
            batch = batch.filter(pc.match_substring_regex(batch.column(len(keep)).cast(pa.binary()), _CONN_BYTES_RE))
            rows = len(batch)
            if not rows:
                continue
            pieces = pc.split_pattern(batch.column(len(keep)), ",")
            first = pieces.offsets.to_numpy()[:-1]
            typed = {i: pieces.values.take(pa.array(first + i)) for i in (1, 2, 3, 22)}
            parsed = _doubles(pieces.values.take(pa.array(np.concatenate([first + i for i in numbers]))))
            typed |= {i: parsed.slice(place * rows, rows) for place, i in enumerate(numbers)}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(typed[i] for i in range(CONN_FIELD_COUNT))], [*keep, *fields])

    texts = {*CONN_CATEGORICAL_FIELDS, "label"}
    schema = T.StructType([lines.schema[c] for c in keep] + [
        T.StructField(c, T.StringType() if c in texts else T.DoubleType()) for c in fields])
    return lines.select(*keep, F.col(line_col).alias("_line")).mapInArrow(parse, schema)


def _doubles(texts: pa.Array) -> pa.Array:
    """Decimal numbers as doubles.  Arrow refuses a plus sign and numbers out of range."""
    try:
        return texts.cast(pa.float64())
    except pa.ArrowInvalid:
        return pa.array([float(t) for t in texts.to_pylist()], pa.float64())


def numeric_vector(prefix: str = "") -> Column:
    """The 19 numeric connection fields as ARRAY<DOUBLE>."""
    return F.array(*[F.col(prefix + n) for n in CONN_VECTOR_FIELDS])


# ------------------------------------------------------- numeric text lines
VALUE_FIELDS = ["id", "ref", "value", "extra"]
_INT = r"[+-]?[0-9]+"
# Four fields once trailing empty ones are dropped, the third an integer.
VALUE_LINE_RE = rf"^[^,]*,[^,]*,{_INT},[^,]+,*\z"
# Four integer fields.
VALUE_RECORD_RE = rf"^{_INT},{_INT},{_INT},{_INT},*\z"
# Integers of at most 18 digits are within 64 bits by their length alone.
_SHORT_INT = r"[+-]?0*[0-9]{1,18}"
VALUE_LINE_FAST_RE = rf"^[^,]*,[^,]*,{_SHORT_INT},[^,]+,*\z"
VALUE_RECORD_FAST_RE = rf"^{_SHORT_INT},{_SHORT_INT},{_SHORT_INT},{_SHORT_INT},*\z"


def _nth_field(text: Column, n: int) -> Column:
    return F.substring_index(F.substring_index(text, ",", n), ",", -1)


def value_is_valid(line: Column | str = "line") -> Column:
    """Non-blank, four fields, third an integer within 64 bits."""
    t = trim_control(line)
    checked = (F.coalesce(t.rlike(VALUE_LINE_RE), F.lit(False))
               & _nth_field(t, 3).try_cast("bigint").isNotNull())
    return F.coalesce(t.rlike(VALUE_LINE_FAST_RE), F.lit(False)) | checked


def value_extra_is_integer(line: Column | str = "line") -> Column:
    """The fourth field is an integer within 64 bits (checked on the line)."""
    extra = _nth_field(trim_control(line), 4)
    return F.coalesce(extra.rlike(rf"^{_INT}\z") & extra.try_cast("bigint").isNotNull(),
                      F.lit(False))


def value_record_is_valid(line: Column | str = "line") -> Column:
    """Four integer fields, each within 64 bits."""
    t = trim_control(line)
    ok = F.coalesce(t.rlike(VALUE_RECORD_RE), F.lit(False))
    for n in range(1, 5):
        ok = ok & _nth_field(t, n).try_cast("bigint").isNotNull()
    return F.coalesce(t.rlike(VALUE_RECORD_FAST_RE), F.lit(False)) | ok


def value_records(lines: DataFrame, keep: list[str], line_col: str = "line",
                  with_trimmed: bool = False) -> DataFrame:
    """``keep`` columns, optionally the trimmed line, and the four fields as
    BIGINT (null when not an integer), from one staged split."""
    staged = lines.select(*keep, trim_control(line_col).alias("trimmed"))
    staged = staged.select("*", split_drop_trailing("trimmed", ",").alias("_f"))
    fields = [int64_or_null(F.get("_f", i)).alias(n) for i, n in enumerate(VALUE_FIELDS)]
    return staged.select(*keep, *(["trimmed"] if with_trimmed else []), *fields)


def value_reason(line: Column | str = "line") -> Column:
    """blank, fields (not four fields), value (third field not a 64-bit
    integer) or number (another field not one); null for a valid record."""
    t = trim_control(line)
    parts = split_drop_trailing(t, ",")
    return (F.when(value_record_is_valid(line), F.lit(None).cast("string"))
            .when(F.coalesce(t == "", F.lit(True)), F.lit("blank"))
            .when(F.size(parts) != 4, F.lit("fields"))
            .when(~value_is_valid(line), F.lit("value"))
            .otherwise(F.lit("number")))


__all__ = [
    "ACCESS_RECORD_FIELDS", "CONN_CATEGORICAL_FIELDS", "CONN_NUMERIC_FIELDS",
    "CONN_VECTOR_FIELDS", "VALUE_FIELDS", "access_fields", "access_is_valid",
    "access_reason", "access_records", "connection_fields", "connection_is_valid",
    "connection_reason", "connection_records", "numeric_vector", "parse_access_lines",
    "parse_connection_lines", "value_extra_is_integer", "value_is_valid", "value_reason",
    "value_record_is_valid",
    "value_records"]
