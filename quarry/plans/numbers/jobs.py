"""Numeric text-line jobs.

A line is trimmed of characters up to U+0020 at both ends and split on
commas with trailing empty fields dropped; it needs four fields and an
integer (64-bit) third field ``value`` to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import (
    value_extra_is_integer, value_is_valid, value_reason, value_record_is_valid, value_records)
from quarry.operators.aggregates import min_max, partition_profile as profile_partitions
from quarry.operators.ranking import global_positions, top_n
from quarry.session import shared_dir
from quarry.sources.files import read_table

LINE_COLUMNS = ["src_file", "line_no", "line"]


def value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_lines", LINE_COLUMNS, spread_scan=True)


def valid_values(lines: DataFrame) -> DataFrame:
    """Lines with four fields and an integer value, with ``trimmed`` and the
    four fields (id, ref and extra may be null)."""
    return value_records(lines.where(value_is_valid("line")), lines.columns, with_trimmed=True)


def top_five_values(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest values, ranked, duplicates kept."""
    values = valid_values(value_lines(spark, data_dir)).select("value")
    return top_n(values, [F.desc("value")], n).select("rank", "value")


def merged_file_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values numbered 1..n ascending, across files, without gathering
    them in one partition (ties ordered by file and line)."""
    values = valid_values(value_lines(spark, data_dir)).select("src_file", "line_no", "value")
    ranked = global_positions(values, ["value", "src_file", "line_no"], out="rank")
    return ranked.select("rank", "value")


def value_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest value and the count of valid lines."""
    return min_max(valid_values(value_lines(spark, data_dir)), "value")


def descending_pair_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ordered by value, then extra, both descending, with the trimmed
    line; native numeric ordering, so extreme values sort correctly."""
    lines = value_lines(spark, data_dir).where(value_extra_is_integer("line"))
    rows = valid_values(lines).select("src_file", "line_no", "value", "extra",
                                      F.col("trimmed").alias("line"))
    ranked = global_positions(rows, [F.desc("value"), F.desc("extra"), "src_file", "line_no"])
    return ranked.select("position", "value", "extra", "line")


def parsed_value_records(lines: DataFrame) -> DataFrame:
    """Lines of four integers as (src_file, line_no, id, ref, value, extra)."""
    return value_records(lines.where(value_record_is_valid("line")), ["src_file", "line_no"])


def value_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not four integers, with the first reason:
    ``fields``, ``value`` or ``number`` (another field not an integer)."""
    bad = lines.where(~value_record_is_valid("line"))
    return (bad.select("src_file", "line_no", "line", value_reason("line").alias("reason"))
            .where(F.col("reason") != "blank"))


def value_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into four BIGINT fields, writing records and the
    quarantine of bad non-blank lines to the shared folder; blank lines are
    dropped silently."""
    lines = value_lines(spark, data_dir)
    base = shared_dir(spark, "tables", "value_lines")
    value_quarantine(lines).write.mode("overwrite").parquet(f"{base}/quarantine")
    parsed_value_records(lines).write.mode("overwrite").parquet(f"{base}/records")
    return spark.read.parquet(f"{base}/records")


def value_scaled_by_ten(spark: SparkSession, data_dir: str, divisor: float = 10.0) -> DataFrame:
    """Each valid value as DOUBLE divided by ``divisor``."""
    values = valid_values(value_lines(spark, data_dir))
    return values.select("src_file", "line_no",
                         (F.col("value").cast("double") / F.lit(float(divisor))).alias("scaled"))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, minimum and maximum value in each non-empty partition of the
    parsed values, to spot skewed layouts."""
    lines = read_table(spark, data_dir, "value_lines", LINE_COLUMNS)  # in the layout it is stored in
    return profile_partitions(valid_values(lines), "value")
