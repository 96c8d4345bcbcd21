"""Keyed and global aggregates, including the skew-safe two-phase forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salt_column(row_id: Sequence[str], salts: int) -> Column:
    """A salt in ``[0, salts)`` from a hash of columns that identify the row.

    Hashing the row identity, not the key, is what spreads one hot key over
    many reducers.
    """
    return F.pmod(F.xxhash64(*row_id), F.lit(salts)).cast("int")


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str,
               out: str = "total") -> DataFrame:
    """Sum per key.  Spark's partial aggregation already combines map-side."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def salted_sum(df: DataFrame, key: str, values: dict[str, Column], row_id: Sequence[str],
               salts: int = 10) -> DataFrame:
    """Two-phase aggregation for a skewed key.

    Phase one groups by ``(key, salt)`` so a hot key's rows are spread over
    ``salts`` reducers; phase two merges the at most ``salts`` partial rows
    per key.  The salt is a separate column, so keys keep any character.
    ``values`` maps output names to additive aggregate expressions (sum or
    count); phase two sums them.
    """
    salted = df.select(key, *[F.col(c) for c in df.columns if c != key],
                       salt_column(row_id, salts).alias("_salt"))
    partial = salted.groupBy(key, "_salt").agg(*[e.alias(n) for n, e in values.items()])
    return partial.groupBy(key).agg(*[F.sum(n).alias(n) for n in values])


def min_max(df: DataFrame, value: str) -> DataFrame:
    """One row: ``max_value``, ``min_value`` and ``n``; nulls and 0 when empty."""
    return df.agg(F.max(value).alias("max_value"), F.min(value).alias("min_value"),
                  F.count(value).alias("n"))


def value_counts(df: DataFrame, column: str, out: str = "count") -> DataFrame:
    """Frequency of each value (exact text), most frequent first when sorted
    by ``(desc(out), column)``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(out))


def frequent_keys(df: DataFrame, key: str, threshold: int, out: str = "count") -> DataFrame:
    """Keys seen strictly more than ``threshold`` times."""
    return value_counts(df, key, out).where(F.col(out) > threshold)


def collect_by_key(df: DataFrame, key: str, value: str, row_id: Sequence[str],
                   salts: int = 16) -> DataFrame:
    """All values per key as a sorted array, duplicates kept.

    The lists are first built per ``(key, salt)`` so a hot key is gathered by
    many tasks in parallel, then concatenated and sorted once per key.
    """
    partial = (df.select(key, value, salt_column(row_id, salts).alias("_salt"))
               .groupBy(key, "_salt").agg(F.collect_list(value).alias("_part")))
    merged = partial.groupBy(key).agg(F.flatten(F.collect_list("_part")).alias("items"))
    return merged.select(key, F.sort_array("items").alias("items"),
                         F.size("items").cast("bigint").alias("n"))


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Skew report: rows, minimum and maximum of ``value`` per non-empty
    partition, as laid out by the input plan."""
    return (df.select(F.spark_partition_id().alias("partition_id"), value)
            .groupBy("partition_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(value).alias("min_value"),
                 F.max(value).alias("max_value")))
