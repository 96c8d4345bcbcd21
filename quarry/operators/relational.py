"""Projection, column removal, deduplication and keyed lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select and rename columns.  A mapping is ``{output_name: input_name}``
    in output order; a sequence keeps names.  Rows are never dropped."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.select(*columns)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove named columns, keeping every row and the order of the rest."""
    return df.drop(*names)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows repeated in every column (nulls compare equal)."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` and then by the
    remaining columns, so the survivor is always the same row.

    Written as ``max(struct(order..., rest...))`` per key.  Spark sorts each
    map task's rows by key for it and reduces them before the shuffle, so a
    key holding a third of all rows arrives as one row per map task.  Nulls in ``order`` rank lowest.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def lookup_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Every row whose ``column`` equals ``value``; the predicate reaches the
    parquet scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(value))


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Distinct rows that ``newer`` has more or less often than ``older``, with
    ``change`` (``added`` or ``removed``) and the number of ``copies``.

    Both have the same columns.  Nulls equal nulls.  Each row counts once for
    the newer side and once against it for the older one, so one aggregate
    does it, and rows repeated very often are summed before they move.
    """
    columns = newer.columns
    signed = newer.withColumn("_more", F.lit(1)).unionByName(older.withColumn("_more", F.lit(-1)))
    return (signed.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
            .select(*columns, F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("_more").alias("copies")))
