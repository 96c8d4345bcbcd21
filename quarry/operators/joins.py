"""Many-to-one lookups that keep the large side in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast only a lookup side measured below this many bytes.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Exact in-memory-ish size of a (small) lookup side, measured with one
    aggregate: 8 bytes per fixed-width value, string and binary lengths, and
    a per-row overhead."""
    exprs = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            exprs.append(F.coalesce(F.octet_length(field.name), F.lit(0)) + 8)
        elif isinstance(field.dataType, T.ArrayType):
            exprs.append(F.coalesce(F.octet_length(F.to_json(F.col(field.name))), F.lit(0)) + 8)
        else:
            exprs.append(F.lit(8))
    total = exprs[0]
    for e in exprs[1:]:
        total = total + e
    value = df.agg(F.sum(total.cast("long"))).first()[0]
    return int(value or 0)


def lookup_join(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join a large table to a lookup table unique on ``keys``.

    The lookup side is broadcast only after measuring it below
    ``broadcast_limit`` bytes; a larger one falls back to a shuffled join,
    which still never multiplies rows because the keys are unique.
    """
    if estimated_bytes(small) <= broadcast_limit:
        small = F.broadcast(small)
    return large.join(small, list(keys), how)


def strict_lookup_join(large: DataFrame, small: DataFrame, keys: Sequence[str],
                       on_missing: str = "error",
                       broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Many-to-one lookup with a policy for keys absent from ``small``:
    ``null`` keeps the row with null lookup columns, ``drop`` removes it,
    ``error`` fails the job.

    The error is raised from a filter over a match marker, so it fires even
    when the caller only counts rows (a projection could be pruned away).
    """
    if on_missing not in ("null", "drop", "error"):
        raise ValueError("on_missing must be 'null', 'drop' or 'error'")
    if on_missing == "drop":
        return lookup_join(large, small, keys, "inner", broadcast_limit)
    marked = small.withColumn("_matched", F.lit(True))
    joined = lookup_join(large, marked, keys, "left", broadcast_limit)
    if on_missing == "error":
        missing = F.concat(F.lit("lookup key not found: "),
                           F.to_json(F.struct(*[F.col(k) for k in keys])))
        joined = joined.where(F.coalesce(F.col("_matched"), F.raise_error(missing).cast("boolean")))
    return joined.drop("_matched")


def missing_keys_report(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Keys of ``large`` absent from ``small``, with how many rows carry each.
    Rows are counted first, so a frequent key joins as one row."""
    return (large.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .join(small.select(key), key, "left_anti"))
