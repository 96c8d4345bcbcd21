"""Sorting, numbering and top-k.

``global_positions`` numbers every row 1..n in a total order without moving
the data to one partition: a range-partitioned sort, a per-partition row
index, and offsets from the small table of partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import lookup_join

# monotonically_increasing_id() puts the partition id above bit 33.
_ROW_BITS = 33


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def global_positions(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                     checkpoint: bool = True) -> DataFrame:
    """Add ``out`` = 1..n following ``order``; ``order`` should be a total
    order (add identifying columns as tie-breakers).

    The sort range-partitions on the whole order key, so a value shared by a
    third of all rows is still split across partitions by its tie-breakers.
    The sorted rows are checkpointed to the shared checkpoint folder so that
    sizes and numbering read the same layout even if executors are lost.
    """
    sorted_df = df.orderBy(*_cols(order)).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        sorted_df = sorted_df.checkpoint(eager=True)
    with_part = sorted_df.select("*", F.shiftright("_mid", _ROW_BITS).alias("_pid"))
    sizes = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the prefix sum runs in one task.
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    numbered = with_part.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft("_pid", _ROW_BITS)
    return numbered.select(*df.columns, (F.col("_off") + local + 1).alias(out))


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` up
    to and with this one; ``order`` must be unique in a group.

    Rows are range-partitioned by group and order and summed within their
    partition, so a large group is spread over tasks.  What comes before a
    partition is added from a table of one row per partition and group.
    """
    rows = (df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id())
            .checkpoint())
    keys = ["_pid", *group]
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    own = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order))
    return (lookup_join(rows.withColumn(out, own), before, keys, "inner")
            .select(*df.columns, (F.col(out) + F.col("_before")).alias(out)))


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` numbered 1..n.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top n, so only n rows per task ever move.
    """
    head = df.orderBy(*_cols(order)).limit(n)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int,
                    out: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, numbered 1..n.

    A ``row_number() <= n`` filter plans as WindowGroupLimit, which trims
    each group to n rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(out, F.row_number().over(w).cast("int"))
            .where(F.col(out) <= n))
