"""Shards in Hilbert-curve order.

Several metadata columns are quantised and each row is placed on a Hilbert
curve through the grid they span.  Rows close on the curve are close in every
column, so files cut from the sorted rows have narrow ranges in all of them,
and a filter on any column skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import stored, unused_name
from quarry.operators.ranking import global_positions, running_total
from quarry.session import fresh_dir

BITS = 6                # 64 levels per column
RUN_BYTES = 128 << 20   # of a shard, sorted and written by one task; one row at least
KEY = np.dtype([("curve", np.int64), ("known", np.int8), ("id", np.int64)])


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid points, one row of ``levels``
    (0 to 2**bits - 1) each."""
    axes = [levels[:, i].astype(np.int64) for i in range(levels.shape[1])]
    # Undo the reflections and exchanges of axes from the coarsest cell down.
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i, axis in enumerate(axes):
            inside = (axis & bit) > 0
            swapped = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
        bit >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip, bit = np.zeros_like(axes[0]), 1 << (bits - 1)
    while bit > 1:
        flip = np.where(axes[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    index = np.zeros_like(axes[0])
    for place in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> place & 1)
    return index


def _number(rows: DataFrame, name: str) -> Column:
    """A column as a number in the same order: for text, the characters after
    the beginning that all values share."""
    if rows.schema[name].dataType.simpleString() != "string":
        return F.col(name).cast("double")
    low, high = rows.agg(F.min(name), F.max(name)).first()
    low, high = (low or "").encode(), (high or "").encode()
    common = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    part = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), common + 1, F.lit(6))), 12, "0")
    return F.conv(part, 16, 10).cast("double")


def on_curve(rows: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> Column:
    """Curve index of each row.  A column is cut at its own quantiles, so that
    skewed values use the whole grid; null comes first."""
    numbers = [_number(rows, name) for name in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(n, shares, 1000) for n in numbers]).first()
    cuts = [np.array(c or [], float) for c in cuts]

    def place(columns: pa.Array) -> pa.Array:
        levels = []
        for own, edges in zip(columns.flatten(), cuts):
            values = own.to_numpy(zero_copy_only=False).astype(float)
            levels.append(np.where(np.isnan(values), 0, np.searchsorted(edges, values, "right")))
        return pa.array(hilbert_index(np.stack(levels, axis=1), bits))

    return F.arrow_udf(place, "bigint").asNondeterministic()(
        F.struct(*[n.alias(f"d{i}") for i, n in enumerate(numbers)]))


def _keys(curve: pa.Array, ids: pa.Array) -> np.ndarray:
    """Places in the order of the shards: by curve index, then id, null first."""
    keys = np.zeros(len(curve), KEY)
    keys["curve"] = curve.to_numpy(zero_copy_only=False)
    keys["known"] = ids.is_valid().to_numpy(zero_copy_only=False)
    keys["id"] = ids.fill_null(0).to_numpy(zero_copy_only=False)
    return keys


def write_shards(documents: DataFrame, dimensions: Sequence[str], shards: int = 24) -> DataFrame:
    """Write ``documents`` as a table partitioned by ``shard`` and return it.

    Rows are sorted by curve index, then ``doc_id``, and cut into ``shards``
    runs whose row counts differ by one at most.  ``slot`` numbers the rows of
    a shard from 0.  All columns are kept; existing ones named ``shard``,
    ``slot`` or ``curve`` are replaced.  Rows that agree in curve index and
    ``doc_id`` stay in one shard; only such repeated rows can make counts
    differ by more.  An empty table gives an empty one.

    Each shard is cut into runs of about ``RUN_BYTES``, however its long texts
    lie.  The driver and each task hold 29 bytes a run.
    """
    spark = documents.sparkSession
    documents = documents.drop("shard", "slot", "curve")
    placed = documents.withColumn("curve", on_curve(documents, dimensions))
    size = F.lit(8 * len(documents.columns)).cast("bigint")
    for field in documents.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    slim = stored(placed.select("curve", F.col("doc_id").cast("bigint"), size.alias("size")), "curve-places")
    count = slim.count()
    ranked = global_positions(slim, ["curve", "doc_id"], "place").withColumn(
        "shard", F.floor((F.col("place") - 1) * shards / F.lit(max(count, 1))).cast("int"))
    cut = running_total(ranked, ["shard"], ["place"], "size", "up_to")
    runs = (cut.groupBy("shard", F.floor(F.col("up_to") / RUN_BYTES).alias("run"))
            .agg(F.min("place").alias("place"), F.min(F.struct("curve", "doc_id")).alias("key"))
            .orderBy("place").select("shard", "key.*").toArrow().combine_chunks())
    first_keys = spark.sparkContext.broadcast(
        _keys(*[pa.concat_arrays(runs.column(name).chunks or [pa.array([], pa.int64())])
                for name in ("curve", "doc_id")]))

    def find(key: pa.Array) -> np.ndarray:
        """The run of each row: the last one that begins at or before it."""
        return np.maximum(np.searchsorted(first_keys.value, _keys(*key.flatten()), "right") - 1, 0)

    key = F.struct("curve", F.col("doc_id").cast("bigint"))
    run_of = F.arrow_udf(lambda key: pa.array(find(key)), "bigint").asNondeterministic()
    counted = slim.select(run_of(key).alias("run")).groupBy("run").count().toArrow()
    rows = np.zeros(max(runs.num_rows, 1), np.int64)
    rows[counted.column("run").to_numpy()] = counted.column("count").to_numpy()
    before = np.cumsum(rows) - rows
    shard = runs.column("shard").to_numpy() if runs.num_rows else np.zeros(1, np.int32)
    _, first, own = np.unique(shard, return_index=True, return_inverse=True)
    places = spark.sparkContext.broadcast((shard, before - before[first][own]))

    def locate(key: pa.Array) -> pa.Array:
        run = find(key)
        shard, start = places.value
        return pa.StructArray.from_arrays([pa.array(run), pa.array(shard[run]), pa.array(start[run])],
                                          ["run", "shard", "start"])

    at = unused_name(placed, "at")
    located = placed.withColumn(
        at, F.arrow_udf(locate, "struct<run:bigint,shard:int,start:bigint>").asNondeterministic()(key))
    # Each run is a partition of its own, so its rows are numbered as they pass.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    path = fresh_dir(spark, "shards")
    (located.repartitionById(max(runs.num_rows, 1), F.col(at)["run"].cast("int"))
     .withColumn("shard", F.col(at)["shard"]).sortWithinPartitions("shard", "curve", "doc_id")
     .withColumn("slot", row + F.col(at)["start"]).drop(at).write.partitionBy("shard").parquet(path))
    schema = T.StructType([*placed.schema.fields, T.StructField("slot", T.LongType()),
                           T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)
