"""Files and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir

ARROW_BYTES = 4 << 20   # rows handed to a Python worker at a time, one at least
MOST_TASKS = 4096       # tasks that read a list of files


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand texts and index segments to Python in batches of
    ``ARROW_BYTES``.  Spark's default of 64 MB is held several times over by
    the executor and its workers, which long rows then fill."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back: the
    rows are computed once and survive the loss of any executor."""
    spark = df.sparkSession
    bound_batches(spark)
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def one_file_a_task(files: DataFrame) -> DataFrame:
    """The list of files ``files``, in order of its first column, with one
    file to a partition, or a few of them beyond ``MOST_TASKS``.  The number is
    explicit since adaptive execution would merge partitions of short names."""
    return files.repartitionByRange(min(max(files.count(), 1), MOST_TASKS), files.columns[0])


def open_output(uri: str) -> pa.NativeFile:
    """A new file at ``uri`` (local path, file://, hdfs://, s3://, ...)."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    """The file at ``uri``, for sequential and random reads."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def binary_array(column: pa.Array, dtype, width: int) -> np.ndarray:
    """A column of equally long binary values as an ``(n, width)`` array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)
