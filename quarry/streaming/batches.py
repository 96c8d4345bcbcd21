"""Micro-batch sinks and readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import latest_per_key
from quarry.session import table_path


def read_stream(spark: SparkSession, source_dir: str, schema: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream (optionally only
    names matching ``file_glob``, and at most ``max_files_per_trigger`` new
    files per micro-batch)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def replay_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """A stored table of a data folder as a stream, whether it is one file or a
    folder of files.

    All files arrive in the first micro-batch.  Stored files are in no order
    of time, so a watermark moved on by the first of them would make the job
    drop the lines of later ones.
    """
    path = table_path(data_dir, name)
    # A glob is listed for files and folders alike; a plain path must be a folder.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def batch_writer(table_path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch (after
    ``transform``) to ``table_path/batch=<id>``; a replay overwrites it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{table_path}/batch={batch_id}")
    return write


def run(query_builder, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a ``DataStreamWriter`` with its checkpoint; with ``once`` it
    processes everything available and stops (``availableNow``)."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, table_path: str, schema: str,
                 sub_path: str = "") -> DataFrame:
    """All micro-batch outputs of a table with their ``batch`` number."""
    pattern = f"{table_path}/batch=*{('/' + sub_path) if sub_path else ''}"
    full = f"{schema}, batch bigint"
    try:
        return spark.read.schema(full).option("basePath", table_path).parquet(pattern)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_batch_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch: the current
    value of an update-mode aggregate."""
    columns = [c for c in rows.columns if c != "batch"]
    return latest_per_key(rows, list(keys), ["batch"]).select(*columns)


def instant_to_utc_ntz(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ (independent
    of the session time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
