"""File scans and sinks.

Raw log and capture files are read as one row per physical line with the
file path and a 1-based line number, which is the shape of the landed line
tables (``access_lines``, ``conn_lines``, ``value_lines``) as well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import lookup_join
from quarry.session import checkpoint_root, table_path


# Rows of a table that one task parses and keeps; its files may hold many more.
TASK_ROWS = 250_000


def spread(df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal out a scan whose rows lie in fewer partitions than the session runs
    at once (one unsplittable file, say), or of which one holds more than
    ``task_rows`` rows, so that no task's work and memory grow with the table.
    Other scans are returned untouched.

    Rows are counted per partition, as a large file may be cut into many of
    which one gets all rows.  They go by their place in the scan.  Without such
    a key Spark would first sort all rows of a file in one task.
    """
    held = df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    rows, most, filled = held.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0)),
                                  F.count("n")).first()
    at_once = df.sparkSession.sparkContext.defaultParallelism
    if filled >= at_once and most <= task_rows:
        return df
    return df.repartition(max(at_once, math.ceil(rows / task_rows)), F.monotonically_increasing_id())


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None, spread_scan: bool = False) -> DataFrame:
    """A parquet table of a data folder, pruned to ``columns`` when given;
    with ``spread_scan`` a scan of too few partitions is spread out."""
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread(df) if spread_scan else df


def scan_text(spark: SparkSession, paths: str | Sequence[str], file_col: str = "file",
              line_no_col: str = "line_no") -> DataFrame:
    """Read text files (a path, folder or glob; local or distributed) as
    ``(file, line_no, line)``, with the partition columns of a folder in front.

    A line ends at a line feed, a carriage return, or both together.  Files
    are read in splits by many tasks: a line's number is its place in its
    split plus the lines of the file's earlier splits, so no task ever holds
    or sorts a whole file.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    folders = [c for c in raw.columns if c != "value"]
    if folders:  # read their names as they are; guessed types turn 007 into 7
        names = ", ".join(f"`{c}` string" for c in ["value", *folders])
        raw = spark.read.schema(names).text(paths if isinstance(paths, str) else list(paths))
    raw = raw.select(*folders, F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    earlier = Window.partitionBy(file_col).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(spark)
    splits = (raw.groupBy(file_col, "_split").agg(F.min("_id").alias("_first"), F.count("_id").alias("_n"))
              .select(file_col, "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first"))
                      .alias("_shift")).checkpoint())
    return (lookup_join(raw, splits, [file_col, "_split"], "inner")
            .select(*folders, file_col, (F.col("_id") + F.col("_shift")).alias(line_no_col), "line"))


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                   sep: str = "\t", header: bool = False) -> DataFrame:
    """Read a delimited file with every column as an untyped string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").csv(paths))


def split_delimited_lines(lines: DataFrame, line_col: str, sep: str) -> DataFrame:
    """Split every line on a literal separator into ``n_fields`` and
    ``fields`` (all pieces, trailing empty ones kept)."""
    from quarry.functions.text import split_keep_all
    fields = split_keep_all(line_col, sep)
    return lines.select(*[c for c in lines.columns if c != line_col],
                        F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))


def write_text_lines(df: DataFrame, text: Column, path: str) -> None:
    """Write one text line per row as part files into a new folder.

    Mode ``errorifexists``: an existing folder fails the job before anything
    in it is touched.
    """
    df.select(text.alias("value")).write.mode("errorifexists").text(path)


def join_fields(columns: Sequence[Column | str], sep: str = ",") -> Column:
    """Join fields as text; a null field becomes empty so positions never
    shift (``concat_ws`` alone would skip it)."""
    cols = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
            for c in columns]
    return F.concat_ws(sep, *cols)
