"""Access-log streams: ingest, running code counts, frequent IPs and hourly
traffic by event time with late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import date_time_instant
from quarry.plans.weblogs.jobs import (
    RECORD_COLUMNS, parsed_lines, valid_records)
from quarry.session import fresh_dir
from quarry.streaming.batches import (
    batch_writer, instant_to_utc_ntz, latest_batch_rows, read_batches, replay_table, run)

LINE_SCHEMA = "log_file string, line_no bigint, line string"
LATE_LINES = "36 hours"
SILENCE = "30 minutes"   # the longest within a visit; windows that touch are one


def _split_parsed(batch: DataFrame) -> DataFrame:
    parsed = parsed_lines(batch)
    is_valid = F.col("reason").isNull()
    return parsed.select(
        *RECORD_COLUMNS, F.when(~is_valid, F.col("line")).alias("line"), "reason",
        F.when(is_valid, F.lit("records")).otherwise(F.lit("quarantine")).alias("part"))


def start_ingest(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Append parsed records and quarantined lines of every micro-batch to
    ``table_path`` (records under ``part=records``)."""
    sink = batch_writer(table_path, _split_parsed, partition_by=["part"])
    return run(lines.writeStream.foreachBatch(sink), checkpoint, once)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_batches(spark, table_path, _record_schema_with_extras(), "part=records")
    return rows.select(*RECORD_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines the streaming ingest set aside, with their reason."""
    rows = read_batches(spark, table_path, _record_schema_with_extras(), "part=quarantine")
    return rows.select("log_file", "line_no", "line", "reason")


def _record_schema_with_extras() -> str:
    return ("log_file string, line_no bigint, ip string, client_id string, user_id string, "
            "date_time string, method string, url string, protocol string, "
            "response_code int, bytes bigint, line string, reason string")


def start_code_counts(lines: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Running valid-line count per response code in checkpointed state;
    each micro-batch publishes the codes it changed."""
    counts = (valid_records(lines).groupBy("response_code")
              .agg(F.count(F.lit(1)).alias("hits")))
    return run(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table_path)),
               checkpoint, once)


def read_code_counts(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_batches(spark, table_path, "response_code int, hits bigint")
    return latest_batch_rows(rows, ["response_code"])


def start_frequent_ips(lines: DataFrame, table_path: str, checkpoint: str,
                       min_hits: int = 3, once: bool = True):
    """Per-IP counts in checkpointed state; an IP is published once its count
    exceeds ``min_hits`` and again whenever it grows."""
    counts = valid_records(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))

    def flagged(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("hits") > min_hits)

    return run(counts.writeStream.outputMode("update")
               .foreachBatch(batch_writer(table_path, flagged)), checkpoint, once)


def read_frequent_ips(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_batch_rows(read_batches(spark, table_path, "ip string, hits bigint"), ["ip"])


def start_hourly_traffic(lines: DataFrame, table_path: str, checkpoint: str,
                         lateness: str = LATE_LINES, once: bool = True):
    """Hits and bytes per hour of event time and response code.  The
    watermark keeps each hour's state open for ``lateness`` after the newest
    event seen, so lines that late still count; older state is dropped."""
    records = valid_records(lines).select(
        date_time_instant("date_time").alias("event_time"), "response_code", "bytes")
    hourly = (records.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"), "response_code")
              .agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("total_bytes")))
    out = hourly.select(instant_to_utc_ntz(F.col("window.start")).alias("window_start"),
                        "response_code", "hits", "total_bytes")
    return run(out.writeStream.outputMode("update").foreachBatch(batch_writer(table_path)),
               checkpoint, once)


def read_hourly_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_batches(spark, table_path,
                        "window_start timestamp_ntz, response_code int, hits bigint, "
                        "total_bytes bigint")
    return latest_batch_rows(rows, ["window_start", "response_code"])


def start_client_sessions(lines: DataFrame, table_path: str, checkpoint: str,
                          lateness: str = LATE_LINES, once: bool = True):
    """Visits of each client IP, kept as session windows in checkpointed
    state.  A line within the silence of two visits joins them.  Once no line of
    a visit can still come, it leaves the state for ``table_path``."""
    records = valid_records(lines).select("ip", "bytes", date_time_instant("date_time").alias("event_time"))
    visits = (records.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .groupBy("ip", F.session_window("event_time", SILENCE))
              .agg(F.count(F.lit(1)).alias("count"), F.sum("bytes").alias("sum")))
    return run(visits.writeStream.outputMode("append").foreachBatch(batch_writer(table_path)), checkpoint, once)


def read_client_sessions(spark: SparkSession, table_path: str, checkpoint: str) -> DataFrame:
    """All visits up to the last finished micro-batch: closed ones from the
    table, and open ones from the stream's state."""
    batch = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    schema = "ip string, session_window struct<start: timestamp, end: timestamp>, count bigint, sum bigint"
    closed = read_batches(spark, table_path, schema).where(F.col("batch") <= batch).drop("batch")
    held = (spark.read.format("statestore").option("batchId", batch).load(checkpoint)
            .select("value.ip", "value.session_window", "value.count", "value.sum"))
    last = F.col("session_window.end") - F.expr(f"interval {SILENCE}")
    return closed.unionByName(held).select(
        "ip", instant_to_utc_ntz(F.col("session_window.start")).alias("session_start"),
        instant_to_utc_ntz(last).alias("session_end"), F.col("count").alias("hits"), F.col("sum").alias("total_bytes"))


# --------------------------------------------------- jobs over a data folder
def _access_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "access_lines", LINE_SCHEMA)


def access_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access lines into the parsed table and quarantine; returns
    the records once every available line has been read."""
    base = fresh_dir(spark, "streams", "access_log_ingest")
    start_ingest(_access_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_ingested(spark, f"{base}/table")


def stream_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hits per response code over the streamed access lines."""
    base = fresh_dir(spark, "streams", "code_counts")
    start_code_counts(_access_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_code_counts(spark, f"{base}/table")


def stream_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs with more than three valid lines, flagged as the stream runs."""
    base = fresh_dir(spark, "streams", "frequent_ips")
    start_frequent_ips(_access_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_frequent_ips(spark, f"{base}/table")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hits and bytes per response code by event time."""
    base = fresh_dir(spark, "streams", "hourly_traffic")
    start_hourly_traffic(_access_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_hourly_traffic(spark, f"{base}/table")


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each client IP over the streamed access lines."""
    base = fresh_dir(spark, "streams", "client_sessions")
    start_client_sessions(_access_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return read_client_sessions(spark, f"{base}/table", f"{base}/checkpoint")
