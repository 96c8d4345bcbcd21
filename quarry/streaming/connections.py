"""Connection stream: score arriving records against a detector fitted once
on the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.models.anomaly import AnomalyDetector
from quarry.plans.connections.jobs import (
    ANOMALY_K, ANOMALY_TOL, ANOMALY_TOP, conn_lines, valid_connections)
from quarry.session import fresh_dir
from quarry.sources.files import spread
from quarry.streaming.batches import (
    batch_writer, read_batches, replay_table, run)

LINE_SCHEMA = "capture_file string, line_no bigint, line string"
FLAGGED_SCHEMA = "capture_file string, line_no bigint, line string, distance double"


def start_anomaly_scoring(lines: DataFrame, detector_path: str, table_path: str,
                          checkpoint: str, once: bool = True):
    """Append the valid records of every micro-batch whose distance exceeds
    the saved detector's threshold.  All tasks share the lines of a large file."""
    spark = lines.sparkSession
    detector = AnomalyDetector.load(spark, detector_path)

    def flagged(batch: DataFrame) -> DataFrame:
        return (detector.anomalies(valid_connections(spread(batch)))
                .select("capture_file", "line_no", "line", "distance"))

    return run(lines.writeStream.foreachBatch(batch_writer(table_path, flagged)), checkpoint, once)


def read_flagged(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, FLAGGED_SCHEMA).drop("batch")


def stream_anomaly_scoring(spark: SparkSession, data_dir: str, k: int = ANOMALY_K,
                           tol: float = ANOMALY_TOL, top: int = ANOMALY_TOP) -> DataFrame:
    """Fit and save the detector on the stored records, then score the
    connection lines read as a stream; returns the flagged lines."""
    base = fresh_dir(spark, "streams", "anomaly_scoring")
    detector = AnomalyDetector.fit(valid_connections(conn_lines(spark, data_dir)), k, tol, top)
    detector.save(spark, f"{base}/detector")
    stream = replay_table(spark, data_dir, "conn_lines", LINE_SCHEMA)
    start_anomaly_scoring(stream, f"{base}/detector", f"{base}/table", f"{base}/checkpoint")
    return read_flagged(spark, f"{base}/table")
