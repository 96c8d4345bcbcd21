"""Streams fed by parquet files that arrive in several drops, stopped and
restarted between drops; the final tables must equal the batch results."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.models.anomaly import AnomalyDetector
from quarry.plans import load_sql
from quarry.plans.connections import jobs as conn
from quarry.streaming import connections as sconn
from quarry.streaming import weblogs as sweb
from quarry.streaming.batches import read_stream, replay_table
from tests.oracle import assert_same

LINES = "log_file string, line_no bigint, line string"
PKG = "quarry.streaming"


def split_into_drops(spark, data_dir, table, folder, drops=3, order="line_no"):
    """Write the table as ``drops`` parquet files, in ``order``; returns paths."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    slot = F.ntile(drops).over(Window.orderBy(order))
    staged = df.withColumn("_drop", slot).cache()
    paths = []
    for d in range(1, drops + 1):
        path = os.path.join(folder, f"drop{d}")
        staged.where(F.col("_drop") == d).drop("_drop").coalesce(1).write.parquet(path)
        paths.append(path)
    staged.unpersist()
    return paths


def run_in_drops(spark, scratch_dir, drops, start):
    """Move each drop into the source folder and run the stream until idle,
    restarting it from the checkpoint each time."""
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    for i, drop in enumerate(drops):
        for name in os.listdir(drop):
            if name.endswith(".parquet"):
                os.link(os.path.join(drop, name), os.path.join(source, f"part-{i}-{name}"))
        start(read_stream(spark, source, LINES))
    return source


def test_rating_upsert_stream(spark, sf001, scratch_dir):
    from quarry.streaming.ratings import start_rating_upsert
    from quarry.plans.ratings.jobs import rating_table, RATING_SCHEMA
    drops = split_into_drops(spark, sf001, "user_ratings", os.path.join(scratch_dir, "d"),
                             order="user_id")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    for i, drop in enumerate(drops):
        for name in os.listdir(drop):
            if name.endswith(".parquet"):
                os.link(os.path.join(drop, name), os.path.join(source, f"part-{i}-{name}"))
        start_rating_upsert(read_stream(spark, source, RATING_SCHEMA), table, ckpt)
    got = rating_table(spark, table).current()
    assert_same(got, sf001, load_sql("quarry.plans.ratings", "rating_latest_upsert"))


def test_late_line_joins_two_sessions(spark, scratch_dir):
    """Made-up lines: visits 40 minutes apart, then a late line between them,
    then one exactly 30 minutes after the last."""
    source, table, ckpt = (os.path.join(scratch_dir, n) for n in "stc")
    for number, times in enumerate([["10:00:00", "10:40:00"], ["10:20:00"], ["11:10:00"], ["11:40:01"]]):
        rows = [("a.log", number, f"1.1.1.1#-#-#2026-01-01 {t}#GET / HTTP/1.1#200#5") for t in times]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(source)
        sweb.start_client_sessions(read_stream(spark, source, LINES), table, ckpt)
    found = sorted((str(r.session_start)[11:], str(r.session_end)[11:], r.hits, r.total_bytes)
                   for r in sweb.read_client_sessions(spark, table, ckpt).collect())
    assert found == [("10:00:00", "11:10:00", 4, 20), ("11:40:01", "11:40:01", 1, 5)]


def test_anomaly_stream_scores_one_file_in_all_tasks(spark, scratch_dir):
    """Made-up lines in one file.  Each record is beyond a threshold below 0, so
    every task that scores some writes a file."""
    zeros = "0," * 16
    (spark.range(0, 400, 1, 1).selectExpr(
        "'f' AS capture_file", "id AS line_no", f"concat('0,tcp,http,SF,', id % 7, ',', id, ',{zeros}normal') AS line")
     .write.parquet(scratch_dir + "/conn_lines.parquet"))
    detector = AnomalyDetector.fit(conn.valid_connections(conn.conn_lines(spark, scratch_dir)), k=3)
    detector.threshold = -1.0
    detector.save(spark, scratch_dir + "/detector")
    sconn.start_anomaly_scoring(replay_table(spark, scratch_dir, "conn_lines", sconn.LINE_SCHEMA),
                                scratch_dir + "/detector", scratch_dir + "/flagged", scratch_dir + "/checkpoint")
    flagged = sconn.read_flagged(spark, scratch_dir + "/flagged")
    assert flagged.count() == 400
    assert len(flagged.inputFiles()) == spark.sparkContext.defaultParallelism
