"""Jobs give the same rows whether a table is one file or a folder of files in
any order, and stored output can be read where a part of it got no rows."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import DATE_TIME_RE
from quarry.plans.connections import jobs as connections
from quarry.plans.numbers import jobs as numbers
from quarry.plans.ratings import jobs as ratings
from quarry.plans.weblogs import jobs as weblogs
from quarry.streaming import connections as stream_connections
from quarry.streaming import ratings as stream_ratings
from quarry.streaming import weblogs as stream_weblogs


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """Tables as folders of five files, the latest lines in the first ones."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name, order in (("access_lines", "line_no"), ("user_ratings", "rated_at"), ("conn_lines", "line_no")):
        (spark.read.parquet(f"{sf001}/{name}.parquet").repartitionByRange(5, F.desc(order))
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    stream_weblogs.access_log_stream_ingest, stream_weblogs.stream_code_counts,
    stream_weblogs.stream_frequent_ips, stream_weblogs.stream_hourly_traffic,
    stream_ratings.stream_rating_upsert])
def test_streams_read_folders_like_files(spark, sf001, folder_tables, job):
    want = sorted(map(repr, job(spark, sf001).collect()))
    assert want and sorted(map(repr, job(spark, folder_tables).collect())) == want


def test_anomaly_stream_reads_a_folder(spark, folder_tables):
    assert stream_connections.stream_anomaly_scoring(spark, folder_tables, k=5, top=20).count() > 0


def test_parsing_without_a_valid_line(spark, tmp_path):
    for name, column in (("access_lines", "log_file"), ("conn_lines", "capture_file")):
        spark.createDataFrame([("f", 1, "not a record")], f"{column} string, line_no bigint, line string"
                              ).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert weblogs.access_log_ingest(spark, str(tmp_path)).count() == 0
    assert connections.connection_record_parse(spark, str(tmp_path)).count() == 0
    report = {r["item"]: r["value"] for r in weblogs.access_log_report(spark, str(tmp_path)).collect()}
    assert report["count"] == 0


def test_merging_a_batch_again_leaves_its_quarantine(spark, tmp_path):
    batch = spark.sql("SELECT 1L user_id, 2L item_id, 9 rating, timestamp'2026-01-01' rated_at")
    table = ratings.rating_table(spark, str(tmp_path / "t"))
    for _ in range(2):
        ratings.merge_ratings(table, batch, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == 1


def test_partition_profile_shows_the_stored_layout(spark, sf001):
    rows = numbers.partition_profile(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/value_lines.parquet").rdd.getNumPartitions()


def test_second_sixty_is_no_time(spark):
    times = spark.sql("SELECT explode(array('2026-03-01 23:59:60', '2026-03-01 23:59:59')) t")
    assert [r.ok for r in times.select(F.col("t").rlike(DATE_TIME_RE).alias("ok")).collect()] == [False, True]
