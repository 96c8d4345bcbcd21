import pytest
from pyspark.sql import functions as F
from quarry.plans.weblogs import jobs

PKG = "quarry.plans.weblogs"
EXACT = ["access_log_report", "access_log_quarantine", "salted_key_totals",
         "distinct_log_records", "first_log_lines", "ip_url_projection", "url_path_segments",
         "daily_traffic_by_code", "top_urls_by_hits", "ip_error_profile", "ip_totals_sorted",
         "client_sessions", "daily_site_summary", "anonymous_request_attribution",
         "open_sessions_per_minute", "last_good_request", "traffic_subtotals", "unusual_traffic_hours"]


def timed_requests(spark, rows):
    """Access records from made-up (url, code, second, line) rows."""
    return spark.createDataFrame(
        [("a.log" if line % 2 else "b.log", line, url, code, f"2026-01-01 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}")
         for url, code, s, line in rows], "log_file string, line_no bigint, url string, response_code int, date_time string")


@pytest.mark.parametrize("seconds", [1, 7, 60, 86_400])
def test_last_good_request_in_slices_of_any_length(spark, seconds):
    rows = [(f"/{i % 3}", [200, 404, 301, 500, 100][i * i % 5], (i * 37) % 101, i) for i in range(120)]
    found = jobs.good_before_failure(timed_requests(spark, rows), seconds).collect()
    good = {}
    for url, code, second, line in rows:
        if 400 <= code <= 599:
            good[line] = max(((s, "a.log" if n % 2 else "b.log", n) for u, c, s, n in rows
                              if u == url and s < second and 200 <= c <= 399), default=(None, None, None))[1:]
    assert {r.line_no: (r.good_log_file, r.good_line_no) for r in found} == good


def test_a_popular_url_is_spread_over_tasks(spark):
    """Requests for one URL over an hour: no task gets more than a part."""
    rows = [("/", 200 if i % 3 else 404, i, i) for i in range(3600)]
    found = jobs.good_before_failure(timed_requests(spark, rows))
    assert found.count() == 1200
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = [r["count"] for r in jobs.good_before_failure(timed_requests(spark, rows))
                  .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(shares) > 4 and max(shares) < 600


def test_sessions_open_over_days_without_other_marks(spark):
    rows = [("2026-01-01 23:58:59", "2026-01-05 00:01:00"), ("2026-01-02 10:00:00", "2026-01-02 10:00:00"),
            ("2026-01-09 00:00:00", "2026-01-09 00:00:59")]
    sessions = spark.createDataFrame(rows, "session_start string, session_end string").select(
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("session_start", "session_end")])
    found = {str(r.minute): r.open_sessions for r in jobs.concurrent_sessions(sessions).collect()}
    assert len(found) == 3 * 1440 + 4 + 1
    assert found["2026-01-02 10:00:00"] == 2 and found["2026-01-03 12:00:00"] == 1
    assert found["2026-01-09 00:00:00"] == 1 and found["2026-01-01 23:58:00"] == 1
    assert jobs.concurrent_sessions(sessions.limit(0)).count() == 0


def test_lines_of_one_large_log_reach_all_tasks(spark, scratch_dir):
    """Such a file is cut into many partitions of which one gets all rows."""
    made_up = "'f' AS log_file", "id AS line_no", "string(id) AS line"
    spark.range(0, 4000, 1, 1).selectExpr(*made_up).write.parquet(scratch_dir + "/access_lines.parquet")
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "500")
    try:
        held = jobs.access_lines(spark, scratch_dir).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, usual)
    assert len(held) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in held) == 4000
