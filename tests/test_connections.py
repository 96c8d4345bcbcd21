import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import load_sql
from quarry.plans.connections import jobs as conn
from tests.oracle import assert_same

EXACT = ["connection_record_parse", "connection_line_quarantine", "connection_csv_scan",
         "label_frequency_report", "service_label_matrix", "protocol_byte_stats",
         "connection_drift_report", "category_vocabulary", "numeric_feature_vectors", "one_hot_vectors",
         "feature_scaling_stats", "feature_standardization", "nearest_centre_assignment",
         "cluster_label_counts", "mean_distance_score", "cluster_entropy_score",
         "anomaly_threshold_scoring"]


def test_a_lone_capture_has_no_drift(spark, sf001):
    lines = conn.conn_lines(spark, sf001).withColumn("capture_file", F.lit("only"))
    found = conn.drift_between_captures(conn.valid_connections(lines)).collect()
    assert sorted(r.field_no for r in found) == list(range(1, 24))
    assert all(r.drift is None and r.new_values > 0 for r in found)
    assert conn.drift_between_captures(conn.valid_connections(lines.limit(0))).count() == 0


def made_up_records(spark, n, label="'normal.'"):
    """Records of which each has a service of its own."""
    numbers = [f"double(id % 7 + {i}) AS {name}" for i, name in enumerate(["duration", *conn.CONN_NUMERIC_FIELDS])]
    return spark.range(n).selectExpr("'tcp' AS protocol", "printf('s%06d', id) AS service", "'SF' AS state",
                                     f"{label} AS label", *numbers)


def test_label_classifier_beats_the_commonest_label(spark, sf001, odd):
    for data_dir in (sf001, odd):
        records = conn.valid_connections(conn.conn_lines(spark, data_dir)).select("line_no", "label")
        tested, learned = records.where("line_no % 5 = 0"), records.where("line_no % 5 <> 0")
        counts = {r.label: r["count"] for r in learned.groupBy("label").count().collect()}
        own = {r.label: r["count"] for r in tested.groupBy("label").count().collect()}
        commonest = max(counts, key=counts.get)
        found = conn.connection_label_classifier(spark, data_dir).collect()
        lines = dict.fromkeys(own, 0)
        for r in found:
            lines[r.label] += r.lines
        assert lines == own and {r.predicted for r in found} <= set(counts)
        hits = sum(r.lines for r in found if r.label == r.predicted)
        assert hits > own[commonest] + 0.5 * (sum(own.values()) - own[commonest])


def test_drift_between_several_captures(spark, sf001, tmp_path):
    lines = conn.conn_lines(spark, sf001).withColumn("capture_file", F.concat(F.lit("c"), F.length("line") % 3))
    lines.write.parquet(str(tmp_path / "lines"))
    sql = load_sql("quarry.plans.connections", "connection_drift_report").replace(
        "FROM conn_lines", f"FROM read_parquet('{tmp_path}/lines/*.parquet')")
    found = conn.drift_between_captures(conn.valid_connections(spark.read.parquet(str(tmp_path / "lines"))))
    assert assert_same(found, str(tmp_path), sql) == 3 * 23


def test_lines_are_split_without_a_search_for_trailing_commas(spark):
    """Made-up lines; a regular expression would try every comma."""
    from quarry.functions.text import split_drop_trailing
    lines = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (None,), ("c",)], "line string")
    found = lines.select(split_drop_trailing("line", ",").alias("f"))
    assert [r.f for r in found.collect()] == [["a", "", "b"], [], [], None, ["c"]]
    assert "regexp_replace" not in found._jdf.queryExecution().toString()


def test_lines_of_one_large_file_reach_all_tasks(spark, scratch_dir):
    """Such a file is cut into many partitions of which one gets all rows."""
    made_up = "'f' AS capture_file", "id AS line_no", "string(id) AS line"
    spark.range(0, 4000, 1, 1).selectExpr(*made_up).write.parquet(scratch_dir + "/conn_lines.parquet")
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "500")
    try:
        held = conn.conn_lines(spark, scratch_dir).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, usual)
    assert len(held) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in held) == 4000


def test_records_are_parsed_behind_the_shuffle_that_spreads_lines(spark):
    """Made-up lines with signs, numbers out of range and line feeds."""
    from quarry.functions.records import parse_connection_lines
    good = "0,tcp,http,SF," + "1," * 18 + "normal"
    made_up = [good, good + ",,", "+5.25" + good[1:], "9" * 400 + good[1:], good.replace("tcp", "t\ncp é"),
               "-0.10" + good[1:], "1e5" + good[1:], good + "\n", good + ",x", good.replace("http", ""), "", None]
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(made_up)],
                                  "capture_file string, line_no bigint, line string")
    records = conn.valid_connections(lines.repartition(3, "line_no"))
    expected = parse_connection_lines(lines).where("reason is null").drop("reason")
    assert sorted(records.collect()) == sorted(expected.select(records.columns).collect())
    assert records.count() == 7
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and "Filter" not in plan
