"""Trained models have no exact oracle: check their laws on small inputs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.models.anomaly import AnomalyDetector
from quarry.plans.connections import jobs as conn

NUMS = conn.CONN_NUMERIC_FIELDS


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def synthetic_records(spark, n=400, outliers=3, seed=3):
    """Made-up connection records: two tight groups and a few far-off rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        base = 10.0 if i % 2 else 1000.0
        nums = [float(base + rng.normal(0, 1)) for _ in range(18)]
        rows.append(("f", i, f"line{i}", 0.0, "tcp", "http" if i % 2 else "smtp",
                     "SF", *nums, "normal."))
    for j in range(outliers):
        far = [1000.0 + (5000.0 * (j + 1) if d == j else 0.0) for d in range(18)]
        rows.append(("f", n + j, f"outlier{j}", 0.0, "tcp", "smtp", "SF", *far, "attack."))
    schema = ("capture_file string, line_no long, line string, duration double, protocol string, "
              "service string, state string, " + ", ".join(f"{c} double" for c in NUMS)
              + ", label string")
    return spark.createDataFrame(rows, schema)


def test_detector_flags_planted_outliers(spark):
    records = synthetic_records(spark)
    normal = records.where(~F.col("line").startswith("outlier"))
    det = AnomalyDetector.fit(normal, k=2, tol=1e-6, top=5)
    flagged = {r.line for r in det.anomalies(records).collect()}
    assert {"outlier0", "outlier1", "outlier2"} <= flagged
    assert len(flagged) <= 3 + 4


def test_detector_round_trip_scores_identically(spark, scratch_dir):
    records = synthetic_records(spark)
    det = AnomalyDetector.fit(records, k=3, tol=1e-6, top=5)
    det.save(spark, scratch_dir + "/det")
    again = AnomalyDetector.load(spark, scratch_dir + "/det")
    a = sorted((r.line, round(r.distance, 9)) for r in det.anomalies(records).collect())
    b = sorted((r.line, round(r.distance, 9)) for r in again.anomalies(records).collect())
    assert a == b and again.threshold == det.threshold


def test_anomaly_report_laws(spark, sf0001):
    got = conn.connection_anomaly_report(spark, sf0001, k=8).collect()
    assert len(got) <= 99
    det = AnomalyDetector.load(spark, spark.conf.get("spark.checkpoint.dir")
                               + "/quarry/models/connection_anomaly")
    scored = det.score(conn.valid_connections(conn.conn_lines(spark, sf0001)))
    lowest_kept = min((r.distance for r in got), default=math.inf)
    kept = spark.createDataFrame([(r.capture_file, r.line_no) for r in got],
                                 "capture_file string, line_no long")
    omitted = scored.join(kept, ["capture_file", "line_no"], "left_anti")
    assert omitted.agg(F.max("distance")).first()[0] <= lowest_kept + 1e-12


def test_kmeans_centres_laws(spark, sf0001):
    out = conn.kmeans_centres(spark, sf0001, k=6).collect()
    n_valid = conn.valid_connections(conn.conn_lines(spark, sf0001)).count()
    assert sum(r.size for r in out) == n_valid
    assert [r.cluster for r in sorted(out, key=lambda r: r.cluster)] == list(range(len(out)))


def test_stream_scoring_equals_batch(spark, sf0001):
    from quarry.streaming.connections import stream_anomaly_scoring
    streamed = stream_anomaly_scoring(spark, sf0001, k=8).collect()
    assert len(streamed) <= 99
    records = conn.valid_connections(conn.conn_lines(spark, sf0001))
    det = AnomalyDetector.fit(records, 8, 1e-6, 100)
    batch = det.anomalies(records).collect()
    assert sorted((r.capture_file, r.line_no) for r in streamed) == \
        sorted((r.capture_file, r.line_no) for r in batch)


def test_cluster_sample_export_laws(spark, sf0001, scratch_dir):
    out = conn.cluster_sample_export(spark, sf0001, k=4, path=scratch_dir + "/x").collect()
    n = conn.valid_connections(conn.conn_lines(spark, sf0001)).count()
    assert abs(len(out) - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    assert all(len(r.text.split(",")) == 20 for r in out)
    with pytest.raises(Exception):
        conn.cluster_sample_export(spark, sf0001, k=4, path=scratch_dir + "/x")


def test_log_export_refuses_existing_folder(spark, sf0001, scratch_dir):
    from quarry.plans.weblogs import jobs as web
    out = scratch_dir + "/logs"
    rows = web.log_text_export(spark, sf0001, out).count()
    written = spark.read.text(out).count()
    assert rows == written
    with pytest.raises(Exception):
        web.log_text_export(spark, sf0001, out)
    assert spark.read.text(out).count() == written
