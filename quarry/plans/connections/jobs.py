"""Jobs over ``conn_lines``: comma-separated connection summaries.

A valid line has 23 fields once trailing empty fields are dropped: field 1
and fields 5-22 are decimal numbers, fields 2-4 (protocol, service, state)
and 23 (label) are non-empty.  Headers, blank and malformed lines are set
aside; repeated lines count each time.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.records import (
    CONN_CATEGORICAL_FIELDS, CONN_NUMERIC_FIELDS, connection_is_valid, connection_reason,
    connection_records, parse_connection_lines)
from quarry.models import clustering
from quarry.models.anomaly import AnomalyDetector
from quarry.models.features import (
    CategoryVocabulary, Standardizer, numeric_features, vocabulary_table)
from quarry.models.labels import LabelClassifier
from quarry.operators.aggregates import value_counts
from quarry.operators.joins import lookup_join
from quarry.operators.ranking import global_positions, running_total
from quarry.session import fresh_dir, shared_dir
from quarry.sources.files import read_table, split_delimited_lines, write_text_lines

LINE_COLUMNS = ["capture_file", "line_no", "line"]
RECORD_COLUMNS = ["capture_file", "line_no", "duration", *CONN_CATEGORICAL_FIELDS,
                  *CONN_NUMERIC_FIELDS, "label"]
ANOMALY_K, ANOMALY_TOL, ANOMALY_TOP = 150, 1e-6, 100


# ------------------------------------------------------------------ parsing
def conn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_lines", LINE_COLUMNS, spread_scan=True)


def valid_connections(lines: DataFrame) -> DataFrame:
    """Typed records of the valid lines, with ``line`` kept for reports."""
    return connection_records(lines, LINE_COLUMNS)


def quarantined_connections(lines: DataFrame) -> DataFrame:
    return (lines.where(~connection_is_valid("line"))
            .select("capture_file", "line_no", "line", connection_reason("line").alias("reason")))


def connection_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records written to the shared folder in one pass together
    with the quarantine of invalid lines (headers excluded)."""
    parsed = parse_connection_lines(conn_lines(spark, data_dir))
    base = shared_dir(spark, "tables", "connections")
    keep = F.col("reason").isNull() | (F.col("reason") != "header")
    out = parsed.where(keep).select(
        *RECORD_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("records")).otherwise(F.lit("quarantine"))
        .alias("part"))
    out.write.mode("overwrite").partitionBy("part").parquet(base)
    return (spark.read.schema(out.schema).parquet(base).where("part = 'records'")
            .select(*RECORD_COLUMNS))


def connection_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid records with the first reason: blank,
    header, fields, number or category."""
    return quarantined_connections(conn_lines(spark, data_dir))


def connection_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split on ',' into untyped pieces, trailing empties kept."""
    return split_delimited_lines(conn_lines(spark, data_dir), "line", ",")


# ------------------------------------------------------------------ profiles
def label_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per label, ranked by count (ties to the smaller label)."""
    counts = value_counts(valid_connections(conn_lines(spark, data_dir)), "label", "lines")
    ranked = global_positions(counts, [F.desc("lines"), F.asc("label")], out="rank")
    return ranked.select("label", "lines", F.col("rank").cast("int"))


def service_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (service, label) and their share of the service's lines."""
    counts = (valid_connections(conn_lines(spark, data_dir))
              .groupBy("service", "label").agg(F.count(F.lit(1)).alias("lines")))
    per_service = F.sum("lines").over(Window.partitionBy("service"))
    return counts.select("service", "label", "lines",
                         (F.col("lines") / per_service).cast("double").alias("share"))


def protocol_byte_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol: lines and sum, mean and maximum of source and
    destination bytes."""
    return (valid_connections(conn_lines(spark, data_dir)).groupBy("protocol")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("src_bytes").alias("sum_src"), F.sum("dst_bytes").alias("sum_dst"),
                 F.avg("src_bytes").alias("avg_src"), F.avg("dst_bytes").alias("avg_dst"),
                 F.max("src_bytes").alias("max_src"), F.max("dst_bytes").alias("max_dst")))


# ------------------------------------------------------------------ features
def connection_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each capture's records depart from those of all other captures,
    field by field."""
    return drift_between_captures(valid_connections(conn_lines(spark, data_dir)))


def drift_between_captures(records: DataFrame) -> DataFrame:
    """``lines``, ``new_values`` (in no other capture) and ``drift`` per
    capture and field, numbered from 1.

    Drift compares the shares of the capture's lines with those of the others:
    half their summed differences for a text field, the greatest difference of
    the cumulative shares for a number.  It is null without other captures.

    Lines are reduced to counts per value first.  A capture is then compared
    at its own values alone.  Others' values only add their share to the sum,
    and cumulative shares are farthest apart at one of the capture's values or
    just before it.
    """
    fields = ["duration", *CONN_CATEGORICAL_FIELDS, *CONN_NUMERIC_FIELDS, "label"]
    texts = {*CONN_CATEGORICAL_FIELDS, "label"}
    values = [F.struct(F.lit(number).alias("field_no"), F.lit(name in texts).alias("is_text"),
                       (F.col(name) if name in texts else F.lit("")).alias("text"),
                       (F.lit(0.0) if name in texts else F.col(name)).alias("number"))
              for number, name in enumerate(fields, 1)]
    value = ["field_no", "number", "text"]
    counts = (records.select("capture_file", F.explode(F.array(*values)).alias("v")).select("capture_file", "v.*")
              .groupBy("capture_file", "is_text", *value).agg(F.count(F.lit(1)).alias("n")))
    counts = running_total(counts, ["capture_file", "field_no"], ["number", "text"], "n", "up_to").checkpoint()
    everywhere = counts.groupBy(*value).agg(F.sum("n").alias("all_n"), F.count(F.lit(1)).alias("captures"))
    everywhere = running_total(everywhere, ["field_no"], ["number", "text"], "all_n", "all_up_to")
    lines = counts.where("field_no = 1").groupBy("capture_file").agg(F.sum("n").alias("lines"))
    total = lines.agg(F.sum("lines")).first()[0] or 0

    def share(own: str, all_lines: str) -> tuple[Column, Column]:
        return F.expr(f"({own}) / lines"), F.expr(f"(({all_lines}) - ({own})) / nullif({total} - lines, 0)")

    own, other = share("n", "all_n")
    at, other_at = share("up_to", "all_up_to")
    below, other_below = share("up_to - n", "all_up_to - all_n")
    return (lookup_join(counts.join(everywhere, value), lines, ["capture_file"], "inner")
            .groupBy("capture_file", "field_no")
            .agg(F.first("lines").alias("lines"), F.count_if(F.col("captures") == 1).alias("new_values"),
                 F.when(F.first("is_text"), (F.sum(F.abs(own - other)) + 1 - F.sum(other)) / 2)
                 .otherwise(F.max(F.greatest(F.abs(at - other_at), F.abs(below - other_below)))).alias("drift")))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index 0.. of each distinct protocol, service and state value."""
    return vocabulary_table(valid_connections(conn_lines(spark, data_dir)))


def numeric_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 19 numeric fields as a vector, per valid line."""
    records = valid_connections(conn_lines(spark, data_dir))
    return records.select("capture_file", "line_no", "label", numeric_features().alias("features"))


def one_hot(records: DataFrame) -> tuple[DataFrame, CategoryVocabulary]:
    vocab = CategoryVocabulary.fit(records)
    return vocab.one_hot(records), vocab


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-width one-hot vectors (every category keeps its slot)."""
    vectors, _ = one_hot(valid_connections(conn_lines(spark, data_dir)))
    return vectors.select("capture_file", "line_no", "label", "features")


def standardized(records: DataFrame) -> tuple[DataFrame, Standardizer, CategoryVocabulary]:
    vectors, vocab = one_hot(records)
    scaler = Standardizer.fit(vectors, "features", 19 + vocab.width())
    out = vectors.select(*records.columns, scaler.apply("features").alias("features"))
    return out, scaler, vocab


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every one-hot vector position."""
    vectors, vocab = one_hot(valid_connections(conn_lines(spark, data_dir)))
    return Standardizer.fit(vectors, "features", 19 + vocab.width()).stats_table(spark)


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors as z-scores (positions with deviation 0 only centred)."""
    vectors, _, _ = standardized(valid_connections(conn_lines(spark, data_dir)))
    return vectors.select("capture_file", "line_no", "label", "features")


# ------------------------------------------------- centres built per label
def label_centres(records: DataFrame) -> list[list[float]]:
    """The mean numeric vector of each label, in label code-point order."""
    fields = ["duration", *CONN_NUMERIC_FIELDS]
    means = records.groupBy("label").agg(*[F.avg(n).alias(n) for n in fields])
    return [[r[n] for n in fields] for r in means.orderBy("label").collect()]  # 19 numbers a label


def label_centre_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with their numeric vector, nearest label centre and
    the distance to it."""
    records = valid_connections(conn_lines(spark, data_dir))
    cs = label_centres(records)
    fields = ["duration", *CONN_NUMERIC_FIELDS]
    scored = clustering.score_with_centres(
        records.select("capture_file", "line_no", "line", "label", *fields), fields, cs)
    return scored.select("capture_file", "line_no", "line", "label", "cluster", "distance")


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest per-label centre and distance for every valid record."""
    return label_centre_scores(spark, data_dir).select(
        "capture_file", "line_no", "label", "cluster", "distance")


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (nearest per-label centre, label)."""
    return clustering.cluster_label_counts(label_centre_scores(spark, data_dir))


def mean_distance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of the records to their nearest per-label centre."""
    return clustering.mean_distance(label_centre_scores(spark, data_dir))


def cluster_entropy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted label entropy of the per-label-centre clusters."""
    return clustering.weighted_entropy(label_centre_scores(spark, data_dir))


def anomaly_threshold_scoring(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Records farther from their per-label centre than the ``top``-th
    largest distance."""
    return clustering.beyond_threshold(label_centre_scores(spark, data_dir), LINE_COLUMNS, top)


# --------------------------------------------------------- label classifier
def connection_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and misses of a label classifier on every fifth line, by true and
    predicted label.  It is trained on the other lines and saved; the stored
    copy does the scoring."""
    records = valid_connections(conn_lines(spark, data_dir))
    tested = F.col("line_no") % 5 == 0
    if records.where(~tested).isEmpty():  # nothing to learn, so no label to name
        return spark.createDataFrame([], "label string, predicted string, lines bigint")
    path = fresh_dir(spark, "models", "connection_labels")
    LabelClassifier.fit(records.where(~tested)).save(path)
    return (LabelClassifier.load(path).predict(records.where(tested))
            .groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("lines")))


# ------------------------------------------------------- k-means detector
def fit_detector(spark: SparkSession, data_dir: str, k: int = ANOMALY_K,
                 tol: float = ANOMALY_TOL, top: int = ANOMALY_TOP) -> AnomalyDetector:
    return AnomalyDetector.fit(valid_connections(conn_lines(spark, data_dir)), k, tol, top)


def connection_anomaly_report(spark: SparkSession, data_dir: str, k: int = ANOMALY_K,
                              tol: float = ANOMALY_TOL, top: int = ANOMALY_TOP) -> DataFrame:
    """Fit the detector (one-hot, standardize, k-means) on the valid
    records, save it under the shared folder, and return the records
    beyond its distance threshold."""
    keys = ["capture_file", "line_no"]
    lines = conn_lines(spark, data_dir)
    detector = AnomalyDetector.fit(valid_connections(lines), k, tol, top, keys=keys)
    detector.save(spark, shared_dir(spark, "models", "connection_anomaly"))
    # The fit scored every record once; fewer than ``top`` were beyond the
    # threshold, and their raw lines come back by a broadcast join.
    flagged = spark.createDataFrame(detector.training_anomalies or [],
                                    "capture_file string, line_no bigint, distance double")
    return (lines.join(F.broadcast(flagged), keys)
            .select("capture_file", "line_no", "line", "distance"))


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = ANOMALY_K,
                   tol: float = ANOMALY_TOL) -> DataFrame:
    """k-means centres of the standardized one-hot vectors with the number
    of records nearest to each; saved with the scaling and vocabulary."""
    records = valid_connections(conn_lines(spark, data_dir))
    vectors, scaler, vocab = standardized(records)
    vectors = clustering.persisted_vectors(vectors.select("features"))
    try:
        model = clustering.fit_kmeans(vectors, "features", k, tol)
        sizes = (clustering.score_with_model(model, vectors, "features")
                 .groupBy("cluster").agg(F.count(F.lit(1)).alias("size")))
        table = clustering.centres_table(spark, clustering.centres(model))
        out = table.join(sizes, "cluster", "left").select(
            "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
        AnomalyDetector(vocab, scaler, model, None).save(
            spark, shared_dir(spark, "models", "connection_kmeans"))
        out = out.checkpoint(eager=True)
    finally:
        vectors.unpersist()
    return out


def cluster_sample_export(spark: SparkSession, data_dir: str, k: int = 10,
                          fraction: float = 0.05, seed: int = 7,
                          path: str | None = None) -> DataFrame:
    """Cluster the raw numeric vectors (k-means, tolerance 1e-4), sample
    each line with probability ``fraction`` and write ``cluster,f1..f19``
    text lines to a new folder; returns the written lines."""
    records = valid_connections(conn_lines(spark, data_dir))
    vectors = clustering.persisted(records.select(array_to_vector(numeric_features()).alias("features")))
    try:
        model = clustering.fit_kmeans(vectors, "features", k, 1e-4)
        sample = vectors.sample(False, fraction, seed)
        scored = clustering.nearest_cluster(model, sample, "features")
        text = scored.select(F.concat_ws(",", F.col("cluster").cast("string"),
                                         F.array_join(vector_to_array("features").cast("array<string>"), ","))
                             .alias("text"))
        out_path = path or fresh_dir(spark, "exports", "connection_sample")
        write_text_lines(text, F.col("text"), out_path)
    finally:
        vectors.unpersist()
    return spark.read.text(out_path).select(F.col("value").alias("text"))


# ------------------------------------------------------------- k sweeps
def sweep(vectors: DataFrame, ks, tol: float | None, labels: bool = False,
          parallel_fits: int = 16) -> list[tuple]:
    """Fit one model per k on persisted vectors; (k, mean distance) or
    (k, weighted label entropy).

    Up to ``parallel_fits`` fits share each pass over the vectors; every fit is
    seeded and independent of the others, so results do not depend on that.
    """
    ks, together = list(ks), max(1, parallel_fits)
    rows = []
    for i in range(0, len(ks), together):
        some = ks[i:i + together]
        for k, centres in zip(some, clustering.fit_all(vectors, "features", some, tol)):
            scored = clustering.score_with_fit(centres, vectors, "features")
            score = clustering.weighted_entropy(scored) if labels else clustering.mean_distance(scored)
            rows.append((k, score.first()["score"]))
    return rows


def k_sweep_raw_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance for k = 5..30 (MLlib defaults) and k = 30..100 step 10
    (tolerance 1e-4) on the raw numeric vectors."""
    records = valid_connections(conn_lines(spark, data_dir))
    vectors = clustering.persisted_vectors(records.select(numeric_features().alias("features")))
    try:
        ks = [*range(5, 31, 5), *range(30, 101, 10)]
        rows = [(k, clustering.DEFAULT_TOL, s) for k, s in sweep(vectors, ks, clustering.DEFAULT_TOL)]
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, tol double, score double")


def k_sweep_standardized_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance for k = 60..120 on standardized numeric vectors."""
    records = valid_connections(conn_lines(spark, data_dir))
    raw = records.select(numeric_features().alias("features"))
    scaler = Standardizer.fit(raw, "features", 19)
    vectors = clustering.persisted_vectors(raw.select(scaler.apply("features").alias("features")))
    try:
        rows = sweep(vectors, range(60, 121, 10), 1e-6)
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, score double")


def _onehot_sweep(spark: SparkSession, data_dir: str, labels: bool) -> DataFrame:
    records = valid_connections(conn_lines(spark, data_dir))
    vectors, _, _ = standardized(records)
    vectors = clustering.persisted_vectors(vectors.select("label", "features"))
    try:
        rows = sweep(vectors, range(80, 161, 10), 1e-6, labels)
    finally:
        vectors.unpersist()
    return spark.createDataFrame(rows, "k int, score double")


def k_sweep_onehot_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance for k = 80..160 on standardized one-hot vectors."""
    return _onehot_sweep(spark, data_dir, labels=False)


def k_sweep_onehot_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted label entropy for k = 80..160 on standardized one-hot vectors."""
    return _onehot_sweep(spark, data_dir, labels=True)
