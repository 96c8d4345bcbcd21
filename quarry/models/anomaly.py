"""Connection anomaly detection: one-hot encoding, population
standardization and k-means; a record is anomalous when its distance to the
nearest centre exceeds the n-th largest training distance.

The fitted detector (vocabulary, scaling, centres, threshold) is saved and
reloaded to score new records, alone or inside a streaming query.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import CONN_CATEGORICAL_FIELDS, CONN_NUMERIC_FIELDS
from quarry.models import clustering
from quarry.models.features import CategoryVocabulary, Standardizer


@dataclass
class AnomalyDetector:
    vocabulary: CategoryVocabulary
    scaler: Standardizer
    model: KMeansModel
    threshold: float | None
    # (keys..., distance) of the training records beyond the threshold, kept
    # when fit() is given key columns; at most ``top - 1`` rows by the rule.
    training_anomalies: list | None = None

    @classmethod
    def fit(cls, records: DataFrame, k: int = 150, tol: float = 1e-6, top: int = 100,
            seed: int = 1, max_iter: int | None = None,
            keys: Sequence[str] = ()) -> AnomalyDetector:
        """Fit vocabulary, scaling, ``k`` centres and the threshold (the
        ``top``-th largest training distance).

        The parsed records are kept (memory, then disk) until they are
        standardized vectors; one copy of those then serves all iterations and
        the threshold pass.
        """
        fields = ["duration", *CONN_CATEGORICAL_FIELDS, *CONN_NUMERIC_FIELDS]
        kept = clustering.persisted(records.select(*keys, *fields))
        vectors = None
        try:
            vocab = CategoryVocabulary.fit(kept)
            raw = vocab.one_hot(kept, "_raw")
            scaler = Standardizer.fit(raw, "_raw", 19 + vocab.width())
            vectors = clustering.persisted_vectors(
                raw.select(*keys, scaler.apply("_raw").alias("features")))
            vectors.count()
            kept.unpersist()
            model = clustering.fit_kmeans(vectors, "features", k, tol, max_iter, seed)
            scored = clustering.score_with_model(model, vectors, "features")
            # The ``top`` farthest rows hold the threshold and all beyond it.
            farthest = (scored.select(*keys, "distance").orderBy(F.desc("distance"))
                        .limit(top).collect())
            threshold = min((r.distance for r in farthest), default=None)
            flagged = [r for r in farthest if r.distance > threshold]
        finally:
            kept.unpersist()
            if vectors is not None:
                vectors.unpersist()
        return cls(vocab, scaler, model, threshold, flagged if keys else None)

    def features(self, records: DataFrame) -> DataFrame:
        raw = self.vocabulary.one_hot(records, "_raw")
        return raw.select("*", self.scaler.apply("_raw").alias("features")).drop("_raw")

    def score(self, records: DataFrame) -> DataFrame:
        """Records with ``features``, ``cluster`` and ``distance``; an unseen
        category fails the job."""
        return clustering.score_with_model(self.model, self.features(records), "features")

    def anomalies(self, records: DataFrame) -> DataFrame:
        scored = self.score(records)
        if self.threshold is None:
            return scored.limit(0)
        return scored.where(F.col("distance") > F.lit(self.threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/kmeans")
        self.vocabulary.table.write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = json.dumps({"means": self.scaler.means, "stddevs": self.scaler.stddevs,
                           "threshold": self.threshold})
        spark.createDataFrame([(meta,)], "value string").write.mode("overwrite").text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyDetector:
        meta = json.loads(spark.read.text(f"{path}/meta").first().value)
        return cls(CategoryVocabulary.of(spark.read.parquet(f"{path}/vocabulary")),
                   Standardizer(meta["means"], meta["stddevs"]),
                   KMeansModel.load(f"{path}/kmeans"), meta["threshold"])
