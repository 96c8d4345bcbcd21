"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams of length one to three
that occur in both (a blended-spectrum presence kernel).  A few labelled texts
serve as Nyström landmarks: a text is described by its similarity to each of
them, and kernel ridge regression gives one score per language from these
descriptions.  Whole batches are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import bound_batches
from quarry.llm.words import LOWER, text_bytes
from quarry.operators.joins import lookup_join

SLOTS = 1 << 16         # n-grams are hashed to this many places
ORDERS = 3
ROWS_AT_ONCE = 128
UNKNOWN = "und"


def _places(data: np.ndarray) -> list[np.ndarray]:
    """Hashed place of every n-gram of lower-cased bytes, one array an order."""
    code = LOWER[data].astype(np.uint32)
    found, gram = [code], code
    for order in range(1, ORDERS):
        gram = (gram[:-1] << np.uint32(8)) | code[order:]
        found.append((gram * np.uint32(2654435761) + np.uint32(order)) >> np.uint32(16))
    return found


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, a boolean array of the n-grams it contains; the array
    is reused for the next text."""
    data, bounds = text_bytes(column)
    seen = np.zeros(SLOTS, bool)
    for a, b in zip(bounds, bounds[1:]):
        seen[:] = False
        for places in _places(data[a:b]):
            seen[places] = True
        yield seen


@dataclass
class LanguageModel:
    """Fitted scores: n-gram places in use, the landmarks' n-grams and the
    regression weights per language."""

    languages: list[str]
    places: np.ndarray     # places that any landmark uses
    landmarks: np.ndarray  # places x landmarks, each column of unit length
    weights: np.ndarray    # landmarks x languages

    def describe(self, column: pa.Array) -> np.ndarray:
        """Kernel values of each text with each landmark."""
        out = np.zeros((len(column), self.landmarks.shape[1]), np.float32)
        block = np.zeros((min(ROWS_AT_ONCE, len(column)), len(self.places)), np.float32)
        for row, seen in enumerate(presence(column)):
            at = row % ROWS_AT_ONCE
            total = np.count_nonzero(seen)
            block[at] = seen[self.places]
            block[at] /= np.sqrt(max(total, 1))
            if at == len(block) - 1 or row == len(column) - 1:
                out[row - at:row + 1] = block[:at + 1] @ self.landmarks
        return out

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score between 0 and 1."""
        scores = self.describe(column) @ self.weights
        return scores.argmax(axis=1), np.clip(scores.max(axis=1), 0, 1).astype(float)


def fit(labelled: DataFrame, max_rows: int = 2000, landmarks: int = 200,
        ridge: float = 1e-3) -> LanguageModel | None:
    """Fit a model on rows with a ``text`` and a ``lang``, or return None if
    there are none.

    At most ``max_rows`` rows are used, the same number from each language as
    far as there are so many, drawn by a hash of ``doc_id``; the driver receives
    their n-grams (8 KB a row), never the texts.  Rows without an id are not drawn.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.packbits(seen).tobytes() for seen in presence(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())],
                                             names=["lang", "grams"])

    bound_batches(labelled.sparkSession)
    # The ids are drawn without reading texts.  A hash thins frequent languages
    # out first, so that no task ranks more than about twice the sample.
    keyed = labelled.where("lang is not null and doc_id is not null").select(
        "doc_id", F.col("lang").cast("string"), F.xxhash64("doc_id").alias("draw"))
    sizes = keyed.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    likely = F.pmod("draw", F.lit(1 << 30)) * F.col("n") <= 2.0 * max_rows * (1 << 30)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    drawn = (lookup_join(keyed, sizes, ["lang"], "inner").where(likely).withColumn("turn", turn)
             .orderBy("turn", "lang").limit(max_rows).select("doc_id").distinct())
    sample = (labelled.where("lang is not null and text rlike '\\\\p{L}'")
              .join(F.broadcast(drawn), "doc_id", "left_semi").dropDuplicates(["doc_id"])
              .select(F.col("lang").cast("string"), F.col("text").cast("string")))
    found = (sample.mapInArrow(describe, "lang string, grams binary")
             .orderBy("lang", "grams").toArrow())
    if not found.num_rows:
        return None
    names = np.array(found.column("lang").to_pylist())
    grams = np.frombuffer(b"".join(found.column("grams").to_pylist()), np.uint8).reshape(len(names), -1)
    languages = sorted(set(names))
    chosen = np.random.default_rng(5).permutation(len(names))[:landmarks]
    places = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(grams[chosen], axis=0)))

    def units(rows: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(rows, axis=1)
        return bits[:, places].astype(np.float32) / np.sqrt(bits.sum(axis=1, dtype=np.int64))[:, None].astype(np.float32)

    marks = units(grams[chosen])
    # Nyström map: K_mm^(-1/2) turns landmark similarities into coordinates.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    points = np.concatenate([units(grams[first:first + 100]) @ marks.T
                             for first in range(0, len(grams), 100)]) @ whiten
    target = (names[:, None] == np.array(languages)).astype(float)
    gram = points.T @ points + ridge * len(names) * np.eye(points.shape[1])
    weights = whiten @ np.linalg.solve(gram, points.T @ target)
    return LanguageModel(languages, places, np.ascontiguousarray(marks.T), weights.astype(np.float32))


def predictor(model: LanguageModel | None, spark):
    """Column function: text -> struct of ``lang_pred`` and ``score``.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if nothing could be learned.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(text: pa.Array) -> pa.Array:
        model = shared.value
        best, value = model.predict(text)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(value)],
            ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return lambda text: unknown
    call = F.arrow_udf(score, "struct<lang_pred:string,score:double>").asNondeterministic()
    return lambda text: F.when(F.col(text).rlike(r"\p{L}"), call(text)).otherwise(unknown)
