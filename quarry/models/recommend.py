"""Explicit-feedback ALS recommendation and ranking metrics.

Training data is one rating per (user, item): the latest by time among
ratings 1-5.  Factors come from MLlib's ALS; predictions, top-k lists and
similar items are DataFrames, never driver-side collections.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_positions, top_n, top_n_per_group
from quarry.operators.relational import latest_per_key

ALS_RANK, ALS_ITERATIONS, ALS_REGULARIZATION = 50, 10, 0.01
INT32_MAX = 2**31 - 1
# Items whose cosines with a block are held at a time.
STRIP_ROWS = 512
INDEX_SCHEMA = "id bigint, idx int"


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings 1-5 only, and per (user, item) the latest by ``rated_at``
    (ties: the higher rating)."""
    valid = (ratings.where(F.col("rating").between(1, 5))
             .select("user_id", "item_id", "rating", "rated_at"))
    return latest_per_key(valid, ["user_id", "item_id"], ["rated_at", "rating"])


def ids_fit_int32(train: DataFrame) -> bool:
    """ALS stores ids as 32-bit integers; True when every id fits."""
    lo, hi = train.agg(F.least(F.min("user_id"), F.min("item_id")),
                       F.greatest(F.max("user_id"), F.max("item_id"))).first()
    return lo is None or (lo >= 0 and hi <= INT32_MAX)


def dense_index(ids: DataFrame, column: str) -> DataFrame:
    """(id, idx) with idx = 0..n-1 over the distinct ids, numbered without
    gathering them in one partition."""
    distinct = ids.select(F.col(column).alias("id")).distinct()
    numbered = global_positions(distinct, ["id"], out="pos")
    return numbered.select("id", (F.col("pos") - 1).cast("int").alias("idx"))


class RatingModel:
    """An ALS model plus, for ids beyond 32 bits, the id <-> index maps."""

    def __init__(self, als: ALSModel, users: DataFrame | None = None,
                 items: DataFrame | None = None):
        self.als, self.users, self.items = als, users, items

    def to_index(self, df: DataFrame, column: str, out: str) -> DataFrame:
        index = self.users if column == "user_id" else self.items
        if index is None:
            return df.withColumn(out, F.col(column).cast("int"))
        joined = df.join(index.select(F.col("id").alias(column), F.col("idx").alias(out)),
                         column, "left")
        return joined

    def to_id(self, df: DataFrame, column: str, out: str, users: bool) -> DataFrame:
        index = self.users if users else self.items
        if index is None:
            return df.withColumn(out, F.col(column).cast("bigint"))
        return df.join(index.select(F.col("idx").alias(column), F.col("id").alias(out)),
                       column)

    def save(self, path: str) -> None:
        """Save the factors and the id maps, which are empty unless ids were
        re-indexed."""
        self.als.write().overwrite().save(f"{path}/als")
        none = self.als.userFactors.sparkSession.createDataFrame([], INDEX_SCHEMA)
        for name, index in (("users", self.users), ("items", self.items)):
            (none if index is None else index).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """The model that ``save`` wrote to ``path``."""
        users, items = (spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/{name}")
                        for name in ("users", "items"))
        if users.isEmpty():
            users = items = None
        return cls(ALSModel.load(f"{path}/als"), users, items)

    @property
    def itemFactors(self) -> DataFrame:
        return self.to_id(self.als.itemFactors, "id", "item_id", users=False).select(
            F.col("item_id").alias("id"), "features")


def fit_factors(train: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS,
                reg: float = ALS_REGULARIZATION, seed: int = 42) -> RatingModel:
    """Fit ALS on (user_id, item_id, rating); the training rows are kept in
    memory and on disk across the alternating steps.  Ids that do not fit in
    32 bits are mapped to dense indices first."""
    users = items = None
    if not ids_fit_int32(train):
        users, items = dense_index(train, "user_id"), dense_index(train, "item_id")
    model = RatingModel(None, users, items)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
              userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="nan", intermediateStorageLevel="MEMORY_AND_DISK",
              finalStorageLevel="MEMORY_AND_DISK")
    data = model.to_index(model.to_index(train, "user_id", "user"), "item_id", "item")
    data = data.select("user", "item", F.col("rating").cast("float").alias("rating"))
    model.als = als.fit(data)
    return model


def predict_pairs(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Prediction (dot product of factors) per (user_id, item_id); null when
    either side has no factors."""
    staged = model.to_index(model.to_index(pairs.select("user_id", "item_id"),
                                           "user_id", "user"), "item_id", "item")
    if model.users is None:
        # Ids beyond 32 bits match no factor: predict null rather than wrap.
        fits = F.col("user_id").between(0, INT32_MAX) & F.col("item_id").between(0, INT32_MAX)
        staged = staged.withColumn("user", F.when(fits, F.col("user"))) \
            .withColumn("item", F.when(fits, F.col("item")))
    scored = model.als.transform(staged)
    pred = F.col("prediction").cast("double")
    return scored.select("user_id", "item_id",
                         F.when(F.isnan(pred), F.lit(None).cast("double")).otherwise(pred)
                         .alias("prediction"))


def recommend_top_k(model: RatingModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """The ``k`` highest-predicted items of every user, or only of ``users``
    (``user_id``): (user_id, rank, item_id, prediction), ties to the smaller
    item id.

    Each user's list arrives as one array; it is re-ordered in place (by
    prediction descending, then item) and numbered, so no shuffle is added.
    """
    if users is None:
        recs = model.als.recommendForAllUsers(k)
    else:
        chosen = model.to_index(users.where(F.col("user_id").between(0, INT32_MAX))
                                if model.users is None else users, "user_id", "user")
        recs = model.als.recommendForUserSubset(chosen.where("user is not null"), k)
    ordered = F.sort_array(F.transform("recommendations", lambda r: F.struct(
        (-r["rating"].cast("double")).alias("neg"), r["item"].alias("item"))))
    flat = recs.select("user", F.posexplode(ordered).alias("pos", "r")).select(
        "user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.item").alias("item"),
        (-F.col("r.neg")).alias("prediction"))
    if model.users is None:
        return flat.select(F.col("user").cast("bigint").alias("user_id"), "rank",
                           F.col("item").cast("bigint").alias("item_id"), "prediction")
    flat = model.to_id(model.to_id(flat, "user", "user_id", users=True), "item", "item_id",
                       users=False)
    return flat.select("user_id", "rank", "item_id", "prediction")


def item_factors(model: RatingModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")


def _block_top_k(k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"item_id": [], "similar_id": [], "cosine": []})
        lv = np.stack(left["features"].to_numpy()).astype(np.float64)
        rv = np.stack(right["features"].to_numpy()).astype(np.float64)
        lv /= np.linalg.norm(lv, axis=1, keepdims=True)
        rv /= np.linalg.norm(rv, axis=1, keepdims=True)
        lid = left["item_id"].to_numpy()
        rid = right["item_id"].to_numpy()
        found = [_strip_top_k(lid[i:i + STRIP_ROWS], lv[i:i + STRIP_ROWS], rid, rv, k)
                 for i in range(0, len(lid), STRIP_ROWS)]
        return pd.concat(found, ignore_index=True)
    return run


def _strip_top_k(lid: np.ndarray, lv: np.ndarray, rid: np.ndarray, rv: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rid`` for each of ``lid``: by cosine descending, then
    id ascending.  Only those as good as the k-th best are sorted."""
    sims = lv @ rv.T
    sims[lid[:, None] == rid[None, :]] = -np.inf
    least = np.partition(sims, -min(k, len(rid)), axis=1)[:, -min(k, len(rid)), None]
    rows, cols = np.nonzero((sims >= least) & np.isfinite(sims))
    vals = sims[rows, cols]
    order = np.lexsort((rid[cols], -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return pd.DataFrame({"item_id": lid[rows[keep]], "similar_id": rid[cols[keep]],
                         "cosine": np.clip(vals[keep], -1.0, 1.0)})


def similar_by_cosine(factors: DataFrame, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """For every item, the ``k`` other items of highest cosine similarity.

    Exact: items are hashed into blocks of about ``block_rows``; each pair of
    blocks meets in one task, which scores the block pair as one matrix
    product and keeps only each item's top ``k``; a final per-item top-k
    merges the blocks.  Zero vectors have no cosine and never appear.
    """
    vecs = factors.select("item_id", F.col("features").cast("array<double>").alias("features"))
    sq = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x)
    vecs = vecs.where(sq > 0)
    n = vecs.count()
    blocks = max(1, math.ceil(n / block_rows))
    blk = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vecs.select(blk.alias("lb"), every.alias("rb"), "item_id", "features")
    right = vecs.select(every.alias("lb"), blk.alias("rb"), "item_id", "features")
    partial = (left.groupBy("lb", "rb").cogroup(right.groupBy("lb", "rb"))
               .applyInPandas(_block_top_k(k),
                              "item_id bigint, similar_id bigint, cosine double"))
    return top_n_per_group(partial, ["item_id"], [F.desc("cosine"), F.asc("similar_id")], k)


def similar_to_item(factors: DataFrame, item: int, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to one item: (rank, similar_id, cosine).
    The item's vector is broadcast and compared with each other one."""
    vecs = factors.select("item_id", F.col("features").cast("array<double>").alias("features"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)

    own = vecs.where(F.col("item_id") == item).select(F.col("features").alias("own"))
    norms = F.sqrt(dot("features", "features")) * F.sqrt(dot("own", "own"))
    scored = (vecs.where(F.col("item_id") != item).join(F.broadcast(own))
              .select(F.col("item_id").alias("similar_id"),
                      F.when(norms > 0, dot("features", "own") / norms).alias("cosine"))
              .where("cosine is not null"))
    return top_n(scored, [F.desc("cosine"), F.asc("similar_id")], k)


def average_precision_at_k(predicted: DataFrame, actual: DataFrame, users: DataFrame,
                           k: int = 10) -> DataFrame:
    """AP@k per user.

    ``predicted`` holds (user_id, pos, item_id) with pos 1..k, ``actual`` the
    distinct (user_id, item_id) relevant pairs, ``users`` the users to score.
    AP = sum over hit positions i of (hits up to i) / i, divided by
    min(|actual|, k); 1.0 when actual is empty.  Everything is a join on
    (user, item) and a window over at most k hit rows per user.
    """
    hits = predicted.where(F.col("pos") <= k).join(actual, ["user_id", "item_id"])
    ranked = hits.select("user_id", "pos", F.row_number().over(
        Window.partitionBy("user_id").orderBy("pos")).alias("hit_no"))
    summed = ranked.groupBy("user_id").agg(F.sum(F.col("hit_no") / F.col("pos")).alias("psum"))
    sizes = actual.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_actual"))
    scored = (users.join(sizes, "user_id", "left").join(summed, "user_id", "left")
              .select("user_id", F.coalesce("n_actual", F.lit(0)).alias("n_actual"), "psum"))
    ap = F.when(F.col("n_actual") == 0, F.lit(1.0)).otherwise(
        F.coalesce("psum", F.lit(0.0)) / F.least(F.col("n_actual"), F.lit(k)))
    return scored.select("user_id", F.col("n_actual").cast("bigint"), ap.alias("ap"))
