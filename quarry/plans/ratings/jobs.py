"""Jobs over ``user_ratings`` and the ``titles`` catalogue.

"Counted" ratings are those with a rating 1-5, reduced to the latest per
(user, item) by ``rated_at`` (ties: higher rating).  Titles are attached by
a lookup join that broadcasts the catalogue only after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_drop_trailing
from quarry.models import recommend
from quarry.models.itemsets import rules_between_items
from quarry.operators.aggregates import collect_by_key
from quarry.operators.joins import lookup_join, missing_keys_report
from quarry.operators.merge import LatestWinsTable
from quarry.operators.ranking import top_n, top_n_per_group
from quarry.operators.relational import lookup_by_key
from quarry.session import fresh_dir, shared_dir
from quarry.sources.files import read_table

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]
RATING_SCHEMA = "user_id bigint, item_id bigint, rating int, rated_at timestamp_ntz"


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_ratings", RATING_COLUMNS, spread_scan=True)


def titles(spark: SparkSession, data_dir: str, columns=("item_id", "title")) -> DataFrame:
    return read_table(spark, data_dir, "titles", list(columns))


def counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.counted_ratings(user_ratings(spark, data_dir))


def with_titles(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach ``title`` (null when the item is unknown) without multiplying rows."""
    return lookup_join(df, catalogue.select("item_id", "title"), ["item_id"], "left")


# ----------------------------------------------------------- lookups, joins
def attach_titles(ratings: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings of known items with their title, and the report of ratings
    whose item has no title (item_id, rows)."""
    cat = catalogue.select("item_id", "title")
    joined = lookup_join(ratings.select("user_id", "item_id", "rating"), cat, ["item_id"], "inner")
    return (joined.select("user_id", "item_id", "rating", "title"),
            missing_keys_report(ratings, cat, "item_id"))


def broadcast_title_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of a catalogued item with its title; the catalogue is
    broadcast so the ratings are never shuffled.  The unmatched ratings are
    written as a report to the shared folder."""
    joined, missing = attach_titles(user_ratings(spark, data_dir), titles(spark, data_dir))
    missing.write.mode("overwrite").parquet(shared_dir(spark, "reports", "ratings_without_title"))
    return joined


def ratings_without_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalogue, with all their rating rows
    counted: what the title joins leave out."""
    missing = missing_keys_report(user_ratings(spark, data_dir), titles(spark, data_dir), "item_id")
    return missing.withColumnRenamed("rows", "row_count")


def ratings_of_user(spark: SparkSession, data_dir: str, user: int = 17) -> DataFrame:
    """All rows of one user, unchanged (filter pushed to the scan)."""
    return lookup_by_key(user_ratings(spark, data_dir), "user_id", user)


def items_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated item id per user, sorted, duplicates kept; a heavy
    rater's list is built by many tasks before one merge."""
    return collect_by_key(user_ratings(spark, data_dir), "user_id", "item_id",
                          row_id=RATING_COLUMNS).select("user_id", "items", "n")


def top_rated_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-rated items (ties to the smaller id) with titles."""
    best = top_n_per_group(counted(spark, data_dir), ["user_id"],
                           [F.desc("rating"), F.asc("item_id")], k)
    return with_titles(best, titles(spark, data_dir)).select(
        "user_id", "rank", "item_id", "rating", "title")


# --------------------------------------------------------------- summaries
def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ratings and their mean per item, with the title."""
    per_item = (counted(spark, data_dir).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("ratings"),
                     F.avg("rating").alias("avg_rating")))
    return with_titles(per_item, titles(spark, data_dir)).select(
        "item_id", "ratings", "avg_rating", "title")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ratings, mean, first and last rating time per user."""
    return (counted(spark, data_dir).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
                 F.min("rated_at").alias("first_rated"), F.max("rated_at").alias("last_rated")))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw rating value, null and out-of-range values included."""
    return (user_ratings(spark, data_dir).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("row_count")))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted ratings and mean rating per genre of the rated title."""
    genres = titles(spark, data_dir, ("item_id", "genres")).select(
        "item_id", F.array_distinct("genres").alias("genres"))
    rated = lookup_join(counted(spark, data_dir).select("item_id", "rating"), genres,
                        ["item_id"], "inner")
    return (rated.select(F.explode("genres").alias("genre"), "rating")
            .where(F.col("genre").isNotNull())
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating")))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per item, over all rows."""
    return (user_ratings(spark, data_dir).groupBy("item_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("est_raters")))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per data-quality issue: null_rating, out_of_range, repeated_row,
    re_rating, unknown_item (a row may count under several).

    One shuffle reduces the feed to distinct rows with their copy counts;
    every issue is a small aggregate of that.
    """
    rows = user_ratings(spark, data_dir)
    exact = rows.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_pair = (exact.groupBy("user_id", "item_id")
                .agg(F.count(F.lit(1)).alias("variants"), F.sum("c").alias("rows")))
    known = titles(spark, data_dir, ("item_id",))
    unknown = exact.join(known, "item_id", "left_anti")
    rating = F.col("rating")
    summary = exact.agg(
        F.sum(F.when(rating.isNull(), F.col("c"))).alias("null_rating"),
        F.sum(F.when(~rating.between(1, 5), F.col("c"))).alias("out_of_range"),
        F.sum(F.col("c") - 1).alias("repeated_row"))
    rerated = per_pair.agg(F.sum(F.when(F.col("variants") > 1, F.col("rows"))).alias("re_rating"))
    unknown_rows = unknown.agg(F.sum("c").alias("unknown_item"))
    long = (summary.select(F.expr("stack(3, 'null_rating', null_rating, 'out_of_range', "
                                  "out_of_range, 'repeated_row', repeated_row) AS (issue, row_count)"))
            .unionByName(rerated.select(F.lit("re_rating").alias("issue"),
                                        F.col("re_rating").alias("row_count")))
            .unionByName(unknown_rows.select(F.lit("unknown_item").alias("issue"),
                                             F.col("unknown_item").alias("row_count"))))
    return long.select("issue", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


# ------------------------------------------------------------------ merges
def rating_table(spark: SparkSession, path: str) -> LatestWinsTable:
    return LatestWinsTable(spark, path, ["user_id", "item_id"], ["rated_at", "rating"],
                           RATING_SCHEMA)


def merge_ratings(table: LatestWinsTable, batch: DataFrame, quarantine_path: str) -> int:
    """Merge a batch of ratings: rows with a rating outside 1-5 (or null) go
    to the quarantine and never replace a value.  ``quarantine_path`` belongs
    to the batch: merging it again writes the same rows there again."""
    ok = F.coalesce(F.col("rating").between(1, 5), F.lit(False))
    batch.where(~ok).write.mode("overwrite").parquet(quarantine_path)
    return table.merge(batch.where(ok).select(*RATING_COLUMNS))


def rating_latest_upsert(spark: SparkSession, data_dir: str, path: str | None = None,
                         batches: int = 3) -> DataFrame:
    """Maintain the current rating per (user, item) by merging the feed in
    ``batches`` slices (and the first slice again, which changes nothing)."""
    base = path or fresh_dir(spark, "tables", "ratings_current")
    table = rating_table(spark, f"{base}/table")
    rows = user_ratings(spark, data_dir)
    slice_of = F.pmod(F.xxhash64(*RATING_COLUMNS), F.lit(batches))
    for b in range(batches):
        merge_ratings(table, rows.where(slice_of == b), f"{base}/quarantine/batch={b}")
    merge_ratings(table, rows.where(slice_of == 0), f"{base}/quarantine/batch=0")
    return table.current()


# ----------------------------------------------------------------- titles
def title_tokens_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens (split on single spaces, trailing empty pieces dropped)
    joined without separators, with their count."""
    cat = titles(spark, data_dir)
    tokens = split_drop_trailing("title", " ")
    null = F.col("title").isNull()
    return cat.select("item_id",
                      F.when(~null, F.array_join(tokens, "")).alias("joined"),
                      F.when(~null, F.size(tokens)).cast("int").alias("n_tokens"))


def title_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of each title (trailing empty pieces
    dropped, inner ones kept), with its 1-based position."""
    cat = titles(spark, data_dir)
    tokens = split_drop_trailing("title", " ")
    return (cat.where(F.col("title").isNotNull())
            .select("item_id", F.posexplode(tokens).alias("pos", "token"))
            .select("item_id", (F.col("pos") + 1).cast("int").alias("position"), "token"))


# --------------------------------------------------------- recommendation
def popularity_average_precision(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """AP@k per user of one most-rated-items list against the items the
    user rated 4 or 5."""
    latest = counted(spark, data_dir)
    popular = top_n(latest.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")),
                    [F.desc("n"), F.asc("item_id")], k, out="pos").select("item_id", "pos")
    users = latest.select("user_id").distinct()
    actual = latest.where(F.col("rating") >= 4).select("user_id", "item_id")
    # The list has k rows, so the per-user prediction is a broadcast of k rows.
    predicted = actual.join(F.broadcast(popular), "item_id").select("user_id", "pos", "item_id")
    return recommend.average_precision_at_k(predicted, actual, users, k)


def items_liked_together(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Rules between items that at least ``share`` of all users who like any
    item rated 4 or 5."""
    liked = counted(spark, data_dir).where("rating >= 4")
    return rules_between_items(liked.groupBy("user_id").agg(F.collect_list("item_id").alias("items")), share)


def fitted_model(spark: SparkSession, data_dir: str):
    return recommend.fit_factors(counted(spark, data_dir))


def als_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating for every (user, item) pair of the feed from ALS
    factors (rank 50, 10 iterations, regularization 0.01); the model is
    saved under the shared folder for later scoring."""
    model = fitted_model(spark, data_dir)
    model.save(shared_dir(spark, "models", "ratings_als"))
    pairs = user_ratings(spark, data_dir).select("user_id", "item_id").distinct()
    return recommend.predict_pairs(model, pairs)


def rating_model_holdout_error(spark: SparkSession, data_dir: str,
                               cut: str = "2026-07-01 00:00:00") -> DataFrame:
    """Error of the rating model on the ratings before ``cut``, which it is
    trained on, and on the later ones.  The model is saved and the stored copy
    does the scoring.  Pairs whose user or item it has not seen get no score."""
    before = F.col("rated_at") < F.lit(cut).cast("timestamp_ntz")
    rated = counted(spark, data_dir).withColumn(
        "split", F.when(before, "train").otherwise("test")).checkpoint()
    train = rated.where("split = 'train'")
    scored = rated.withColumn("prediction", F.lit(None).cast("double"))
    if not train.isEmpty():
        path = fresh_dir(spark, "models", "ratings_holdout")
        recommend.fit_factors(train).save(path)
        model = recommend.RatingModel.load(spark, path)
        scored = rated.join(recommend.predict_pairs(model, rated), ["user_id", "item_id"], "left")
    errors = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("prediction").alias("scored"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"))
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    return both.join(errors, "split", "left").select(
        "split", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"), "rmse")


def rating_model_selection(spark: SparkSession, data_dir: str, cut: str = "2026-07-01 00:00:00") -> DataFrame:
    """Compare settings of the rating model by their error on ratings from
    ``cut`` on.  The best one is fitted on all ratings and saved."""
    results, _ = select_model(counted(spark, data_dir), cut, fresh_dir(spark, "models", "ratings_selected"))
    return results


def select_model(rated: DataFrame, cut: str, path: str, ranks: Sequence[int] = (10, 50),
                 regularizations: Sequence[float] = (0.01, 0.1, 0.3)) -> tuple[DataFrame, recommend.RatingModel | None]:
    """Fit each setting on the ratings before ``cut``, measure it on the later
    ones, and save the best, fitted on all, to ``path``.

    Returns a row per setting and the saved model.  Equal errors go to the
    lower rank, then to the stronger regularization.  Without a later rating
    of a user and an item seen before, nothing is chosen or saved.
    """
    spark = rated.sparkSession
    rated = rated.checkpoint()
    before = F.col("rated_at") < F.lit(cut).cast("timestamp_ntz")
    train = rated.where(before)
    later = (rated.where(~before).join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(train.select("item_id").distinct(), "item_id", "left_semi").checkpoint())
    scored = later.count()
    found = []
    for rank, regularization in product(ranks, regularizations):
        error = None
        if scored:
            predicted = recommend.predict_pairs(recommend.fit_factors(train, rank, reg=regularization), later)
            error = later.join(predicted, ["user_id", "item_id"]).agg(
                F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
        found.append((rank, regularization, scored, error))
    best, model = None, None
    if scored:
        best = min(found, key=lambda r: (r[3], r[0], -r[1]))
        recommend.fit_factors(rated, best[0], reg=best[1]).save(path)
        model = recommend.RatingModel.load(spark, path)
    return spark.createDataFrame([(*row, row is best) for row in found],
                                 "rank int, regularization double, scored bigint, rmse double, chosen boolean"), model


def top_k_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` highest-predicted items with titles."""
    recs = recommend.recommend_top_k(fitted_model(spark, data_dir), k)
    return with_titles(recs, titles(spark, data_dir)).select(
        "user_id", "rank", "item_id", "prediction", "title")


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item, the ``k`` items whose factors have the highest cosine."""
    factors = recommend.item_factors(fitted_model(spark, data_dir))
    return recommend.similar_by_cosine(factors, k).select(
        "item_id", "rank", "similar_id", "cosine")


def recommendation_map_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean AP@k of the ALS top-k lists against items rated 4 or 5."""
    latest = counted(spark, data_dir)
    recs = recommend.recommend_top_k(recommend.fit_factors(latest), k)
    predicted = recs.select("user_id", F.col("rank").alias("pos"), "item_id")
    users = latest.select("user_id").distinct()
    actual = latest.where(F.col("rating") >= 4).select("user_id", "item_id")
    ap = recommend.average_precision_at_k(predicted, actual, users, k)
    return ap.agg(F.count(F.lit(1)).alias("users"), F.avg("ap").alias("map"))


def recommendation_report(spark: SparkSession, data_dir: str, user: int = 17,
                          item: int | None = None, k: int = 10) -> DataFrame:
    """The whole rating-analysis run for one user, in long form
    (section, rank, item_id, title, value):

    * ``prediction``: the predicted rating of (user, item), ``item`` being
      the user's best-rated item when not given;
    * ``history``: the user's ``k`` best-rated titles (value = rating);
    * ``recommendation``: the ``k`` highest-predicted titles;
    * ``similar``: the ``k`` items most similar to ``item`` (value = cosine).
    """
    latest = counted(spark, data_dir)
    cat = titles(spark, data_dir)
    model = recommend.fit_factors(latest)
    history = top_n_per_group(latest.where(F.col("user_id") == user), ["user_id"],
                              [F.desc("rating"), F.asc("item_id")], k)
    if item is None:
        first = history.where(F.col("rank") == 1).select("item_id").first()
        item = first[0] if first else 0
    pair = latest.sparkSession.createDataFrame([(user, item)], "user_id bigint, item_id bigint")
    pred = recommend.predict_pairs(model, pair).select(
        F.lit("prediction").alias("section"), F.lit(1).alias("rank"), "item_id",
        F.col("prediction").alias("value"))
    hist = history.select(F.lit("history").alias("section"), "rank", "item_id",
                          F.col("rating").cast("double").alias("value"))
    recs = (recommend.recommend_top_k(model, k, pair.select("user_id"))
            .select(F.lit("recommendation").alias("section"), "rank", "item_id",
                    F.col("prediction").alias("value")))
    sims = (recommend.similar_to_item(recommend.item_factors(model), item, k)
            .select(F.lit("similar").alias("section"), "rank",
                    F.col("similar_id").alias("item_id"), F.col("cosine").alias("value")))
    report = pred.unionByName(hist).unionByName(recs).unionByName(sims)
    return with_titles(report, cat).select("section", "rank", "item_id", "title", "value")
