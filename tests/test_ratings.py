import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.models import recommend
from quarry.plans.ratings import jobs as ratings

EXACT = ["broadcast_title_join", "ratings_of_user", "items_by_user", "top_rated_per_user",
         "item_rating_summary", "user_activity_summary", "rating_histogram", "genre_popularity",
         "rating_quality_report", "rating_latest_upsert", "title_tokens_joined",
         "popularity_average_precision", "title_token_rows", "ratings_without_title"]


def test_title_join_is_broadcast(spark, sf001):
    df = ratings.broadcast_title_join(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_average_precision_cases(spark):
    # actual [1,2,3] vs predicted [1,4,2]; actual [] ; repeated actual counts once per item
    pred = spark.createDataFrame([(1, 1, 1), (1, 2, 4), (1, 3, 2), (2, 1, 1), (2, 2, 2)],
                                 "user_id long, pos int, item_id long")
    actual = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "user_id long, item_id long")
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = {r.user_id: r.ap for r in recommend.average_precision_at_k(pred, actual, users, 3).collect()}
    assert math.isclose(got[1], (1 / 1 + 2 / 3) / 3, rel_tol=1e-9)
    assert got[2] == 1.0


def test_block_cosine_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 5))
    vecs[3] = 0.0  # a zero vector has no cosine
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    factors = spark.createDataFrame(rows, "item_id long, features array<double>")
    got = recommend.similar_by_cosine(factors, k=4, block_rows=16).collect()
    norm = vecs / np.maximum(np.linalg.norm(vecs, axis=1, keepdims=True), 1e-300)
    sims = norm @ norm.T
    expect = {}
    for i in range(60):
        if i == 3:
            continue
        cand = sorted(((-sims[i, j], j) for j in range(60) if j not in (i, 3)))[:4]
        expect[i] = [(j, -s) for s, j in cand]
    have = {}
    for r in sorted(got, key=lambda r: (r.item_id, r.rank)):
        have.setdefault(r.item_id, []).append((r.similar_id, r.cosine))
    assert set(have) == set(expect)
    for i, lst in expect.items():
        assert [j for j, _ in have[i]] == [j for j, _ in lst]
        assert np.allclose([c for _, c in have[i]], [c for _, c in lst])


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    return ratings.als_rating_prediction(spark, sf001).cache()


def test_als_predictions_one_per_pair_and_fit(spark, sf001, predictions):
    pairs = ratings.user_ratings(spark, sf001).select("user_id", "item_id").distinct().count()
    assert predictions.count() == pairs
    train = ratings.counted(spark, sf001)
    err = (train.join(predictions, ["user_id", "item_id"])
           .agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0])
    assert err < 1.0


def test_unknown_user_predicts_null(spark, sf001):
    model = ratings.fitted_model(spark, sf001)
    pair = spark.createDataFrame([(10**9, 1)], "user_id long, item_id long")
    assert recommend.predict_pairs(model, pair).first().prediction is None


def test_top_k_recommendations_non_increasing(spark, sf001):
    recs = ratings.top_k_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append((r.rank, r.prediction))
    for lst in by_user.values():
        preds = [p for _, p in sorted(lst)]
        assert all(a >= b for a, b in zip(preds, preds[1:]))
        assert len(preds) <= 10


def test_ids_beyond_32_bits_are_reindexed(spark):
    # Made-up ratings whose ids do not fit in 32 bits.
    big = 5_000_000_000
    rows = [(big + u, big * 2 + i, 1 + (u * 7 + i) % 5, f"2025-01-0{1 + i % 9} 00:00:00")
            for u in range(12) for i in range(8) if (u + i) % 3]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating int, t string") \
        .select("user_id", "item_id", "rating", F.col("t").cast("timestamp_ntz").alias("rated_at"))
    model = recommend.fit_factors(recommend.counted_ratings(df), rank=4, max_iter=5)
    assert model.users is not None
    preds = recommend.predict_pairs(model, df.select("user_id", "item_id").distinct()).collect()
    assert len(preds) == len({(r[0], r[1]) for r in rows})
    assert all(p.prediction is not None for p in preds)
    recs = recommend.recommend_top_k(model, 3).collect()
    assert {r.user_id for r in recs} == {r[0] for r in rows}
    assert all(r.item_id >= big * 2 for r in recs)


def test_holdout_error_laws(spark, sf001):
    train, test = sorted(ratings.rating_model_holdout_error(spark, sf001).collect(),
                         key=lambda r: r.split, reverse=True)
    assert train.split == "train" and train.scored == train.pairs > 0 and train.rmse < 1.0
    assert test.scored <= test.pairs
    assert train.pairs + test.pairs == ratings.counted(spark, sf001).count()
    early = ratings.rating_model_holdout_error(spark, sf001, cut="1970-01-01 00:00:00").collect()
    assert {(r.split, r.scored, r.rmse) for r in early} == {("train", 0, None), ("test", 0, None)}


def test_model_selection(spark, sf001, scratch_dir):
    rated = ratings.counted(spark, sf001)
    results, model = ratings.select_model(rated, "2026-07-01 00:00:00", scratch_dir + "/selected", (2, 10), (0.01, 0.3))
    rows = results.collect()
    assert [(r.rank, r.regularization) for r in rows] == [(2, 0.01), (2, 0.3), (10, 0.01), (10, 0.3)]
    pairs = [(r.user_id, r.item_id, str(r.rated_at) < "2026-07-01") for r in rated.collect()]
    users, items = {u for u, _, early in pairs if early}, {i for _, i, early in pairs if early}
    assert {r.scored for r in rows} == {sum(not early and u in users and i in items for u, i, early in pairs)}
    best, = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows) > 0
    again = recommend.RatingModel.load(spark, scratch_dir + "/selected")
    assert model.als.rank == again.als.rank == best.rank
    assert again.itemFactors.count() == len({i for _, i, _ in pairs})


@pytest.mark.parametrize("cut", ["1970-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_nothing_is_chosen_without_later_ratings(spark, sf001, cut):
    rows = ratings.rating_model_selection(spark, sf001, cut).collect()
    assert len(rows) == 6 and {(r.scored, r.rmse, r.chosen) for r in rows} == {(0, None, False)}


def test_map_at_k_is_the_mean_over_users(spark, sf001):
    row, = ratings.recommendation_map_at_k(spark, sf001).collect()
    latest = ratings.counted(spark, sf001)
    lists, liked = {}, {}
    for r in recommend.recommend_top_k(recommend.fit_factors(latest), 10).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.item_id)
    for r in latest.collect():
        liked.setdefault(r.user_id, set()).update([r.item_id] if r.rating >= 4 else [])
    scores = []
    for user, own in liked.items():
        hits, score = 0, 0.0
        for place, item in enumerate(lists[user], 1):
            if item in own:
                hits += 1
                score += hits / place
        scores.append(score / min(len(own), 10) if own else 1.0)
    assert row.users == len(liked) and abs(row.map - sum(scores) / len(scores)) < 1e-9


def test_report_equals_the_lists_of_all_users_and_items(spark, sf001, scratch_dir):
    model = ratings.fitted_model(spark, sf001)
    model.save(scratch_dir + "/model")
    again = recommend.RatingModel.load(spark, scratch_dir + "/model")
    user = spark.createDataFrame([(17,)], "user_id long")
    own = {(r.rank, r.item_id) for r in recommend.recommend_top_k(again, 5, user).collect()}
    every = recommend.recommend_top_k(model, 5).where("user_id = 17").collect()
    assert own == {(r.rank, r.item_id) for r in every} and own
    factors = recommend.item_factors(model)
    item = every[0].item_id
    near = recommend.similar_to_item(factors, item, 5).collect()
    full = recommend.similar_by_cosine(factors, 5).where(F.col("item_id") == item).collect()
    assert {(r.rank, r.similar_id) for r in near} == {(r.rank, r.similar_id) for r in full}
    sections = {r.section for r in ratings.recommendation_report(spark, sf001).collect()}
    assert sections == {"prediction", "history", "recommendation", "similar"}
