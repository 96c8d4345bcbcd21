"""Physical-plan properties that matter at scale."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import salted_sum
from quarry.plans.numbers import jobs as numbers
from quarry.plans.ratings import jobs as ratings
from quarry.plans.weblogs import jobs as weblogs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(ratings.rating_histogram(spark, sf001))
    assert "ReadSchema: struct<rating:int>" in p


def test_top_n_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(weblogs.top_urls_by_hits(spark, sf001))
    assert "TakeOrderedAndProject" in plan(numbers.top_five_values(spark, sf001))


def test_per_user_top_k_limits_groups(spark, sf001):
    assert "WindowGroupLimit" in plan(ratings.top_rated_per_user(spark, sf001))


def test_title_lookup_broadcasts(spark, sf001):
    assert "BroadcastHashJoin" in plan(ratings.top_rated_per_user(spark, sf001))


def test_no_python_evaluation_in_sql_jobs(spark, sf001):
    for df in [weblogs.access_log_report(spark, sf001), weblogs.ip_totals_sorted(spark, sf001),
               ratings.rating_quality_report(spark, sf001)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_global_numbering_never_uses_one_partition(spark):
    from quarry.operators.ranking import global_positions
    df = spark.range(0, 5000).select((F.col("id") % 13).alias("v"), "id")
    p = global_positions(df, ["v", "id"], checkpoint=False)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "rangepartitioning(v" in p
    # The single-partition exchange carries only the per-partition size table.
    assert p.count("Exchange SinglePartition") == 1
    single = p.split("Exchange SinglePartition")[1]
    assert "HashAggregate(keys=[_pid" in single.split("\n")[1]


def test_report_reuses_one_aggregation(spark, sf001):
    df = weblogs.access_log_report(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final or final.count("Exchange hashpartitioning(ip") == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a_b", "a_c", "x"]),
                          st.integers(min_value=0, max_value=10**6)), min_size=1, max_size=60))
def test_salted_sum_equals_plain_sum(spark, rows):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)],
                               "key string, value long, rid long")
    salted = salted_sum(df, "key", {"total": F.sum("value"), "n": F.count(F.lit(1))}, ["rid"], 4)
    got = {r.key: (r.total, r.n) for r in salted.collect()}
    want = {}
    for k, v in rows:
        t, n = want.get(k, (0, 0))
        want[k] = (t + v, n + 1)
    assert got == want


def test_strict_lookup_policies(spark):
    import pytest
    from quarry.operators.joins import strict_lookup_join
    big = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)], "key int, value double")
    small = spark.createDataFrame([(1, "one"), (2, "two")], "key int, name string")
    assert strict_lookup_join(big, small, ["key"], "null").count() == 4
    assert strict_lookup_join(big, small, ["key"], "drop").count() == 3
    with pytest.raises(Exception):
        strict_lookup_join(big, small, ["key"], "error").count()
    ok = strict_lookup_join(big.where("key < 3"), small, ["key"], "error")
    assert sorted(r.name for r in ok.collect()) == ["one", "one", "two"]
