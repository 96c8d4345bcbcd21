from itertools import accumulate

from pyspark.sql import functions as F

from quarry.operators.ranking import running_total


def test_running_total_spreads_a_large_group(spark):
    rows = [("large", i * 37 % 1009, i % 7) for i in range(1009)] + [("small", 1, 5), ("small", 2, None)]
    df = spark.createDataFrame(rows, "name string, at int, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_total(df, ["name"], ["at"], "n", "up_to").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    large = sorted((at, n) for name, at, n in rows if name == "large")
    want = dict(zip([at for at, _ in large], accumulate(n for _, n in large)))
    assert {r.at: r.up_to for r in found if r.name == "large"} == want
    assert {r.at: r.up_to for r in found if r.name == "small"} == {1: 5, 2: 5}
    assert len({r.task for r in found if r.name == "large"}) > 2
    assert running_total(df.limit(0), ["name"], ["at"], "n", "up_to").count() == 0
