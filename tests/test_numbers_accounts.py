import pytest
from pyspark.sql import functions as F
from quarry.plans.numbers import jobs as numbers

NUMBERS = ["top_five_values", "merged_file_ranking", "value_extremes", "descending_pair_sort",
           "value_line_parse", "value_scaled_by_ten"]
ACCOUNTS = ["max_discount_by_state", "account_dedup_by_id", "account_latest_merge",
            "account_drop_columns", "account_distinct_rows", "state_sales_totals", "account_history"]


def test_value_line_rules(spark):
    rows = [("f", 1, "1,2,3,4,"), ("f", 2, "1,2,3,"), ("f", 3, "\t"), ("f", 4, "1,2,x,4"),
            ("f", 5, " 7,8,9,10\t"), ("f", 6, "1,2,99999999999999999999,4"), ("f", 7, "1,y,5,6")]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    got = {r.line_no: r.value for r in numbers.parsed_value_records(lines).collect()}
    assert got == {1: 3, 5: 9}
    bad = {r.line_no: r.reason for r in numbers.value_quarantine(lines).collect()}
    assert bad == {2: "fields", 4: "value", 6: "value", 7: "number"}


def test_global_positions_match_row_number_with_heavy_ties(spark):
    # One value holds a third of the rows; numbering must stay 1..n and ordered.
    df = spark.range(0, 3000).select(
        F.col("id").alias("rid"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 97).alias("v"))
    from quarry.operators.ranking import global_positions
    ranked = global_positions(df.repartition(7), ["v", "rid"]).collect()
    ordered = sorted(ranked, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 3001))
    assert [(r.v, r.rid) for r in ordered] == sorted((r.v, r.rid) for r in ranked)


def test_latest_merge_is_order_free_and_idempotent(spark, scratch_dir):
    from quarry.plans.accounts.jobs import account_table
    ts = "timestamp'2025-01-0{} 00:00:00'"
    rows = spark.sql(f"""SELECT * FROM VALUES
        (1L, 'a', 10.0D, 0.0D, 'CA', {ts.format(1)}),
        (1L, 'a', 20.0D, 0.0D, 'CA', {ts.format(2)}),
        (1L, 'a', CAST(NULL AS DOUBLE), 0.0D, 'CA', {ts.format(2)}),
        (2L, 'b', 5.0D, 1.0D, NULL, {ts.format(1)})
        AS t(acct_id, name, sales, discount, state, updated_at)""").select(
        "acct_id", "name", "sales", "discount", "state",
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"))
    first = account_table(spark, scratch_dir + "/a")
    first.merge(rows.where("sales = 20.0"))
    first.merge(rows)
    first.merge(rows.where("sales = 10.0"))
    second = account_table(spark, scratch_dir + "/b")
    second.merge(rows)
    a = sorted(map(tuple, first.current().collect()))
    b = sorted(map(tuple, second.current().collect()))
    assert a == b and [r[2] for r in a] == [20.0, 5.0]


def test_value_quarantine_matches_rules(spark, sf001, odd):
    for data in (sf001, odd):
        lines = numbers.value_lines(spark, data)
        bad = {(r.src_file, r.line_no): r.reason for r in numbers.value_quarantine(lines).collect()}
        good = {(r.src_file, r.line_no) for r in numbers.parsed_value_records(lines).collect()}
        blank = {(r.src_file, r.line_no) for r in lines.where(
            F.btrim("line", F.lit("".join(chr(i) for i in range(33)))) == "").collect()}
        total = lines.count()
        assert not (set(bad) & good) and not (set(bad) & blank)
        assert len(bad) + len(good) + len(blank) == total
        assert set(bad.values()) <= {"fields", "value", "number"}
