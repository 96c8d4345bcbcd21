"""Line-format rules on small made-up inputs, including odd rows."""

from pyspark.sql import functions as F

from quarry.functions.records import access_reason, connection_reason
from quarry.plans.numbers import jobs as numbers
from quarry.plans.weblogs import jobs as weblogs

LINES = "log_file string, line_no long, line string"


def test_access_line_reasons(spark):
    # Made-up log lines covering each rule.
    rows = [
        (1, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#200#10\r"),
        (2, "10.0.0.1#-#-#2026-03-01 00:00:01#get /x HTTP/1.1#200#10   "),
        (3, " \t "),
        (4, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#200"),
        (5, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#200#10#extra"),
        (6, "10.0.0.1#-#-#2026-03-01 00:00:01#GET /#200#10"),
        (7, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#200#-"),
        (8, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#99999999999#5"),
        (9, "10.0.0.1#-#-#2026-03-01 00:00:01#GET / HTTP/1.1#200#-5"),
        (10, "10.0.0.1#-#ü#2026-03-01 00:00:01#GET /straße?q=1 HTTP/1.1#404#0"),
    ]
    df = spark.createDataFrame([("f", n, line) for n, line in rows], LINES)
    got = {r.line_no: r.reason for r in df.select("line_no", access_reason("line").alias("reason")).collect()}
    assert got == {1: None, 2: None, 3: "blank", 4: "fields", 5: "fields", 6: "request",
                   7: "number", 8: "number", 9: "number", 10: None}
    recs = {r.line_no: r for r in weblogs.valid_records(df).collect()}
    assert recs[2].method == "get" and recs[1].bytes == 10
    assert recs[10].user_id == "ü" and recs[10].url == "/straße?q=1"


def test_report_on_no_valid_line(spark):
    df = spark.createDataFrame([("f", 1, "junk")], LINES)
    rows = {(r.section, r.item): r.value for r in weblogs.traffic_report(weblogs.valid_records(df)).collect()}
    assert rows == {("bytes", "max"): None, ("bytes", "min"): None, ("bytes", "total"): None,
                    ("bytes", "count"): 0, ("bytes", "mean"): None}


def test_connection_line_reasons(spark):
    good = "0,tcp,http,SF," + ",".join(["1"] * 18) + ",normal."
    rows = [(1, good), (2, good + ",,"), (3, "duration,protocol,service"), (4, "\t"),
            (5, "0,tcp,http,SF,1,2"), (6, good.replace("0,tcp", "?,tcp", 1)),
            (7, good.replace(",http,", ",,")), (8, good.replace(",normal.", ",")),
            (9, good.replace("0,tcp", "-1.5,tcp", 1))]
    df = spark.createDataFrame([("c", n, line) for n, line in rows],
                               "capture_file string, line_no long, line string")
    got = {r.line_no: r.r for r in df.select("line_no", connection_reason("line").alias("r")).collect()}
    assert got == {1: None, 2: None, 3: "header", 4: "blank", 5: "fields", 6: "number",
                   7: "category", 8: "fields", 9: None}


def test_extreme_values_sort_numerically(spark, tmp_path):
    rows = [("f", 1, "1,1,9223372036854775807,1"), ("f", 2, "2,2,-9223372036854775808,5"),
            ("f", 3, "3,3,0,9223372036854775807"), ("f", 4, "4,4,0,-9223372036854775808")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    folder = tmp_path / "data"
    df.write.parquet(str(folder / "value_lines.parquet"))
    got = [(r.position, r.value, r.extra)
           for r in numbers.descending_pair_sort(spark, str(folder)).orderBy("position").collect()]
    assert got == [(1, 9223372036854775807, 1), (2, 0, 9223372036854775807),
                   (3, 0, -9223372036854775808), (4, -9223372036854775808, 5)]
    ext = numbers.value_extremes(spark, str(folder)).first()
    assert (ext.max_value, ext.min_value, ext.n) == (9223372036854775807, -9223372036854775808, 4)


def test_empty_value_files_give_one_row(spark, tmp_path):
    df = spark.createDataFrame([("f", 1, " "), ("f", 2, "x")], "src_file string, line_no long, line string")
    folder = tmp_path / "data"
    df.write.parquet(str(folder / "value_lines.parquet"))
    ext = numbers.value_extremes(spark, str(folder)).collect()
    assert [(r.max_value, r.min_value, r.n) for r in ext] == [(None, None, 0)]
