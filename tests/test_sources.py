import os

import pytest

from quarry.sources.files import scan_delimited, scan_text, split_delimited_lines
from quarry.sources.jdbc import scan_jdbc


def test_scan_text_numbers_lines_per_file(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1,2\r\n3,4\r\n\r\n5,6")
    (tmp_path / "b.txt").write_bytes(b"x\ny\n")
    rows = scan_text(spark, str(tmp_path / "*.txt")).collect()
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in rows)
    assert got == [("a.txt", 1, "1,2"), ("a.txt", 2, "3,4"), ("a.txt", 3, ""),
                   ("a.txt", 4, "5,6"), ("b.txt", 1, "x"), ("b.txt", 2, "y")]


def test_line_numbers_do_not_depend_on_how_a_file_is_split(spark, tmp_path):
    lines = [f"{i} " + "x" * (i % 50) for i in range(3000)]
    ends = ["\n", "\r\n", "\r"]
    text = "".join(line + ends[i % 3] for i, line in enumerate(lines))
    (tmp_path / "long.txt").write_bytes(text.encode())
    (tmp_path / "short.txt").write_bytes(b"one\ntwo")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = scan_text(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 5
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    long = sorted((r.line_no, r.line) for r in rows if r.file.endswith("long.txt"))
    assert long == list(enumerate(lines, 1))
    assert sorted((r.line_no, r.line) for r in rows if r.file.endswith("short.txt")) == [(1, "one"), (2, "two")]


def test_scan_delimited_keeps_strings(spark, tmp_path):
    (tmp_path / "t.tsv").write_text("1\t007\tx y\n2\t\tz\n")
    rows = scan_delimited(spark, str(tmp_path / "t.tsv"), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("1", "007", "x y"), ("2", None, "z")]


def test_split_keeps_trailing_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a,b,"), (2, "")], "n int, line string")
    got = {r.n: (r.n_fields, list(r.fields)) for r in split_delimited_lines(df, "line", ",").collect()}
    assert got == {1: (3, ["a", "b", ""]), 2: (1, [""])}


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none://nowhere", "t", partition_column="id")


def test_partitions_of_a_scan_do_not_grow_with_the_table(spark):
    from quarry.sources.files import spread
    found = spread(spark.range(0, 4000, 1, 8), task_rows=100)
    sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 40 and sum(sizes) == 4000 and max(sizes) <= 200


def test_a_file_cut_into_partitions_of_which_one_has_all_rows_is_spread(spark, scratch_dir):
    from quarry.sources.files import spread
    spark.range(0, 4000, 1, 1).write.parquet(scratch_dir + "/rows")
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "200")
    try:
        scan = spark.read.parquet(scratch_dir + "/rows")
        assert scan.rdd.getNumPartitions() > 40
        found = spread(scan, task_rows=100)
        sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set(size, usual)
    assert len(sizes) == 40 and sum(sizes) == 4000 and max(sizes) <= 200
