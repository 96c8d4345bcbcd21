from quarry.operators.merge import LatestWinsTable


def test_a_merge_writes_its_batch_and_compacts_from_time_to_time(spark, tmp_path):
    schema = "id bigint, at int, v string"
    table = LatestWinsTable(spark, str(tmp_path), ["id"], ["at"], schema, compact_every=3)
    batches = [[(i, 1, "a") for i in range(50)], [(1, 3, "c"), (1, 2, "b")], [(1, 2, "b")], [(60, 1, "n")]]
    sizes = []
    for batch in batches:
        version = table.merge(spark.createDataFrame(batch, schema))
        sizes.append(spark.read.parquet(f"{tmp_path}/versions/v={version}").count())
    assert sizes[:2] == [50, 1] and 51 >= max(sizes[2:]) >= 50
    found = {r.id: r.v for r in table.current().collect()}
    assert found == {**{i: "a" for i in range(50)}, 1: "c", 60: "n"}
    assert table.current().count() == 51
