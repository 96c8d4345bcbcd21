import zlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import sharding
from quarry.llm.jobs import shard_corpus


@pytest.mark.parametrize("columns, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_point_in_steps_of_one(columns, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * columns, indexing="ij"), -1).reshape(-1, columns)
    index = sharding.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def check(documents, shards=24):
    rows = shard_corpus(documents, shards).collect()
    own = defaultdict(list)
    for r in rows:
        own[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in own.values())
    found = sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=repr)
    assert found == sorted(((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
                            for r in documents.collect()), key=repr)
    return own


def test_equal_shards_of_all_documents(documents, monkeypatch):
    sizes = {len(slots) for slots in check(documents).values()}
    assert max(sizes) - min(sizes) <= 1
    monkeypatch.setattr(sharding, "RUN_BYTES", 10_000)
    again = {len(slots) for slots in check(documents).values()}
    assert again == sizes


def test_odd_rows(odd_documents, no_documents):
    rows = odd_documents.withColumnRenamed("copies", "n_chars")
    assert sum(map(len, check(rows, 4).values())) == rows.count()
    assert check(rows.limit(0)) == {}


def test_columns_named_like_the_operators_own(spark):
    rows = [(i, i % 5, "made up", i, -1) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id bigint, n_chars int, text string, at bigint, shard int")
    found = sharding.write_shards(documents, ["n_chars"], 4).collect()
    assert all(r.at == r.doc_id for r in found) and {r.shard for r in found} == {0, 1, 2, 3}


def test_long_texts_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_BYTES", 100_000)
    documents = spark.range(60).selectExpr(
        "id doc_id", "id % 7 n_chars", "repeat('made up ', if(id % 2 = 0, 5000, 1)) text")
    written = sharding.write_shards(documents, ["n_chars"], 2)
    assert len(written.inputFiles()) >= 12
    assert sorted((r.shard, r.slot) for r in written.collect()) == [(s, i) for s in range(2) for i in range(30)]


def test_filters_on_every_column_skip_shards(documents):
    """Shards that a filter on one value must read, by the shards' ranges."""
    dimensions = ["source", "lang", "n_chars"]
    rows = [r.asDict() for r in sharding.write_shards(documents, dimensions, 24).drop("text").collect()]
    for name in dimensions:
        values = defaultdict(list)
        for r in rows:
            values[r["shard"]].append(r[name])
        read = [sum(min(own) <= r[name] <= max(own) for own in values.values()) for r in rows]
        assert np.mean(read) < 0.85 * 24, name  # unsorted rows: all of them
