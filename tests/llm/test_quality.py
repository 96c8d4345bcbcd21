import pytest

from quarry.llm import quality
from quarry.llm.jobs import document_quality


def test_held_out_labels(spark, sf001):
    rows = (document_quality(spark, sf001).where("held_out")
            .join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect())
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.95 * len(rows)


def test_sparse_sites_are_drawn_to_the_share_above(spark):
    """Hosts of made-up labels: one always bad, one always good, one seen once."""
    rows = [("bad", "a", 0)] * 50 + [("good", "a", 1)] * 200 + [("good", "b", 0)] + [("new", "a", 0)]
    paths, hosts, overall = quality.site_shares(
        spark.createDataFrame(rows, "host string, path string, quality int"))
    host = {r.host: r.host_share for r in hosts.collect()}
    path = {(r.host, r.path): r.path_share for r in paths.collect()}
    assert overall == pytest.approx(200.5 / 253)
    assert host["bad"] < 0.1 < host["new"] < overall < host["good"]
    assert path["bad", "a"] < 0.1 and 0 < path["good", "b"] < host["good"] <= path["good", "a"]


def test_odd_rows(spark, documents, odd_documents, no_documents, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = odd_documents.withColumnsRenamed({"source": "host", "lang": "path"})
    marks = spark.createDataFrame([(0, 1), (7, 0), (14, None), (21, 5)], "doc_id bigint, quality int")
    for known in (marks, labels.limit(0)):
        found = quality.score(rows, known).collect()
        assert len(found) == rows.count()
        assert all(0 <= r[c] <= 1 for r in found for c in ("text_score", "site_score", "score"))
    assert {round(r.score, 6) for r in found} == {0.5}
    assert quality.score(rows.limit(0), marks).count() == 0
