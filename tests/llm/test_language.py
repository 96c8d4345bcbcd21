from quarry.llm import language
from quarry.llm.jobs import document_language


def test_held_out_accuracy(spark, documents, sf001):
    found = document_language(spark, sf001)
    truth = documents.select("doc_id", "lang", "text")
    rows = found.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_odd_texts(spark, documents, odd_documents, no_documents):
    predict = language.predictor(language.fit(documents), spark)
    rows = odd_documents.select("text", predict("text").alias("p")).collect()
    for r in rows:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang_pred == "und") == (not letters), r
        assert 0 <= r.p.score <= 1
    assert no_documents.select(predict("text")).count() == 0


def test_nothing_to_learn_from(spark, odd_documents, no_documents):
    assert language.fit(no_documents) is None
    predict = language.predictor(None, spark)
    assert {r.p.lang_pred for r in odd_documents.select(predict("text").alias("p")).collect()} == {"und"}
