import random
import string

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, found int, row_key string, `a.b` int"


def prose(seed, words=80):
    """Text of random words, made up for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(words))


def table(spark, rows):
    """Rows with ids, texts and languages, and columns named like the stages' own."""
    return spark.createDataFrame([(i, text, lang, "s", 1, "k", 2) for i, text, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(params=["in memory", "from files"])
def documents(request, spark, tmp_path):
    def make(rows):
        docs = table(spark, rows)
        if request.param == "in memory":
            return docs
        docs.write.parquet(str(tmp_path / "documents"))
        return spark.read.parquet(str(tmp_path / "documents"))
    return make


def kept(stage, spark, docs, data_dir, **options):
    found = stage(spark, docs, data_dir, **options)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_language_is_that_of_the_text(spark):
    english = ["the cat and the dog went to the house", "this is what they have with them there", "where was the other thing"]
    german = ["der Hund und die Katze sind nicht hier", "das ist ein schönes Haus für uns", "wir haben auch keine Zeit"]
    rows = [(i, text, lang) for i, (text, lang) in enumerate(
        [(t, "en") for t in english * 5] + [(t, "de") for t in german * 5])]
    rows += [(90, "the dog was there with the cat", None), (91, german[0], "en"),
             (92, "123 !!", "en"), (93, None, "en"), (None, "where is the house", "en")]
    docs = table(spark, rows)
    found = {r.doc_id: r.lang for r in pipeline.identify_language(spark, docs, "").collect()}
    assert set(found) == {r[0] for r in rows} - {92, 93}
    assert (found[90], found[91], found[None]) == ("en", "de", "en")
    german_ids = {i for i, lang in found.items() if lang == "de"}
    assert {i for i, _ in kept(pipeline.identify_language, spark, docs, "", languages=["de"])} == german_ids


def test_one_of_each_group_stays_whatever_the_ids(spark, documents):
    copy, clean, other = prose(1), prose(2), prose(3)
    rows = [(1, copy, "en"), (None, copy, "en"), (1, clean, "en"), (5, copy, "en"), (None, other, "en"), (5, copy, "en")]
    found = kept(pipeline.drop_near_duplicates, spark, documents(rows), "")
    assert sorted(text for _, text in found) == sorted([copy, clean, other])


def test_contaminated_rows_go_whatever_the_ids(spark, documents, tmp_path):
    item = prose(4, 30)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(1, prose(5), "en"), (None, prose(6), "en"), (2, None, "en"), (3, "", "en")]
    rows = clean + [(1, f"{prose(7)} {item}", "en"), (None, item, "en")]
    assert kept(pipeline.drop_contaminated, spark, documents(rows), str(tmp_path)) == sorted(
        ((i, text) for i, text, _ in clean), key=repr)


def test_the_whole_pipeline(spark, sf001, tmp_path):
    found = pipeline.run(spark, sf001).collect()
    assert found and {r.doc_id for r in found} <= {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
