import re

from quarry.llm import decontamination as d
from quarry.llm.jobs import benchmark_contamination, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items, window=13):
    """Every window of every item, looked up at every word."""
    phrases = {}
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            phrases.setdefault(tuple(own[i:i + size]), set()).add(str(item_id))
    sizes = {len(p) for p in phrases}
    out = []
    for doc_id, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in phrases:
                    hit.update(range(i, i + size))
                    found |= phrases[tuple(own[i:i + size])]
        out.append((doc_id, len(own), len(hit), sorted(found),
                    bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=repr)


def found(documents, items, **settings):
    index = d.build_index(documents, segment_bytes=settings.pop("segment_bytes", 1 << 22))
    rows = d.contamination(index, d.phrase_matches(index, items, **settings)).collect()
    assert all(r.n_items == len(r["items"]) for r in rows)
    return sorted([(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows], key=repr)


def test_finds_what_a_scan_of_every_window_finds(spark, documents, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    want = expected([(r.doc_id, r.text) for r in documents.collect()],
                    [(r.item_id, r.text) for r in items.collect()])
    assert any(r[4] for r in want)
    assert found(documents, items) == want
    assert found(documents, items, segment_bytes=20_000, block_words=200) == want


def test_odd_texts_and_short_items(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "A"), (2, "two THREE"), (10, None), (11, "!?"), (3, "word word"),
                                   (4, "déjà-vu"), (5, "word " * 20)], "item_id bigint, text string")
    want = expected([(r.doc_id, r.text) for r in odd_documents.collect()],
                    [(r.item_id, r.text) for r in items.collect()])
    assert found(odd_documents, items, segment_bytes=100) == want
    assert found(no_documents, items) == []
    assert {r[2] for r in found(odd_documents, items.limit(0))} == {0}
    assert find_contamination(odd_documents, items).count() == len(want)


def test_phrases_do_not_cross_documents(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "b c")], "item_id bigint, text string")
    index = d.build_index(documents)
    assert d.phrase_matches(index, items).count() == 0
    assert d.proximity_matches(index, items).count() == 0


def test_proximity_finds_rare_words_that_stand_together(spark):
    documents = spark.createDataFrame([
        (1, "zebra of the quartz and of the violin"), (2, "zebra " + "the " * 50 + "quartz violin"),
        (3, "the violin quartz the zebra"), (4, "zebra quartz")], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(9, "the zebra the quartz the violin")], "item_id bigint, text string")
    near = d.proximity_matches(d.build_index(documents), items, terms=3, within=8).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in near} == {1: [(0, 8)], 3: [(1, 5)]}


def test_proximity_does_not_depend_on_absent_words_or_segments(spark):
    documents = spark.createDataFrame([
        (1, "zebra of the quartz and of the violin"), (2, "the quartz"), (3, "violin zebra and quartz"),
        (4, "the the the")], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(9, "the zebra the quartz the violin the cello"), (8, "the cello harp flute")],
                                  "item_id bigint, text string")
    for size in (1, 1 << 22):
        near = d.proximity_matches(d.build_index(documents, size), items, terms=3, within=8).collect()
        assert sorted((r.doc_id, r.item_id) for r in near) == [(1, "9"), (3, "9")]


def test_job_lists_reworded_copies_apart(spark, scratch_dir):
    spark.createDataFrame([(1, "zebra and quartz of violin with cello"), (2, "zebra")],
                          "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(9, "the cello the violin the quartz the zebra")],
                          "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = benchmark_contamination(spark, scratch_dir).orderBy("doc_id").collect()
    assert [(r.n_hit, r.contaminated, r.near_items) for r in rows] == [(0, False, ["9"]), (0, False, [])]
