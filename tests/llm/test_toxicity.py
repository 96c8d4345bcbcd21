import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import toxicity
from quarry.llm.jobs import document_toxicity


def test_held_out_labels(spark, sf001):
    """Scores of the larger test corpus separate the held-out labels."""
    folder = sf001.replace("sf0.01", "sf0.1")
    found = document_toxicity(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.predicted for r in rows)


def test_odd_texts(spark, documents, odd_documents, no_documents, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    labelled = documents.join(labels, "doc_id").select("doc_id", "text", "toxic")
    model = toxicity.fit(labelled)
    found = toxicity.score(model, odd_documents)
    assert found.count() == odd_documents.count()
    scores = {r.text: r.score for r in found.join(odd_documents, "doc_id").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[None] == scores[""] == scores["!!! ???"]
    assert toxicity.score(model, no_documents).count() == 0


def test_a_class_without_rows(spark, odd_documents):
    labelled = odd_documents.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 0, null) AS toxic")
    assert toxicity.fit(labelled) is None
    assert {r.score for r in toxicity.score(None, odd_documents).collect()} == {0.0}


def scores(spark, labelled, texts):
    """Scores of ``texts`` learned from made-up ``(text, toxic)`` rows."""
    rows = [(i, *row) for i, row in enumerate(labelled)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    found = toxicity.score(model, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return [r.score for r in found.orderBy("doc_id").collect()]


def test_pairs_count_however_many_words_there_are(spark):
    """Both classes have the same 3,000 words equally often; only the order
    within each expression differs."""
    draw, labelled = random.Random(1), []
    toxic, ordinary = ([f"{a}{i} {b}{i}" for i in range(1500)] for a, b in ("xy", "yx"))
    for _ in range(6):
        order = draw.sample(range(1500), 1500)
        for first in range(0, 1500, 30):
            labelled += [(" ".join(kind[i] for i in order[first:first + 30]), int(kind is toxic))
                         for kind in (toxic, ordinary)]
    found = scores(spark, labelled, toxic + ordinary)
    assert all(bad > good for bad, good in zip(found[:1500], found[1500:]))


def test_words_seen_a_few_times_tell_the_classes_apart(spark):
    labelled = [(f"the {kind}{i} of {kind}{(i + 1) % 200}", int(kind == "bad"))
                for i in range(200) for kind in ("bad", "good")]
    bad, good, unknown = scores(spark, labelled, ["the bad7", "the good7", "the other"])
    assert bad > unknown > good


def test_ratios_equal_plain_python():
    """Kneser-Ney probabilities of made-up words, computed one by one."""
    texts = [([1, 2, 1, 2, 1, 2, 1, 2, 3], 0), ([1, 3, 1, 3, 1, 3, 2], 1), ([4, 2, 4, 2, 4, 2, 6], 1), ([5], 0)]
    pairs = {kind: Counter(p for t, k in texts if k == kind for p in zip([0, *t], t)) for kind in (0, 1)}
    both = pairs[0] + pairs[1]
    words = {w for _, w in both}

    def cut(counts):
        once, twice = (sum(n == times for n in counts.values()) for times in (1, 2))
        return once / (once + 2 * twice) if once else 0.5

    def alone(w):
        chance = []
        for kind in (1, 0):
            own = Counter()
            for (_, b), n in pairs[kind].items():
                own[b] += n
            chance.append((max(own[w] - cut(own), 0) + cut(own) * len(own) / len(words)) / sum(own.values()))
        return math.log(chance[0] / chance[1])

    def discounted(counts, v, w, backoff):
        own = {b: n for (a, b), n in counts.items() if a == v}
        if not own:
            return backoff
        return (max(own.get(w, 0) - cut(counts), 0) + cut(counts) * len(own) * backoff) / sum(own.values())

    def ratio(v, w):
        if w not in words:
            return 0
        if (v, w) not in both:
            return alone(w)
        shared = discounted(both, v, w, sum(b == w for _, b in both) / len(both))
        bad, good = (discounted(pairs[k], v, w, shared * math.exp(lean * alone(w))) for k, lean in ((1, 0.5), (0, -0.5)))
        return math.log(bad / good)

    every = sorted(both)
    before, second = (np.array(c, np.uint64) for c in zip(*every))
    ratios = toxicity.Ratios.of(before, second, tuple(np.array([pairs[k][p] for p in every]) for k in (1, 0)))
    asked = [[a, b] for a in (1, 2, 3, 4, 5, 6, 9) for b in (1, 2, 3, 4, 5, 6, 9)]
    found = ratios.look_up(np.array(asked, np.uint64).ravel(), np.arange(0, 2 * len(asked) + 1, 2))
    assert found.reshape(-1, 2).tolist() == [[pytest.approx(ratio(0, a), abs=1e-5), pytest.approx(ratio(a, b), abs=1e-5)]
                                             for a, b in asked]
