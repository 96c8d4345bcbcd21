import math
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import gru, recurrent


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def by_frequency(training, texts):
    """Tokens, known tokens and add-one score of each text in plain Python."""
    counts = Counter(t for text in training for t in tokens(text))
    unit = math.log10(sum(counts.values()) + len(counts) + 1)
    return [(len(tokens(text)), sum(t in counts for t in tokens(text)),
             pytest.approx(sum(math.log10(counts[t] + 1) - unit for t in tokens(text)))) for text in texts]


@pytest.mark.parametrize("common", [1 << 18, 40])
def test_counts_and_frequencies_equal_plain_python(odd_documents, no_documents, monkeypatch, common):
    """Also with words that are too many to be looked up without a join."""
    monkeypatch.setattr(recurrent, "COMMON", common)
    rows = odd_documents.collect()
    half = odd_documents.where("doc_id % 2 = 0")
    model = recurrent.fit(half)
    found = recurrent.score(model, odd_documents).collect()
    want = by_frequency([r.text for r in half.collect()], [r.text for r in rows])
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert [tuple(r[:4]) for r in sorted(found, key=key)] == sorted(((r.doc_id, *w) for r, w in zip(rows, want)), key=key)
    assert all(r.score < 0 for r in found)
    assert recurrent.score(model, no_documents).count() == 0


def test_without_training_documents_all_is_unseen(odd_documents, no_documents):
    found = recurrent.score(recurrent.fit(no_documents), odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in found)


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    """Made-up words, more than have symbols of their own; one word is unseen."""
    words = [f"w{i}" for i in range(1500)]
    model = recurrent.fit(spark.createDataFrame([(" ".join(words + words[:900]),)], "text string"))
    texts = [(i, f"w1 {word}") for i, word in enumerate(words)]
    found = {r.doc_id: r.score for r in recurrent.score(model, spark.createDataFrame(
        texts + [(-1, "w1")], "doc_id int, text string")).collect()}
    net = gru.parts(model.weights)
    common = model.vocabulary.common
    symbol = dict(zip(common[0].tolist(), common[2].tolist()))
    assert sorted(set(symbol.values()))[:3] == [-1, 0, 1] and symbol[1] == gru.START
    assert len(found) == 1501 and all(s < 0 for s in found.values())
    # Each text is "w1", a word and the end.  Summed over the words, without
    # the ends' part, that can't exceed the chance of "w1" alone.
    state = np.zeros((1, gru.HIDDEN), np.float32)
    chance = gru._predict(net, np.repeat(gru._step(net, np.array([0]), state)[0], gru.SYMBOLS, 0),
                          np.arange(gru.SYMBOLS))
    assert chance.sum() == pytest.approx(1, abs=1e-4)
    assert sum(10 ** s for s in found.values()) < 1


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    weights = gru.new_weights().astype(float)
    inputs, targets = rng.integers(0, 30, (5, 3)), rng.integers(0, gru.SYMBOLS, (5, 3))
    start = rng.normal(0, 0.5, (3, gru.HIDDEN))

    def loss(numbers):
        net, state, logs = gru.parts(numbers), start, []
        for symbols, wanted in zip(inputs, targets):
            state = gru._step(net, symbols, state * (symbols != gru.START)[:, None])[0]
            logs.append(np.log(gru._predict(net, state, wanted)))
        return -np.mean(logs)

    change, _ = gru._gradient(gru.parts(weights), inputs, targets, start)
    slope = np.concatenate([change[name].ravel() for name in gru.SHAPES])
    for place in np.argsort(-abs(slope))[:400:20]:
        up, down = weights.copy(), weights.copy()
        up[place] += 1e-5
        down[place] -= 1e-5
        assert slope[place] == pytest.approx((loss(up) - loss(down)) / 2e-5, abs=1e-6)


def test_texts_side_by_side_score_as_alone():
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, 1, 200, 3, 0, 70, 1, 130])
    symbols = rng.integers(1, gru.SYMBOLS, bounds[-1])
    weights = gru.new_weights()
    alone = [gru.log10_likelihoods(weights, symbols[a:b], np.array([0, b - a]))[0] for a, b in zip(bounds, bounds[1:])]
    assert gru.log10_likelihoods(weights, symbols, bounds) == pytest.approx(np.array(alone), abs=1e-3)


def test_beats_word_frequencies_on_unseen_documents(documents):
    apart = documents.where("doc_id % 7 = 2")
    model = recurrent.fit(documents.where("doc_id % 7 <> 2"))
    per_token = recurrent.score(model, apart).selectExpr(
        "sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert per_token[0] > per_token[1] + 0.15
