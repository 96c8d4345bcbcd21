import re
from collections import Counter

import pytest

from quarry.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, letters=6, least=5, times=5):
    """Every word compared with every other."""
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts]
    counts = Counter(w for text in lower for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: sorted((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] for w, o in near.items() if o and counts[o[0]] >= times * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def found(documents, **given):
    rows = [tuple(r) for r in spelling.spelling_variants(documents, **given).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("longest_list", [20_000, 50])
def test_same_variants_as_comparing_all_words(documents, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LIST_WORDS", longest_list)
    sample = documents.where("doc_id < 40")
    texts = [r.text for r in sample.select("text").collect()]
    want = variants(texts, least=2, times=2)
    assert found(sample, least=2, times=2) == want
    assert sum(row[1] is not None for row in want) > 5


def test_chains_ties_and_repeated_letters(spark):
    """Made-up words: chains of forms, equal counts, and letters in a row."""
    counts = {"letters": 125, "leters": 25, "letersé": 5, "aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 30,
              "bbbbbb": 6, "cbbbbb": 30, "bbbbbc": 30, "àbcdef": 5, "abcdef": 40, "short": 50, "÷×÷×÷×": 9}
    texts = [f"{word.upper() if word.isascii() else word}, " * n for word, n in counts.items()] + [None, ""]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert found(frame) == variants(texts)
    assert ("letersé", "leters", "letters", 5, 1, 25) in found(frame)


def test_odd_and_missing_texts(odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    assert found(odd_documents, letters=2, least=1, times=2) == variants(texts, 2, 1, 2)
    assert found(no_documents) == set()
    with pytest.raises(ValueError):
        spelling.spelling_variants(odd_documents, times=1)
