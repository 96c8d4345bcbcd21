import hashlib

import numpy as np

from quarry.llm import exact_dedup as e


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in rows:
        own = groups[text or ""]
        keep = max((i for i in own if i is not None), default=None)
        out.append((doc_id, keep, len(own), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def check(documents, **settings):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    assert sorted(map(tuple, e.exact_duplicates(documents, **settings).collect()), key=repr) == expected(rows)


def test_same_groups_as_comparing_texts(documents):
    check(documents)


def test_odd_texts_and_huge_texts_hashed_in_pieces(odd_documents, no_documents):
    check(odd_documents)
    check(odd_documents, huge_bytes=100, piece_bytes=64)
    check(no_documents)


def test_different_texts_with_one_fingerprint_stay_apart(documents, odd_documents):
    check(documents, primes=(3, 2))
    check(odd_documents, primes=(2, 2), piece_bytes=2)


def test_fingerprints_of_pieces_combine_to_that_of_the_whole():
    data = np.random.default_rng(1).integers(0, 256, 100_000, dtype=np.uint8)
    for cut in (0, 1, 32_768, 70_001, 100_000):
        left, right = data[:cut], data[cut:]
        assert e.combine(e.fingerprint(left), e.fingerprint(right), len(right)) == e.fingerprint(data)
