import re

import xxhash

from quarry.llm import simhash

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = SPACE.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=2):
    """Reachability over all pairs."""
    parent = dict.fromkeys(range(len(prints)))
    parent = {i: i for i in parent}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)), key=lambda k: prints[k][0])
                parent[b] = a
    return {prints[i][0]: prints[root(i)][0] for i in range(len(prints))}


def check(documents):
    rows = simhash.near_duplicates(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    prints = sorted((i, fingerprint(t)) for i, t in texts.items())
    want = components(prints)
    known = [r for r in rows if r.doc_id is not None]
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in known} == dict(prints)
    assert {r.doc_id: r.component_id for r in known} == want
    assert len(rows) == documents.count()
    return want


def test_same_groups_as_comparing_all_pairs(documents):
    want = check(documents)
    assert sum(a != b for a, b in want.items()) > 50


def test_odd_texts(odd_documents, no_documents):
    check(odd_documents)
    nameless = simhash.near_duplicates(odd_documents).where("doc_id is null").collect()
    assert [r.component_id for r in nameless] == [35 % 101]
    assert simhash.near_duplicates(no_documents).count() == 0


def test_chains_and_groups_larger_than_a_tile(spark, monkeypatch):
    """A chain of fingerprints, each one bit from the next, is one group even
    where its members meet in different tiles."""
    chain = [(1 << i) - 1 for i in range(65)] + [0xF0F0F0F0F0F0F0F0, 0xF0F0F0F0F0F0F0F3, 0xF0F0F0F0F0F0F0FF]
    rows = [(1000 - i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(chain)]
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    distinct = simhash._pivot_distances(spark.createDataFrame(rows, "node bigint, fingerprint bigint"))
    found = {r.node: r.component for r in simhash.connected_components(simhash._links(distinct, 2)).collect()}
    want = {i: c for i, c in components(sorted((n, p % (1 << 64)) for n, p in rows)).items() if i != c}
    assert found == want
