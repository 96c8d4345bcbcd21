import re
from collections import defaultdict

import pytest

from quarry.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, weights=(1, 2, 3)):
    """Share the total again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 3 * sizes[s]}
        if not full:
            target |= {s: weight[s] * level for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def check(documents):
    rows = {r.doc_id: r for r in documents.collect()}
    sizes = defaultdict(int)
    for r in documents.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    target = expected_targets(sizes)
    found = mixing.repetitions(documents).collect()
    taken = defaultdict(int)
    for r in found:
        source = rows[r.doc_id].source
        assert r.size == len(WORD.findall(rows[r.doc_id].text or ""))
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(target[source])
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= min(3, int(rate) + 1)
        taken[source] += r.size * r.copies
    assert len(found) == documents.count()
    return taken, target, {r.doc_id: r.copies for r in found}


def test_sources_come_near_their_targets(documents):
    taken, target, copies = check(documents)
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.5)
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.08)
    assert check(documents.repartition(5))[2] == copies


def test_odd_rows_and_a_scarce_source(spark, odd_documents, no_documents):
    check(odd_documents)
    check(no_documents)
    rows = [(1, "a b", "tiny"), (2, "word " * 900, "big"), (3, None, "void"), (4, "word " * 50, None)]
    _, target, copies = check(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert target["tiny"] == 6 and copies[1] == 3 and copies[3] == 0


def test_mix_repeats_rows_with_all_their_columns(documents, odd_documents, no_documents):
    for rows in (documents, odd_documents, no_documents):
        mixed = mixing.mix(rows)
        assert mixed.columns == rows.columns
        copies = {r.doc_id: r.copies for r in mixing.repetitions(rows).collect()}
        want = sorted((repr(r) for r in rows.collect() for _ in range(copies[r.doc_id])))
        assert sorted(map(repr, mixed.collect())) == want


def test_only_dataframe_operations(documents):
    plan = mixing.mix(documents)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
