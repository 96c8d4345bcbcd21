from itertools import combinations

import pytest

from quarry.models.itemsets import rules_between_items
from quarry.plans.ratings import jobs


def expected(baskets, least):
    """Rules from counting every set that grows out of a frequent one."""
    counts, level = {}, {frozenset([i]) for b in baskets for i in b}
    while level:
        found = {s: n for s in level if (n := sum(s <= b for b in baskets)) >= least}
        counts |= found
        level = {a | b for a, b in combinations(found, 2) if len(a | b) == len(a) + 1}
    return {(tuple(sorted(s - {i})), i): (n, pytest.approx(n / counts[s - {i}]),
                                         pytest.approx(n / counts[s - {i}] * len(baskets) / counts[frozenset([i])]))
            for s, n in counts.items() if len(s) > 1 for i in s}


def found(rules):
    rows = rules.collect()
    out = {(tuple(r.antecedent), r.consequent): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("size,share", [(30, 0.1), (30, 0.3), (7, 0.5), (1, 1.0)])
def test_rules_equal_counting_all_sets(spark, size, share):
    """Also where the share of all baskets is a whole number of them."""
    baskets = [frozenset(i for i in range(1, 7) if (n * i + n // i) % 3 == 0) | {9} for n in range(size)]
    frame = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<bigint>")
    assert found(rules_between_items(frame, share)) == expected(baskets, -(-round(share * 10) * size // 10))
    assert rules_between_items(frame.limit(0), share).count() == 0


def test_items_liked_together(spark, sf001, odd):
    for data_dir in (sf001, odd):
        liked = {}
        for r in jobs.counted(spark, data_dir).where("rating >= 4").collect():
            liked.setdefault(r.user_id, set()).add(r.item_id)
        want = expected([frozenset(b) for b in liked.values()], -(-len(liked) // 10))
        assert found(jobs.items_liked_together(spark, data_dir)) == want and want
