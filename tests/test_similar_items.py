"""The most similar items of a pair of blocks."""

import numpy as np
import pandas as pd

from quarry.models import recommend


def test_only_the_best_are_sorted_and_ties_go_to_smaller_ids(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 4, (60, 2)).astype(float)  # many equal directions
    ids = rng.permutation(60)
    block = pd.DataFrame({"item_id": ids, "features": list(vectors)})
    sorted_items, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys, **kw: sorted_items.append(np.size(keys[0])) or lexsort(keys, **kw))
    found = recommend._block_top_k(4)(block, block)
    assert sum(sorted_items) < 60 * 60
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit.T
    for i, item in enumerate(ids):
        best = sorted((-cosines[i, j], ids[j]) for j in range(60) if j != i)[:4]
        assert found[found.item_id == item].similar_id.tolist() == [other for _, other in best]
