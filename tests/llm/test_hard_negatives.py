"""Hard negatives compared with scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caresight.llm.hard_negatives import Block, hard_negatives, mined_negatives, nearest


def plain(rows, is_anchor):
    """All results for rows of (id, label, vector)."""
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows)
        positives = [(-s, i) for s, i, l in ranked if l == label and i != a][:5]
        for p, i in positives:
            fits = [(-s, j) for s, j, l in ranked if l != label and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(a, i, k, j, p, s) for k, (s, j) in enumerate(fits, 1)]
    return sorted(out)


def test_search_stops_early_and_loses_nothing():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (4000, 3)).astype(float)
    vectors[:20] *= 50
    block = Block(np.arange(4000), np.zeros(4000), vectors)
    anchor = np.array([5.0, 0, -2])
    depths = list(block.depths(anchor))
    assert sum(len(met) for met, _, _ in depths) == 4000
    bounds = [b for *_, b in depths[:-1]]
    assert bounds == sorted(bounds, reverse=True)
    scores = vectors @ anchor
    for window in ((-(10 ** 6), 10 ** 6), (1, 9), (7, 7), (5, 4)):
        ((ids, found),) = nearest(block, anchor, np.ones(4000, bool), [window], 3)
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if window[0] <= s <= window[1])[:3]
        assert list(zip((-found).tolist(), ids.tolist())) == want


@pytest.mark.parametrize("spread", [2, 40])
def test_same_as_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(int(i), int(rng.integers(4)), [int(x) for x in rng.integers(-spread, spread, 5)]) for i in range(300)]
    rows += [(1000, 99, [1] * 5), (1005, 3, [0] * 5), (1010, 2, [-30] * 5)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    got = hard_negatives(df.union(df.limit(50)), F.col("id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 5 == 0)


def test_rows_that_take_no_part(spark):
    schema = "id long, label int, vector array<long>"
    odd = [(0, 1, [3, 4]), (5, 1, [3, 4]), (6, 2, [2, 3]), (7, None, [3, 3]), (8, 2, None), (9, 2, [3, None]), (None, 2, [3, 3]), (11, 2, [4]), (12, 2, [])]
    got = hard_negatives(spark.createDataFrame(odd, schema), F.col("id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 5, 1, 6, 25, 18)]
    assert hard_negatives(spark.createDataFrame([], schema), F.col("id") == 0).collect() == []


def test_embeddings(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/embeddings.parquet").collect()
    rows = [(r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], np.floor(256 * np.array(r["embedding"])).astype(int).tolist())
            for r in vectors if r["label"] is not None and r["embedding"] is not None and np.isfinite(np.array(r["embedding"], float)).all()]
    assert sorted(map(tuple, mined_negatives(spark, data_root).collect())) == plain(rows, lambda i: i % 50 == 0)
