"""Nearest neighbours against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regcoda.llm import neighbours
from regcoda.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def best(ids, x, query, k):
    exact = (x * x[query]).sum(1)
    order = [i for i in np.lexsort((ids, -exact)) if i != query][:k]
    return [(int(ids[i]), exact[i]) for i in order]


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_few_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(150, 12)).astype(np.float32) * rng.uniform(0.1, 3, (150, 1)).astype(np.float32)
    x[40:90] = x[40]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1010, [0.0] * 12, 1), (1020, [None] + [1.0] * 11, 1), (1030, [float("nan")] * 12, 1), (1040, [float("inf")] * 12, 1), (1050, [1.0], 1)]
    got = found(nearest(spark.createDataFrame(rows + odd + rows[:5], SCHEMA), F.col("vec_id") % 10 == 0, 20))
    ids, wide = np.arange(150), x.astype(np.float64)
    assert set(got) == set(range(0, 150, 10))
    for q, pairs in got.items():
        want = best(ids, wide, q, 20)
        assert [i for i, _ in pairs] == [i for i, _ in want] and np.allclose([s for _, s in pairs], [s for _, s in want], atol=1e-12)
    few = found(nearest(spark.createDataFrame(rows[:3], SCHEMA), F.lit(True), 20))
    assert {q: len(p) for q, p in few.items()} == {0: 2, 1: 2, 2: 2}
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True), 20).count() == 0


def recall(spark, x, queries=80):
    step = len(x) // queries
    got = found(nearest(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA), F.col("vec_id") % step == 0, 20))
    wide, ids = x.astype(np.float64), np.arange(len(x))
    hits = [len({i for i, _ in got[q]} & {i for i, _ in best(ids, wide, q, 20)}) for q in range(0, step * queries, step)]
    return sum(hits) / (20 * queries)


@pytest.mark.parametrize("n", [8_000, 20_000])
def test_recall_on_many_vectors(spark, n):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(n, 64)) + 0.7 * rng.normal(size=(40, 64))[rng.integers(40, size=n)]
    assert recall(spark, (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)) >= 0.9


def test_recall_on_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(15)
    x = rng.normal(size=(12_000, 64)) * np.exp(0.5 * rng.normal(size=(12_000, 1)))
    assert recall(spark, x.astype(np.float32)) >= 0.9


def test_a_query_meets_a_smaller_share_of_a_larger_table():
    """Random unit vectors are the hardest case: recall stays up while the share of the table that is compared falls."""
    rng, share = np.random.default_rng(16), {}
    x = rng.normal(size=(100_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for n in (20_000, 100_000):
        bits, unit, asked = neighbours._key_bits(n), neighbours._unit(x[:n], 1.0), 40
        looks = int(np.ceil(neighbours.PROBES * 1.25 ** (bits - 10)))
        met = np.zeros((asked, n), bool)
        for t in range(neighbours.TABLES):
            own = neighbours._nearest_buckets(unit, t, bits, 1)[:, 0]
            for q, keys in enumerate(neighbours._nearest_buckets(unit[:asked], t, bits, looks)):
                met[q] |= np.bincount(keys, minlength=1 << bits)[own] > 0
        near = np.argpartition(-(x[:asked] @ x[:n].T), 21, axis=1)[:, :21]  # the query itself is one of them
        assert np.take_along_axis(met, near, 1).mean() >= 0.9
        share[n] = met.mean()
    assert share[100_000] < 0.6 * share[20_000]


def test_crowded_cells_and_copies_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(17)
    x = rng.normal(size=(400, 8)).astype(np.float32)
    x[100:300] = x[100]  # half of all rows are copies of one vector
    got = found(nearest(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA), F.col("vec_id") % 3 == 0, 5))
    assert set(got) == set(range(0, 400, 3))
    for q, pairs in got.items():
        assert [i for i, _ in pairs] == [i for i, _ in best(np.arange(400), x.astype(np.float64), q, 5)]
