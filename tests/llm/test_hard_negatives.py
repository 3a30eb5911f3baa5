"""Hard negatives against a full ranking of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from regcoda.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, cluster int"


def ranked(ids, labels, vectors, anchors):
    """All results from every inner product."""
    x, out = np.floor(256 * vectors.astype(np.float64)), set()
    for a in np.flatnonzero(anchors):
        score = (x @ x[a]).astype(int)
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out |= {(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(near)}
    return out


def found(vectors, **options):
    return {tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect()}


@pytest.mark.parametrize("block", [20, 10_000])
def test_results_equal_a_full_ranking(spark, block):
    rng = np.random.default_rng(31)
    x = (rng.normal(size=(400, 6)) + 3 * rng.normal(size=(5, 6))[rng.integers(5, size=400)]).astype(np.float32)
    x[50:130], x[200:203] = x[50], 0  # ties, and vectors without a direction
    labels, ids = rng.integers(3, size=400), np.arange(400)
    labels[7] = 9  # no other row has this label
    rows = [(int(i), v.tolist(), int(n), "mine", 1) for i, v, n in zip(ids, x, labels)]
    odd = [(1000, None, 1), (1010, [None] + [1.0] * 5, 1), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 1), (1040, [1.0] * 6, None), (1050, [1.0], 1)]
    table = spark.createDataFrame(rows + rows[:20] + [(*r, None, None) for r in odd], SCHEMA)
    assert found(table, block_rows=block, clusters=5) == ranked(ids, labels, x, ids % 10 == 0)


def test_walks_end_early_in_clustered_data(spark, monkeypatch):
    rng, asked = np.random.default_rng(32), []
    x = (8 * np.eye(16)[np.arange(1600) % 16] + 0.3 * rng.normal(size=(1600, 16))).astype(np.float32)
    labels, ids, visit = rng.integers(2, size=1600), np.arange(1600), mining._Lists.visit
    monkeypatch.setattr(mining._Lists, "visit", lambda self, asking, *rest: asked.append(asking.count()) or visit(self, asking, *rest))
    rows = [(int(i), v.tolist(), int(n), None, None) for i, v, n in zip(ids, x, labels)]
    assert found(spark.createDataFrame(rows, SCHEMA), block_rows=100) == ranked(ids, labels, x, ids % 10 == 0)
    # 160 anchors, twice over 16 blocks each, if every list were walked to its end.
    assert sum(asked) < 0.5 * 2 * 160 * 16


def test_few_rows(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == set()
    assert found(spark.createDataFrame([(10, [1.0], 1, None, None)], SCHEMA)) == set()
    three = [(10, [1.0], 1, None, None), (11, [1.0], 1, None, None), (12, [0.9], 2, None, None)]
    assert found(spark.createDataFrame(three, SCHEMA)) == {(10, 11, 1, 12, 256 * 256, 256 * 230)}
