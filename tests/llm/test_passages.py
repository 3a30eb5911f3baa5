"""Repeated passages against a plain search for equal windows."""

import random

import numpy as np

from regcoda.llm import passages
from tests.llm.rows import ODD, SCHEMA, documents, prose


def expected(texts, window):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    out = {}
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    return out


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    shared = [prose(rng, n) for n in (49, 50, 51, 80, 200)]
    line = prose(rng, 12)
    texts = ODD + ["word " * 120, shared[4], shared[4]]
    for _ in range(120):
        parts = [prose(rng, rng.randrange(70)) for _ in range(3)] + rng.sample(shared, 2) + [line]
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    docs = documents(spark, texts)
    want = expected(texts, 50)
    # With 20, the runs of the shared line and passages come last in the order; with 2, shared buckets are compared by window.
    for frequent, crowded, longest in ((1_000, 5_000, 4_096), (20, 5_000, 9), (1_000, 2, 4_096)):
        monkeypatch.setattr(passages, "FREQUENT", frequent)
        monkeypatch.setattr(passages, "CROWDED", crowded)
        monkeypatch.setattr(passages, "LONGEST", longest)
        got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in passages.without_repeats(docs.repartition(3)).collect()}
        assert got == want
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequent_runs_are_found(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 20)
    docs = documents(spark, ["one two three four five six seven eight nine"] * 30 + [prose(random.Random(1), 100)])
    assert isinstance(passages.frequent_runs(docs), np.ndarray) and len(passages.frequent_runs(docs.coalesce(1))) == 2
