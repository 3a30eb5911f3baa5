"""Exact duplicates and source mixing against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from regcoda.llm.exact_dedup import duplicate_groups
from regcoda.llm.mixing import mix, mixed_documents
from tests.llm.rows import ODD, SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_groups(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_duplicate_groups_compare_whole_texts(spark):
    texts = ODD + ["copy"] * 40 + ["Copy", "copy "] + ODD
    docs = documents(spark, texts)
    for digest in (None, F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 1)):
        got = {r.doc_id: tuple(r)[1:] for r in duplicate_groups(docs, digest, salts=3).collect()}
        assert got == expected_groups(texts)
    assert duplicate_groups(docs.limit(0)).count() == 0


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = sum(sizes.values()), {}, set(names)
    while True:
        share = left / (sum(weight[s] for s in open_) or 1)
        over = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in open_}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
            open_.remove(s)


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(1)
    texts = ODD + ["w " * rng.randrange(1, 60) for _ in range(600)]
    source = [rng.choice(["b", "b", "b", "b", "a", "é", None, "z"]) if i % 50 else "tiny" for i in range(len(texts))]
    docs = documents(spark, texts, source=source)
    rows = mix(docs, range_rows=37).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix(docs.repartition(5), range_rows=37).collect()))
    words = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s in enumerate(source):
        sizes[s] += words[i]
    want = expected_targets(sizes)
    for r in rows:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[s] and r.taken <= 3 * r["size"]
        assert abs(r.target - want[s]) < 1e-6 * max(1, want[s])
    assert len(rows) == len(texts) and all(abs(taken[s] - want[s]) <= 1 for s in sizes)

    mixed = mixed_documents(docs, mix(docs, range_rows=37)).collect()
    got = defaultdict(int)
    for r in mixed:
        got[r.doc_id] += len(WORD.findall(r.text))
        assert texts[r.doc_id].startswith(r.text) and r.score == "extra"
    assert dict(got) == {r.doc_id: r.taken for r in rows if r.taken}


def test_mix_of_nothing(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mix(documents(spark, [None, ""])).collect()] == [0, 0]
