"""The trie of conversations against plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regcoda.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """(conv_id, depth) -> the other columns; ``conversations`` maps ids to lists of (role, text)."""
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(list), {}, {}
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {(members[n][0], len(n)): (members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], sha(ends[n]))
            for n in members}


@pytest.mark.parametrize("block", [3, 1_000])
def test_trie_equals_plain_python(spark, monkeypatch, block):
    # Made-up chats: few different turns, one very long chat, equal chats, unnumbered, empty and repeated turns.
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    rng = random.Random(21)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "é"])) for c in range(60) for t in range(rng.randrange(6))]
    rows += [(100 + c, t, "user", "same") for c in range(30) for t in range(4)]
    rows += [(200, t, "user", f"turn {t % 7}") for t in range(150)] + [(201, t, "user", f"turn {t % 7}") for t in range(90)]
    rows += [(300, None, "user", "first"), (300, 0, None, None), (300, 1, "", ""), (300, 1, "", ""), (300, 1, "bot", None)]
    texts = defaultdict(list)
    for conv, turn, role, text in rows:
        texts[conv].append((-1 if turn is None else turn, role or "", text or ""))
    want = plain_trie({c: [t[1:] for t in sorted(texts[c])] for c in [*texts, 400, 401]})
    turns = spark.createDataFrame([(*r, "clash") for r in rows] + [(None, 1, "user", "nobody", None)], SCHEMA)
    got = trie.prefix_trie(turns.repartition(7), spark.createDataFrame([(400,), (401,), (100,), (None,)], "conv_id long"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want


def test_no_conversation_no_node(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_random_trees(spark):
    rng = random.Random(22)
    for pick in (lambda n: rng.randrange(n), lambda n: n - 1, lambda n: max(0, n - rng.randrange(1, 4))):
        parent, depth = {0: None}, {0: 0}
        for n in range(1, 70):
            parent[n] = pick(n)
            depth[n] = depth[parent[n]] + 1
        total = {n: n + 1 for n in parent}
        for n in sorted(parent, reverse=True)[:-1]:
            total[parent[n]] += total[n]
        rows = [(n, depth[n], p, None if p is None else depth[p], sum(q == n for q in parent.values()), n + 1) for n, p in parent.items()]
        nodes = spark.createDataFrame(rows, "conv_id long, depth long, up_conv long, up_depth long, kids long, weight long")
        assert {r.conv_id: r.weight for r in trie.subtree_totals(nodes, ["weight"]).collect()} == total


def test_digest_of_ids_over_several_batches(spark):
    ids = spark.range(25_000).select(F.lit(1).cast("long").alias("a"), F.lit(2).cast("long").alias("b"), F.col("id").alias("conv_id"))
    got = trie._id_digests(ids.unionByName(ids.limit(1).withColumn("a", F.lit(9).cast("long")))).collect()
    sha = lambda n: hashlib.sha256(",".join(map(str, range(n))).encode()).hexdigest()
    assert {r.a: r.ends_sha256 for r in got} == {1: sha(25_000), 9: sha(1)}
