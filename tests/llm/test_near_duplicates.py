"""SimHash, anchors and components against plain Python."""

import random
from itertools import combinations

import xxhash

import corpus_pipeline
from regcoda.llm.components import components
from regcoda.llm.simhash import anchors, close_pairs, near_duplicates
from regcoda.session import cut_lineage
from tests.llm.rows import ODD, SCHEMA, documents, prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [prose(rng, 400) for _ in range(12)]
    texts = ODD + base + [b + " more" for b in base] + [b.replace("w1", "W1") for b in base] + [b.rpartition(" ")[0] for b in base]
    texts += ["long word " + "y" * 70 + " end", "a b"] * 2
    fp = {i: fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(fp, 2) if (fp[a] ^ fp[b]).bit_count() <= 2]
    least = smallest(fp, links)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{fp[i]:016x}", least[i]) for i in fp}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_close_pairs_miss_nothing(spark):
    rng = random.Random(4)
    found = set()
    for _ in range(150):
        x = rng.getrandbits(64)
        found |= {x} | {x ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(3)}
    signed = [x - (1 << 64) if x >> 63 else x for x in found]
    want = {(min(a, b), max(a, b)) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    fps = spark.createDataFrame([(x,) for x in signed], "fp long")
    got = [tuple(r) for r in close_pairs(fps).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert anchors(fps).where("home").count() == len(signed)


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.Random(5).shuffle(ids)
    links = list(zip(ids[:40], ids[1:40])) + list(zip(ids[41:], ids[42:])) + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    least = smallest(range(60), links)
    assert got == {i: least[i] for i in {x for l in links for x in l if l[0] != l[1]}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_table_of_documents_is_broadcast(spark, monkeypatch):
    plans = []

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def cut(df):
        plans.append(plan(df))
        return cut_lineage(df)

    for module in ("components", "simhash"):
        monkeypatch.setattr(f"regcoda.llm.{module}.cut_lineage", cut)
    rng = random.Random(6)
    base = [prose(rng, 200) for _ in range(4)]
    docs = documents(spark, base + [b + " more" for b in base])
    plans += [plan(near_duplicates(docs)), plan(corpus_pipeline.near_dedup(spark, docs, ""))]
    assert any("SortMergeJoin" in p for p in plans)
    assert not [p for p in plans if "Broadcast" in p]
