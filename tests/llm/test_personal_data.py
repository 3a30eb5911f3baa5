"""Entities against Python's own search, and telling words against counts in plain Python."""

import math
import random
import re

from pyspark.sql import functions as F

from regcoda.llm.personal_data import entities, find_personal_data, sanitised
from tests.llm.rows import ODD, SCHEMA, documents

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Made-up values: a card number that passes its check, addresses of documentation ranges.
PIECES = ["a", "b.c", "@", "x-1", ".", "..", "1", "22", "255", "256", "4111 1111 1111 1111", "4111-1111", "+", "+1 (269) 555-3296", "-", " ", "  ",
          "(", ")", "é", "👩", "\n", "_", "%", "me@x.org", "10.0.0.1", "0010.1.2.3"]


def search(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(c) for c in digits[-2::-2]]
            luhn = sum(int(c) for c in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in double)
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end(), m[0]))
    return out


def test_entities_are_those_of_a_plain_search(spark):
    rng = random.Random(41)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(1500)] + [t or "" for t in ODD] + ["me@x.org " * 2000]
    docs = documents(spark, texts)
    assert {r[0]: [tuple(e) for e in r[1]] for r in docs.select("doc_id", entities(F.col("text"))).collect()} == {i: search(t) for i, t in enumerate(texts)}


def test_long_runs_are_searched_in_linear_time(spark):
    text = "a" * 500_000 + " me@x.org " + "1" * 500_000 + " " + "1 " * 200_000 + "+" + "." * 300_000 + " 10.0.0.1"
    (row,) = documents(spark, [text]).select(entities(F.col("text"))).collect()
    assert [(e.kind, e.value) for e in row[0]] == [("email", "me@x.org"), ("ip", "10.0.0.1")]


def words_near(text, found, reach=100):
    terms = [(m.start(), m.end(), m[0]) for m in re.finditer(r"(?<!\S)[^\W\d_]{3,}(?=[.,;:!?]?(?!\S))", text)]
    return terms, {(f"{kind}:{value.lower()}", t[2].lower()) for kind, a, b, value in found for t in terms if t[1] >= a - reach and t[0] <= b + reach}


def test_telling_words_follow_from_counts(spark):
    rng = random.Random(42)
    names = {"ada@x.org": "Ada", "10.0.0.1": "gateway", "bob@x.org": "Roberto"}
    texts = [None, ""]
    for i in range(120):
        words = [rng.choice(["some", "words", "that", "all", "texts", "have"]) for _ in range(60)]
        if i % 3 == 0:
            value = rng.choice(list(names))
            words[30] = f"{names[value]} wrote to {value} again, {names[value]}."
            words[0] = names[value]
        texts.append(" ".join(words))
    texts += texts[2:5] * 4
    found = [search(t or "") for t in texts]
    near = [words_near(t or "", f) for t, f in zip(texts, found)]
    holds = lambda i, term: any(t[2].lower() == term for t in near[i][0])
    telling = set()
    for entity, term in set().union(*(pairs for _, pairs in near)):
        n_entity = sum(any(f"{e[0]}:{e[3].lower()}" == entity for e in f) for f in found)
        n_both, n_term = sum((entity, term) in pairs for _, pairs in near), sum(holds(i, term) for i in range(len(texts)))
        told, content = math.log2(n_both * len(texts) / n_entity / n_term), math.log2(len(texts) / n_entity)
        if told >= max(0.9 * content, 1):
            telling.add((entity, term))
    assert {t for _, t in telling} >= {"ada", "gateway", "roberto"} and "words" not in {t for _, t in telling}
    want = {}
    for i, (f, (terms, pairs)) in enumerate(zip(found, near)):
        gone = {t for _, t in pairs & telling}
        want[i] = f + [("term", *t) for t in terms if t[2].lower() in gone]
    docs = documents(spark, texts)
    result = find_personal_data(docs)
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in result.collect()} == want
    clean = {r.doc_id: r.text for r in sanitised(result).collect()}
    for i, text in enumerate(texts):
        assert not search(clean[i]) and not re.search("Ada|gateway|Roberto", clean[i])
        if not found[i]:
            assert clean[i] == (text or "")


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "write to me@x.org", None, None, None, None)] * 2 + [(5, None, None, None, None, None)]
    assert sorted((r.doc_id or 0, len(r.spans) > 0) for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()) == [(0, True), (0, True), (5, False)]
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
