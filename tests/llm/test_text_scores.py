"""Scores of the URL, toxicity and language models against plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regcoda.llm import language, toxicity, url_filter
from tests.llm.rows import documents


def test_url_ratio_equals_plain_markov_models(spark):
    rng = random.Random(20)
    # Made-up URLs of two kinds.
    rows = [("http://" + "".join(rng.choices("aeb/1" if good else "xqa-%", k=rng.randrange(1, 12))), good) for good in (True, False) for _ in range(60)]
    urls = spark.createDataFrame(rows, "url string, accepted boolean")
    learned = urls.where(F.pmod(F.xxhash64("url"), F.lit(5)) > 0).collect()

    def grams(url):
        text = "^^^" + "".join("0" if c.isdigit() else c if c in url_filter.ALPHABET else "~" for c in url.lower())
        return [text[i:i + 4] for i in range(len(text) - 3)]

    followers = {label: defaultdict(Counter) for label in (True, False)}
    for row in learned:
        for gram in grams(row.url):
            for n in range(4):
                followers[row.accepted][gram[3 - n:3]][gram[3]] += 1

    def log_probability(gram, label):
        p = 1 / url_filter.SYMBOLS
        for n in range(4):
            after = followers[label][gram[3 - n:3]]
            if after:
                p = (after[gram[3]] + len(after) * p) / (after.total() + len(after))
        return math.log(p)

    weights, _ = url_filter.fit_ratio(urls)
    for row in url_filter.score(urls, weights).collect():
        ratios = [log_probability(g, True) - log_probability(g, False) for g in grams(row.url)]
        assert row.score == pytest.approx(sum(ratios) / len(ratios), abs=1e-5)


def test_toxicity_equals_plain_search_for_terms(spark):
    rng = random.Random(21)
    terms, exceptions = {"ab": 2.0, "abo": 3.5, "o ": 1.0, "bo a": 4.0}, ["abob", "o ab"]
    texts = ["".join(rng.choices("aAbo04 ,", k=rng.randrange(60))) for _ in range(400)]

    def density(text):
        text = " " + "".join({"0": "o", "4": "a"}.get(c, c if c.isalpha() else " ") for c in text.lower()) + " "
        spared = {j for i, c in enumerate(text) if c == " " for e in exceptions if text.startswith(e, i + 1) for j in range(i, i + len(e))}
        found = [max((w for t, w in terms.items() if text.startswith(t, i + 1)), default=0) for i, c in enumerate(text) if c == " " and i not in spared]
        return 100 * sum(found) / max(len(text.split()), 1)

    got = toxicity.score_toxicity(documents(spark, texts), toxicity.Lexicon(terms, exceptions, 30.0)).collect()
    assert len({r.score for r in got}) > 20
    for row in got:
        want = density(texts[row.doc_id])
        assert row.score == pytest.approx(want / (want + 70), abs=1e-12)
        assert row.predicted == (row.score >= 0.3)


def test_language_equals_plain_out_of_place_distance(spark):
    rng = random.Random(22)
    lang = ["aa", "bb", "cc"] * 40
    texts = ["".join(rng.choices({"aa": "abc ", "bb": "bcdÖ-", "cc": "адb 1"}[x], k=rng.randrange(1, 90))) for x in lang]
    docs = documents(spark, texts, lang=lang)
    profiles = language.learn_profiles(docs)

    def ranked(texts):
        count = Counter()
        for text in texts:
            joined = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
            count.update(joined[i:i + n] for n in (1, 2, 3) for i in range(len(joined) - n + 1) if joined.strip() and joined[i:i + n] != " ")
        number = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
        return [g for _, g in sorted((-n, number(gram)) for gram, n in count.items())]

    assert profiles == {x: ranked(t for t, own in zip(texts, lang) if own == x)[:language.PROFILE_SIZE] for x in ("aa", "bb", "cc")}
    for row in language.identify(docs, profiles).collect():
        top, size = ranked([texts[row.doc_id]])[:language.DOCUMENT_SIZE], language.PROFILE_SIZE
        if not top:
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        apart = {x: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(top)) for x, p in profiles.items()}
        best = min(apart, key=lambda x: (apart[x], x))
        assert row.lang_pred == best and row.score == pytest.approx(1 - apart[best] / (size * len(top)), abs=1e-12)
