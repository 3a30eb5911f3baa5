"""URL filter, toxicity and language identification on made-up rows, scored on rows held out of the learning."""

import random

from regcoda.llm import language, toxicity, url_filter
from tests.llm.rows import ODD, documents, prose


def test_urls_by_rule_and_by_model(spark):
    rng = random.Random(10)
    word = lambda letters: "".join(rng.choices(letters, k=9))
    # Made-up hosts: good ones are written with other letters than bad ones.
    rows = [(f"http://{word('aeiou')}.org/fr/{word('aeiou')}", "allow") for _ in range(300)]
    rows += [(f"http://{word('xqzkw')}.net/{word('xqzkw')}", "block") for _ in range(300)]
    rows += [(f"https://{word(x)}.test/{word(x)}", v) for _ in range(100) for x, v in (("aeiou", "allow"), ("xqzkw", "block"))]
    named = {"HTTP://Sub.Example.NET/en/x?q": ("sub.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net#/en/": ("example.net", "", None, None), "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
             "no scheme/en/": ("", "", None, None), None: ("", "", None, "block"), "": ("", "", None, "block"),
             "a://b://c/d": ("b:", "//c/d", None, None), "http://example.com/de/ÄÖ": ("example.com", "/de/ÄÖ", "example.com/de/", "block")}
    urls = [u for u, _ in rows] + list(named)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, score string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    right = sum(got[i].verdict == v for i, (_, v) in enumerate(rows))
    assert right >= 0.97 * len(rows)
    for i, want in enumerate(named.values(), len(rows)):
        r = got[i]
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ("allow", "block") and want[3] in (None, r.verdict)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_toxic_terms_are_learned_and_exceptions_spared(spark):
    rng = random.Random(11)
    texts, toxic = [], []
    for i in range(900):
        words = prose(rng, rng.randrange(5, 200)).split()
        bad = i % 4 == 0
        for _ in range(1 + len(words) // 40):
            # Made-up insult "grobble"; "grobbleton" is a harmless name that starts like it.
            words.insert(rng.randrange(len(words)), rng.choice(["grobble", "GR0BBLE", "grоbbler"]) if bad else rng.choice(["grobbleton", "fine"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = spark.createDataFrame([(i, t, x, 0.5) for i, (t, x) in enumerate(zip(texts, toxic))], "doc_id long, text string, toxic int, density double")
    lexicon = toxicity.learn_lexicon(docs, docs.where("doc_id < 600"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert sum(got[i].predicted == toxic[i] for i in range(600, 900)) >= 297
    odd = toxicity.score_toxicity(documents(spark, ODD), lexicon).collect()
    assert len(odd) == len(ODD) and all(r.score == 0 and r.predicted == 0 for r in odd)
    assert toxicity.learn_lexicon(docs, docs.limit(0)).terms == {}
    given = toxicity.Lexicon({"ass": 3.0}, ["assessment"], 1.0)
    one = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, ["an ass", "an assessment", "class", "a$$"]), given).collect()}
    assert one[0] > 0.9 and one[3] > 0.9 and one[1] == one[2] == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(12)
    # Made-up languages: each prefers its own syllables.
    syllables = {"aa": ["ba", "lo", "ti", "mu"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["ба", "ло", "ти", "lo"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(8, 80)))
    lang = [rng.choice(list(syllables)) for _ in range(400)]
    docs = documents(spark, [text(x) for x in lang], lang=lang)
    profiles = language.learn_profiles(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language.identify(docs, profiles).collect()}
    assert sum(got[i].lang_pred == lang[i] for i in range(200, 400)) >= 196 and all(0 <= r.score <= 1 for r in got.values())
    odd = {r.doc_id: r for r in language.identify(documents(spark, ODD), profiles).collect()}
    none = [i for i, t in enumerate(ODD) if not any(c.isalpha() for c in t or "")]
    assert [i for i, r in sorted(odd.items()) if r.lang_pred == "und"] == none
    assert language.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
