"""The stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_stages_keep_clean_documents_once(spark):
    rng = random.Random(15)
    base = [prose(rng, 300) for _ in range(20)]
    docs = documents(spark, ODD + base + base + [b + " end" for b in base])
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language_id", "exact_dedup", "near_dedup", "mix_sources", "bpe"]
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "")
        if name != "bpe":
            assert kept.columns == docs.columns
        if name == "near_dedup":
            texts = [r.text for r in kept.collect()]
            assert len(texts) == len(set(texts)) and set(base) <= set(texts)
            # One word more changes more than two bits now and then.
            assert sum(t.endswith(" end") for t in texts) <= 5
    assert kept.count() > 0
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_run_reads_and_returns_documents(spark, tmp_path):
    documents(spark, [prose(random.Random(i), 50) for i in range(30)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 30


def test_clashing_columns_and_repeated_ids(spark):
    # Made-up rows: one repeated in full, and a column called like one that language identification adds.
    texts = ["alpha beta gamma delta", "one text of its own here", "another text about nothing much"]
    rows = [(i, t, "en", "s", None, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA.replace("score string", "lang_pred string"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert {r.lang_pred for r in docs.collect()} == {"mine"}
        assert sorted(r.doc_id for r in docs.collect()) == ([0, 0, 1, 2] if name == "language_id" else [0, 1, 2]), name


def test_one_row_of_each_text_stays(spark):
    # Made-up rows: repeated in full, ids that occur with several texts, and rows without an id.
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (2, "a b"), (3, "c"), (3, "d"), (4, "c"), (None, "e"), (None, "e"), (None, "d"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == [("", 6), ("a b", 2), ("c", 4), ("d", 3), ("e", 0)]


def test_unlabelled_documents_stay(spark):
    # Made-up rows without any language label.
    texts = ["alpha beta gamma", "\u00e9", "12 34 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", None, None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.language_id(spark, docs, "").collect()) == [0, 1]
