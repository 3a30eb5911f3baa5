"""Language identification by rank-order profiles.

A document's most frequent letter n-grams are compared with each language's
profile by the out-of-place distance: how far each n-gram's rank lies from its
rank in the profile, with a fixed penalty for n-grams the profile lacks.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regcoda.llm.common import add_columns, bounded_sample, map_slices, remainder, table, texts

#: N-grams in a profile, and the most frequent n-grams looked at in a document.
PROFILE_SIZE, DOCUMENT_SIZE = 400, 300
#: Documents per language that a profile is learned from, about; drawn by hash.
SAMPLE_ROWS = 2_000
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the lower-cased words, as numbers, and their counts; words are framed by spaces."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = letters[code]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code = np.where(letter, code, 32)[keep].astype(np.int64)
    if not len(code):
        return code, code
    code = np.concatenate([[32], code, [32]] if code[-1] != 32 else [[32], code])
    pair = code[:-1] << 21 | code[1:]
    grams = np.concatenate([code[code != 32], pair, pair[:-1] << 21 | code[2:]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def learn_profiles(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, list[int]]:
    """Most frequent n-grams of each non-null ``lang``, most frequent first.

    About ``sample_rows`` documents of each language are read, drawn by hash.
    """
    sample = bounded_sample(labelled.select("doc_id", "text", "lang").where("lang is not null"), "lang", "doc_id", sample_rows)

    def count(batch):
        letters, found = _letters(), {}
        for text, lang in zip(texts(batch), batch.column("lang").to_pylist()):
            found.setdefault(lang, []).append(_ngrams(text, letters))
        rows = []
        for lang, parts in found.items():
            gram, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            rows.append((lang, gram, np.bincount(at, np.concatenate([n for _, n in parts]), len(gram)).astype(np.int64)))
        return {"lang": [lang for lang, g, _ in rows for _ in range(len(g))],
                "gram": np.concatenate([g for _, g, _ in rows]), "n": np.concatenate([n for _, _, n in rows])}

    counts = map_slices(sample.select("text", "lang"), count, "lang string, gram long, n long", "text", 16_000_000)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add lang_pred and score to the documents.

    ``und`` with score 0 stands for null texts, texts without a letter, and all
    texts when there are no profiles.  The score (0 to 1) is how much closer the
    chosen profile is than the farthest possible one.  Equal distances go to the
    language that sorts first.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], np.int64))
    ranks = np.full((len(grams) + 1, max(len(names), 1)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def run(batch):
        letters, lang, score = _letters(), [], []
        for text in texts(batch):
            gram, n = _ngrams(text, letters)
            if not len(gram) or not names:
                lang.append(UNKNOWN)
                score.append(0.0)
                continue
            top = gram[np.lexsort((gram, -n))[:DOCUMENT_SIZE]]
            at = np.searchsorted(grams, top)
            at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != top)] = len(grams)
            there = ranks[at]
            apart = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(top))[:, None])).sum(0)
            best = int(apart.argmin())
            lang.append(names[best])
            score.append(float(1 - apart[best] / (PROFILE_SIZE * len(top))))
        return {"lang_pred": lang, "score": score}

    return add_columns(docs, run, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of the learning."""
    docs = table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
