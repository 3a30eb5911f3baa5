"""Corpus pipeline: from raw documents to token counts, one written table per stage.

Documents keep all their columns up to the mix, whatever their names.  Null texts
count as empty; the first stage drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm import bpe, exact_dedup, language, mixing, simhash
from regcoda.session import cut_lineage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter."""
    # In a struct, columns called like the new ones keep their values.
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    # Without labels to learn from, any text with a letter fits an empty profile.
    found = language.identify(packed, language.learn_profiles(docs) or {"any": []})
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("text", "row.*").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each identical text, also where a row is there several times."""
    rows = cut_lineage(exact_dedup.duplicate_groups(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count(F.lit(1)).alias("n")))
    same = F.sha2(F.coalesce(docs["text"], F.lit("")), 256).eqNullSafe(F.col("text_sha256")) & docs["doc_id"].eqNullSafe(F.col("id"))
    of = lambda chosen: rows.where(chosen).select(F.col("doc_id").alias("id"), "text_sha256")
    repeated = of("kept and n > 1")
    single = docs.join(of("not kept or n > 1"), same, "left_anti")
    if repeated.isEmpty():
        return single
    one = docs.join(repeated, same, "left_semi").select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return single.unionByName(one.dropDuplicates(["doc_id", "text"]).select("row.*"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each near-duplicate group."""
    dropped = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; repeated epochs are repeated rows."""
    return mixing.mixed_documents(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode it again: token count and digests per document."""
    return bpe.round_trip_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", drop_copies),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's table is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
