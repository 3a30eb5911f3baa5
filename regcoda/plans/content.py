"""Keyword content analysis of source texts against the keyword coding list."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.operators import keywords as kw
from regcoda.plans.statistics import manifest
from regcoda.session import cut_lineage, in_new_run, write_table
from regcoda.sources import read_table
from regcoda.sources.text_files import read_texts, write_texts


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = kw.texts(read_table(spark, base, "source_texts"))
    bridge = kw.keyword_dictionary(read_table(spark, base, "code_lists"))
    return docs, bridge, kw.dictionary_terms(bridge)


def keyword_term_counts(spark: SparkSession, base: str) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    return in_new_run(spark, "keyword_counts", base, lambda out: write_table(kw.term_counts(docs, terms), f"{out}/keyword_term_counts"))


def keyword_density(spark: SparkSession, base: str) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    return kw.density(docs, kw.term_counts(docs, terms))


def keyword_category_split(spark: SparkSession, base: str) -> DataFrame:
    docs, bridge, terms = _inputs(spark, base)
    return kw.category_split(docs, kw.term_counts(docs, terms), bridge)


def keyword_top_terms(spark: SparkSession, base: str) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    return kw.top_terms(kw.term_counts(docs, terms))


def keyword_matrix(spark: SparkSession, base: str) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    # Stored, as the choice of terms and the matrix read it.
    return kw.matrix(docs, cut_lineage(kw.term_counts(docs, terms)), terms)


def keyword_corpus_totals(spark: SparkSession, base: str) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    return kw.corpus_totals(kw.term_counts(docs, terms), terms)


def keyword_concordance(spark: SparkSession, base: str, width: int = 5) -> DataFrame:
    docs, _, terms = _inputs(spark, base)
    return kw.concordance(docs, [r.term for r in terms.collect()], width)


def text_file_load(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "text_files", base, lambda out: text_file_job(spark, base, out))


def text_file_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the source texts as files, and load the folder as lower-cased documents; a missing file gives empty text."""
    folder = f"{out_dir}/files"
    texts = read_table(spark, base, "source_texts")
    write_texts(texts.select("doc_id", F.col("body").alias("text")), folder)
    text = F.lower("text")
    return write_table(read_texts(texts, folder).select(
        "doc_id", "found", F.length(text).cast("long").alias("n_chars"), text.alias("text")), f"{out_dir}/documents")


def keyword_analysis_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Read texts once (the counts table is written and reused), write every content table."""
    docs, bridge, terms = _inputs(spark, base)
    counts = write_table(kw.term_counts(docs, terms), f"{out_dir}/keyword_term_counts")
    doc_ids = write_table(kw.density(docs, counts), f"{out_dir}/keyword_density")
    ids = doc_ids.select("doc_id")
    written = {
        "keyword_term_counts": counts,
        "keyword_density": doc_ids,
        "keyword_category_split": write_table(kw.category_split(ids, counts, bridge), f"{out_dir}/keyword_category_split"),
        "keyword_top_terms": write_table(kw.top_terms(counts), f"{out_dir}/keyword_top_terms"),
        "keyword_matrix": write_table(kw.matrix(ids, counts, terms), f"{out_dir}/keyword_matrix"),
        "keyword_corpus_totals": write_table(kw.corpus_totals(counts, terms), f"{out_dir}/keyword_corpus_totals"),
    }
    return manifest(spark, written)


def keyword_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "keyword_analysis", base, lambda out: keyword_analysis_job(spark, base, out))
