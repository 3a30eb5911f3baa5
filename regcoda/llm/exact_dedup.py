"""Exact duplicates, safe for texts that a large share of all rows repeats.

Copies are merged inside each task, then in salted groups, then the winners of
the salts once more.  Every merge compares whole texts, not only digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import table
from regcoda.session import cut_lineage

#: Groups that the copies of one text are dealt to before the last merge.
SALTS = 16


def duplicate_groups(docs: DataFrame, digest: Column | None = None, salts: int = SALTS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after no change; null counts as empty.  The
    largest doc_id of a group stays.  ``digest`` only finds the group: texts
    that share a digest and differ stay apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(text, 256) if digest is None else digest
    rows = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    # The map side of this group-by is the merge within a task.
    salted = rows.groupBy("digest", salt, "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    merged = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    groups = merged.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = cut_lineage(groups)
    found = rows.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")).join(
        groups.where("texts = 1").drop("texts"), "digest").drop("digest")
    clashing = groups.where("texts > 1").select("digest")
    if not clashing.isEmpty():
        apart = merged.join(clashing, "digest", "left_semi")
        found = found.unionByName(
            rows.join(apart, ["digest", "text"]).withColumn("text_sha256", F.sha2("text", 256)).drop("digest", "text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents by identical text and name the one that stays."""
    return duplicate_groups(table(spark, data_dir, "documents"))
