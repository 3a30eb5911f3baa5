"""Registry cleaning and statistics jobs.

Each public function with the signature ``(spark, base)`` reads the tables of
the data folder ``base`` and returns one result DataFrame.  ``*_job`` functions
write tables and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.operators import registry as reg
from regcoda.operators import stats
from regcoda.session import in_new_run, write_table
from regcoda.sources import read_table

log = logging.getLogger(__name__)

PROFILE_DIMS = ["actor_type", "mas_function", "val_primary", "access", "source_document", "domain"]
RATE_DIMS = ["actor_type", "mas_function", "val_primary", "source_document", "domain"]
CHI2_PAIRS = [
    ("actor_type×access", "actor_type", "access"),
    ("val_primary×access", "val_primary", "access"),
    ("actor_type×val_primary", "actor_type", "val_primary"),
    ("mas_function×access", "mas_function", "access"),
    ("domain×access", "domain", "access"),
    ("mas_function×actor_type", "mas_function", "actor_type"),
    ("source_document×access", "source_document", "access"),
]
BOUNDARY_FUNCTIONS = ("Settlement", "Recovery")


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean registry computed from the raw table (not written)."""
    return reg.registry_clean(read_table(spark, base, "registry_vars"))


def clean_registry_job(raw: DataFrame, out_dir: str) -> tuple[DataFrame, reg.CleanReport]:
    """Write the clean registry and its quarantine; report counts read, kept and quarantined."""
    written = write_table(reg.choose_versions(raw), f"{out_dir}/_chosen")
    kept = write_table(written.filter("valid").select(*reg.CLEAN_COLUMNS), f"{out_dir}/registry_clean")
    quarantine = write_table(
        written.filter(~F.col("valid"))
        .withColumn("reason", F.concat(F.lit("invalid access: "), F.coalesce(F.col("data_access"), F.lit("<null>"))))
        .drop("valid"),
        f"{out_dir}/registry_quarantine",
    )
    # An observed metric would save this count, but a session that has observed one can't ship logistic models to tasks.
    report = reg.CleanReport(n_read=raw.count(), n_kept=kept.count(), n_quarantined=quarantine.count())
    log.info("registry clean: %s", report)
    return kept, report


def registry_clean(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "registry_clean", base, lambda out: clean_registry_job(read_table(spark, base, "registry_vars"), out)[0])


def value_counts_pct(spark: SparkSession, base: str) -> DataFrame:
    return stats.value_counts_pct(clean(spark, base), PROFILE_DIMS)


def univariate_summary(spark: SparkSession, base: str) -> DataFrame:
    return stats.univariate_summary(clean(spark, base), PROFILE_DIMS)


def document_profile(spark: SparkSession, base: str) -> DataFrame:
    return stats.document_profile(clean(spark, base))


def group_size_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.group_size_stats(clean(spark, base))


def crosstab_counts(spark: SparkSession, base: str, a: str = "actor_type", b: str = "access") -> DataFrame:
    return stats.crosstab_counts(clean(spark, base), a, b)


def crosstab_row_pct(spark: SparkSession, base: str, a: str = "actor_type", b: str = "access") -> DataFrame:
    return stats.crosstab_row_pct(clean(spark, base), a, b)


def mnar_rate_by_group(spark: SparkSession, base: str) -> DataFrame:
    return stats.mnar_rate_by_group(clean(spark, base), RATE_DIMS)


def rate_matrix(spark: SparkSession, base: str) -> DataFrame:
    return stats.rate_matrix(clean(spark, base))


def chi2_battery(spark: SparkSession, base: str) -> DataFrame:
    return stats.chi2_battery(clean(spark, base), CHI2_PAIRS)


def boundary_subset_report(spark: SparkSession, base: str, functions=BOUNDARY_FUNCTIONS) -> DataFrame:
    r = clean(spark, base).filter(F.col("mas_function").isin(*functions))
    return stats.conditional_counts(r, "actor_type")


def access_targets(spark: SparkSession, base: str) -> DataFrame:
    from regcoda.functions.cols import access_score, binary_target, three_class_target

    r = clean(spark, base)
    return r.select(
        "var_id",
        binary_target("access").alias("y_binary"),
        three_class_target("access").alias("y_three"),
        access_score("access").alias("stress_access"),
        F.when(F.col("access") == "MNAR", 1).otherwise(0).cast("int").alias("mnar_only"),
    )


def actor_access_scores(spark: SparkSession, base: str) -> DataFrame:
    from regcoda.functions.cols import access_score

    r = reg.choose_versions(read_table(spark, base, "registry_vars")).filter("valid")
    scored = r.select("actor", "mas_function", "access", access_score("access").alias("score"))
    agg = scored.groupBy("actor", "mas_function").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("score") == 2, 1.0).otherwise(0.0)).alias("share_2"),
    )
    modal = (
        scored.groupBy("actor", "mas_function", "access", "score").agg(F.count(F.lit(1)).alias("k"))
        .groupBy("actor", "mas_function").agg(F.max(F.struct("k", "score", "access")).alias("m"))
        .select("actor", "mas_function", F.col("m.access").alias("modal_access"))
    )
    return agg.join(modal, ["actor", "mas_function"])


def statistics_tables(r: DataFrame) -> dict[str, DataFrame]:
    """The statistics result tables of one clean registry."""
    return {
        "univariate_summary": stats.univariate_summary(r, PROFILE_DIMS),
        "value_counts_pct": stats.value_counts_pct(r, PROFILE_DIMS),
        "document_profile": stats.document_profile(r),
        "group_size_stats": stats.group_size_stats(r),
        "crosstab_row_pct": stats.crosstab_row_pct(r, "actor_type", "access"),
        "mnar_rate_by_group": stats.mnar_rate_by_group(r, RATE_DIMS),
        "rate_matrix": stats.rate_matrix(r),
        "chi2_battery": stats.chi2_battery(r, CHI2_PAIRS),
    }


def manifest(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, int(df.count())) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows long")


def registry_statistics_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Read the raw registry once, clean it, write every statistics table; returns the manifest."""
    kept, _ = clean_registry_job(read_table(spark, base, "registry_vars"), out_dir)
    written = {"registry_clean": kept}
    for name, df in statistics_tables(kept).items():
        written[name] = write_table(df, f"{out_dir}/{name}")
    return manifest(spark, written)


def registry_statistics_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "registry_statistics", base, lambda out: registry_statistics_job(spark, base, out))
