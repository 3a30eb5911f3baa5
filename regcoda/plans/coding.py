"""Coding quality jobs over the registry, and its exchange as CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from regcoda.operators import coding
from regcoda.plans.statistics import clean, manifest
from regcoda.session import in_new_run, write_table
from regcoda.sources import SCHEMAS, read_table
from regcoda.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

VALUE_KINDS = ("Income", "Cost", "Risk", "Market", "Option")


def access_history(spark: SparkSession, base: str) -> DataFrame:
    return coding.access_history(read_table(spark, base, "registry_vars"))


def coding_agreement(spark: SparkSession, base: str) -> DataFrame:
    return coding.coding_agreement(read_table(spark, base, "registry_vars"))


def competing_names(spark: SparkSession, base: str) -> DataFrame:
    return coding.competing_names(clean(spark, base))


def access_imputation(spark: SparkSession, base: str) -> DataFrame:
    return coding.access_imputation(read_table(spark, base, "registry_vars"))


def cross_source_validation(spark: SparkSession, base: str) -> DataFrame:
    return coding.cross_source_validation(clean(spark, base), coding.coding_sources(read_table(spark, base, "registry_vars")))


def coding_quality_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write every table on coding quality, in place of an earlier run's; returns the manifest."""
    jobs = (access_history, coding_agreement, competing_names, cross_source_validation, access_imputation)
    return manifest(spark, {job.__name__: write_table(job(spark, base), f"{out_dir}/{job.__name__}") for job in jobs})


def coding_quality_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "coding_quality", base, lambda out: coding_quality_job(spark, base, out))


def variable_agent_map(spark: SparkSession, base: str) -> DataFrame:
    """Write the mapping and report how many variables of each function have no agent."""
    found = coding.variable_agent_map(clean(spark, base), read_table(spark, base, "var_agents"), read_table(spark, base, "agents"))
    written = in_new_run(spark, "variable_agents", base, lambda out: write_table(found, f"{out}/variable_agent_map"))
    for row in written.where("how = 'none'").groupBy("mas_function").count().orderBy("mas_function").collect():
        log.info("variables without an agent in %s: %d", row[0], row[1])
    return written


def compound_output_features(spark: SparkSession, base: str) -> DataFrame:
    return coding.compound_output_features(read_table(spark, base, "feature_register"), VALUE_KINDS)


def csv_registry_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the registry as CSV files and load it from them; records that don't fit go to a quarantine table."""
    write_csv(read_table(spark, base, "registry_vars"), f"{out_dir}/csv")
    # Written once with every column, so that each record is parsed whole and a single time.
    loaded = write_table(read_csv(spark, f"{out_dir}/csv", SCHEMAS["registry_vars"]), f"{out_dir}/loaded")
    unfit = write_table(loaded.where("unfit_record is not null").select("unfit_record"), f"{out_dir}/quarantine")
    log.info("registry CSV: %d records quarantined", unfit.count())
    return loaded.where("unfit_record is null").drop("unfit_record")


def csv_registry_load(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "registry_csv", base, lambda out: csv_registry_job(spark, base, out))
