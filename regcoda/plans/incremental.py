"""Incremental and streaming jobs over the raw registry, traffic filings and flight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regcoda.session import run_dir
from regcoda.sources import read_table
from regcoda.sources.tables import table_path, table_state
from regcoda.streaming import jobs, stateful

#: Part files that a stream over a table's folder takes at a time.
FILES_PER_BATCH = 100


def _state_dir(spark: SparkSession, job: str, base: str, table: str) -> str:
    """Folder of a job's state for the table's present files: a stopped run resumes, a changed table starts anew."""
    return run_dir(spark, job, f"{base} {table_state(spark, base, table)}")


def _stream_source(spark: SparkSession, base: str, table: str) -> dict:
    """Where a stream finds the table: in its own folder of part files, or as a single file among the others."""
    file_name = f"{table}.parquet"
    single = spark.read.format("binaryFile").option("pathGlobFilter", file_name).load(base).select("path")
    if single.isEmpty():
        return {"source_dir": table_path(base, table), "max_files_per_trigger": FILES_PER_BATCH}
    return {"source_dir": base, "file_glob": file_name}


def registry_upsert(spark: SparkSession, base: str, n_batches: int = 4) -> DataFrame:
    """Merge registry_vars into a persistent clean registry in loaded_at-ordered batches."""
    root = _state_dir(spark, "registry_upsert", base, "registry_vars")
    return jobs.registry_upsert_batches(spark, read_table(spark, base, "registry_vars"), root, n_batches)


def registry_stream_access_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the registry file(s) of the data folder and return the final per-document access counts."""
    root = _state_dir(spark, "registry_stream", base, "registry_vars")
    return stateful.registry_stream_access_counts_job(
        spark, root=root, **_stream_source(spark, base, "registry_vars"))


def traffic_stream_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Stream the traffic filing file(s) of the data folder and return the final monthly totals."""
    root = _state_dir(spark, "traffic_stream", base, "traffic_segments")
    return stateful.traffic_stream_monthly_job(
        spark, root=root, **_stream_source(spark, base, "traffic_segments"))


def delay_liability_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the flight reports of the data folder and return each carrier's final monthly delay liability."""
    root = _state_dir(spark, "delay_stream", base, "flight_reports")
    return stateful.delay_liability_stream_job(
        spark, root=root, **_stream_source(spark, base, "flight_reports"))
