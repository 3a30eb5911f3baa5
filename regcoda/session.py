"""Session helpers: the shared work folder and written tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` names it, the folder that every executor can reach
    on a cluster; without it, the warehouse folder serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str, base: str) -> str:
    """Folder of a job over the tables in ``base``: the same on every run, so a stopped run can resume."""
    return f"{work_root(spark)}/regcoda-runs/{job}-{hashlib.sha256(base.encode()).hexdigest()[:12]}"


def in_new_run(spark: SparkSession, job: str, base: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Call ``write`` with a new folder for the job's tables, and publish the folder once it returns.

    Earlier runs keep their folders, so their results stay readable, and a run
    that stops or fails publishes nothing.  Folders of old runs can be deleted
    when nothing reads them any more.
    """
    name = f"run-{uuid.uuid4().hex}"
    result = write(f"{run_dir(spark, job, base)}/{name}")
    spark.range(1).select(F.current_timestamp().alias("finished_at"), F.lit(name).alias("run")).write.mode("append").parquet(
        f"{run_dir(spark, job, base)}/published")
    return result


def published_run(spark: SparkSession, job: str, base: str) -> str | None:
    """Folder with the tables of the job's last finished run over ``base``; None before the first."""
    try:
        runs = spark.read.schema("finished_at timestamp, run string").parquet(f"{run_dir(spark, job, base)}/published")
    except AnalysisException:
        return None
    last = runs.agg(F.max(F.struct("finished_at", "run"))).first()[0]
    return last and f"{run_dir(spark, job, base)}/{last.run}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a table under the shared work folder and reading it back.

    Like a reliable checkpoint it survives executor loss and keeps plans of
    iterative jobs short; unlike an RDD checkpoint, the table read back has
    file-size statistics, so the planner can still broadcast a small state.
    Each call writes a new folder of its run.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/regcoda-lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table in place of an earlier one and read it back; empty tables keep their schema."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
