"""Streaming jobs that keep totals over the latest version of every key.

Rows of a key replace each other: a re-coded variable, a corrected filing, a
revised flight report.  Each micro-batch finds the greatest version of its keys
and compares it with the winners that earlier batches have written.  Where a new
version wins, the old one's share is taken out of the totals and the new one's
is added, however late it arrives.

A batch writes its winners first, in a folder named after its id, and then the
totals as a new version.  A batch that runs again after a stop replaces its own
folder, looks at earlier ones only, and skips totals that are committed, so
nothing is lost or counted twice.  All of this is joins and aggregates over the
batch and the written winners; the stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regcoda.functions.cols import norm_upper
from regcoda.operators import economics as ec
from regcoda.operators import traffic as tr
from regcoda.sources.tables import SCHEMAS
from regcoda.streaming.versioned import VersionedTable

MONTHLY_COLUMNS = ["carrier_code", "year", "month", "passengers", "seats", "lf"]


def keep_totals(spark: SparkSession, rows: DataFrame, root: str, keys: list[str], version: Column,
                totals_of: Callable[[DataFrame], DataFrame], groups: list[str]) -> DataFrame:
    """Read the stream ``rows`` to its end and return the totals.

    ``version`` is a struct whose order tells which row of a key counts.
    ``totals_of`` takes the keys and the version's fields and returns sums per
    ``groups``; the first sum counts rows, and a group without any is absent.
    """
    versions = rows.select(*keys, version.alias("v"))
    winners, schema = f"{root}/winners", versions.schema
    empty = totals_of(spark.createDataFrame([], schema).select(*keys, "v.*"))
    sums = [c for c in empty.columns if c not in groups]
    totals = VersionedTable(spark, f"{root}/totals", empty.schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id < totals.latest_version():
            return
        session = batch.sparkSession
        newest = batch.groupBy(*keys).agg(F.max("v").alias("v"))
        before = session.createDataFrame([], schema)
        if batch_id:
            before = session.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(winners).where(F.col("batch") < batch_id)
        same = F.lit(True)
        for k in keys:
            same = same & F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}"))
        known = before.alias("o").join(newest.alias("n"), same, "left_semi").groupBy(*keys).agg(F.max("v").alias("old"))
        won = newest.alias("n").join(known.alias("o"), same, "left").where("old is null or v > old").select("n.*", "old")
        won.write.mode("overwrite").parquet(f"{winners}/batch={batch_id}")
        won = session.read.schema(won.schema).parquet(f"{winners}/batch={batch_id}")
        added = totals_of(won.select(*keys, "v.*"))
        removed = totals_of(won.where("old is not null").select(*keys, "old.*")).withColumns({s: -F.col(s) for s in sums})
        merged = totals.current().unionByName(added).unionByName(removed).groupBy(*groups).agg(*[F.sum(s).alias(s) for s in sums])
        totals.commit(merged.where(F.col(sums[0]) > 0), batch_id + 1)

    query = versions.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return totals.current()


def _stream(spark: SparkSession, table: str, source_dir: str, file_glob: str, max_files: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", file_glob).parquet(source_dir))


def registry_stream_access_counts_job(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*",
                                      max_files_per_trigger: int = 1) -> DataFrame:
    """Variables per source document and current access status."""
    def counts(latest: DataFrame) -> DataFrame:
        return latest.where(F.col("access").isin("OBSERVED", "PARTIAL", "MNAR")).groupBy(
            F.trim("source_document").alias("source_document"), "access").agg(F.count(F.lit(1)).alias("n"))

    version = F.struct("loaded_at", "coded_at", norm_upper("data_access").alias("access"), "variable_name", "source_document")
    raw = _stream(spark, "registry_vars", source_dir, file_glob, max_files_per_trigger)
    return keep_totals(spark, raw, root, ["var_id"], version, counts, ["source_document", "access"])


def traffic_stream_monthly_job(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*",
                               max_files_per_trigger: int = 1) -> DataFrame:
    """Monthly passengers, seats and load factor per carrier, corrections replacing earlier filings."""
    groups = ["carrier_code", "year", "month"]

    def monthly(latest: DataFrame) -> DataFrame:
        return tr.validity_reason(latest).where("reason is null").groupBy(*groups).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("passengers").alias("passengers"), F.sum("seats").alias("seats"))

    version = F.struct("filed_at", "record_id", "departures", "seats", "passengers", "distance_km")
    raw = tr.normalise_filings(_stream(spark, "traffic_segments", source_dir, file_glob, max_files_per_trigger))
    totals = keep_totals(spark, raw, root, tr.FILING_KEY, version, monthly, groups)
    return totals.withColumn("lf", F.when(F.col("seats") != 0, F.col("passengers") / F.col("seats"))).select(*MONTHLY_COLUMNS)


def delay_liability_stream_job(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*",
                               max_files_per_trigger: int = 1) -> DataFrame:
    """Flights, paid flights and delay liability per carrier, jurisdiction and month, revised reports replacing earlier ones."""
    raw = _stream(spark, "flight_reports", source_dir, file_glob, max_files_per_trigger)
    return keep_totals(spark, raw, root, ["flight_id"], ec.report_version(), ec.delay_liability, ["carrier_code", "jurisdiction", "month"])
