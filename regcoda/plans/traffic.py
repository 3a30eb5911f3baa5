"""Traffic filing jobs: clean filings, load factors, two-carrier states and exposure."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.operators import traffic as tr
from regcoda.plans.statistics import manifest
from regcoda.session import cut_lineage, in_new_run, write_table
from regcoda.sources import SCHEMAS, read_table
from regcoda.sources.csv_files import read_csv, realigned, shifts

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2023
#: Characters in most codes of the columns that filings may hold under the wrong header.
CODE_SIZES = {"carrier_code": 2, "origin": 3, "destination": 3}


def traffic_clean_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    clean, quarantine = tr.traffic_clean(read_table(spark, base, "traffic_segments"))
    written = write_table(clean, f"{out_dir}/traffic_clean", ["year", "month"])
    q = write_table(quarantine, f"{out_dir}/traffic_quarantine", ["year"])
    log.info("traffic clean: %d kept, %d quarantined", written.count(), q.count())
    return written.select(*tr.CLEAN_COLUMNS)


def traffic_clean(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "traffic_clean", base, lambda out: traffic_clean_job(spark, base, out))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return tr.traffic_clean(read_table(spark, base, "traffic_segments"))[0]


def monthly_load_factor(spark: SparkSession, base: str) -> DataFrame:
    return tr.monthly_load_factor(_clean(spark, base))


def annual_load_factor(spark: SparkSession, base: str) -> DataFrame:
    return tr.annual_load_factor(tr.monthly_load_factor(_clean(spark, base)))


def distance_load_factor(spark: SparkSession, base: str) -> DataFrame:
    return tr.distance_load_factor(_clean(spark, base))


def compensation_exposure(spark: SparkSession, base: str) -> DataFrame:
    return tr.compensation_exposure(tr.monthly_load_factor(_clean(spark, base)))


def _aligned(spark: SparkSession, base: str, carrier_a: str | None, carrier_b: str | None, year: int,
             clean: DataFrame | None = None) -> DataFrame:
    # Stored, as the choice of carriers and both of their series read it.
    monthly = cut_lineage(tr.monthly_load_factor(clean if clean is not None else _clean(spark, base)))
    if carrier_a is None or carrier_b is None:
        busiest = tr.busiest_carriers(monthly, year, 2)
        carrier_a = carrier_a or (busiest[0] if busiest else "")
        carrier_b = carrier_b or (busiest[1] if len(busiest) > 1 else "")
    return tr.aligned_series(monthly, carrier_a, carrier_b, year)


def monthly_states(spark: SparkSession, base: str, carrier_a: str | None = None, carrier_b: str | None = None,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Two-carrier monthly states; by default the two busiest carriers of the year, months 1-11."""
    return tr.monthly_states(_aligned(spark, base, carrier_a, carrier_b, year))


def peak_month(spark: SparkSession, base: str, carrier_a: str | None = None, carrier_b: str | None = None,
               year: int = DEFAULT_YEAR) -> DataFrame:
    return tr.peak_month(monthly_states(spark, base, carrier_a, carrier_b, year))


def series_correlation(spark: SparkSession, base: str, carrier_a: str | None = None, carrier_b: str | None = None,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    return tr.series_correlation(_aligned(spark, base, carrier_a, carrier_b, year))


def traffic_states_job(spark: SparkSession, base: str, out_dir: str, carrier_a: str | None = None,
                       carrier_b: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    clean = traffic_clean_job(spark, base, out_dir)
    monthly = tr.monthly_load_factor(clean)
    aligned = _aligned(spark, base, carrier_a, carrier_b, year, clean)
    states = tr.monthly_states(aligned)
    tables = {
        "monthly_load_factor": (monthly, ["year"]),
        "annual_load_factor": (tr.annual_load_factor(monthly), ["year"]),
        "monthly_states": (states, []),
        "peak_month": (tr.peak_month(states), []),
        "series_correlation": (tr.series_correlation(aligned), []),
        "compensation_exposure": (tr.compensation_exposure(monthly), ["year"]),
        "distance_load_factor": (tr.distance_load_factor(clean), ["year"]),
    }
    written = {"traffic_clean": clean}
    for name, (df, parts) in tables.items():
        if parts:
            written[name] = write_table(df, f"{out_dir}/{name}", parts)
        else:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            written[name] = spark.read.parquet(f"{out_dir}/{name}")
    return manifest(spark, written)


def traffic_states_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "traffic_states", base, lambda out: traffic_states_job(spark, base, out))


def load_filings(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load filings from CSV files, whose carrier and airport codes may stand under each other's header.

    Each file is judged by its own values.  Writes ``files`` (rows, shift and
    whether the file was repaired) and ``quarantine`` (records that don't fit
    the declared columns) to ``out_dir``, and returns all other rows.
    """
    # Written once with every column, so that each record is parsed whole and a single time.
    loaded = write_table(read_csv(spark, csv_dir, SCHEMAS["traffic_segments"], "file"), f"{out_dir}/loaded")
    unfit = write_table(loaded.where("unfit_record is not null").select("file", "unfit_record"), f"{out_dir}/quarantine")
    fit = loaded.where("unfit_record is null").drop("unfit_record")
    files = write_table(shifts(fit, "file", CODE_SIZES).withColumn("repaired", F.col("shift") > 0), f"{out_dir}/files")
    log.info("filings: %d of %d files repaired, %d records quarantined", files.where("repaired").count(), files.count(), unfit.count())
    # One row per file.
    return realigned(fit.join(files.select("file", "shift"), "file"), list(CODE_SIZES)).drop("file", "shift")
