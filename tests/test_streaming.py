"""Streaming jobs over several files and restarts end in the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from regcoda.operators import economics as ec
from regcoda.operators import registry as reg
from regcoda.operators import traffic as tr
from regcoda.sources import read_table
from regcoda.streaming import stateful
from tests.conftest import data, spark_rows


def _split_into_files(df, folder: str, n: int, key: str) -> list[str]:
    """Write df as n files whose order is unrelated to time, so later versions can arrive first."""
    paths = []
    bucket = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(n))
    for i in range(n):
        path = os.path.join(folder, f"part{i:02d}")
        df.filter(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], inbox: str) -> None:
    """Move finished files into the folder the stream watches (a file source expects complete files)."""
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))


def test_registry_stream_many_batches_and_restart(spark):
    base = data("odd")
    raw = read_table(spark, base, "registry_vars")
    # Duplicate every row with a later, invalid version for some keys and an older one for others,
    # so the stream sees moves between groups, retractions and late older versions.
    later = raw.filter(F.col("var_id") % 3 == 0).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 400 DAYS"))
    later = later.withColumn("data_access", F.when(F.col("var_id") % 2 == 0, F.lit("bogus")).otherwise(F.lit(" mnar")))
    older = raw.filter(F.col("var_id") % 3 == 1).withColumn("loaded_at", F.col("loaded_at") - F.expr("INTERVAL 400 DAYS"))
    full = raw.unionByName(later).unionByName(older)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(full, os.path.join(work, "staged"), 5, "var_id")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    root = os.path.join(work, "job")
    _stage(staged[:2], inbox)
    stateful.registry_stream_access_counts_job(spark, inbox, root, file_glob="*.parquet")
    _stage(staged[2:], inbox)  # restart on the same checkpoint with the rest of the files
    got = stateful.registry_stream_access_counts_job(spark, inbox, root, file_glob="*.parquet")
    again = stateful.registry_stream_access_counts_job(spark, inbox, root, file_glob="*.parquet")
    want = reg.registry_clean(full).groupBy("source_document", "access").agg(
        F.count(F.lit(1)).alias("n"))
    cols = ["source_document", "access", "n"]
    assert spark_rows(got, cols) == spark_rows(want, cols)
    assert spark_rows(again, cols) == spark_rows(want, cols)


def test_traffic_stream_many_batches_and_restart(spark):
    base = data("odd")
    raw = read_table(spark, base, "traffic_segments")
    # Late corrections: some filings re-filed later with other passengers, some made invalid.
    fix = raw.filter(F.col("record_id") % 4 == 0).withColumn("filed_at", F.col("filed_at") + F.expr("INTERVAL 30 DAYS"))
    fix = fix.withColumn("record_id", F.col("record_id") + 10_000_000).withColumn(
        "passengers", F.when(F.col("record_id") % 3 == 0, F.col("seats") + 1).otherwise(F.col("passengers") - 1))
    full = raw.unionByName(fix)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(full, os.path.join(work, "staged"), 4, "record_id")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    root = os.path.join(work, "job")
    _stage(staged[:1], inbox)
    stateful.traffic_stream_monthly_job(spark, inbox, root, file_glob="*.parquet")
    _stage(staged[1:], inbox)
    got = stateful.traffic_stream_monthly_job(spark, inbox, root, file_glob="*.parquet")
    want = tr.monthly_load_factor(tr.traffic_clean(full)[0])
    cols = stateful.MONTHLY_COLUMNS
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_delay_stream_with_revised_reports_and_restart(spark):
    raw = read_table(spark, data("odd"), "flight_reports")
    # Late revisions: some flights arrive on time after all, others only much later or in another month.
    fix = raw.filter(F.col("flight_id") % 3 == 0).withColumns({
        "report_id": F.col("report_id") + 10_000_000, "reported_at": F.col("reported_at") + F.expr("INTERVAL 90 DAYS"),
        "arrived_at": F.when(F.col("flight_id") % 2 == 0, F.col("due_at")).otherwise(F.col("due_at") + F.expr("INTERVAL 10 HOURS")),
        "due_at": F.when(F.col("flight_id") % 5 == 0, F.col("due_at") - F.expr("INTERVAL 40 DAYS")).otherwise(F.col("due_at"))})
    full = raw.unionByName(fix)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(full, os.path.join(work, "staged"), 4, "report_id")
    inbox, root = os.path.join(work, "inbox"), os.path.join(work, "job")
    os.makedirs(inbox)
    _stage(staged[:2], inbox)
    stateful.delay_liability_stream_job(spark, inbox, root, file_glob="*.parquet")
    _stage(staged[2:], inbox)
    got = stateful.delay_liability_stream_job(spark, inbox, root, file_glob="*.parquet")
    want = ec.delay_liability(ec.latest_reports(full))
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    # The totals of the last batch get lost, as if the job had stopped before they were listed.
    raw = read_table(spark, data("odd"), "registry_vars")
    os.makedirs(f"{tmp_path}/inbox")
    _stage(_split_into_files(raw, f"{tmp_path}/staged", 3, "var_id"), f"{tmp_path}/inbox")
    run = lambda: stateful.registry_stream_access_counts_job(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", file_glob="*.parquet")
    want = spark_rows(run(), ["source_document", "access", "n"])
    commits = f"{tmp_path}/job/totals/commits"
    for name in os.listdir(commits):
        if name.endswith(".parquet") and spark.read.parquet(f"{commits}/{name}").first().version == 3:
            os.rename(f"{commits}/{name}", f"{tmp_path}/{name}")
    for name in ("2", ".2.crc"):
        os.rename(f"{tmp_path}/job/_checkpoint/commits/{name}", f"{tmp_path}/commit-{name}")
    assert stateful.VersionedTable(spark, f"{tmp_path}/job/totals", "n long").latest_version() == 2
    assert spark_rows(run(), ["source_document", "access", "n"]) == want
