"""Upserts and streams end in the same tables as the batch queries, also on replay."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regcoda.operators import registry as reg
from regcoda.plans import incremental, statistics, traffic
from regcoda.sources import read_table
from regcoda.streaming import jobs
from tests.conftest import data, spark_rows


def test_upsert_equals_clean_with_replay_and_late_batches(spark):
    base = data("odd")
    raw = read_table(spark, base, "registry_vars")
    want = spark_rows(statistics.clean(spark, base), reg.CLEAN_COLUMNS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = jobs.RegistryStore(spark, root)
    late = raw.filter(F.col("loaded_at") >= "2024-06-01")
    early = raw.filter(F.col("loaded_at") < "2024-06-01")
    assert store.merge(late, 1)          # newer versions first
    assert store.merge(early, 2)         # older versions arrive late and must not win
    assert not store.merge(early, 2)     # replay of a committed batch is skipped
    assert store.merge(late, 3)          # re-applying rows already merged changes nothing
    assert spark_rows(store.target.current(), reg.CLEAN_COLUMNS) == want


def test_registry_upsert_query(spark):
    base = data("sf0.01")
    got = incremental.registry_upsert(spark, base)
    assert spark_rows(got, reg.CLEAN_COLUMNS) == spark_rows(statistics.clean(spark, base), reg.CLEAN_COLUMNS)


def test_upsert_of_a_rebuilt_table_with_late_and_undated_rows(spark, tmp_path):
    base, path = str(tmp_path), f"{tmp_path}/registry_vars.parquet"
    raw = read_table(spark, data("odd"), "registry_vars")
    undated = raw.filter("var_id % 7 = 0").withColumn("loaded_at", F.lit(None).cast("timestamp")).withColumn("var_id", -F.col("var_id") - 1)
    for rows in (raw.filter("var_id % 2 = 0"), raw.filter("var_id % 3 > 0").unionByName(undated)):
        rows.write.mode("overwrite").parquet(path)
        want = spark_rows(statistics.clean(spark, base), reg.CLEAN_COLUMNS)
        for _ in range(2):
            assert spark_rows(incremental.registry_upsert(spark, base), reg.CLEAN_COLUMNS) == want


def test_a_stopped_upsert_goes_on_and_a_finished_one_merges_again(spark, tmp_path, monkeypatch):
    raw = read_table(spark, data("odd"), "registry_vars")
    merge, merged = jobs.RegistryStore.merge, []

    def stopping(store, batch, version):
        if version == 3 and len(merged) == 2:
            raise InterruptedError
        done = merge(store, batch, version)
        merged.extend([version] if done else [])
        return done

    monkeypatch.setattr(jobs.RegistryStore, "merge", stopping)
    with pytest.raises(InterruptedError):
        jobs.registry_upsert_batches(spark, raw, str(tmp_path))
    merged.append("stop")
    want = spark_rows(reg.registry_clean(raw), reg.CLEAN_COLUMNS)
    for _ in range(2):
        assert spark_rows(jobs.registry_upsert_batches(spark, raw, str(tmp_path)), reg.CLEAN_COLUMNS) == want
    assert merged == [1, 2, "stop", 3, 4, 1, 2, 3, 4]


def test_stream_counts_equal_batch_counts(spark):
    base = data("odd")
    got = incremental.registry_stream_access_counts(spark, base)
    want = statistics.clean(spark, base).groupBy("source_document", "access").agg(F.count(F.lit(1)).alias("n"))
    cols = ["source_document", "access", "n"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_traffic_stream_equals_monthly(spark):
    base = data("odd")
    got = incremental.traffic_stream_monthly(spark, base)
    want = traffic.monthly_load_factor(spark, base)
    cols = ["carrier_code", "year", "month", "passengers", "seats", "lf"]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def _stream_equals_batch(spark, base, table):
    if table == "registry_vars":
        cols = ["source_document", "access", "n"]
        got = incremental.registry_stream_access_counts(spark, base)
        want = statistics.clean(spark, base).groupBy("source_document", "access").agg(F.count(F.lit(1)).alias("n"))
    else:
        cols = ["carrier_code", "year", "month", "passengers", "seats", "lf"]
        got, want = incremental.traffic_stream_monthly(spark, base), traffic.monthly_load_factor(spark, base)
    rows = spark_rows(want, cols)
    return len(rows) > 0 and spark_rows(got, cols) == rows


@pytest.mark.parametrize("table, key", [("registry_vars", "var_id"), ("traffic_segments", "record_id")])
def test_streams_read_a_rewritten_file_anew(spark, tmp_path, table, key):
    raw = read_table(spark, data("odd"), table)
    for i, rows in enumerate((raw.filter(F.col(key) % 2 == 0), raw.filter(F.col(key) % 3 > 0))):
        rows.coalesce(1).write.parquet(f"{tmp_path}/staged-{i}")
        shutil.copy(next(Path(tmp_path, f"staged-{i}").glob("*.parquet")), tmp_path / f"{table}.parquet")
        assert _stream_equals_batch(spark, str(tmp_path), table)


@pytest.mark.parametrize("table", ["registry_vars", "traffic_segments"])
def test_streams_read_a_table_of_several_part_files(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(incremental, "FILES_PER_BATCH", 2)
    read_table(spark, data("odd"), table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert _stream_equals_batch(spark, str(tmp_path), table)
