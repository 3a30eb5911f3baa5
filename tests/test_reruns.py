"""Reruns, empty results and large counts: cases that the shared tables don't hold."""

import math

import pytest
from pyspark.sql import functions as F

from regcoda.operators import learning, traffic
from regcoda.plans import statistics
from regcoda.session import in_new_run, published_run, run_dir, write_table
from regcoda.streaming.versioned import VersionedTable
from tests.conftest import data


def test_a_rerun_with_fewer_rows_replaces_the_table(spark, tmp_path):
    df = spark.createDataFrame([(1, 2023), (2, 2024)], "id long, year int")
    assert write_table(df, f"{tmp_path}/t", ["year"]).count() == 2
    assert [r.id for r in write_table(df.where("year = 2024"), f"{tmp_path}/t", ["year"]).collect()] == [2]
    empty = write_table(df.where("year = 0"), f"{tmp_path}/t", ["year"])
    assert empty.count() == 0 and empty.columns == ["id", "year"]
    assert run_dir(spark, "job", "a") == run_dir(spark, "job", "a") != run_dir(spark, "job", "b")


def test_earlier_results_outlive_a_rerun(spark, tmp_path):
    base = str(tmp_path)
    raw = spark.read.parquet(data("odd") + "/registry_vars.parquet")
    raw.write.parquet(f"{base}/registry_vars.parquet")
    first = statistics.registry_clean(spark, base)
    n = first.count()
    old = published_run(spark, "registry_clean", base)
    raw.where("var_id % 2 = 0").write.mode("overwrite").parquet(f"{base}/registry_vars.parquet")
    second = statistics.registry_clean(spark, base)
    assert n == first.count() == len(first.collect()) and second.count() < n
    new = published_run(spark, "registry_clean", base)
    assert new != old and spark.read.parquet(f"{new}/registry_clean").count() == second.count()

    def stopped(out):
        write_table(raw, f"{out}/registry_clean")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        in_new_run(spark, "registry_clean", base, stopped)
    assert published_run(spark, "registry_clean", base) == new and published_run(spark, "other", base) is None


def test_versions_count_when_finished_even_if_empty(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id long")
    table = VersionedTable(spark, f"{tmp_path}/v", df.schema)
    assert table.current().count() == 0
    assert table.commit(df, 1) and not table.commit(df, 1) and table.current().count() == 1
    df.write.parquet(f"{tmp_path}/v/version-2")  # a write that stopped before its version was listed
    assert table.latest_version() == 1
    assert table.commit(df.limit(0), 2) and table.current().count() == 0


def test_split_is_the_same_for_any_number_of_buckets(spark):
    df = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("y"))
    one = learning.class_ranks(df, "k", "y", 42).select("k", "_rank")
    many = learning.class_ranks(df, "k", "y", 42, rows_per_bucket=300).select("k", "_rank")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_months_without_passengers_have_no_intensity(spark):
    row = traffic.monthly_states(spark.createDataFrame([(1, 0.0, 0.0, 0, 0)], "month int, lf_a double, lf_b double, pax_a long, pax_b long")).first()
    assert row.intensity is None and row.interline_score == 1
