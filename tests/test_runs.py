"""Whole-job runs write, for every table in their manifest, exactly the rows of the named query."""

from __future__ import annotations

import os
import tempfile

import pytest

from regcoda.plans import content, statistics
from tests.conftest import data, spark_rows


@pytest.mark.parametrize("job,module", [
    (statistics.registry_statistics_job, statistics),
    (content.keyword_analysis_job, content),
])
def test_run_tables_equal_queries(spark, job, module):
    base = data("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    manifest = {r.table_name: r.n_rows for r in job(spark, base, out).collect()}
    for name, n_rows in manifest.items():
        written = spark.read.parquet(os.path.join(out, name))
        want = getattr(module, name)(spark, base)
        cols = want.columns
        assert n_rows == written.count(), name
        assert spark_rows(written.select(*cols), cols) == spark_rows(want, cols), name
    # Rerunning into the same folder replaces the tables instead of appending.
    again = {r.table_name: r.n_rows for r in job(spark, base, out).collect()}
    assert again == manifest
