"""Access models across coding sources, predictions for missing statuses, and texts as files, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from regcoda.operators import coding, registry
from regcoda.plans import coding as jobs
from regcoda.sources import SCHEMAS, read_table
from regcoda.sources.text_files import read_texts, write_texts
from tests.conftest import data, spark_rows

DAY = dt.datetime(2024, 1, 1)


def versions(spark, rows):
    """Registry rows from (var_id, days, access, source, actor type); other columns are null."""
    schema = SCHEMAS["registry_vars"]
    given = [{"var_id": v, "loaded_at": DAY + dt.timedelta(d), "data_access": a, "coding_source": s, "actor_type": t}
             for v, d, a, s, t in rows]
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)


def made_up(spark):
    rows = []
    for i in range(40):  # both sources: carriers are observed, airports are not
        rows.append((i, 0, "OBSERVED" if i % 4 < 2 else "mnar", "manual" if i % 2 else " rule ", "Carrier" if i % 4 < 2 else "Airport"))
    rows += [(100, 0, "OBSERVED", "rule", "Carrier"), (100, 1, None, "rule", "Carrier"), (101, 0, " ? ", "rule", "Airport")]
    rows += [(102, 0, "OBSERVED", "one class", "Airport"), (103, 0, "OBSERVED", None, "Carrier")]
    rows += [(104, 0, "MNAR", "rule", "Airport"), (104, 0, "MNAR", "manual", "Airport")]
    return versions(spark, rows)


def test_variables_without_a_status_are_quarantined(spark):
    got = {r.var_id: r.reason for r in registry.registry_quarantine(made_up(spark)).collect()}
    assert got == {100: "invalid access: <null>", 101: "invalid access:  ? "}


def test_missing_statuses_are_predicted(spark):
    got = {r.var_id: r for r in coding.access_imputation(made_up(spark)).collect()}
    assert set(got) == {100, 101}
    assert (got[100].access_given, got[100].pred, got[101].access_given, got[101].pred) == (None, 0, "?", 1)
    assert got[100].score < 0.2 and got[101].score > 0.8
    assert coding.access_imputation(versions(spark, [(1, 0, None, "a", "b")])).collect()[0].score is None
    assert coding.access_imputation(versions(spark, [])).count() == 0


def test_sources_are_tested_on_each_other(spark):
    raw = made_up(spark)
    sources = coding.coding_sources(raw)
    assert {r.var_id: r.source for r in sources.collect()}[104] == "manual"
    rows = coding.cross_source_validation(registry.registry_clean(raw), sources).collect()
    got = {(r.train_source, r.test_source): tuple(r)[2:] for r in rows}
    assert len(got) == 6
    assert got["manual", "rule"] == (21, 20, 1.0, 1.0)
    assert got["one class", "rule"] == (1, 20, 0.0, 0.5)
    assert got["manual", "one class"] == (21, 1, 0.0, 0.5)


def test_run_writes_the_rows_of_its_queries(spark, tmp_path):
    base = data("odd")
    for _ in range(2):
        counts = {r.table_name: r.n_rows for r in jobs.coding_quality_job(spark, base, str(tmp_path)).collect()}
    assert set(counts) == {"access_history", "coding_agreement", "competing_names", "cross_source_validation", "access_imputation"}
    for name in ("access_history", "competing_names"):
        want = getattr(jobs, name)(spark, base)
        written = spark.read.parquet(os.path.join(tmp_path, name))
        assert counts[name] == want.count() and spark_rows(written, want.columns) == spark_rows(want, want.columns)


def test_text_files_keep_every_character(spark, tmp_path):
    texts = ["", None, "a\r\nb\n", "\n", "Ünï", " x "]
    folder = f"file:{tmp_path}/texts"
    assert write_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder) == 5
    with open(tmp_path / "texts" / "9.txt", "wb") as file:
        file.write(b"a\xffb")
    (tmp_path / "texts" / "8.txt").mkdir()
    got = {r.doc_id: (r.found, r.text) for r in read_texts(spark.range(10).withColumnRenamed("id", "doc_id"), folder).collect()}
    assert got == {i: (t is not None, t or "") for i, t in enumerate(texts)} | {
        6: (False, ""), 7: (False, ""), 8: (True, ""), 9: (True, "a\ufffdb")}


def test_imputation_reads_stored_versions(spark):
    """Fit and scores share the chosen versions, so the raw registry is grouped once."""
    raw = read_table(spark, data("sf0.001"), "registry_vars")
    plan = coding.access_imputation(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "access_given" in plan and "loaded_at" not in plan
