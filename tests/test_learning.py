"""Split, folds and classifier laws on the clean registry."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from regcoda.operators import learning as ml
from regcoda.plans import learning, statistics
from tests.conftest import data


def test_split_exact_quotas_and_order_independence(spark):
    base = data("sf0.01")
    d = learning.prepared(spark, base)
    per = {(r.y, r.part): r.n for r in d.groupBy("y", "part").agg(F.count(F.lit(1)).alias("n")).collect()}
    for y in (0, 1):
        n = per.get((y, "train"), 0) + per.get((y, "test"), 0)
        assert per.get((y, "test"), 0) == math.ceil(0.2 * n)
    folds = d.filter("part = 'train'").groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r.y == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    a = {(r.var_id, r.part, r.fold) for r in d.collect()}
    shuffled = ml.stratified_split(d.select("var_id", *ml.FEATURES, "y").repartition(7, "domain"), "var_id", "y")
    b = {(r.var_id, r.part, r.fold) for r in shuffled.collect()}
    assert a == b
    assert d.count() == statistics.clean(spark, base).count()


def test_onehot_unseen_values_give_no_row(spark):
    rows = [(1, "A", "f", "Cost", "d1", 0, "train", 0), (2, "B", "f", "Cost", "d1", 1, "train", 1),
            (3, "C", "g", "Risk", None, 1, "test", None)]
    df = spark.createDataFrame(rows, "var_id long, actor_type string, mas_function string, val_primary string, "
                                     "domain string, y int, part string, fold int")
    d = ml.feature_frame(df)
    cats = ml.train_categories(d.filter("part = 'train'"))
    got = {(r.var_id, r.feature) for r in ml.onehot_rows(d, cats).collect()}
    assert (3, "actor_type=C") not in got and (3, "domain=Unknown") not in got
    assert {(1, "actor_type=A"), (1, "mas_function=f"), (1, "val_primary=Cost"), (1, "domain=d1")} <= got


def test_auc_ties_share_rank(spark):
    pred = spark.createDataFrame([(1, 0.9, 1), (0, 0.9, 1), (1, 0.5, 1), (0, 0.1, 0)], "y int, score double, pred int")
    # pairs (pos, neg): (0.9,0.9)=.5, (0.9,0.1)=1, (0.5,0.9)=0, (0.5,0.1)=1 -> 2.5/4
    assert ml.auc(pred) == pytest.approx(2.5 / 4)


def test_lr_classifier_quality_and_coefficients(spark):
    base = data("sf0.01")
    pred = learning.access_classifier_lr(spark, base)
    assert ml.auc(pred) > 0.5
    coefs = learning.lr_coefficients(spark, base).collect()
    assert len(coefs) == learning.onehot_features(spark, base).select("feature").distinct().count()
    assert all(r.magnitude == abs(r.coefficient) for r in coefs)


def test_confusion_and_report_agree(spark):
    conf = spark.createDataFrame([("m", 0, 0, 5), ("m", 0, 1, 2), ("m", 1, 0, 1), ("m", 1, 1, 3)],
                                 "model string, y int, pred int, n long")
    rep = {r.row: r for r in ml.class_report(conf).collect()}
    assert rep["1"].precision == pytest.approx(3 / 5)
    assert rep["1"].recall == pytest.approx(3 / 4)
    assert rep["0"].support == 7 and rep["weighted"].support == 11


def test_lr_is_at_the_regularised_optimum(spark):
    """Gradient of sum log-loss + 1/2 |w|^2 (intercept free) vanishes at the fitted coefficients."""
    import numpy as np

    d = learning.prepared(spark, data("sf0.01"))
    train = d.filter("part = 'train'")
    pm = ml.fit(train, "lr")
    names = [n for n, _ in ml.feature_names(pm)]
    w = pm.stages[-1].coefficients.toArray()
    b = pm.stages[-1].intercept
    rows = train.select(*ml.FEATURES, "y").collect()
    index = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        for c in ml.FEATURES:
            j = index.get(f"{c}={r[c]}")
            if j is not None:
                x[i, j] = 1.0
    y = np.array([r.y for r in rows], dtype=float)
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w
    grad_b = float(np.sum(p - y))
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3, (np.max(np.abs(grad_w)), grad_b)


def test_models_are_fitted_on_weighted_combinations(spark, monkeypatch):
    """However many rows share their features, a fit sees each combination once, or a forest a few times."""
    # Made-up rows: 100 and 3 equal ones of class 0, 2 of class 1.
    rows = [("A", "f", "Cost", "d", 0)] * 100 + [("B", "f", "Cost", "d", 0)] * 3 + [("A", "f", "Cost", "d", 1)] * 2
    train = spark.createDataFrame(rows, "actor_type string, mas_function string, val_primary string, domain string, y int")
    monkeypatch.setattr(ml.Pipeline, "fit", lambda self, data: data)
    for model in ("lr", "gbt"):
        assert sorted((r.actor_type, r.y, r.w) for r in ml.fit(train, model).collect()) == [("A", 0, 100), ("A", 1, 2), ("B", 0, 3)]
    forest = ml.fit(train, "rf").groupBy("actor_type", "y").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")).collect()
    assert {(r.actor_type, r.y): r.n for r in forest} == {("A", 0): ml.FOREST_PARTS, ("B", 0): 3, ("A", 1): 2}
    # Both classes weigh half of all rows.
    assert {(r.actor_type, r.y): r.w for r in forest} == pytest.approx({("A", 0): 52.5 * 100 / 103, ("B", 0): 52.5 * 3 / 103, ("A", 1): 52.5})


def test_registry_is_cleaned_once_for_the_split(spark):
    """The split reads stored rows, not the raw registry again for each of its counts."""
    plan = learning.prepared(spark, data("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "loaded_at" not in plan and "val_primary" in plan


def test_metrics_count_each_row_of_a_combination(spark):
    """A combination that stands for several rows weighs as much in every metric as the rows themselves."""
    # Made-up predictions: (y, score, pred, rows).
    counted = spark.createDataFrame([(1, 0.9, 1, 3.0), (0, 0.9, 1, 1.0), (1, 0.2, 0, 2.0), (0, 0.1, 0, 5.0)], "y int, score double, pred int, w double")
    rows = counted.selectExpr("explode(sequence(1, int(w)))", "y", "score", "pred").drop("col")
    assert tuple(ml.binary_metrics(counted).first()) == pytest.approx(tuple(ml.binary_metrics(rows).first()))
    assert sorted(ml.confusion(counted, "m").collect()) == sorted(ml.confusion(rows, "m").collect())


@pytest.fixture
def fits(monkeypatch):
    """Names of the models in the order of their fits, which all must read counted combinations; each is a quick regression here."""
    done, fit = [], ml.fit

    def quick(train, model, **options):
        assert "w" in train.columns and "var_id" not in train.columns
        done.append(model)
        return fit(train, "lr", **options)

    monkeypatch.setattr(ml, "fit", quick)
    return done


def test_comparison_makes_each_fit_once_from_counts(spark, fits):
    rows = learning.model_comparison(spark, data("sf0.001")).collect()
    assert {r.model for r in rows} == set(ml.MODELS) and [r.model for r in rows if r.selected] == ["lr"]
    assert sorted(fits) == sorted(ml.MODELS * 6)


def test_cross_validation_reads_counts_and_fits_forests_last(spark, fits):
    rows = learning.cv_stability(spark, data("sf0.001")).collect()
    assert {(r.model, r.fold) for r in rows} == {(m, k) for m in ml.MODELS for k in range(5)} and len(rows) == 15
    assert fits[-5:] == ["rf"] * 5 and sorted(fits[:10]) == ["gbt"] * 5 + ["lr"] * 5


def test_confusion_counts_every_test_row(spark, fits):
    base = data("sf0.001")
    rows = learning.confusion_matrix(spark, base).collect()
    want = {r.y: r["count"] for r in learning.stratified_split(spark, base).where("part = 'test'").groupBy("y").count().collect()}
    for m in ml.MODELS:
        assert {y: sum(r.n for r in rows if (r.model, r.y) == (m, y)) for y in (0, 1)} == want
    assert len(rows) == 12 and sorted(fits) == sorted(ml.MODELS)


def test_report_covers_every_test_row(spark, fits):
    base = data("sf0.001")
    rows = learning.class_report(spark, base).collect()
    n = learning.stratified_split(spark, base).where("part = 'test'").count()
    assert len(rows) == 12 and {r.support for r in rows if r.row in ("macro", "weighted")} == {n}
    assert sorted(fits) == sorted(ml.MODELS)


def test_forests_remember_the_node_of_each_row(spark):
    """Rows don't walk down every tree again for each group of nodes."""
    assert ml.make_estimator("rf", 1).getCacheNodeIds()
