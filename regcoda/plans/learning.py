"""Access-status classifiers over the clean registry: split, folds, features, fits, metrics."""

from __future__ import annotations

import statistics
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.functions.cols import binary_target, three_class_target
from regcoda.operators import learning as ml
from regcoda.plans.statistics import clean, manifest
from regcoda.session import cut_lineage, in_new_run, write_table

SEED = 42
FOLDS = 5
# Independent model fits run side by side from this many driver threads.
PARALLEL_FITS = 8


def prepared(spark: SparkSession, base: str, target: str = "binary") -> DataFrame:
    """Clean registry with y, part and fold, features null-filled; stored for repeated fits."""
    r = clean(spark, base)
    y = binary_target("access") if target == "binary" else three_class_target("access")
    # The split reads its input several times, so the registry is cleaned once and stored.
    data = cut_lineage(ml.feature_frame(r.select("var_id", *ml.FEATURES, y.alias("y"))))
    return cut_lineage(ml.stratified_split(data, "var_id", "y", folds=FOLDS, seed=SEED))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return prepared(spark, base).select("var_id", "y", "part")


def cv_folds(spark: SparkSession, base: str) -> DataFrame:
    return prepared(spark, base).filter(F.col("part") == "train").select("var_id", "y", "fold")


def class_balance_from(d: DataFrame) -> DataFrame:
    tagged = d.select("part", "y").unionByName(d.select(F.lit("all").alias("part"), "y"))
    spark = d.sparkSession
    grid = spark.createDataFrame([(p, y) for p in ("all", "train", "test") for y in (0, 1)], "part string, y int")
    c = tagged.groupBy("part", "y").agg(F.count(F.lit(1)).alias("n"))
    tot = tagged.groupBy("part").agg(F.count(F.lit(1)).alias("tot"), F.avg("y").alias("pos_rate"))
    return grid.join(c, ["part", "y"], "left").join(tot, "part", "left").select(
        "part", "y", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.coalesce("n", F.lit(0)) / F.col("tot")).alias("rate"), "pos_rate")


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return class_balance_from(prepared(spark, base))


def onehot_features(spark: SparkSession, base: str) -> DataFrame:
    d = prepared(spark, base)
    cats = ml.train_categories(d.filter(F.col("part") == "train"))
    return ml.onehot_rows(d, cats)


def majority_baseline(spark: SparkSession, base: str) -> DataFrame:
    d = prepared(spark, base)
    train_pos = d.filter(F.col("part") == "train").agg(F.avg("y")).first()[0] or 0.0
    predicted = 1 if train_pos >= 0.5 else 0
    test = d.filter(F.col("part") == "test").select("y", F.lit(predicted).alias("pred"),
                                                    F.lit(0.5).alias("score"))
    m = ml.binary_metrics(test)
    return m.select(F.lit(predicted).alias("predicted"), "accuracy", "f1", F.lit(0.5).alias("auc"))


def _fit_score(d: DataFrame, model: str) -> tuple[object, DataFrame]:
    train = d.filter(F.col("part") == "train")
    pm = ml.fit(train, model, seed=SEED)
    return pm, ml.score(pm, d.filter(F.col("part") == "test"))


def access_classifier_lr(spark: SparkSession, base: str) -> DataFrame:
    return _fit_score(prepared(spark, base), "lr")[1]


def access_classifier_rf(spark: SparkSession, base: str) -> DataFrame:
    return _fit_score(prepared(spark, base), "rf")[1]


def access_classifier_gbt(spark: SparkSession, base: str) -> DataFrame:
    return _fit_score(prepared(spark, base), "gbt")[1]


def access_classifier_three_class(spark: SparkSession, base: str) -> DataFrame:
    d = prepared(spark, base, target="three")
    train = d.filter(F.col("part") == "train")
    pm = ml.fit(train, "lr3", seed=SEED)
    out = pm.transform(d.filter(F.col("part") == "test")).select(
        "var_id", F.col("y").cast("int").alias("y"), ml.vector_to_array("probability").alias("p"))
    p0, p1, p2 = F.col("p")[0], F.col("p")[1], F.col("p")[2]
    pred = F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)
    return out.select("var_id", "y", pred.cast("int").alias("pred"), p0.alias("p0"), p1.alias("p1"),
                      p2.alias("p2"))


def _in_parallel(fn, items: list, parallelism: int = PARALLEL_FITS) -> list:
    """Run independent fits from several driver threads, as CrossValidator's ``parallelism`` does.

    Each fit is its own sequence of Spark jobs; running them side by side
    keeps the executors busy while one fit waits on its per-iteration jobs.
    """
    if len(items) <= 1 or parallelism <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def counted(d: DataFrame) -> DataFrame:
    """Numbers of rows by features, class, part and fold, stored: all that fits and metrics read."""
    return cut_lineage(ml.weighted_combinations(d, also=("part", "fold")))


def with_models(c: DataFrame, fits: list[tuple[str, int | None]], use) -> dict:
    """``use(fitted model, name, fold)`` by name and fold, each model fitted on the training part without that fold."""
    train = c.filter(F.col("part") == "train")

    def one(key: tuple[str, int | None]):
        name, fold = key
        return use(ml.fit(train if fold is None else train.filter(F.col("fold") != fold), name, seed=SEED), name, fold)

    # The short jobs of the other models would queue behind the long tasks of forests, so forests come last.
    found = {}
    for names in (("gbt", "lr"), ("rf",)):
        now = [(name, fold) for name in names for m, fold in fits if m == name]
        found |= zip(now, _in_parallel(one, now))
    return found


def fold_metrics(c: DataFrame, pm, fold: int) -> dict:
    """f1 and AUC on a fold from a model fitted on the others."""
    m = ml.binary_metrics(ml.score_combinations(pm, c.filter(F.col("fold") == fold))).first()
    return {"fold": fold, "f1": float(m["f1"]), "auc": float(m["auc"])}


def _pstd(xs: list[float]) -> float:
    return statistics.pstdev(xs) if xs else float("nan")


def evaluate_models(d: DataFrame, models=ml.MODELS, model_dir: str | None = None) -> dict:
    """Fit every model on train, score test and train, run CV; optionally save the fitted pipelines."""
    c = counted(d)

    def one(pm, name: str, fold: int | None) -> dict:
        if fold is not None:
            return fold_metrics(c, pm, fold)
        if model_dir:
            pm.write().overwrite().save(f"{model_dir}/{name}")
        test, train = [ml.score_combinations(pm, c.filter(F.col("part") == part)) for part in ("test", "train")]
        return {"model": pm, "test_pred": test, "test": ml.binary_metrics(test).first(),
                "train_f1": float(ml.binary_metrics(train).first()["f1"])}

    found = with_models(c, [(m, k) for m in models for k in (None, *range(FOLDS))], one)
    return {m: found[m, None] | {"cv": [found[m, k] for k in range(FOLDS)]} for m in models}


def comparison_frame(spark: SparkSession, results: dict) -> DataFrame:
    rows = []
    for name, r in results.items():
        f1s = [x["f1"] for x in r["cv"]]
        aucs = [x["auc"] for x in r["cv"]]
        rows.append((name, float(r["test"]["accuracy"]), float(r["test"]["f1"]), float(r["test"]["auc"]),
                     statistics.fmean(f1s), _pstd(f1s), statistics.fmean(aucs), _pstd(aucs), r["train_f1"],
                     r["train_f1"] - float(r["test"]["f1"])))
    best = max(rows, key=lambda x: (x[4], -list(results).index(x[0])))[0] if rows else None
    rows = [(*r, r[0] == best) for r in rows]
    return spark.createDataFrame(
        rows, "model string, test_accuracy double, test_f1 double, test_auc double, cv_f1_mean double, "
              "cv_f1_std double, cv_auc_mean double, cv_auc_std double, train_f1 double, gap double, "
              "selected boolean")


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "model_comparison", base, lambda out: write_table(
        comparison_frame(spark, evaluate_models(prepared(spark, base), model_dir=f"{out}/models")), f"{out}/model_comparison"))


def stability_frame(spark: SparkSession, results: dict) -> DataFrame:
    rows = []
    for name, r in results.items():
        f1s = [x["f1"] for x in r["cv"]]
        mean, std = statistics.fmean(f1s), _pstd(f1s)
        rows += [(name, x["fold"], x["f1"], mean, std, std < 0.05) for x in r["cv"]]
    return spark.createDataFrame(rows, "model string, fold int, f1 double, mean_f1 double, std_f1 double, "
                                       "stable boolean")


def cv_stability(spark: SparkSession, base: str) -> DataFrame:
    c = counted(prepared(spark, base))
    found = with_models(c, [(m, k) for m in ml.MODELS for k in range(FOLDS)], lambda pm, _, fold: fold_metrics(c, pm, fold))
    return stability_frame(spark, {m: {"cv": [found[m, k] for k in range(FOLDS)]} for m in ml.MODELS})


def _test_predictions(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = counted(prepared(spark, base))
    test = c.filter(F.col("part") == "test")
    found = with_models(c, [(m, None) for m in ml.MODELS], lambda pm, *_: ml.score_combinations(pm, test))
    return {m: found[m, None] for m in ml.MODELS}


def confusion_frame(preds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [ml.confusion(pred, m) for m, pred in preds.items()])


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return confusion_frame(_test_predictions(spark, base))


def class_report(spark: SparkSession, base: str) -> DataFrame:
    return ml.class_report(confusion_frame(_test_predictions(spark, base)))


def coefficients_frame(spark: SparkSession, pm) -> DataFrame:
    names = ml.feature_names(pm)
    coefs = pm.stages[-1].coefficients.toArray().tolist()
    rows = [(n, c, float(v)) for (n, c), v in zip(names, coefs)]
    df = spark.createDataFrame(rows, "feature string, source_column string, coefficient double")
    df = df.withColumn("direction", F.when(F.col("coefficient") > 0, "raises")
                       .when(F.col("coefficient") < 0, "lowers").otherwise("none"))
    df = df.withColumn("magnitude", F.abs("coefficient"))
    from regcoda.operators.graph import rank_rows

    return rank_rows(df, [F.desc("magnitude"), F.asc("feature")])


def lr_coefficients(spark: SparkSession, base: str) -> DataFrame:
    pm, _ = _fit_score(prepared(spark, base), "lr")
    return coefficients_frame(spark, pm)


def importance_frame(spark: SparkSession, pm) -> DataFrame:
    names = ml.feature_names(pm)
    imps = pm.stages[-1].featureImportances.toArray().tolist()
    feats = spark.createDataFrame([(n, c, float(v)) for (n, c), v in zip(names, imps)],
                                  "name string, source_column string, importance double")
    per_col = feats.groupBy("source_column").agg(F.sum("importance").alias("importance"))
    return feats.select(F.lit("feature").alias("level"), "name", "source_column", "importance").unionByName(
        per_col.select(F.lit("column").alias("level"), F.col("source_column").alias("name"), "source_column",
                       "importance"))


def feature_importance_by_category(spark: SparkSession, base: str) -> DataFrame:
    pm, _ = _fit_score(prepared(spark, base), "rf")
    return importance_frame(spark, pm)


def classifier_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Targets, split, balance, three models with CV, comparison, coefficients, importances; models saved."""
    from regcoda.plans.statistics import access_targets

    d = prepared(spark, base)
    res = evaluate_models(d, model_dir=f"{out_dir}/models")
    conf = confusion_frame({m: r["test_pred"] for m, r in res.items()})
    tables = {
        "access_targets": access_targets(spark, base),
        "stratified_split": d.select("var_id", "y", "part"),
        "class_balance": class_balance_from(d),
        "model_comparison": comparison_frame(spark, res),
        "lr_coefficients": coefficients_frame(spark, res["lr"]["model"]),
        "feature_importance_by_category": importance_frame(spark, res["rf"]["model"]),
        "cv_stability": stability_frame(spark, res),
        "confusion_matrix": conf,
        "class_report": ml.class_report(conf),
    }
    written = {name: write_table(df, f"{out_dir}/{name}") for name, df in tables.items()}
    return manifest(spark, written)


def classifier_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "classifier", base, lambda out: classifier_job(spark, base, out))
