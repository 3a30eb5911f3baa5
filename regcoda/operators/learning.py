"""Access-status classification: deterministic stratified split, folds, one-hot features, models, metrics.

Split and folds come from a seeded hash of the row key, so they are the same
for any row order or partitioning.  Exact per-class quotas need a rank within
each class; instead of one window over a whole class (one task per class),
rows are spread over hash buckets, per-(class, bucket) counts give each
bucket's offset, and rows are ranked only inside their bucket.
Models are Spark MLlib estimators; metrics are DataFrame aggregates.

All features are nominal, so models are fitted on the distinct combinations of
features and class, weighted by their numbers of rows, and score every distinct
combination once.  Fits and metrics take rows or such combinations: one with a
weight ``w`` counts as so many rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcoda.session import cut_lineage

FEATURES = ["actor_type", "mas_function", "val_primary", "domain"]
MODELS = ("lr", "rf", "gbt")
#: A forest's bootstrap draws single rows; of more equal rows than this, it draws this many equal parts.
FOREST_PARTS = 32
#: Weighted combinations that one task holds during a fit.
FIT_ROWS = 10_000


def class_ranks(df: DataFrame, key: str, label: str, seed: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_rank``: 0-based position of each row of a class in the order of a seeded hash.

    Buckets are ranges of the hash, so the position doesn't depend on their number.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    h = F.xxhash64(F.col(key), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn("_bk", F.floor((F.col("_h") / F.lit(2.0 ** 64) + 0.5) * F.lit(buckets)))
    sizes = keyed.groupBy(label, "_bk").agg(F.count(F.lit(1)).alias("_sz"))
    # One row per (class, bucket): a small table.
    w_off = Window.partitionBy(label).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(w_off), F.lit(0)))
    w_in = Window.partitionBy(label, "_bk").orderBy("_h", key)
    return (
        keyed.join(F.broadcast(offsets.select(label, "_bk", "_off")), [label, "_bk"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(w_in) - 1)
        .drop("_h", "_bk", "_off")
    )


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2, folds: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``part`` (train/test) with exactly ceil(test_fraction * n_class) test rows per class,
    and ``fold`` (0..folds-1, sizes within a class differing by at most one) for train rows."""
    ranked = class_ranks(df, key, label, seed)
    n_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_nt", F.ceil(F.col("_n") * F.lit(test_fraction)))
    out = ranked.join(F.broadcast(n_class.select(label, "_nt")), label)
    is_test = F.col("_rank") < F.col("_nt")
    return out.select(
        *df.columns,
        F.when(is_test, "test").otherwise("train").alias("part"),
        F.when(~is_test, F.pmod(F.col("_rank") - F.col("_nt"), F.lit(folds))).cast("int").alias("fold"),
    )


def feature_frame(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Nominal features with null as 'Unknown'."""
    return df.select(*[c for c in df.columns if c not in features],
                     *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in features])


def train_categories(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(column, category) seen in training, ordered by code point."""
    long = train.select(*features).unpivot([], list(features), "column", "category")
    return long.distinct()


def onehot_rows(df: DataFrame, cats: DataFrame, key: str = "var_id", features: Sequence[str] = FEATURES) -> DataFrame:
    """(key, feature, value=1.0) for each column whose value is a training category."""
    long = df.select(key, *features).unpivot([key], list(features), "column", "category")
    return long.join(F.broadcast(cats), ["column", "category"], "left_semi").select(
        key, F.concat_ws("=", "column", "category").alias("feature"), F.lit(1.0).alias("value"))


def encoder_stages(features: Sequence[str] = FEATURES) -> list:
    """Indexers (alphabetical, unseen values mapped to one extra last index) and one-hot encoders
    that drop that last index: every training category gets exactly one slot, in code-point order,
    and an unseen value encodes as all zeros."""
    stages = []
    for c in features:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in features],
                                outputCols=[f"{c}__oh" for c in features], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"{c}__oh" for c in features], outputCol="features"))
    return stages


def make_estimator(model: str, n_train: int, label: str = "y", seed: int = 42):
    if model == "lr":
        # sum log-loss + 1/2 |w|^2 (C = 1) equals mean log-loss + (1/(2 n)) |w|^2.
        return LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / max(n_train, 1),
                                  elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-8, weightCol="w")
    if model == "rf":
        return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=200, maxDepth=8,
                                      featureSubsetStrategy="sqrt", cacheNodeIds=True, weightCol="w", seed=seed)
    if model == "gbt":
        return GBTClassifier(featuresCol="features", labelCol=label, maxIter=200, maxDepth=4, stepSize=0.05,
                             weightCol="w", seed=seed)
    if model == "lr3":
        return LogisticRegression(featuresCol="features", labelCol=label, family="multinomial",
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
                                  maxIter=1000, tol=1e-8, weightCol="w")
    raise ValueError(model)


def n_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: the number of rows that meet a condition."""
    each = F.col("w").cast("long") if "w" in df.columns else F.lit(1)
    return F.coalesce(F.sum(each if where is None else F.when(where, each)), F.lit(0))


def weighted_combinations(train: DataFrame, label: str = "y", features: Sequence[str] = FEATURES, also: Sequence[str] = ()) -> DataFrame:
    """Distinct combinations of features, class and the columns ``also``; their weight ``w`` is their number of rows."""
    return train.groupBy(*features, label, *also).agg(n_rows(train).cast("double").alias("w"))


def with_class_weights(combinations: DataFrame, label: str = "y") -> DataFrame:
    """Multiply the weights by the balanced class weights n / (classes * n_class)."""
    counts = combinations.groupBy(label).agg(F.sum("w").alias("_nc"))
    total, k = counts.agg(F.sum("_nc"), F.count(F.lit(1))).first()
    return combinations.join(F.broadcast(counts), label).withColumn(
        "w", F.col("w") * F.lit(total or 0.0) / (F.lit(float(max(k, 1))) * F.col("_nc"))).drop("_nc")


def in_parts(combinations: DataFrame, most: int = FOREST_PARTS) -> DataFrame:
    """A row for each row counted by ``w``, or ``most`` rows that share the weight if it counts more."""
    parts = F.least(F.col("w"), F.lit(most)).cast("int")
    return combinations.withColumn("_parts", parts).withColumn("_part", F.explode(F.sequence(F.lit(1), "_parts"))).withColumn(
        "w", F.col("w") / F.col("_parts")).drop("_parts")


def fit(train: DataFrame, model: str, label: str = "y", seed: int = 42) -> PipelineModel:
    """Fit encoder + model."""
    data = cut_lineage(weighted_combinations(train, label))
    n_train = int(data.agg(F.sum("w")).first()[0] or 0)
    if model == "rf":
        data = cut_lineage(with_class_weights(in_parts(data), label))
    # Fits run hundreds of short jobs, so tasks are few, and rows keep their order for the seeded draws.
    tasks = max(1, math.ceil(data.count() / FIT_ROWS))
    data = data.repartition(tasks, *FEATURES).sortWithinPartitions(*data.columns)
    return Pipeline(stages=encoder_stages() + [make_estimator(model, n_train, label, seed)]).fit(data)


def score(pm: PipelineModel, df: DataFrame, key: str = "var_id", label: str = "y", keep: Sequence[str] = ()) -> DataFrame:
    """(key, y, score = P(y = 1), pred = score >= .5) and the columns to ``keep``."""
    scores = cut_lineage(pm.transform(df.select(*FEATURES).distinct()).select(
        *FEATURES, vector_to_array("probability")[1].alias("score")))
    return df.join(scores, FEATURES).select(key, F.col(label).cast("int").alias("y"), "score", *keep).withColumn(
        "pred", (F.col("score") >= 0.5).cast("int"))


def score_combinations(pm: PipelineModel, df: DataFrame, label: str = "y") -> DataFrame:
    """y, score, pred and weight ``w`` of the distinct combinations: all that metrics need."""
    return cut_lineage(pm.transform(weighted_combinations(df, label)).select(
        F.col(label).cast("int").alias("y"), vector_to_array("probability")[1].alias("score"), "w").withColumn(
        "pred", (F.col("score") >= 0.5).cast("int")))


def fit_and_score(train: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score ``rows`` by a logistic regression fitted on ``train``; columns to ``keep`` stay with them.

    If ``train`` has one class only, that class is every score; if it is empty, scores are null.
    """
    classes = [r.y for r in train.select("y").distinct().collect()]
    if len(classes) == 2:
        return score(fit(train, "lr"), rows, keep=keep)
    only = F.lit(float(classes[0]) if classes else None).cast("double")
    return rows.select("var_id", F.col("y").cast("int").alias("y"), only.alias("score"), *keep).withColumn(
        "pred", (F.col("score") >= 0.5).cast("int"))


# ---------------------------------------------------------------------------
# Metrics


def binary_metrics(pred: DataFrame) -> DataFrame:
    """accuracy, precision, recall and f1 of class 1, and ROC-AUC with tied scores sharing rank."""
    counts = pred.agg(
        n_rows(pred).alias("n"),
        n_rows(pred, (F.col("y") == 1) & (F.col("pred") == 1)).alias("tp"),
        n_rows(pred, (F.col("y") == 0) & (F.col("pred") == 1)).alias("fp"),
        n_rows(pred, (F.col("y") == 1) & (F.col("pred") == 0)).alias("fn"),
        n_rows(pred, (F.col("y") == 0) & (F.col("pred") == 0)).alias("tn"),
    )
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    m = counts.select(
        "n", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"), prec.alias("precision"),
        rec.alias("recall"),
    ).withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                              2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                 .otherwise(0.0))
    return m.withColumn("auc", F.lit(auc(pred)))


def auc(pred: DataFrame) -> float:
    """Rank-sum AUC over distinct scores (ties share rank); 0.5 if one class is absent or all scores equal."""
    by_score = pred.groupBy("score").agg(
        n_rows(pred, F.col("y") == 1).alias("p"), n_rows(pred, F.col("y") == 0).alias("q"))
    # One row per distinct score value: the cumulative window runs over that small table.
    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    r = by_score.withColumn("q_below", F.coalesce(F.sum("q").over(w), F.lit(0))).agg(
        F.sum(F.col("p") * F.col("q_below") + 0.5 * F.col("p") * F.col("q")).alias("s"),
        F.sum("p").alias("np"), F.sum("q").alias("nq"), F.count(F.lit(1)).alias("k"),
    ).first()
    if r is None or not r["np"] or not r["nq"] or r["k"] < 2:
        return 0.5
    return float(r["s"]) / (r["np"] * r["nq"])


def confusion(pred: DataFrame, model: str) -> DataFrame:
    spark = pred.sparkSession
    grid = spark.createDataFrame([(model, y, p) for y in (0, 1) for p in (0, 1)], "model string, y int, pred int")
    c = pred.groupBy("y", "pred").agg(n_rows(pred).alias("n"))
    return grid.join(c, ["y", "pred"], "left").select("model", "y", "pred",
                                                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def class_report(conf: DataFrame) -> DataFrame:
    """Per-class precision/recall/f1/support plus macro and weighted averages, from confusion counts."""
    c = conf.groupBy("model").agg(*[
        F.sum(F.when((F.col("y") == y) & (F.col("pred") == p), F.col("n")).otherwise(0)).alias(f"c{y}{p}")
        for y in (0, 1) for p in (0, 1)
    ])
    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
        rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
        rows.append(c.select("model", F.lit(str(k)).alias("row"), prec.alias("precision"), rec.alias("recall"),
                             (tp + fn).cast("long").alias("support")))
    per = rows[0].unionByName(rows[1]).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = F.sum("support")
    avg = per.groupBy("model").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("wf"), tot.cast("long").alias("support"),
    )
    macro = avg.select("model", F.lit("macro").alias("row"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avg.select("model", F.lit("weighted").alias("row"), F.col("wp").alias("precision"),
                          F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    cols = ["model", "row", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def feature_names(pm: PipelineModel, features: Sequence[str] = FEATURES) -> list[tuple[str, str]]:
    """(feature name 'column=value', source column) in assembled vector order.

    Checked against the encoder's slot counts, so names and coefficients can never be paired
    out of step.
    """
    out = []
    indexers = [s for s in pm.stages if hasattr(s, "labels") and hasattr(s, "getInputCol")]
    encoder = next(s for s in pm.stages if hasattr(s, "categorySizes"))
    sizes = list(encoder.categorySizes)
    for c, ix, size in zip(features, indexers, sizes):
        if size - 1 != len(ix.labels):
            raise ValueError(f"one-hot slots of {c} do not match its {len(ix.labels)} training categories")
        for lab in ix.labels:
            out.append((f"{c}={lab}", c))
    return out
