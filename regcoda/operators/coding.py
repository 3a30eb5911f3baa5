"""How variables were coded: recodings over time, agreement between coders, names coded differently, agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regcoda.functions.cols import ACCESS_STATUSES, binary_target, is_valid_access, norm_upper, sorted_join
from regcoda.operators import learning as ml
from regcoda.operators.registry import choose_versions
from regcoda.session import cut_lineage


def access_history(raw: DataFrame) -> DataFrame:
    """Periods in which a variable kept one access status, taken by the load times of its versions."""
    access = norm_upper("data_access")
    versions = raw.where(is_valid_access(access)).groupBy("var_id", "loaded_at").agg(
        F.max(F.struct("coded_at", access.alias("access"))).alias("v")).select("var_id", "loaded_at", "v.access")
    by_time = Window.partitionBy("var_id").orderBy("loaded_at")
    changed = (~F.col("access").eqNullSafe(F.lag("access").over(by_time))).cast("int")
    periods = (versions.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_time))
               .groupBy("var_id", "period", "access").agg(F.min("loaded_at").alias("valid_from"), F.count(F.lit(1)).alias("n_versions")))
    until = F.lead("valid_from").over(Window.partitionBy("var_id").orderBy("period"))
    return periods.select("var_id", "valid_from", until.alias("valid_to"), "access", "n_versions")


def coding_agreement(raw: DataFrame) -> DataFrame:
    """Agreement and Cohen's kappa of every two coding sources over the variables that both coded."""
    version = F.struct("loaded_at", "coded_at", norm_upper("data_access").alias("access"))
    coded = (raw.groupBy("var_id", F.trim("coding_source").alias("source")).agg(F.max(version).alias("v"))
             .select("var_id", "source", "v.access").where(is_valid_access("access")))
    a = coded.select("var_id", F.col("source").alias("source_a"), F.col("access").alias("a"))
    b = coded.select("var_id", F.col("source").alias("source_b"), F.col("access").alias("b"))
    share = lambda side, s: F.avg(F.when(F.col(side) == s, 1.0).otherwise(0.0)).alias(f"{side}_{s}")
    shares = a.join(b, "var_id").where("source_a < source_b").groupBy("source_a", "source_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0)).alias("agree"),
        *[share(side, s) for side in "ab" for s in ACCESS_STATUSES])
    chance = sum((F.col(f"a_{s}") * F.col(f"b_{s}") for s in ACCESS_STATUSES), F.lit(0.0))
    return shares.select("source_a", "source_b", "n", "agree",
                         F.when(chance < 1, (F.col("agree") - chance) / (1 - chance)).alias("kappa"))


def coding_sources(raw: DataFrame) -> DataFrame:
    """The coding source of every variable's latest version; of several, the one that sorts first."""
    versions = raw.groupBy("var_id", "loaded_at", "coded_at", norm_upper("data_access").alias("access")).agg(
        F.min(F.trim("coding_source")).alias("source"))
    latest = F.max(F.struct("loaded_at", "coded_at", "access", "source")).alias("v")
    return versions.groupBy("var_id").agg(latest).select("var_id", "v.source")


def access_imputation(raw: DataFrame) -> DataFrame:
    """Predict whether data is less than fully observed, for variables without a valid access status."""
    chosen = cut_lineage(ml.feature_frame(choose_versions(raw).select(
        "var_id", *ml.FEATURES, F.col("access").alias("access_given"), binary_target("access").alias("y"), "valid")))
    scored = ml.fit_and_score(chosen.where("valid"), chosen.where("not valid"), keep=["access_given"])
    return scored.select("var_id", "access_given", "score", "pred")


def cross_source_validation(clean: DataFrame, sources: DataFrame) -> DataFrame:
    """F1 and AUC of the access model fitted on one coding source's variables and tested on each other's.

    Coding sources are a short list, so each has a model of its own.
    """
    data = cut_lineage(ml.feature_frame(clean.select("var_id", *ml.FEATURES, binary_target("access").alias("y"))).join(
        sources.where("source is not null"), "var_id"))
    sizes = {r.source: r["count"] for r in data.groupBy("source").count().orderBy("source").collect()}
    rows = []
    for train in sizes:
        scored = cut_lineage(ml.fit_and_score(data.where(F.col("source") == train), data.where(F.col("source") != train), keep=["source"]))
        for test in sizes:
            if test != train:
                m = ml.binary_metrics(scored.where(F.col("source") == test)).first()
                rows.append((train, test, sizes[train], sizes[test], float(m.f1), float(m.auc)))
    return clean.sparkSession.createDataFrame(
        rows, "train_source string, test_source string, n_train long, n_test long, f1 double, auc double")


def competing_names(clean: DataFrame) -> DataFrame:
    """Names, compared in lower case, that several actor types use with several valuations."""
    names = clean.groupBy(F.lower("variable_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_vars"), F.countDistinct("source_document").alias("n_documents"),
        F.collect_set("actor_type").alias("actors"), F.collect_set("val_primary").alias("vals"),
        F.count(F.when(F.col("access") == "MNAR", 1)).alias("n_mnar"))
    return names.where((F.size("actors") > 1) & (F.size("vals") > 1)).select(
        "name", "n_vars", "n_documents", sorted_join(F.col("actors"), "/").alias("actors"),
        sorted_join(F.col("vals"), "/").alias("vals"), "n_mnar")


def variable_agent_map(clean: DataFrame, var_agents: DataFrame, agents: DataFrame) -> DataFrame:
    """Agents of every variable: the mapped ones that exist, else the first agent of its function.

    ``how`` is explicit, function or none.  A variable that is mapped to unknown
    agents only gets none.
    """
    mapped = var_agents.distinct()
    known = mapped.join(agents.select("agent_id"), "agent_id", "left_semi")
    listed = mapped.select("var_id").distinct().withColumn("listed", F.lit(True))
    first = agents.groupBy(F.trim("function").alias("mas_function")).agg(F.min("agent_id").alias("first_agent"))
    rows = clean.select("var_id", "mas_function").join(known, "var_id", "left").join(listed, "var_id", "left").join(
        first, "mas_function", "left")
    fallback = F.when(F.col("listed").isNull(), F.col("first_agent"))
    how = F.when(F.col("agent_id").isNotNull(), "explicit").when(fallback.isNotNull(), "function").otherwise("none")
    return rows.select("var_id", F.coalesce("agent_id", fallback).alias("agent_id"), "mas_function", how.alias("how"))


def compound_output_features(features: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Features whose output names several value kinds, with the first sentence of their dependency note."""
    named = F.array_compact(F.array(*[F.when(F.col("output_type").contains(k), k) for k in kinds]))
    return features.withColumn("named", named).where(F.size("named") > 1).select(
        "feature_id", "feature_name", F.array_join("named", "/").alias("kinds"), F.size("named").alias("n_kinds"),
        F.concat(F.substring_index("mnar_dependency", ".", 1), F.lit(".")).alias("first_sentence"))
