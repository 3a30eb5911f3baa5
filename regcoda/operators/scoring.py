"""Governance scoring of interactions and agent profiles, and register features.

Endpoint attributes are attached with two joins of the edge table to the
agent table (source role, target role); agent-level variable counts come from
one aggregate over the variable-to-agent bridge, computed once and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcoda.functions.cols import (
    access_score,
    first_match,
    flag_prefix,
    is_observable,
    norm_upper,
    observable_text,
    pct,
    primary_raw,
    risk_score,
)

VALUE_KINDS = ("Income", "Cost", "Risk", "Market", "Option")  # label priority order
RISK_CLASSES = ("None", "Miscoordination", "Conflict", "Collusion")
ACCESS_CLASSES = ("OBSERVED", "PARTIAL", "MNAR")


def agent_variables(clean: DataFrame, var_agents: DataFrame, agents: DataFrame) -> DataFrame:
    """Distinct (var_id, agent_id) pairs of clean variables and known agents, with variable attributes."""
    pairs = var_agents.select("var_id", "agent_id").distinct()
    pairs = pairs.join(agents.select("agent_id"), "agent_id", "left_semi")
    return pairs.join(clean, "var_id")


def typed_predecessors(agents: DataFrame, av: DataFrame) -> DataFrame:
    agg = av.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("n_vars"), F.count_if(F.col("access") == "MNAR").alias("n_mnar"))
    return agents.select("agent_id").join(agg, "agent_id", "left").select(
        "agent_id", F.coalesce("n_vars", F.lit(0)).cast("long").alias("n_vars"),
        F.coalesce("n_mnar", F.lit(0)).cast("long").alias("n_mnar"),
    ).withColumn("mnar_rate", F.coalesce(pct(F.col("n_mnar"), F.col("n_vars")), F.lit(0.0)))


def endpoint_valuations(g: DataFrame, agents: DataFrame) -> DataFrame:
    """Edges with source_val and target_val (primary valuation of each endpoint) and competing flag."""
    a = agents.select("agent_id", primary_raw("primary_valuation").alias("pv"))
    out = (
        g.join(a.withColumnRenamed("agent_id", "source_id").withColumnRenamed("pv", "source_val"), "source_id", "left")
        .join(a.withColumnRenamed("agent_id", "target_id").withColumnRenamed("pv", "target_val"), "target_id", "left")
    )
    both = (F.coalesce(F.col("source_val"), F.lit("")) != "") & (F.coalesce(F.col("target_val"), F.lit("")) != "")
    comp = F.when(both & (F.col("source_val") != F.col("target_val")), 1)
    return out.withColumn("competing", comp.otherwise(0).cast("int"))


def edge_stress(g: DataFrame, agents: DataFrame, preds: DataFrame) -> DataFrame:
    ev = endpoint_valuations(g, agents)
    p = preds.select("agent_id", "n_vars", "n_mnar")
    out = (
        ev.withColumn("access_score", access_score("access"))
        .withColumn("risk_score", risk_score("risk"))
        .withColumn("stress", (F.col("access_score") + F.col("competing") + F.col("risk_score")).cast("int"))
        .join(p.select(F.col("agent_id").alias("source_id"), F.col("n_vars").alias("n_vars_source"),
                       F.col("n_mnar").alias("n_mnar_source")), "source_id", "left")
        .join(p.select(F.col("agent_id").alias("target_id"), F.col("n_vars").alias("n_vars_target")),
              "target_id", "left")
    )
    return out.select(
        "source_id", "target_id", "edge_type", "access", "access_score", "competing", "risk", "risk_score",
        "stress", "n_vars_source", "n_vars_target", "n_mnar_source",
    )


def class_counts(g: DataFrame) -> DataFrame:
    """Counts and shares of edges by risk class and by access status, zero classes kept."""
    fam = F.explode(F.array(
        F.struct(F.lit("risk").alias("family"),
                 F.when(F.col("risk").isin(*RISK_CLASSES), F.col("risk")).otherwise("Other").alias("class")),
        F.struct(F.lit("access").alias("family"),
                 F.when(F.col("access").isin(*ACCESS_CLASSES), F.col("access")).otherwise("Other").alias("class")),
    ))
    counts = g.select(fam.alias("f")).select("f.*").groupBy("family", "class").agg(F.count(F.lit(1)).alias("n"))
    spark = g.sparkSession
    classes = spark.createDataFrame(
        [("risk", c, i) for i, c in enumerate(RISK_CLASSES + ("Other",))]
        + [("access", c, i) for i, c in enumerate(ACCESS_CLASSES + ("Other",))],
        "family string, class string, pos int",
    )
    total = g.count()
    return classes.join(counts, ["family", "class"], "left").select(
        "family", "class", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    ).withColumn("pct", F.bround(100.0 * F.col("n") / F.lit(total), 1) if total else F.lit(0.0))


def _mix(av: DataFrame, col: str, alias: str) -> DataFrame:
    """'label:count' items per agent joined by '; ', count descending then label ascending."""
    counts = av.filter(F.col(col).isNotNull()).groupBy("agent_id", col).agg(F.count(F.lit(1)).alias("k"))
    items = counts.groupBy("agent_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("k")).alias("nk"), F.col(col).alias("lab")))).alias("arr"))
    return items.select(
        "agent_id",
        F.concat_ws("; ", F.transform("arr", lambda x: F.concat(x["lab"], F.lit(":"), (-x["nk"]).cast("string"))))
        .alias(alias),
        F.size("arr").cast("long").alias("n_" + alias),
        F.col("arr")[0]["lab"].alias("top_" + alias),
    )


def node_profile(agents: DataFrame, av: DataFrame) -> DataFrame:
    base = av.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("access") == "MNAR").alias("n_mnar"))
    vm = _mix(av, "val_primary", "valuation_mix")
    am = _mix(av, "actor_type", "actor_mix")
    out = (
        base.join(agents.select("agent_id", "function"), "agent_id")
        .join(vm, "agent_id", "left").join(am, "agent_id", "left")
    )
    nv = F.coalesce("n_valuation_mix", F.lit(0)).cast("long")
    na = F.coalesce("n_actor_mix", F.lit(0)).cast("long")
    return out.select(
        "agent_id", "function", "n", "n_mnar", pct(F.col("n_mnar"), F.col("n")).alias("mnar_rate_pct"),
        nv.alias("n_val_types"), na.alias("n_actor_types"), "valuation_mix", "actor_mix",
        F.col("top_valuation_mix").alias("dominant_val"), (nv + na).alias("complexity"),
    )


def mix_totals(profiles: DataFrame) -> DataFrame:
    items = profiles.select("agent_id", F.explode(F.split("valuation_mix", "; ")).alias("item")).filter(
        F.col("item") != "")
    parsed = items.select(
        "agent_id",
        F.regexp_extract("item", r"^(.*):([0-9]+)$", 1).alias("label"),
        F.regexp_extract("item", r"^(.*):([0-9]+)$", 2).cast("long").alias("k"),
    )
    return parsed.groupBy("label").agg(F.sum("k").alias("total"), F.countDistinct("agent_id").alias("n_agents"))


def function_mean_rate(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("function").agg(
        F.count(F.lit(1)).alias("n_agents"),
        F.avg("mnar_rate_pct").alias("mean_rate"),
        F.max("mnar_rate_pct").alias("max_rate"),
        F.max(F.struct(F.col("mnar_rate_pct"), (-F.col("agent_id")).alias("neg_id"))).alias("t"),
    ).select("function", "n_agents", "mean_rate", "max_rate", (-F.col("t.neg_id")).alias("top_agent"))


# ---------------------------------------------------------------------------
# Feature register


def feature_labels(features: DataFrame) -> DataFrame:
    return features.select(
        "feature_id", "feature_name", "mas_function", "source_agent_id", "target_agent_id",
        first_match("output_type", VALUE_KINDS).alias("label"),
        flag_prefix("mnar_dependency").alias("mnar_flag"),
        flag_prefix("jurisdiction_variant").alias("juris_flag"),
        "formula", "input_variables", "value_region_a", "value_region_b", "value_region_c",
    )


def enriched_stress(stress: DataFrame, labelled: DataFrame) -> DataFrame:
    feats = labelled.select(
        F.col("source_agent_id").alias("source_id"), F.col("target_agent_id").alias("target_id"),
        "feature_id", "mnar_flag", "juris_flag",
    )
    per_edge = feats.groupBy("source_id", "target_id").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("mnar_flag") == "YES").alias("n_mnar_feat"),
        F.count_if(F.col("juris_flag") == "YES").alias("n_juris_feat"),
        F.concat_ws(", ", F.array_sort(F.collect_list("feature_id"))).alias("features"),
    )
    out = stress.select("source_id", "target_id", "risk", F.col("stress").alias("l1")).join(
        per_edge, ["source_id", "target_id"], "left")
    nm = F.coalesce("n_mnar_feat", F.lit(0)).cast("long")
    nj = F.coalesce("n_juris_feat", F.lit(0)).cast("long")
    enr = 0.5 * nm + 0.25 * nj
    return out.select(
        "source_id", "target_id", "risk", "l1",
        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        nm.alias("n_mnar_feat"), nj.alias("n_juris_feat"),
        enr.cast("double").alias("enrichment"),
        F.bround(F.col("l1") + enr, 2).alias("l2"),
        F.coalesce("features", F.lit("None")).alias("features"),
    )


def feature_edge_map(labelled: DataFrame, stress: DataFrame) -> DataFrame:
    s = stress.select(F.col("source_id").alias("source_agent_id"), F.col("target_id").alias("target_agent_id"),
                      "stress", "risk")
    return labelled.join(s, ["source_agent_id", "target_agent_id"], "left").select(
        "feature_id", "feature_name", "mas_function", "label", "mnar_flag", "juris_flag",
        "source_agent_id", "target_agent_id", "stress", "risk",
    )


def observability(features: DataFrame, regions=("a", "b", "c")) -> DataFrame:
    """Per region: feature count, observable count and share."""
    agg = features.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_observable(f"value_region_{r}")).alias(r) for r in regions],
    )
    return agg.unpivot(["n"], list(regions), "region", "n_observable").select(
        "region", F.col("n").alias("n_features"), F.col("n_observable").cast("long").alias("n_observable"),
        F.when(F.col("n") > 0, F.col("n_observable") / F.col("n")).alias("share"),
    )


def observability_mismatch(features: DataFrame) -> DataFrame:
    out = features.select(
        "feature_id",
        is_observable("value_region_a").alias("obs_a"), is_observable("value_region_b").alias("obs_b"),
        is_observable("value_region_c").alias("obs_c"),
        observable_text("value_region_a").alias("text_a"), observable_text("value_region_b").alias("text_b"),
        observable_text("value_region_c").alias("text_c"),
    )
    return out.filter(~((F.col("obs_a") == F.col("obs_b")) & (F.col("obs_b") == F.col("obs_c"))))


def register_report(labelled: DataFrame) -> DataFrame:
    parts = F.filter(F.transform(F.split("input_variables", ";"), lambda x: F.trim(x)), lambda x: x != "")
    return labelled.select(
        "feature_id", "feature_name", "mnar_flag", "juris_flag",
        F.substring("formula", 1, 200).alias("formula_short"),
        F.regexp_extract("formula", r"^([^\r\n]*)", 1).alias("first_line"),
        F.coalesce(F.size(parts), F.lit(0)).cast("int").alias("n_inputs"),
    )


def node_instances(records: DataFrame) -> DataFrame:
    """agent_id, carrier_code, n_records and one text column per attribute name that the records hold.

    Names are trimmed and lower-cased; one that is called like a column of the
    result gets ``_attribute`` added.  Of several values of a name, the one of
    the latest record counts (ties: the greater instance_id), and in a record
    the last one.  Null values never replace others.  Agents without any
    attribute keep their row.
    """
    keys = ["agent_id", "carrier_code"]
    rows = records.select("instance_id", "agent_id", norm_upper("carrier_code").alias("carrier_code"), "recorded_at", "attributes")
    seen = rows.groupBy(*keys).agg(F.countDistinct("instance_id").alias("n_records"))
    name = F.lower(F.trim("col.name"))
    name = F.when(name.isin(seen.columns), F.concat(name, F.lit("_attribute"))).otherwise(name)
    values = rows.select("*", F.posexplode("attributes")).select(*keys, name.alias("name"), F.struct("recorded_at", "instance_id", "pos", "col.value").alias("v"))
    latest = values.where("name <> '' and v.value is not null").groupBy(*keys, "name").agg(F.max("v").alias("v"))
    wide = latest.groupBy(*keys).pivot("name").agg(F.first("v.value"))
    return seen.join(wide, keys, "left")
