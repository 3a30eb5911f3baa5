"""Agent interaction graph, centralities, governance stress and register features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.operators import graph, ranking, registry, scoring
from regcoda.plans.statistics import clean, manifest
from regcoda.session import in_new_run, write_table
from regcoda.sources import read_table

log = logging.getLogger(__name__)


def _graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    agents = read_table(spark, base, "agents")
    return agents, graph.graph_edges(read_table(spark, base, "agent_edges"), agents)


def agent_graph_job(spark: SparkSession, base: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write vertex, edge and quarantine tables; log node and edge counts by type."""
    agents = read_table(spark, base, "agents")
    kept, quarantined = graph.split_edges(read_table(spark, base, "agent_edges"), agents)
    vertices = write_table(agents.withColumn("node_type", F.lit("agent")), f"{out_dir}/agent_vertices")
    edges = write_table(kept, f"{out_dir}/agent_edges")
    write_table(quarantined, f"{out_dir}/agent_edges_quarantine")
    for row in edges.groupBy("edge_type").count().collect():
        log.info("edges of type %s: %d", row["edge_type"], row["count"])
    log.info("agent nodes: %d", vertices.count())
    return vertices, edges


def agent_graph_build(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "agent_graph", base, lambda out: agent_graph_job(spark, base, out)[1])


def agent_degree(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    return graph.degree(agents, g)


def agent_pagerank(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    return graph.pagerank(agents, g)


def agent_betweenness(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    return graph.betweenness(agents, g)


def agent_betweenness_sampled(spark: SparkSession, base: str, k: int = 1000, seed: int = 42) -> DataFrame:
    agents, g = _graph(spark, base)
    return graph.betweenness(agents, g, sample=k, seed=seed)


def _agent_vars(spark: SparkSession, base: str, r: DataFrame | None = None) -> DataFrame:
    r = r if r is not None else clean(spark, base)
    return scoring.agent_variables(r, read_table(spark, base, "var_agents"), read_table(spark, base, "agents"))


def typed_predecessors(spark: SparkSession, base: str) -> DataFrame:
    return scoring.typed_predecessors(read_table(spark, base, "agents"), _agent_vars(spark, base))


def centrality_report_from(agents: DataFrame, g: DataFrame, preds: DataFrame) -> DataFrame:
    deg = graph.degree(agents, g).select("agent_id", "degree_c")
    btw = graph.betweenness(agents, g)
    pr = graph.pagerank(agents, g)
    out = (
        agents.select("agent_id", "agent_name", "function")
        .join(deg, "agent_id", "left").join(btw, "agent_id", "left").join(pr, "agent_id", "left")
        .join(preds, "agent_id", "left")
    )
    # One row per agent (grows with the data): ranked without a single-task window.
    out = ranking.ordered_position(out, [F.desc("betweenness"), F.asc("agent_id")])
    return out.select(
        "agent_id", "agent_name", "function",
        F.bround("degree_c", 4).alias("degree_c"), F.bround("betweenness", 4).alias("betweenness"),
        F.bround("pagerank", 4).alias("pagerank"), "n_vars", "n_mnar", "mnar_rate",
        F.col("rank").cast("long").alias("rank"),
    )


def centrality_report(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    preds = scoring.typed_predecessors(agents, _agent_vars(spark, base))
    return centrality_report_from(agents, g, preds)


def _stress(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    preds = scoring.typed_predecessors(agents, _agent_vars(spark, base))
    return scoring.edge_stress(g, agents, preds)


def edge_stress(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "edge_stress", base, lambda out: write_table(_stress(spark, base), f"{out}/edge_stress"))


def competing_edges(spark: SparkSession, base: str) -> DataFrame:
    agents, g = _graph(spark, base)
    ev = scoring.endpoint_valuations(g, agents)
    return ev.filter(F.col("competing") == 1).select(
        "source_id", "target_id", "source_val", "target_val", "edge_type", "risk")


def risk_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return scoring.class_counts(_graph(spark, base)[1])


def node_profile(spark: SparkSession, base: str) -> DataFrame:
    return scoring.node_profile(read_table(spark, base, "agents"), _agent_vars(spark, base))


def valuation_mix_totals(spark: SparkSession, base: str) -> DataFrame:
    return scoring.mix_totals(node_profile(spark, base))


def function_mean_mnar_rate(spark: SparkSession, base: str) -> DataFrame:
    return scoring.function_mean_rate(node_profile(spark, base))


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return scoring.feature_labels(read_table(spark, base, "feature_register"))


def enriched_stress(spark: SparkSession, base: str) -> DataFrame:
    return scoring.enriched_stress(_stress(spark, base), _labelled(spark, base))


def mnar_propagation_from(labelled: DataFrame, stress: DataFrame) -> DataFrame:
    s = stress.select(F.col("source_id").alias("source_agent_id"), F.col("target_id").alias("target_agent_id"),
                      "stress")
    out = labelled.filter(F.col("mnar_flag").isin("YES", "PARTIAL")).join(
        s, ["source_agent_id", "target_agent_id"], "left")
    out = graph.rank_rows(out, [F.desc_nulls_last("stress"), F.asc("feature_id")])
    return out.select("feature_id", "mnar_flag", "source_agent_id", "target_agent_id", "stress", "rank")


def mnar_propagation(spark: SparkSession, base: str) -> DataFrame:
    return mnar_propagation_from(_labelled(spark, base), _stress(spark, base))


def feature_edge_map(spark: SparkSession, base: str) -> DataFrame:
    return scoring.feature_edge_map(_labelled(spark, base), _stress(spark, base))


def top_stress_edges_from(enriched: DataFrame, agents: DataFrame, k: int = 10) -> DataFrame:
    """The k interactions with the highest enriched stress (a top-k report)."""
    order = [F.desc("l2"), F.desc("l1"), F.asc("source_id"), F.asc("target_id")]
    top = enriched.orderBy(*order).limit(k)
    top = graph.rank_rows(top, order)
    a = agents.select("agent_id", "agent_name", "function")
    return (
        top.join(a.select(F.col("agent_id").alias("source_id"), F.col("agent_name").alias("source_name"),
                          F.col("function").alias("source_function")), "source_id", "left")
        .join(a.select(F.col("agent_id").alias("target_id"), F.col("agent_name").alias("target_name")),
              "target_id", "left")
        .select("rank", "source_id", "target_id", "source_name", "target_name", "source_function", "l1", "l2",
                "features")
    )


def top_stress_edges(spark: SparkSession, base: str) -> DataFrame:
    return top_stress_edges_from(enriched_stress(spark, base), read_table(spark, base, "agents"))


def property_graph_counts(spark: SparkSession, base: str) -> DataFrame:
    """Node and edge counts by type; attempts = input rows offered before de-duplication and checks."""
    agents = read_table(spark, base, "agents")
    raw_edges = read_table(spark, base, "agent_edges")
    g = graph.graph_edges(raw_edges, agents)
    r = clean(spark, base)
    va = read_table(spark, base, "var_agents")
    belongs = va.select("var_id", "agent_id").distinct().join(r.select("var_id"), "var_id", "left_semi").join(
        agents.select("agent_id"), "agent_id", "left_semi")
    nodes = (
        agents.select(F.lit("node").alias("kind"), F.lit("agent").alias("type"), F.lit(1).alias("n"),
                      F.lit(1).alias("attempts"))
        .unionByName(r.select(F.lit("node").alias("kind"), F.lit("variable").alias("type"), F.lit(1).alias("n"),
                              F.lit(1).alias("attempts")))
    )
    edges = (
        g.select(F.lit("edge").alias("kind"), F.col("edge_type").alias("type"), F.lit(1).alias("n"),
                 F.lit(0).alias("attempts"))
        .unionByName(raw_edges.select(F.lit("edge").alias("kind"), F.col("edge_type").alias("type"),
                                      F.lit(0).alias("n"), F.lit(1).alias("attempts")))
        .unionByName(belongs.select(F.lit("edge").alias("kind"), F.lit("BELONGS_TO").alias("type"),
                                    F.lit(1).alias("n"), F.lit(0).alias("attempts")))
        .unionByName(va.select(F.lit("edge").alias("kind"), F.lit("BELONGS_TO").alias("type"), F.lit(0).alias("n"),
                               F.lit(1).alias("attempts")))
    )
    return nodes.unionByName(edges).groupBy("kind", "type").agg(
        F.sum("n").cast("long").alias("n"), F.sum("attempts").cast("long").alias("attempts"))


# ---------------------------------------------------------------------------
# Entity coding and registry merge


def entity_coding(spark: SparkSession, base: str) -> DataFrame:
    return registry.entity_coding(read_table(spark, base, "entity_elements"), read_table(spark, base, "code_lists"))


def registry_merge_job(spark: SparkSession, base: str, out_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Write the full registry; log overlap size and rows added."""
    r = r if r is not None else clean(spark, base)
    coded = entity_coding(spark, base)
    full = write_table(registry.registry_merge(r, coded), f"{out_dir}/registry_merge")
    overlap = coded.join(r.select("variable_name").distinct(), "variable_name", "left_semi").count()
    added = full.filter(F.col("origin") == "coded").count()
    log.info("registry merge: overlap %d names, %d coded rows added", overlap, added)
    return full


def registry_merge(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "registry_merge", base, lambda out: registry_merge_job(spark, base, out))


def access_by_origin(spark: SparkSession, base: str) -> DataFrame:
    m = registry.registry_merge(clean(spark, base), entity_coding(spark, base))
    # Parts and total come from the same counts, so the registry is merged once.
    counts = m.groupBy("origin", "access").agg(F.count(F.lit(1)).alias("k")).select(F.explode(F.array("origin", F.lit("all"))).alias("origin"), "access", "k")
    of = lambda access: F.sum(F.when(F.col("access") == access, F.col("k"))).alias(access)
    wide = counts.groupBy("origin").agg(*map(of, ("OBSERVED", "PARTIAL", "MNAR")), F.sum("k").alias("tot"))
    long = wide.unpivot(["origin", "tot"], ["OBSERVED", "PARTIAL", "MNAR"], "access", "n")
    return long.select(
        "origin", "access", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.bround(100.0 * F.coalesce("n", F.lit(0)) / F.col("tot"), 1).alias("pct"),
    )


def governance_graph_job(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Code and merge the registry, build the graph, write centrality, stress, profiles and features."""
    written: dict[str, DataFrame] = {}
    r = write_table(clean(spark, base), f"{out_dir}/_registry_clean")
    written["entity_coding"] = write_table(entity_coding(spark, base), f"{out_dir}/entity_coding")
    written["registry_merge"] = registry_merge_job(spark, base, out_dir, r)
    vertices, g = agent_graph_job(spark, base, out_dir)
    written["agent_graph_build"] = g
    agents = read_table(spark, base, "agents")
    av = write_table(scoring.agent_variables(r, read_table(spark, base, "var_agents"), agents),
                     f"{out_dir}/_agent_variables")
    preds = write_table(scoring.typed_predecessors(agents, av), f"{out_dir}/typed_predecessors")
    written["centrality_report"] = write_table(centrality_report_from(agents, g, preds),
                                               f"{out_dir}/centrality_report")
    stress = write_table(scoring.edge_stress(g, agents, preds), f"{out_dir}/edge_stress")
    written["edge_stress"] = stress
    written["node_profile"] = write_table(scoring.node_profile(agents, av), f"{out_dir}/node_profile")
    labelled = scoring.feature_labels(read_table(spark, base, "feature_register"))
    written["enriched_stress"] = write_table(scoring.enriched_stress(stress, labelled), f"{out_dir}/enriched_stress")
    written["feature_edge_map"] = write_table(scoring.feature_edge_map(labelled, stress),
                                              f"{out_dir}/feature_edge_map")
    written["mnar_propagation"] = write_table(mnar_propagation_from(labelled, stress), f"{out_dir}/mnar_propagation")
    written["risk_class_counts"] = write_table(scoring.class_counts(g), f"{out_dir}/risk_class_counts")
    return manifest(spark, written)


def governance_graph_run(spark: SparkSession, base: str) -> DataFrame:
    return in_new_run(spark, "governance_graph", base, lambda out: governance_graph_job(spark, base, out))


# ---------------------------------------------------------------------------
# Feature register reports


def primary_output_label(spark: SparkSession, base: str) -> DataFrame:
    return _labelled(spark, base).select("feature_id", "label", "mnar_flag", "juris_flag")


def observability_counts(spark: SparkSession, base: str) -> DataFrame:
    return scoring.observability(read_table(spark, base, "feature_register"))


def observability_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return scoring.observability_mismatch(read_table(spark, base, "feature_register"))


def feature_register_report(spark: SparkSession, base: str) -> DataFrame:
    rep = scoring.register_report(_labelled(spark, base))
    return in_new_run(spark, "feature_register", base, lambda out: write_table(rep, f"{out}/feature_register_report"))


def feature_dependency_list(spark: SparkSession, base: str) -> DataFrame:
    return _labelled(spark, base).filter(F.col("mnar_flag").isin("YES", "PARTIAL")).select(
        "feature_id", "mas_function", "mnar_flag", "juris_flag", "label")


# ---------------------------------------------------------------------------
# Value exchanges and agent instances


def value_exchange_rank(spark: SparkSession, base: str) -> DataFrame:
    """Current interactions ranked by the governance risk their text names.

    Risk level: 3 when the description or risk label mentions collusion, 2 for
    conflict, else 1.  rank = 1 + number of interactions with a higher level
    (ties share a rank), computed from per-level counts so no single task
    orders the whole edge table.
    """
    raw = graph.current_edges(read_table(spark, base, "agent_edges"))
    cur = graph.normalise_edges(raw).join(raw.select("source_id", "target_id", "description"),
                                          ["source_id", "target_id"])
    text = F.lower(F.concat_ws(" ", F.col("description"), F.col("risk")))
    level = F.when(text.contains("collusion"), 3).when(text.contains("conflict"), 2).otherwise(1)
    scored = cur.select(
        "source_id", "target_id", "edge_type",
        F.trim(F.substring_index("valuation_payload", "/", 1)).alias("value_type"),
        "risk", level.alias("risk_level"),
    )
    per_level = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("k"))
    above = per_level.select(
        "risk_level",
        F.coalesce(F.sum("k").over(graph.Window.orderBy(F.desc("risk_level")).rowsBetween(
            graph.Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    return scored.join(F.broadcast(above), "risk_level").select(
        "source_id", "target_id", "edge_type", "value_type", "risk",
        F.col("risk_level").cast("int").alias("risk_level"),
        F.when(F.col("risk_level") == 3, "high").when(F.col("risk_level") == 2, "medium").otherwise("low")
        .alias("risk_band"),
        (F.col("above") + 1).cast("long").alias("rank"),
    )


def node_instances(spark: SparkSession, base: str) -> DataFrame:
    """What is known of every agent at every carrier, with a text column per attribute name found in the records."""
    return scoring.node_instances(read_table(spark, base, "agent_instances"))


def feedback_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of agents whose actions all come back to them through the interaction graph."""
    return graph.feedback_groups(_graph(spark, base)[1])
