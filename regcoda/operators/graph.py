"""Graph construction and centralities as iterated DataFrame joins.

Vertices and edges are DataFrames; no graph is ever held on one machine.
PageRank and betweenness are level-synchronous: each step is one join of the
current state with the edge table plus one partial-aggregated group-by, and
the driver only sees the scalar that decides whether to stop.  Iteration
state is written as a table to the shared work folder (it survives executor
loss) every few steps, or every step where plans would otherwise grow, so
lineage and plans stay short.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regcoda.functions.cols import norm_upper
from regcoda.operators.shortest_paths import dependencies
from regcoda.session import cut_lineage


def current_edges(edges: DataFrame) -> DataFrame:
    """Latest version per (source_id, target_id): greatest recorded_at, then greatest edge_id."""
    ordered = F.struct("recorded_at", "edge_id", "edge_type", "valuation_payload", "data_access", "risk_label",
                       "description")
    return edges.groupBy("source_id", "target_id").agg(F.max(ordered).alias("e")).select(
        "source_id", "target_id", "e.*")


def normalise_edges(cur: DataFrame) -> DataFrame:
    risk = F.trim("risk_label")
    return cur.select(
        "source_id", "target_id", "edge_id", "edge_type", "valuation_payload",
        norm_upper("data_access").alias("access"),
        F.when(risk.isNull() | (risk == ""), F.lit("None")).otherwise(risk).alias("risk"),
        "recorded_at",
    )


def split_edges(edges: DataFrame, vertices: DataFrame, vid: str = "agent_id") -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): kept pairs have both endpoints among the vertices and no self loop."""
    cur = normalise_edges(current_edges(edges))
    ids = vertices.select(F.col(vid).alias("_id"))
    flagged = (
        cur.join(ids.withColumn("_s", F.lit(True)), cur.source_id == F.col("_id"), "left").drop("_id")
        .join(ids.withColumn("_t", F.lit(True)), cur.target_id == F.col("_id"), "left").drop("_id")
    )
    reason = (
        F.when(F.col("source_id") == F.col("target_id"), "self loop")
        .when(F.col("_s").isNull(), "unknown source").when(F.col("_t").isNull(), "unknown target")
    )
    flagged = flagged.withColumn("reason", reason).drop("_s", "_t")
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


def graph_edges(edges: DataFrame, vertices: DataFrame, vid: str = "agent_id") -> DataFrame:
    return split_edges(edges, vertices, vid)[0]


# ---------------------------------------------------------------------------
# Degree


def degree(vertices: DataFrame, edges: DataFrame, vid: str = "agent_id") -> DataFrame:
    """In/out/total degree and their centralities (/(N-1)); isolated vertices get 0."""
    n = vertices.count()
    deg = (
        edges.select(F.col("target_id").alias(vid), F.lit(1).alias("i"), F.lit(0).alias("o"))
        .unionByName(edges.select(F.col("source_id").alias(vid), F.lit(0).alias("i"), F.lit(1).alias("o")))
        .groupBy(vid).agg(F.sum("i").alias("in_deg"), F.sum("o").alias("out_deg"))
    )
    v = vertices.select(vid).join(deg, vid, "left").select(
        vid, F.coalesce("in_deg", F.lit(0)).cast("long").alias("in_deg"),
        F.coalesce("out_deg", F.lit(0)).cast("long").alias("out_deg"))
    den = F.lit(n - 1 if n > 1 else None).cast("double")
    return v.select(
        vid, "in_deg", "out_deg",
        (F.col("in_deg") / den).alias("in_c"), (F.col("out_deg") / den).alias("out_c"),
        ((F.col("in_deg") + F.col("out_deg")) / den).alias("degree_c"),
    )


# ---------------------------------------------------------------------------
# PageRank


def pagerank(vertices: DataFrame, edges: DataFrame, vid: str = "agent_id", alpha: float = 0.85,
             tol: float = 1e-6, max_iter: int = 100, checkpoint_every: int = 5) -> DataFrame:
    """Power iteration with uniform teleport and dangling mass spread evenly.

    Stops when the L1 change is below N*tol or after max_iter steps.
    """
    v = cut_lineage(vertices.select(F.col(vid).alias("v")).distinct())
    n = v.count()
    if n == 0:
        return vertices.sparkSession.createDataFrame([], f"{vid} long, pagerank double")
    e = edges.select(F.col("source_id").alias("u"), F.col("target_id").alias("v"))
    outdeg = e.groupBy("u").agg(F.count(F.lit(1)).alias("od"))
    # Checkpointed so each step's plan starts from the stored edge table, not the cleaning plan.
    e = cut_lineage(e.join(outdeg, "u"))
    has_out = outdeg.select(F.col("u").alias("v"), F.lit(True).alias("has_out"))
    x = v.join(has_out, "v", "left").select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                                            F.lit(1.0 / n).alias("x"))
    x = cut_lineage(x)
    d = x.agg(F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("x"))), F.lit(0.0))).first()[0]
    for it in range(1, max_iter + 1):
        contrib = (
            e.join(x.select(F.col("v").alias("u"), "x"), "u")
            .groupBy("v").agg(F.sum(F.col("x") / F.col("od")).alias("c"))
        )
        nxt = x.join(contrib, "v", "left").select(
            "v", "has_out", F.col("x").alias("x_old"),
            ((1 - alpha) / n + alpha * (F.coalesce("c", F.lit(0.0)) + F.lit(d / n))).alias("x"))
        nxt = cut_lineage(nxt) if it % checkpoint_every == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        # One action per step returns the L1 change and the next dangling mass.
        err, d = nxt.agg(
            F.sum(F.abs(F.col("x") - F.col("x_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("x"))), F.lit(0.0)),
        ).first()
        x = nxt.drop("x_old")
        if err < n * tol:
            break
    return x.select(F.col("v").alias(vid), F.col("x").alias("pagerank"))


# ---------------------------------------------------------------------------
# Betweenness (unweighted, directed)


def betweenness(vertices: DataFrame, edges: DataFrame, vid: str = "agent_id", sample: int | None = None,
                seed: int = 42) -> DataFrame:
    """Directed unweighted betweenness normalised by (N-1)(N-2).

    Exact over all sources by default.  With ``sample = k`` the sources are k
    vertices drawn uniformly without replacement (hash of id and seed) and each
    dependency is scaled by N/k.  Sources without out-edges add nothing and are
    left out.
    """
    v = vertices.select(F.col(vid).alias("s")).distinct()
    n = v.count()
    e = cut_lineage(edges.select(F.col("source_id").alias("src"), F.col("target_id").alias("dst")).distinct())
    if sample is not None and sample < n:
        k = max(int(sample), 1)
        src = v.orderBy(F.xxhash64("s", F.lit(seed)), "s").limit(k)
    else:
        k = n
        src = v
    src = src.join(e.select(F.col("src").alias("s")), "s", "left_semi")
    tot = dependencies(src, e)
    scale = (n / k) if k else 0.0
    norm = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    res = v.join(tot, v.s == tot.v, "left").select(
        F.col("s").alias(vid), (F.coalesce("b", F.lit(0.0)) * scale * norm).alias("betweenness"))
    return res


# ---------------------------------------------------------------------------
# Weighted betweenness: weights are lengths (integers), paths by Bellman-Ford relaxation


def _step(new: DataFrame, prev: DataFrame, value: str, it: int, checkpoint_every: int,
          tol: float = 0.0) -> tuple[DataFrame, int]:
    """Materialise one relaxation step and count the (s, v) rows whose value changed.

    One action per step: the new state is persisted and the change count
    computes it; every ``checkpoint_every`` steps it is checkpointed instead
    so lineage stays short (the graph is small: states are pairs of its nodes).  Values within ``tol`` (relative) count as equal,
    so sums whose floating-point order varies between steps still converge.
    """
    new = cut_lineage(new) if it % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
    old = prev.select("s", "v", F.col(value).alias("_old"))
    diff = F.abs(F.col(value) - F.col("_old")) > F.lit(tol) * F.greatest(F.lit(1.0), F.abs(F.col("_old")))
    changed = new.join(old, ["s", "v"], "left").filter(F.col("_old").isNull() | diff).count()
    # ``prev`` stays cached: dropping it would also drop the cache of ``new``, which is built on it,
    # and the next step would recompute the whole chain.
    return new, changed


def weighted_betweenness(nodes: DataFrame, edges: DataFrame, directed: bool = False,
                         checkpoint_every: int = 1) -> DataFrame:
    """Betweenness where an edge's weight is its length.

    ``nodes``: (node); ``edges``: (src, dst, w) with positive integer w.  For
    an undirected graph both directions are used and the ordered-pair sum is
    normalised by (N-1)(N-2) (equal to the unordered-pair sum times
    2/((N-1)(N-2))).  Distances relax to a fixed point; path counts and
    dependencies are then propagated along the tight-edge DAG to a fixed point.
    Every phase settles within N steps (a shortest path has at most N-1 edges).
    """
    n = nodes.count()
    max_iter = n + 1
    e = edges.select("src", "dst", F.col("w").cast("long").alias("w"))
    if not directed:
        e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    e = e.groupBy("src", "dst").agg(F.min("w").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    dist = cut_lineage(nodes.select(F.col("node").alias("s"), F.col("node").alias("v"), F.lit(0).cast("long").alias("d")))
    for it in range(1, max_iter + 1):
        cand = dist.join(e.withColumnRenamed("src", "v"), "v").select("s", F.col("dst").alias("v"), (F.col("d") + F.col("w")).alias("d"))
        new = dist.unionByName(cand).groupBy("s", "v").agg(F.min("d").alias("d"))
        dist, changed = _step(new, dist, "d", it, checkpoint_every)
        if changed == 0:
            break
    # Tight edges: u -> v lies on a shortest path from s when d(s,u) + w = d(s,v).
    cand = dist.join(e.withColumnRenamed("src", "v"), "v").select(
        "s", F.col("v").alias("u"), F.col("dst").alias("v"), (F.col("d") + F.col("w")).alias("d"))
    tight = cut_lineage(cand.join(dist, ["s", "v", "d"]).select("s", "u", "v"))
    sigma = dist.select("s", "v", F.when(F.col("s") == F.col("v"), 1.0).otherwise(0.0).alias("sigma"))
    sigma = sigma.persist(StorageLevel.MEMORY_AND_DISK)
    for it in range(1, max_iter + 1):
        prop = tight.join(sigma.withColumnRenamed("v", "u"), ["s", "u"]).groupBy("s", "v").agg(F.sum("sigma").alias("p"))
        new = sigma.join(prop, ["s", "v"], "left").select(
            "s", "v", F.when(F.col("s") == F.col("v"), 1.0).otherwise(F.coalesce("p", F.lit(0.0))).alias("sigma"))
        sigma, changed = _step(new, sigma, "sigma", it, checkpoint_every)
        if changed == 0:
            break
    delta = sigma.select("s", "v", "sigma", F.lit(0.0).alias("delta")).persist(StorageLevel.MEMORY_AND_DISK)
    for it in range(1, max_iter + 1):
        succ = delta.select("s", F.col("v").alias("w"), F.col("sigma").alias("sw"), F.col("delta").alias("dw"))
        prop = (
            tight.select("s", F.col("u").alias("v"), F.col("v").alias("w"))
            .join(succ, ["s", "w"]).groupBy("s", "v").agg(F.sum((1.0 + F.col("dw")) / F.col("sw")).alias("q"))
        )
        new = delta.join(prop, ["s", "v"], "left").select(
            "s", "v", "sigma", (F.col("sigma") * F.coalesce("q", F.lit(0.0))).alias("delta"))
        delta, changed = _step(new, delta, "delta", it, checkpoint_every, tol=1e-12)
        if changed == 0:
            break
    b = delta.filter(F.col("s") != F.col("v")).groupBy("v").agg(F.sum("delta").alias("b"))
    norm = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    e.unpersist()
    return nodes.join(b, nodes.node == b.v, "left").select(
        "node", (F.coalesce("b", F.lit(0.0)) * norm).alias("betweenness"))


def rank_rows(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """1-based position in a total order (ties must be broken by ``order``).

    Used on per-vertex or per-category results; the window has no partition key.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------------------
# Feedback groups


def _least_reaching(edges: DataFrame) -> DataFrame:
    """v, f and b: the smallest vertex that reaches ``v`` and the smallest that ``v`` reaches, itself included."""
    both = edges.select("s", "t", F.lit(True).alias("along")).unionByName(edges.select(F.col("t").alias("s"), F.col("s").alias("t"), F.lit(False).alias("along")))
    both = cut_lineage(both)
    labels = cut_lineage(both.select(F.col("s").alias("v")).distinct().select("v", F.col("v").alias("f"), F.col("v").alias("b"), F.lit(True).alias("new")))
    while not labels.where("new").isEmpty():
        # Only vertices whose labels have changed tell their neighbours.
        told = both.join(labels.where("new"), F.col("s") == F.col("v")).groupBy(F.col("t").alias("v")).agg(
            F.min(F.when(F.col("along"), F.col("f"))).alias("to_f"), F.min(F.when(~F.col("along"), F.col("b"))).alias("to_b"))
        labels = cut_lineage(labels.join(told, "v", "left").select(
            "v", F.least("f", "to_f").alias("f"), F.least("b", "to_b").alias("b"),
            (F.coalesce(F.col("to_f") < F.col("f"), F.lit(False)) | F.coalesce(F.col("to_b") < F.col("b"), F.lit(False))).alias("new")))
    return labels.drop("new")


def feedback_groups(edges: DataFrame) -> DataFrame:
    """agent_id, group_id, n_agents and n_edges of the groups whose members all reach each other along the edges.

    Each round labels every vertex with the smallest one that reaches it and the
    smallest one that it reaches.  Where both are the same, they name the
    vertex's group.  Edges inside a group keep both labels at both ends, so all
    other edges are dropped, and the next round settles the rest.
    """
    rest = edges.select(F.col("source_id").alias("s"), F.col("target_id").alias("t")).where("s <> t").distinct()
    found = []
    while not rest.isEmpty():
        labels = _least_reaching(rest)
        found.append(labels.where("f = b").select(F.col("v").alias("agent_id"), F.col("f").alias("group_id")))
        start, end = [labels.select(F.col("v").alias(c), F.col("f").alias(f"f_{c}"), F.col("b").alias(f"b_{c}")) for c in "st"]
        rest = cut_lineage(rest.join(start, "s").join(end, "t").where("f_s = f_t and b_s = b_t and f_s <> b_s").select("s", "t"))
    if not found:
        return edges.limit(0).select(F.col("source_id").alias("agent_id"), *[F.lit(0).cast("long").alias(c) for c in ("group_id", "n_agents", "n_edges")])
    members = cut_lineage(reduce(DataFrame.unionByName, found))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_agents")).where("n_agents > 1")
    own = lambda end: members.select(F.col("agent_id").alias(end), F.col("group_id").alias(f"{end}_group"))
    inside = edges.select("source_id", "target_id").join(own("source_id"), "source_id").join(own("target_id"), "target_id").where(
        "source_id_group = target_id_group").groupBy(F.col("source_id_group").alias("group_id")).agg(F.count(F.lit(1)).alias("n_edges"))
    return members.join(sizes.join(inside, "group_id"), "group_id").select("agent_id", "group_id", "n_agents", "n_edges")
