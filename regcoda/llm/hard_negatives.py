"""Hard negatives for contrastive training, found on lists that clusters of anchors share.

Anchors are clustered by direction.  For every cluster, all vectors are sorted
once by an upper bound of their inner product with any unit vector of the
cluster: their length times the cosine of the angle that is left when the
cluster's widest angle is taken off.  An anchor walks its cluster's list from
the top, in blocks.  The first block gives it scores to beat, and it ends where
the bound falls below them, so nothing beyond can change its result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcoda.llm.common import map_slices
from regcoda.operators.ranking import ordered_position
from regcoda.session import cut_lineage

#: Clusters of anchors, and the anchors that their centres are fitted on at most.
CLUSTERS, SAMPLE = 16, 10_000
#: Vectors in a block of a list, and anchors that are compared with it in one task.
BLOCK_ROWS, ASK_ROWS = 4_000, 2_000
#: Up to this length, a double holds every inner product exactly.
LONGEST = 2.0 ** 26


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(np.float64)


def _directions(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _centres(x: np.ndarray, clusters: int) -> np.ndarray:
    """Directions that split the rows of ``x`` into clusters, by spherical k-means from evenly spread rows."""
    x = _directions(x)
    centres = x[np.linspace(0, len(x) - 1, min(clusters, len(x))).astype(int)]
    for _ in range(8):
        own = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def _packed(vectors: DataFrame, label: str, is_anchor: Column, scale: int) -> DataFrame:
    """vec_id, label, asks, norm and vec (packed whole numbers) of the vectors that take part, one row per id."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select("vec_id", F.col(label).cast("string").alias("label"), is_anchor.alias("asks"), F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound))

    def pack(batch: pa.RecordBatch) -> dict:
        x = [np.floor(np.array(v, np.float64) * scale) for v in batch.column("embedding").to_pylist()]
        return {c: batch.column(c) for c in ("vec_id", "label", "asks")} | {
            "width": [len(v) for v in x], "norm": [float(np.sqrt((v * v).sum())) for v in x], "vec": [v.astype(np.float32).tobytes() for v in x]}

    packed = map_slices(rows, pack, "vec_id long, label string, asks boolean, width int, norm double, vec binary").where(F.col("norm") <= LONGEST)
    first = F.min(F.struct("label", "width", "norm", "vec", "asks"))
    return packed.groupBy("vec_id").agg(first.alias("row")).select("vec_id", "row.*")


class _Lists:
    """The clusters' lists of all vectors, cut into blocks, and the anchors with their clusters."""

    def __init__(self, rows: DataFrame, clusters: int, block_rows: int):
        sample = rows.where("asks and norm > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec").toArrow()
        centres = _centres(_matrix(sample.column("vec")), clusters) if len(sample) else None

        def near(batch: pa.RecordBatch) -> dict:
            x = _directions(_matrix(batch.column("vec")))
            cosine = x @ centres.T if centres is not None else np.zeros((len(x), 1))
            zero = np.asarray(batch.column("norm")) == 0
            return {c: batch.column(c) for c in ("vec_id", "label", "norm", "vec")} | {
                "cluster": cosine.argmax(1), "angle": np.where(zero, 0.0, np.arccos(np.clip(cosine.max(1), -1, 1)))}

        self.anchors = cut_lineage(map_slices(rows.where("asks"), near, "vec_id long, label string, norm double, vec binary, cluster int, angle double", "vec"))
        widest = {r.cluster: r.angle for r in self.anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect()}
        used = np.array(sorted(widest), np.int64)

        def bounds(batch: pa.RecordBatch) -> dict:
            x, norm = _directions(_matrix(batch.column("vec"))), np.asarray(batch.column("norm"))[:, None]
            cosine = x @ centres[used].T if centres is not None else np.zeros((len(x), len(used)))
            left = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - np.array([widest[c] for c in used]), 0)
            # Rounding must not push a bound below the true value.
            return {"cluster": np.tile(used, len(x)), "vec_id": np.repeat(np.asarray(batch.column("vec_id")), len(used)),
                    "bound": (norm * (np.cos(left) + 1e-6)).ravel()}

        listed = map_slices(rows.select("vec_id", "norm", "vec"), bounds, "cluster int, vec_id long, bound double", "vec")
        placed = ordered_position(listed, [F.desc("bound"), F.asc("vec_id")], "place", ["cluster"])
        self.rows = rows
        self.listed = cut_lineage(placed.select("cluster", "vec_id", "bound", F.floor((F.col("place") - 1) / block_rows).alias("block")))
        self.blocks = cut_lineage(self.listed.groupBy("cluster", "block").agg(F.max("bound").alias("bound")))
        members = self.anchors.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / ASK_ROWS).alias("parts"))
        # One row per cluster.
        self.anchors = self.anchors.join(F.broadcast(members), "cluster").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts", "angle")

    def visit(self, asking: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Compare anchors with the vectors of the blocks they ask for; ``asking`` has the anchors' columns, wanted and block."""
        visited = asking.select("cluster", "block", "part").distinct()
        met = self.listed.join(visited, ["cluster", "block"]).join(self.rows.select("vec_id", "label", "vec"), "vec_id")
        columns = ["cluster", "block", "part", "vec_id", "label", "vec", "wanted"]
        none = F.lit(None).cast(asking.schema["wanted"].dataType).alias("wanted")
        both = asking.select(*columns, F.lit(True).alias("asks")).unionByName(met.select(*columns[:-1], none, F.lit(False).alias("asks")))
        return both.groupBy("cluster", "block", "part").applyInArrow(compare, schema)

    def walk(self, asking: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str, keys: list[str], k: int, floor: Column) -> DataFrame:
        """The ``k`` best rows of every ``keys``, from the first block and all further ones whose bound reaches them.

        ``asking`` has the anchors' columns and ``wanted``; ``floor`` is the
        least score that counts for an anchor, whatever it has found.
        """
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
        best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        first = cut_lineage(best(self.visit(asking.withColumn("block", F.lit(0).cast("long")), compare, schema)))
        # What an anchor must still beat: the worst of its k-th best scores, none while one of them is missing.
        full = first.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.min("score").alias("beat"), F.count(F.lit(1)).alias("full"))
        beat = F.greatest(F.when(F.col("full") >= F.size("wanted"), F.col("beat")), floor)
        further = (asking.join(full, "vec_id", "left").withColumn("beat", beat).join(self.blocks.where("block > 0"), "cluster")
                   .where(F.col("beat").isNull() | (F.col("bound") * F.col("norm") >= F.col("beat"))))
        return best(first.drop("rank").unionByName(self.visit(further.drop("bound", "beat", "full"), compare, schema)))


def _top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    at = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
    return at[np.lexsort((ids[at], -score[at]))[:k]]


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: str = "label", positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: int = 256, clusters: int = CLUSTERS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Scores are inner products of the embeddings' components times ``scale``,
    rounded down, so they are whole and the same on every machine.  Higher ones
    come first, ties by smaller vec_id.  An anchor's positives are its first
    rows of the same label, and the negatives of each positive the first rows of
    another label with a score of ``low`` to ``high`` percent of the positive's.

    ``vectors`` has vec_id, embedding and the label.  Rows with a null in one of
    them, or with a null or non-finite component, take no part, nor do vectors
    of another number of components than most and those longer than 2**26 after
    scaling.  Of rows that share an id, the smallest one counts.
    """
    rows = cut_lineage(_packed(vectors, label, is_anchor, scale))
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    schema = "anchor_id long, positive_id long, found_id long, positive_score long, score long"
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if width is None:
        return rows.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0)).toDF(
            "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score", "rank").select(names)
    lists = _Lists(rows.where(F.col("width") == width.width), clusters, block_rows)

    def compare(wants: Callable) -> Callable[[pa.Table], pa.Table]:
        def run(group: pa.Table) -> pa.Table:
            asks = group.column("asks").to_numpy()
            ids, labels = group.column("vec_id").to_numpy(), np.array(group.column("label").to_pylist(), object)
            x, out = _matrix(group.column("vec")), []
            own, wanted = np.flatnonzero(asks), group.column("wanted").filter(group.column("asks")).to_pylist()
            others, other_ids, other_labels = x[~asks], ids[~asks], labels[~asks]
            for a in range(0, len(own), 256):
                scores = (x[own[a:a + 256]] @ others.T).astype(np.int64)
                for i, score, want in zip(own[a:a + 256], scores, wanted[a:a + 256]):
                    out += [(ids[i], *row) for row in wants(ids[i], score, other_ids, other_labels == labels[i], want)]
            columns = np.array(out, np.int64).reshape(-1, 5).T
            return pa.table(dict(zip(("anchor_id", "positive_id", "found_id", "positive_score", "score"), map(pa.array, columns))))
        return run

    def positive(anchor, score, ids, same, want):
        at = np.flatnonzero(same & (ids != anchor))
        return [(ids[i], ids[i], score[i], score[i]) for i in at[_top(score[at], ids[at], positives)]]

    def negative(anchor, score, ids, same, want):
        for pair in want:
            most = pair["score"]
            at = np.flatnonzero(~same & (score * 100 >= low * most) & (score * 100 <= high * most))
            for i in at[_top(score[at], ids[at], negatives)]:
                yield pair["positive_id"], ids[i], most, score[i]

    pair = "array<struct<positive_id:bigint,score:bigint>>"
    asking = lists.anchors.withColumn("wanted", F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("score"))).cast(pair))
    found = lists.walk(asking, compare(positive), schema, ["anchor_id"], positives, F.lit(None).cast("double"))
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).cast(pair).alias("wanted"))
    asking = cut_lineage(lists.anchors.join(wanted, "vec_id"))
    least = F.array_min(F.transform("wanted", lambda p: p["score"])) * low / 100
    found = lists.walk(asking, compare(negative), schema, ["anchor_id", "positive_id"], negatives, least)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
