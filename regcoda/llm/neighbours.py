"""Nearest neighbours by inner product with cross-polytope hashing.

Pseudo-random rotations (sign flips and fast Hadamard transforms) turn each
unit vector, and its nearest signed axes name its bucket.  Larger tables take
axes of more rotations, so buckets keep their size and a query meets a share
of the table that falls as the table grows.  Several tables with several
probes each collect the candidates, which are ranked by their exact inner
product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regcoda.llm.common import map_slices, table
from regcoda.session import cut_lineage

#: Hash tables, and vectors that a bucket holds on average.
TABLES, BUCKET_ROWS = 12, 20
#: Buckets that a query looks into per hash table with 2^10 buckets; a quarter more each time their number doubles.
PROBES = 32
#: Vectors whose lengths differ by less than this factor share an index.
LENGTH_STEP = 1.5
#: Buckets travel together in cells of about this many vectors.
CELL_ROWS = 4_000
#: Vectors, and queries, that a task compares at a time; larger cells are dealt to several tasks.
BLOCK_ROWS = 10_000


def _rotated(x: np.ndarray, table_no: int) -> np.ndarray:
    """Rows turned by three rounds of random signs and a Hadamard transform; the width is a power of two."""
    n = x.shape[1]
    signs = np.random.default_rng(table_no).choice([-1.0, 1.0], (3, n))
    for s in signs:
        x, h = x * s, 1
        while h < n:
            x = x.reshape(len(x), -1, 2, h)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), n)
            h *= 2
    return x


def _unit(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors on the unit sphere whose angles order inner products, padded to a power of two.

    One more coordinate fills each vector up to the longest norm.
    """
    rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))
    out = np.zeros((len(x), 1 << int(np.ceil(np.log2(x.shape[1] + 1)))))
    out[:, :x.shape[1]], out[:, x.shape[1]] = x, rest
    return out / longest


def _key_bits(rows: int) -> int:
    """Length of the bucket keys for a table of ``rows`` vectors."""
    return max(round(np.log2(rows / BUCKET_ROWS)), 0)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n smallest values of each row, smallest first."""
    if n < values.shape[1]:
        at = np.argpartition(values, n - 1, axis=1)[:, :n]
        return np.take_along_axis(at, np.argsort(np.take_along_axis(values, at, 1), axis=1, kind="stable"), 1)
    return np.argsort(values, axis=1, kind="stable")


def _nearest_buckets(unit: np.ndarray, table_no: int, bits: int, probes: int) -> np.ndarray:
    """Keys of the ``probes`` buckets nearest to each vector, nearest first.

    A key joins the numbers of one signed axis per rotation.  Its distance is the
    sum of the squared gaps to the nearest axes.
    """
    key, far = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
    turn = 0
    while bits > 0:
        axes = min(1 << bits, 2 * unit.shape[1])
        y = _rotated(unit, 64 * table_no + turn)[:, :axes // 2] / unit.shape[1] ** 1.5
        y = np.concatenate([y, -y], 1)
        gap = (y.max(1, keepdims=True) - y) ** 2
        axis = _smallest(gap, probes)
        # Of two ordered lists, only these pairs of ranks can be among the best sums.
        i, j = np.nonzero(np.outer(np.arange(1, key.shape[1] + 1), np.arange(1, axis.shape[1] + 1)) <= probes)
        total = far[:, i] + np.take_along_axis(gap, axis, 1)[:, j]
        best = _smallest(total, probes)
        far = np.take_along_axis(total, best, 1)
        key = np.take_along_axis(key[:, i] * axes + axis[:, j], best, 1)
        bits, turn = bits - (axes.bit_length() - 1), turn + 1
    return key


def _cells(vectors: DataFrame, bands: dict[int, tuple[int, float]], asks: bool, tables: int, probes: int) -> DataFrame:
    """(cell, asks, home, vec_id, vec, buckets): the cells a vector belongs to, with its bucket keys there.

    ``bands`` has the number of vectors and the longest of every band of lengths.
    An indexed vector has one bucket per table, in its own band; a query looks
    into several in every band; ``home`` marks the cell with the nearest one.
    """
    def run(batch):
        x, band = _matrix(batch.column("vec")), batch.column("band").to_numpy()
        row, cell, home, buckets = [], [], [], []
        for b, (own, (rows, longest)) in enumerate(bands.items()):
            at = np.arange(len(x)) if asks else np.flatnonzero(band == own)
            if not len(at):
                continue
            unit = _unit(x[at] / np.sqrt((x[at] ** 2).sum(1, keepdims=True)), 1.0) if asks else _unit(x[at], longest)
            bits = _key_bits(rows)
            shift = bits - min(bits, max(round(np.log2(rows / CELL_ROWS)), 0))
            looks = int(np.ceil(probes * 1.25 ** max(bits - 10, 0))) if asks else 1
            for t in range(tables):
                near = _nearest_buckets(unit, t, bits, looks)
                for i, nearest_cell, keys in zip(at, near[:, 0] >> shift, np.sort(near, axis=1)):
                    cells, first = np.unique(keys >> shift, return_index=True)
                    home += (cells == nearest_cell).tolist()
                    row += [i] * len(cells)
                    cell.append(cells + ((b * tables + t) << 40))
                    buckets += [part.tobytes() for part in np.split(keys, first[1:])]
        return {"cell": np.concatenate(cell) if cell else [], "asks": [asks] * len(row), "home": home, "vec_id": batch.column("vec_id").take(pa.array(row, pa.int64())),
                "vec": batch.column("vec").take(pa.array(row, pa.int64())), "buckets": buckets}

    return map_slices(vectors, run, "cell long, asks boolean, home boolean, vec_id long, vec binary, buckets binary", "vec", 100_000)


def _matrix(column: pa.Array) -> np.ndarray:
    """Double-precision rows of a column of packed vectors."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(np.float64)


def _compare(group: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of each query in a cell, among those in its buckets that score its floor or more."""
    asks = group.column("asks").to_numpy()
    out = ([], [], [])
    if asks.any() and not asks.all():
        rows, queries = group.filter(pa.array(~asks)), group.filter(pa.array(asks))
        bucket = np.frombuffer(b"".join(rows.column("buckets").to_pylist()), np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, x, ids = bucket[order], _matrix(rows.column("vec"))[order], rows.column("vec_id").to_numpy()[order]
        for query, vec, looks, floor in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vec")),
                                            queries.column("buckets").to_pylist(), queries.column("floor").to_pylist()):
            looks = np.frombuffer(looks, np.int64)
            start, end = np.searchsorted(bucket, looks, "left"), np.searchsorted(bucket, looks, "right")
            size = end - start
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            score = (x[at] * vec).sum(1)
            near = np.flatnonzero(score >= max(floor, np.partition(score, -k)[-k] if len(at) > k else floor))
            at, score = at[near], score[near]
            best = np.lexsort((ids[at], -score))[:k]
            out[0].append(np.full(len(best), query))
            out[1].append(ids[at][best])
            out[2].append(score[best])
    column = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.zeros(0), kind)
    return pa.table({"lead": column(out[0], pa.int64()), "vec_id": column(out[1], pa.int64()), "score": column(out[2], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` nearest rows found for each query row, nearest first.

    ``vectors`` has vec_id (repeated ids count once) and embedding (array of
    float).  Null or zero vectors and those with null or non-finite components
    take no part, nor do vectors of another length than most.  A query never
    finds itself.  With few vectors a query looks into every bucket, so the
    result is exact.

    Equal vectors are searched for once, and of each only the first ``k + 1``
    ids are indexed, since no result can hold more of them.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    rows = (vectors.select("vec_id", is_query.alias("asks"), F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & sound).withColumn("norm", norm).where("norm > 0").dropDuplicates(["vec_id"])
            .withColumn("band", F.round(F.log("norm") / float(np.log(LENGTH_STEP))).cast("int")))

    def pack(batch):
        values = batch.column("embedding").to_pylist()
        return {c: batch.column(c) for c in ("vec_id", "asks", "norm", "band")} | {
            "width": [len(v) for v in values], "vec": [np.array(v, np.float32).tobytes() for v in values]}

    rows = cut_lineage(map_slices(rows, pack, "vec_id long, asks boolean, norm double, band int, width int, vec binary"))
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.col("width") == width.width)
    copy = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    indexed = cut_lineage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1))
    # The lengths of float vectors span fewer than 500 bands.
    bands = {r.band: (r.n, r.longest) for r in indexed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest")).collect()}
    leads = rows.where("asks").groupBy("vec", "band").agg(F.min("vec_id").alias("vec_id"))
    both = cut_lineage(_cells(indexed, bands, False, tables, 1).unionByName(_cells(leads, bands, True, tables, probes)))

    blocks = lambda rows: F.greatest(F.ceil(F.count_if(rows) / BLOCK_ROWS), F.lit(1)).cast("int")
    crowded = cut_lineage(both.groupBy("cell").agg(blocks(~F.col("asks")).alias("row_blocks"), blocks(F.col("asks")).alias("ask_blocks"))
                          .where("row_blocks > 1 or ask_blocks > 1"))
    # In a crowded cell every block of queries meets every block of rows, each pair in a group of its own.
    one = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.coalesce(n, F.lit(1))).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1)
    deal = lambda n, whole: F.explode(F.when(whole, every(F.col(n))).otherwise(one(F.col(n))))
    order = [F.desc("score"), "vec_id"]

    def best(found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lead").orderBy(*order))
        return found.groupBy("lead", "vec_id").agg(F.max("score").alias("score")).withColumn("place", place).where(F.col("place") <= k + 1)

    def search(asked: DataFrame) -> DataFrame:
        met = both.where("not asks").withColumn("floor", F.lit(0.0)).unionByName(asked)
        dealt = (met.join(crowded, "cell", "left").withColumn("row_block", deal("row_blocks", F.col("asks")))
                 .withColumn("ask_block", deal("ask_blocks", ~F.col("asks"))).drop("row_blocks", "ask_blocks", "home"))
        return dealt.groupBy("cell", "row_block", "ask_block").applyInArrow(
            lambda group: _compare(group, k + 1), "lead long, vec_id long, score double")

    # What the nearest cells hold sets a floor for each query, so the other cells only return rows that can still count.
    lowest = F.lit(float("-inf"))
    near = cut_lineage(best(search(both.where("asks and home").withColumn("floor", lowest))))
    floors = near.where(F.col("place") == k + 1).select(F.col("lead").alias("vec_id"), F.col("score").alias("floor"))
    rest = search(both.where("asks and not home").join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", lowest)))
    found = best(near.drop("place").unionByName(rest))

    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vec").join(leads.select("vec", F.col("vec_id").alias("lead")), "vec")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (asked.select("query_id", "lead").join(found, "lead").where("query_id <> vec_id").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
