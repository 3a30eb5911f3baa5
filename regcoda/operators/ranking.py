"""Positions and quantiles in an order without gathering a large group into one task.

``Window.orderBy`` with no partition key moves every row to a single task.
Here the rows are sorted with a range-partitioned ``orderBy``; each sorted
partition numbers its rows locally, and one small table of per-partition
counts turns local numbers into global positions.  The sorted, numbered table
is stored first, because range bounds come from sampling and a recomputation
could otherwise draw different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcoda.session import cut_lineage


def ordered_position(df: DataFrame, order: list[Column], name: str = "rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (the order must be total).

    With ``partition_by``, positions restart at 1 in each group: rows are placed
    in one global order (group keys first), and each group's first position,
    from one small aggregate per group, is subtracted.
    """
    keys = list(partition_by)
    tagged = (
        df.orderBy(*[F.asc(k) for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    # One row per partition: its size and first id, and the rows in all earlier partitions.
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = (
        tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_off", "_first")
    )
    if not keys:
        return out
    start = out.groupBy(*keys).agg(F.min(name).alias("_start"))
    return out.join(start, keys).withColumn(name, F.col(name) - F.col("_start") + 1).drop("_start")


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group: ``q0, q1, ...`` = quantiles of ``value`` by linear interpolation between order
    statistics at position p*(k-1), 0-based (k = rows of the group).

    Equal values are counted first, so a group is held as its distinct values.
    """
    counts = values.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    q = F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs]), F.col("_k"))
    return counts.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(len(probs))])
