"""Mix sources to target weights, with DataFrame functions only.

Documents get a pseudo-random key.  Key ranges are summed per source, a running
sum over the ranges gives every document the number of words before it, and the
source is cut exactly at its budget.  A source whose budget exceeds its size is
repeated in whole epochs before the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regcoda.llm.common import WORD_PATTERN, table
from regcoda.session import cut_lineage

#: Weights that the sources take in turn, in code-point order.
WEIGHTS = [5, 2, 1]
#: A source is repeated this many times at most.
MAX_EPOCHS = 3
#: Documents in one key range.
RANGE_ROWS = 2_000


def source_targets(sources: DataFrame, weights: list[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, ...): the words that each source should give.

    The targets share the size of all sources by weight.  None exceeds
    ``max_epochs`` times its source's size; what is over goes to the others by
    weight.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.lit(max_epochs) * F.col("source_size")
    df = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    df = df.withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
    # Sources reach their caps in the order of ratio; the level is the words per weight that the rest get.
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(from_here)
    df = df.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    df = df.withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double"))))
    return df.drop("weight", "cap", "ratio", "level")


def mix(docs: DataFrame, size: Column | None = None, weights: list[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        range_rows: int = RANGE_ROWS) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) of every document.

    ``size`` defaults to the number of words (null text: 0).  The document that
    crosses its source's budget is taken up to the budget, so each source gives
    its target rounded to a whole word.  Documents without words take no part
    (taken = 0).  The result depends on ids, sources and sizes only.
    """
    if size is None:
        size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD_PATTERN)), F.lit(0))
    keyed = cut_lineage(docs.select("doc_id", "source", size.cast("long").alias("size"),
                                    F.xxhash64(F.col("doc_id"), F.lit("mix")).alias("key")))
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sources, weights, max_epochs)
    ranges = F.ceil(F.col("rows") / range_rows)
    part = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges)
    same = keyed["source"].eqNullSafe(targets["source"])
    placed = keyed.join(targets, same).drop(targets["source"]).withColumn("part", part)

    sums = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("in_source"), F.col("part").alias("in_part"),
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("source", "part").orderBy("key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = placed.withColumn("before", before).join(
        sums, placed["source"].eqNullSafe(sums["in_source"]) & (placed["part"] == sums["in_part"]))

    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("offset") - F.col("before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents of the mix: one row per epoch, the last one cut where the budget ends.

    Rows that share a doc_id are taken alike; rows without one are left out.
    """
    part = (mixture.where("taken > 0").groupBy("doc_id").agg(F.max(F.struct("taken", "size")).alias("most"))
            .select("doc_id", "most.size", "most.taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(part, "doc_id").withColumn("epoch", F.explode(copies))
    rows = rows.withColumn("words", F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int"))
    # A cut after n words keeps the white space between them.
    pieces = F.regexp_extract_all("doc.text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.array_join(F.slice(pieces, 1, F.col("words")), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with the default weights."""
    return mix(table(spark, data_dir, "documents"))
