"""Trie of the conversations' shared beginnings, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, so
a model that keeps what it has computed for a node saves the rest.  Subtree
totals come from parallel tree contraction.  Each round first rakes: leaves hand
their totals to their parents.  Then it compresses: of the nodes with a single
child, some go whose neighbours stay, and their weight moves to the edge.  When
only the root is left, the rounds are undone in reverse, and every node that was
taken out gets its total from the child it had.  The number of rounds grows with
the logarithm of the depth and of the number of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcoda.operators.ranking import ordered_position
from regcoda.session import cut_lineage

#: Turns of one conversation whose hashes are combined in one window.
BLOCK_TURNS = 1_000


def placed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text and ``depth``: the position of each turn in its conversation, from 1 on.

    Turns without a number come first; ties go by role, then text.  A null role
    or text is empty.  Turns without a conv_id are left out.
    """
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", empty("role"), empty("text"))
    return ordered_position(rows, [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "depth", ["conv_id"]).drop("turn")


def _prefix_hashes(placed: DataFrame) -> DataFrame:
    """conv_id, depth, bytes of the text, and 128 bits each for the turns up to here (a, b) and before (up_a, up_b).

    Each turn's hashes depend on its position, so their exclusive or identifies
    the sequence.  A long conversation is combined in blocks, and every block
    starts from what the earlier ones gave.
    """
    xor = lambda x, y: F.col(x).bitwiseXOR(F.coalesce(F.col(y), F.lit(0)))
    rows = placed.select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("x"), F.xxhash64(F.lit(2), "depth", "role", "text").alias("y"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    earlier = (rows.join(rows.where("block > 0").select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id", "block")
               .agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
               .select("conv_id", (F.col("block") + 1).alias("block"), F.bit_xor("x").over(so_far).alias("old_a"), F.bit_xor("y").over(so_far).alias("old_b")))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    rows = rows.withColumns({"in_a": F.bit_xor("x").over(inside), "in_b": F.bit_xor("y").over(inside)}).join(earlier, ["conv_id", "block"], "left")
    return (rows.withColumns({"a": xor("in_a", "old_a"), "b": xor("in_b", "old_b")})
            .select("conv_id", "depth", "bytes", "a", "b", xor("a", "x").alias("up_a"), xor("b", "y").alias("up_b")))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that share (a, b), ascending, in decimal, joined by commas.

    A digest runs over one string in order, so the ids of a node pass through
    one task, sorted, with one batch of them in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        row = lambda: pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            a, b, ids = batch.column("a").to_pylist(), batch.column("b").to_pylist(), pc.cast(batch.column("conv_id"), pa.string()).to_pylist()
            done, start = ([], [], []), 0
            for i in range(1, len(ids) + 1):
                if i < len(ids) and a[i] == a[start] and b[i] == b[start]:
                    continue
                if key != (a[start], b[start]):
                    if key is not None:
                        for column, value in zip(done, (*key, digest.hexdigest())):
                            column.append(value)
                    key, digest = (a[start], b[start]), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(ids[start:i]).encode())
                start = i
            yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.int64()), pa.array(done[1], pa.int64()), pa.array(done[2], pa.string())], ["a", "b", "ends_sha256"])
        if key is not None:
            yield row()

    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(run, "a long, b long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, weights: list[str]) -> DataFrame:
    """conv_id, depth and the total of each weight over the subtree of every node.

    ``nodes`` has conv_id, depth, up_conv, up_depth (its parent; null for a
    root), kids (number of children) and the weights.  Depths grow along every
    path.  Totals have the names of the weights.
    """
    key, up = ["conv_id", "depth"], ["up_conv", "up_depth"]
    alive = cut_lineage(nodes.select(*key, *up, F.col("kids").cast("long").alias("kids"), *[F.col(w).cast("long").alias(w) for w in weights],
                                     *[F.lit(0).cast("long").alias(f"edge_{w}") for w in weights]))
    bits = (alive.agg(F.max("depth")).first()[0] or 1).bit_length()
    rounds, leaf = [alive], (F.col("kids") == 0) & F.col("up_depth").isNotNull()
    while not alive.where("up_depth is not null").isEmpty():
        # Rake: a leaf counts for its parent, any other node for itself.
        own = lambda c: F.when(~leaf, F.col(c))
        raked = cut_lineage(alive.groupBy(*[F.when(leaf, F.col(u)).otherwise(F.col(k)).alias(k) for k, u in zip(key, up)]).agg(
            *[F.max(own(u)).alias(u) for u in up], F.sum(F.when(leaf, -1).otherwise(F.col("kids"))).alias("kids"),
            *[F.sum(F.col(w) + F.when(leaf, F.col(f"edge_{w}")).otherwise(0)).alias(w) for w in weights],
            *[F.sum(F.coalesce(own(f"edge_{w}"), F.lit(0))).alias(f"edge_{w}") for w in weights]))
        # Compress: the depth's bits, taken in turn, choose nodes of which no two are neighbours.
        bit = lambda c: F.shiftright(c, (len(rounds) - 1) % bits).bitwiseAND(F.lit(1))
        goes = F.coalesce((F.col("kids") == 1) & (bit("depth") == 1) & (bit("up_depth") == 0), F.lit(False))
        gone = raked.where(goes).select(
            F.col("conv_id").alias("gone_conv"), F.col("depth").alias("gone_depth"), *[F.col(u).alias(f"next_{u}") for u in up],
            *[F.col(w).alias(f"gone_{w}") for w in weights], *[F.col(f"edge_{w}").alias(f"gone_edge_{w}") for w in weights])
        joined = raked.where(~goes).join(gone, (F.col("up_conv") == F.col("gone_conv")) & (F.col("up_depth") == F.col("gone_depth")), "left")
        moved = F.col("gone_depth").isNotNull()
        alive = cut_lineage(joined.select(
            *key, *[F.when(moved, F.col(f"next_{u}")).otherwise(F.col(u)).alias(u) for u in up], "kids", *weights,
            *[(F.col(f"edge_{w}") + F.when(moved, F.col(f"gone_{w}") + F.col(f"gone_edge_{w}")).otherwise(0)).alias(f"edge_{w}") for w in weights],
            "gone_conv", "gone_depth", *[(F.col(f"gone_{w}") + F.col(f"edge_{w}")).alias(f"below_{w}") for w in weights]))
        rounds.append(alive)

    known = alive.select(*key, *weights)
    for alive in reversed(rounds):
        if alive is not rounds[-1]:
            known = known.unionByName(alive.where(leaf).select(*key, *weights))
        if alive is not rounds[0]:
            # A node that was taken out has what was below it then, and its child's total.
            below = alive.where("gone_depth is not null").drop(*weights).join(known, key)
            known = cut_lineage(known.unionByName(below.select(
                F.col("gone_conv").alias("conv_id"), F.col("gone_depth").alias("depth"), *[(F.col(f"below_{w}") + F.col(w)).alias(w) for w in weights])))
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation: the first ``depth`` turns, each a role and a text.

    conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (over
    the subtree: members but one, times the bytes of the last text) and
    ends_sha256 (digest of the members that end here).  The root has depth 0 and
    all conversations.  ``turns`` has conv_id, turn, role and text, read as
    ``placed_turns`` says; ``conversations`` may name more conv_ids, which have
    no turns.  Without any conversation there is no node.
    """
    rows = cut_lineage(_prefix_hashes(placed_turns(turns)))
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    nothing = F.lit(0).cast("long")
    starts = ids.select("conv_id", *[nothing.alias(c) for c in ("depth", "bytes", "a", "b")], *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")])
    rows = rows.unionByName(starts)

    last = rows.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    digests = _id_digests(rows.join(last, ["conv_id", "depth"]).select("a", "b", "conv_id"))
    nodes = cut_lineage(rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("depth", "bytes", "up_a", "up_b")], F.count(F.lit(1)).alias("n_convs")))
    children = nodes.where("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = cut_lineage(
        nodes.join(children, ["a", "b"], "left").join(digests, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", nothing).alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

    tree = nodes.select("conv_id", "depth", F.col("parent_conv_id").alias("up_conv"), F.when(F.col("depth") > 0, F.col("depth") - 1).alias("up_depth"),
                        F.col("n_children").alias("kids"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens")
    return nodes.drop("saved_tokens").join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
