"""Registry cleaning, rule-based entity coding and registry merge.

Version choice is expressed as ``max(struct(order keys..., payload...))`` per
key: a hash-partitioned aggregate with a map-side partial step, so repeated
rows and re-coded versions collapse before the shuffle and the result is the
same for any row order or partitioning (the struct carries every column, so
the order is total).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcoda.functions.cols import collapse_spaces, is_valid_access, norm_upper, primary_label

CLEAN_COLUMNS = [
    "var_id", "variable_name", "source_document", "mas_function", "actor_type",
    "val_primary", "access", "domain", "loaded_at",
]

# Payload columns carried with a version (after the ordering keys): every raw column that a clean
# row or a downstream job uses.  Versions that agree on all of them are interchangeable, so they
# also complete the tie-break; wide columns nobody reads (notes, subject_area, ...) are never
# scanned or shuffled.
_PAYLOAD = [
    "variable_name", "source_document", "mas_function", "actor", "actor_type",
    "valuation_type", "data_access", "domain",
]


RAW_COLUMNS = ["var_id", "loaded_at", "coded_at", *_PAYLOAD]


def latest_raw(raw: DataFrame) -> DataFrame:
    """Winning raw row per var_id (same columns as the raw table, minus nothing needed later).

    Winner: greatest loaded_at, then greatest coded_at (null lowest), then the
    greatest normalised access text; the payload columns break remaining ties
    so the choice never depends on row order.  Being a max, it is associative and
    idempotent: the winner of (winners of A) and B equals the winner of A and B.
    """
    ordered = F.struct(
        F.col("loaded_at"), F.col("coded_at"), norm_upper("data_access").alias("_acc"),
        *[F.col(c) for c in _PAYLOAD],
    )
    return raw.groupBy("var_id").agg(F.max(ordered).alias("w")).select("var_id", "w.*").drop("_acc")


def choose_versions(raw: DataFrame) -> DataFrame:
    """Pick the winning version of every var_id and normalise it; adds ``access`` and ``valid``."""
    return normalise_versions(latest_raw(raw))


def normalise_versions(win: DataFrame) -> DataFrame:
    return win.select(
        "var_id",
        collapse_spaces("variable_name").alias("variable_name"),
        F.trim("source_document").alias("source_document"),
        F.trim("mas_function").alias("mas_function"),
        F.trim("actor").alias("actor"),
        F.trim("actor_type").alias("actor_type"),
        primary_label("valuation_type").alias("val_primary"),
        norm_upper("data_access").alias("access"),
        F.trim("domain").alias("domain"),
        "valuation_type", "data_access", "coded_at", "loaded_at",
        is_valid_access(norm_upper("data_access")).alias("valid"),
    )


def registry_clean(raw: DataFrame) -> DataFrame:
    """Clean registry: one row per var_id whose chosen version has a valid access status."""
    return choose_versions(raw).filter("valid").select(*CLEAN_COLUMNS)


def registry_quarantine(raw: DataFrame) -> DataFrame:
    """Chosen versions whose access status is not OBSERVED, PARTIAL or MNAR, with a reason."""
    return (
        choose_versions(raw).filter(~F.col("valid"))
        .withColumn("reason", F.concat(F.lit("invalid access: "), F.coalesce(F.col("data_access"), F.lit("<null>"))))
        .drop("valid")
    )


@dataclass
class CleanReport:
    n_read: int
    n_kept: int
    n_quarantined: int


# ---------------------------------------------------------------------------
# Rule-based coding of entity extracts


def latest_lookup(code_lists: DataFrame, list_name: str, key: str, value: str) -> DataFrame:
    """One row per key of a coding list; for repeated keys the greatest entry_seq wins."""
    return (
        code_lists.filter(F.col("list_name") == list_name)
        .groupBy(F.col("entry_key").alias(key))
        .agg(F.max(F.struct("entry_seq", "entry_value")).alias("e"))
        .select(key, F.col("e.entry_value").alias(value))
    )


def entity_coding(elements: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Code entities (ABIE rows) into registry-style variables by lookup with two-level defaults.

    Lookup lists are tiny dimension tables (bounded by the coding vocabulary)
    and are broadcast; the element side is aggregated once by (area, entity).
    """
    el = elements.select(
        "element_id", "subject_area", "entity_name", "element_name", norm_upper("stereotype").alias("s"),
    )
    per_pair = el.groupBy("subject_area", "entity_name").agg(
        F.min(F.when(F.col("s") == "ABIE", F.col("element_id"))).alias("first_abie"),
        F.count(F.when(F.col("s") == "BBIE", F.col("element_name"))).alias("n_elements"),
    ).filter(F.col("first_abie").isNotNull())

    area_fn = latest_lookup(code_lists, "area_function", "subject_area", "mas_function")
    coded = per_pair.join(F.broadcast(area_fn), "subject_area", "inner")
    for target, ent_list, fn_list, default in (
        ("actor_type", "entity_actor", "function_actor", "Carrier"),
        ("valuation_type", "entity_valuation", "function_valuation", "Unknown"),
        ("access", "entity_access", "function_access", "OBSERVED"),
    ):
        by_entity = latest_lookup(code_lists, ent_list, "entity_name", "_ent")
        by_fn = latest_lookup(code_lists, fn_list, "mas_function", "_fn")
        coded = (
            coded.join(F.broadcast(by_entity), "entity_name", "left")
            .join(F.broadcast(by_fn), "mas_function", "left")
            .withColumn(target, F.coalesce("_ent", "_fn", F.lit(default)))
            .drop("_ent", "_fn")
        )
    # One row per entity name: the (area, entity) pair with the smallest first ABIE element id.
    best = coded.groupBy("entity_name").agg(
        F.min(F.struct("first_abie", "subject_area", "mas_function", "actor_type", "valuation_type",
                       "access", "n_elements")).alias("b")
    )
    return best.select(
        F.col("entity_name").alias("variable_name"),
        "b.subject_area", "b.mas_function", "b.actor_type", "b.valuation_type", "b.access",
        F.col("b.n_elements").cast("long").alias("n_elements"),
    )


def registry_merge(clean: DataFrame, coded: DataFrame) -> DataFrame:
    """Full registry: every clean row plus coded entities whose name is not yet registered."""
    reg = clean.select(
        "variable_name", "mas_function", "actor_type", "val_primary", "access",
        F.lit(1).cast("long").alias("n_elements"), F.lit("registry").alias("origin"),
    )
    new = coded.join(clean.select("variable_name").distinct(), "variable_name", "left_anti").select(
        "variable_name", "mas_function", "actor_type", primary_label("valuation_type").alias("val_primary"),
        "access", "n_elements", F.lit("coded").alias("origin"),
    )
    return reg.unionByName(new)
