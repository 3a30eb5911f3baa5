"""Incremental registry upserts: merge raw batches into a persistent clean registry.

State per key is "the winning raw version so far".  Because the winner is a
max under a total order, merging is associative, commutative and idempotent:
late-arriving older versions never overwrite newer ones and replaying a batch
changes nothing.  Each merge commits a new version of a state table
(``VersionedTable``); a batch whose version is already committed is skipped,
so resuming after a stop never double-applies a batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcoda.operators import registry as reg
from regcoda.sources.tables import SCHEMAS
from regcoda.streaming.versioned import VersionedTable

log = logging.getLogger(__name__)

_RAW_REG = SCHEMAS["registry_vars"]
_REG_STATE_SCHEMA = T.StructType([_RAW_REG[c] for c in reg.RAW_COLUMNS])
_CLEAN_SCHEMA = T.StructType([
    T.StructField("var_id", T.LongType()), T.StructField("variable_name", T.StringType()),
    T.StructField("source_document", T.StringType()), T.StructField("mas_function", T.StringType()),
    T.StructField("actor_type", T.StringType()), T.StructField("val_primary", T.StringType()),
    T.StructField("access", T.StringType()), T.StructField("domain", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
_QUAR_SCHEMA = T.StructType(list(_REG_STATE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
# Greatest loaded_at of every batch but the last, in microseconds.
_RUN_SCHEMA = T.StructType([T.StructField("cuts", T.ArrayType(T.LongType()))])


class RegistryStore:
    """Persistent registry: version state, clean target and quarantine under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = VersionedTable(spark, f"{root}/state", _REG_STATE_SCHEMA)
        self.target = VersionedTable(spark, f"{root}/registry", _CLEAN_SCHEMA)
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", _QUAR_SCHEMA)

    def merge(self, batch_raw: DataFrame, version: int) -> bool:
        """Merge one batch of raw rows as ``version``; False when that version was already applied."""
        if version <= self.state.latest_version():
            return False
        batch = batch_raw.select(*reg.RAW_COLUMNS)
        merged = reg.latest_raw(self.state.current().unionByName(batch))
        bad = batch.withColumn("_acc", F.upper(F.trim("data_access"))).filter(
            ~F.coalesce(F.col("_acc").isin("OBSERVED", "PARTIAL", "MNAR"), F.lit(False))
        ).drop("_acc").withColumn("reason", F.lit("invalid access"))
        # Quarantine and target are written before the state: if a stop hits in between,
        # the replay finds the state version missing and rewrites all three.
        self.quarantine.commit(bad, version)
        clean = reg.normalise_versions(merged).filter("valid").select(*reg.CLEAN_COLUMNS)
        self.target.commit(clean, version)
        self.state.commit(merged, version)
        return True


def registry_upsert_batches(spark: SparkSession, raw: DataFrame, root: str, n_batches: int = 4) -> DataFrame:
    """Merge all raw rows in batches by loaded_at order and return the target.

    Every run merges into a store of its own, so rows that have left the raw
    table leave no trace.  A run's batch limits are listed before its first
    merge; after a stop, the next run goes on with them in the same store.
    ``root`` must belong to one state of the raw table.
    """
    runs = VersionedTable(spark, f"{root}/runs", _RUN_SCHEMA)
    run = runs.latest_version()
    store = RegistryStore(spark, f"{root}/run-{run}")
    cuts = runs.current().first().cuts if run else []
    if run == 0 or store.state.latest_version() > len(cuts):
        secs = raw.select(F.unix_micros("loaded_at").alias("t"))
        found = secs.approxQuantile("t", [i / n_batches for i in range(1, n_batches)], 0.001)
        cuts, run = sorted(set(int(c) for c in found)), run + 1
        runs.commit(spark.createDataFrame([(cuts,)], _RUN_SCHEMA), run)
        store = RegistryStore(spark, f"{root}/run-{run}")
    at = lambda micros: F.timestamp_micros(F.lit(micros))
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > at(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= at(hi))
        if lo is None:
            cond = cond | F.col("loaded_at").isNull()
        store.merge(raw.filter(cond), i + 1)
    return store.target.current()
