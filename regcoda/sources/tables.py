"""Explicit schemas and readers for the registry tables.

Nothing is inferred: every table is read with the schema declared here, so a
drifting file fails loudly instead of silently changing types.  Parquet scans
keep predicate pushdown and column pruning; callers select only the columns
they need and Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "registry_vars": _struct(
        ("var_id", _L), ("variable_name", _S), ("source_document", _S), ("source_category", _S),
        ("mas_function", _S), ("actor", _S), ("actor_type", _S), ("valuation_type", _S),
        ("data_access", _S), ("domain", _S), ("subject_area", _S), ("n_elements", _L),
        ("coding_source", _S), ("coded_at", _TS), ("loaded_at", _TS), ("notes", _S),
    ),
    "var_points": _struct(("var_id", _L), ("tp_code", _S), ("link_pos", _I)),
    "transaction_points": _struct(
        ("tp_code", _S), ("tp_name", _S), ("mas_function", _S), ("erd_source", _S), ("description", _S),
    ),
    "code_lists": _struct(("list_name", _S), ("entry_key", _S), ("entry_value", _S), ("entry_seq", _I)),
    "feature_register": _struct(
        ("feature_id", _S), ("feature_name", _S), ("formula", _S), ("formula_source", _S),
        ("input_variables", _S), ("output_type", _S), ("mas_function", _S),
        ("source_agent_id", _L), ("target_agent_id", _L), ("jurisdiction_variant", _S),
        ("mnar_dependency", _S), ("value_region_a", _S), ("value_region_b", _S), ("value_region_c", _S),
    ),
    "agents": _struct(
        ("agent_id", _L), ("agent_name", _S), ("function", _S), ("actor_types", T.ArrayType(_S)),
        ("primary_valuation", _S), ("description", _S),
    ),
    "agent_edges": _struct(
        ("edge_id", _L), ("source_id", _L), ("target_id", _L), ("edge_type", _S), ("valuation_payload", _S),
        ("data_access", _S), ("risk_label", _S), ("description", _S), ("recorded_at", _TS),
    ),
    "var_agents": _struct(("var_id", _L), ("agent_id", _L)),
    "entity_elements": _struct(
        ("element_id", _L), ("stereotype", _S), ("subject_area", _S), ("entity_name", _S),
        ("element_name", _S), ("element_definition", _S), ("loaded_at", _TS),
    ),
    "traffic_segments": _struct(
        ("record_id", _L), ("year", _I), ("month", _I), ("carrier_code", _S), ("origin", _S),
        ("destination", _S), ("service_class", _S), ("departures", _L), ("seats", _L),
        ("passengers", _L), ("distance_km", _D), ("filed_at", _TS),
    ),
    "source_texts": _struct(("doc_id", _L), ("path", _S), ("title", _S), ("body", _S)),
    "account_entries": _struct(
        ("entry_id", _L), ("party_code", _S), ("year", _I), ("month", _I), ("item", _S), ("amount", _L),
        ("replaces_id", _L), ("posted_at", _TS),
    ),
    "tickets": _struct(
        ("ticket_id", _L), ("seller_code", _S), ("origin", _S), ("destination", _S), ("fare", _L),
        ("sectors", T.ArrayType(_struct(("carrier_code", _S), ("origin", _S), ("destination", _S),
                                        ("distance_km", _L), ("factor", _D)))),
        ("sold_at", _TS),
    ),
    "flight_reports": _struct(
        ("report_id", _L), ("flight_id", _L), ("carrier_code", _S), ("origin", _S), ("destination", _S),
        ("jurisdiction", _S), ("distance_km", _L), ("passengers", _L), ("target_start_at", _TS),
        ("off_block_at", _TS), ("due_at", _TS), ("arrived_at", _TS), ("reported_at", _TS),
    ),
    "agent_instances": _struct(
        ("instance_id", _L), ("agent_id", _L), ("carrier_code", _S),
        ("attributes", T.ArrayType(_struct(("name", _S), ("value", _S)))), ("recorded_at", _TS),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def table_state(spark: SparkSession, base: str, name: str) -> str:
    """Text that changes whenever a file of the table is added, removed or rewritten; no contents are read."""
    files = spark.read.format("binaryFile").load(table_path(base, name))
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(digest)).first()))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
