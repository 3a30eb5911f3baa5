"""Free-form governance reports checked by brute force on the table with odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from regcoda.operators import scoring
from regcoda.plans import governance
from regcoda.sources import SCHEMAS, read_table
from tests.conftest import data


def test_value_exchange_rank_levels_and_ranks(spark):
    base = data("odd")
    rows = governance.value_exchange_rank(spark, base).collect()
    edges = read_table(spark, base, "agent_edges").collect()
    # Latest version per ordered pair: greatest recorded_at, then greatest edge_id.
    latest = {}
    for e in edges:
        key = (e.source_id, e.target_id)
        if key not in latest or (e.recorded_at, e.edge_id) > (latest[key].recorded_at, latest[key].edge_id):
            latest[key] = e
    assert {(r.source_id, r.target_id) for r in rows} == set(latest)
    levels = Counter(r.risk_level for r in rows)
    for r in rows:
        e = latest[(r.source_id, r.target_id)]
        risk = (e.risk_label or "").strip() or "None"
        text = f"{e.description or ''} {risk}".lower()
        assert r.risk_level == (3 if "collusion" in text else 2 if "conflict" in text else 1)
        assert r.rank == 1 + sum(n for lvl, n in levels.items() if lvl > r.risk_level)


def test_node_instances_merge_records(spark):
    # Made-up records: a name twice in one record, null values, later records, a name called like a column.
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, 7, "AB", [("fuel", "a"), ("fuel", "b"), ("seat", "1"), ("seat", None)], at(1)), (2, 7, "ab ", [("seat", "2"), ("Fuel ", None), ("", "x"), (None, "y")], at(2)),
            (4, 7, "AB", [("tax", "later")], at(2)), (3, 7, "AB", [("tax", "earlier"), ("agent_id", "own")], at(2)), (3, 7, "AB", [("tax", "earlier")], at(2)),
            (5, 7, "CD", [], at(1)), (6, 8, "CD", None, at(1))]
    got = scoring.node_instances(spark.createDataFrame(rows, SCHEMAS["agent_instances"]))
    assert got.columns == ["agent_id", "carrier_code", "n_records", "agent_id_attribute", "fuel", "seat", "tax"]
    assert sorted(map(tuple, got.collect())) == [(7, "AB", 4, "own", "b", "2", "later"), (7, "CD", 1, None, None, None, None), (8, "CD", 1, None, None, None, None)]


def test_node_instances_of_a_whole_table(spark):
    base = data("odd")
    latest, records = {}, {}
    for r in read_table(spark, base, "agent_instances").collect():
        key = (r.agent_id, r.carrier_code.strip().upper())
        records.setdefault(key, set()).add(r.instance_id)
        for i, a in enumerate(r.attributes or []):
            if a and a.name and a.value is not None:
                place = (*key, a.name.strip().lower())
                latest[place] = max(latest.get(place, (dt.datetime.min,)), (r.recorded_at, r.instance_id, i, a.value))
    rows = [r.asDict() for r in governance.node_instances(spark, base).collect()]
    assert {(r["agent_id"], r["carrier_code"]): r["n_records"] for r in rows} == {k: len(v) for k, v in records.items()}
    assert {(r["agent_id"], r["carrier_code"], n): v for r in rows for n, v in list(r.items())[3:] if v is not None} == {k: v[3] for k, v in latest.items()}
