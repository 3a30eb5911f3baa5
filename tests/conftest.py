"""Shared fixtures: a local Spark session and the test data folders.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from regcoda.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]").appName("regcoda-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ck)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def data(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Close(float):
    """A float that equals others within a relative difference of 1e-9."""

    def __eq__(self, other):
        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    __hash__ = float.__hash__


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return "nan" if math.isnan(v) else Close(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    exact = lambda t: [x for x in t if not isinstance(x, Close)]
    order = lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    # Exact values sort first, so nearly equal floats don't change the order of rows that differ elsewhere.
    return sorted(out, key=lambda t: (order(exact(t)), order([float(f"{x:.6g}") for x in t if isinstance(x, Close)])))


def spark_rows(df, columns):
    return norm_rows([tuple(r[c] for c in columns) for r in df.collect()])


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    return norm_rows([tuple(r[names.index(c)] for c in columns) for r in rows])
