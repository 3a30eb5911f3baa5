"""Versioned tables: every commit is a folder of its own, and a list names the finished ones.

A version counts once its write has finished and its number is in the list, so
a stopped write leaves nothing visible and is simply written again.  The
current state is the greatest version in the list, also when it is empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def latest_version(self) -> int:
        """Greatest committed version, 0 before the first."""
        try:
            commits = self.spark.read.schema("version long").parquet(f"{self.path}/commits")
        except AnalysisException:
            return 0
        return commits.agg(F.max("version")).first()[0] or 0

    def current(self) -> DataFrame:
        v = self.latest_version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version-{v}")

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version``; returns False (and writes nothing) if it is already committed."""
        if version <= self.latest_version():
            return False
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out.write.mode("overwrite").parquet(f"{self.path}/version-{version}")
        self.spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{self.path}/commits")
        return True
