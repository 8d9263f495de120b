"""Versioned state tables written once per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """State of a stream, one folder per micro-batch: ``<root>/v=<batch>``.

    ``write(batch, df)`` overwrites that batch's folder and then records the
    batch in a small commit log, so a state is only visible once complete and
    a replay of the same micro-batch rewrites the same state.
    ``read_before(batch)`` is the state a micro-batch starts from; the base
    state is given at construction.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.schema = base.schema

    def path(self, batch: int) -> str:
        return f"{self.root}/v={batch:012d}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch long").parquet(f"{self.root}/_commits")
        except Exception:
            return None

    def last_before(self, batch: int | None) -> int | None:
        """The last stored version below ``batch``, or the last of all; null if there is none."""
        commits = self._commits()
        if commits is None:
            return None
        if batch is not None:
            commits = commits.where(F.col("batch") < batch)
        return commits.agg(F.max("batch")).first()[0]

    def at(self, version: int | None) -> DataFrame:
        """The state stored as that version; the base state for null."""
        if version is None:
            return self.base
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def read_before(self, batch: int) -> DataFrame:
        return self.at(self.last_before(batch))

    def latest(self) -> DataFrame:
        return self.at(self.last_before(None))

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(batch))
        self.spark.createDataFrame([(batch,)], "batch long").write.mode("append").parquet(
            f"{self.root}/_commits")
        return self.at(batch)
