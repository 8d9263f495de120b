"""Raw tables that take each load whole: all six tables get its rows at once, or none does."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .landing import to_raw_rows
from .raw import ENTITIES


class WholeLoads:
    """Loads in folders of their own under ``<root>/loads``, on top of given raw tables.

    The rows of all tables are written by one Spark job into one folder. The job's success mark is
    what makes a load readable, so one that broke off halfway is never seen, and the next load does
    not touch it. A store opened on a folder that an earlier one used reads its loads.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/loads"
        self.base = base

    def _complete(self) -> list[str]:
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        storage = marks.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getParent().toString() for f in storage.globStatus(marks) or []]

    def tables(self) -> dict[str, DataFrame]:
        """The raw tables with the rows of every complete load."""
        loads = self._complete()
        if not loads:
            return dict(self.base)
        records = self.spark.read.parquet(*loads)
        tables = {}
        for e in ENTITIES:
            fields = self.base[e.table].schema.fields
            added = to_raw_rows(records, e)
            tables[e.table] = self.base[e.table].unionByName(
                added.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in added.columns
                               else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))
        return tables

    def append(self, records: DataFrame) -> DataFrame:
        """Stores envelope rows of any entities as one load; returns them as stored."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        records.write.parquet(path)
        return self.spark.read.parquet(path)
