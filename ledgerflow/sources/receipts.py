"""The delivery ledger as a log: every round of requests adds its own receipts, reading resolves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..functions.ranking import latest_per_key
from ..streaming.tables import VersionedTable


class ReceiptLog:
    """Receipts by round of requests, ``<root>/receipts/n=<number>``, over a ledger to start from.

    Writing a round never touches earlier ones; writing it again replaces its own receipts. The
    ledger has one row for each ``insert_id``, that of the last round. ``compact`` stores the
    resolved ledger now and then, so that reading it stays cheap. ``base`` has the receipts' columns.
    A log opened on a folder that an earlier one used goes on from what it finds there.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.path = f"{root}/receipts"
        self.schema = base.schema
        self.resolved = VersionedTable(spark, f"{root}/resolved", base)
        base.limit(0).write.mode("overwrite").parquet(f"{self.path}/n=-1")  # the folder exists from now on

    def _requests(self) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema]).add("n", LongType())).parquet(self.path)

    def next_number(self) -> int:
        """The number after the last stored round's."""
        last = self._requests().agg(F.max("n")).first()[0]
        return 0 if last is None else last + 1

    def write(self, number: int, receipts: DataFrame) -> DataFrame:
        """Stores one round's receipts, and nothing else; returns them as stored.

        The receipts of each task count as soon as it ends, even if the job is stopped later.
        """
        path = f"{self.path}/n={number}"
        (receipts.select(*self.schema.names).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))
        return self.spark.read.schema(self.schema).parquet(path)

    def ledger(self, before: int | None = None, only: Column | None = None) -> DataFrame:
        """The ledger after all rounds, or after those numbered below ``before``.

        ``only`` narrows it by a condition that is the same for all receipts of an ``insert_id``,
        such as one on the event's time; it reaches the stored files.
        """
        version = self.resolved.last_before(None if before is None else before + 1)
        requests = self._requests().where(F.col("n") >= (0 if version is None else version))
        if before is not None:
            requests = requests.where(F.col("n") < before)
        start = self.resolved.at(version)
        if only is not None:
            start, requests = start.where(only), requests.where(only)
        rows = start.withColumn("n", F.lit(-1).cast("long")).unionByName(requests)
        order = [F.col("n").desc(), F.col("synced_at").desc_nulls_last(), F.col("sync_status").desc()]
        return latest_per_key(rows, ["insert_id"], order).drop("n")

    def compact(self, before: int) -> None:
        """Stores the ledger after the rounds numbered below ``before``; reading starts from it."""
        self.resolved.write(before, self.ledger(before))
