"""Erasing one customer's personal data from everything stored."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.landing import parse_line
from ..sources.raw import ENTITIES
from . import history
from .warehouse import Warehouse

HISTORIES = ("snapshot_customers", "snapshot_transactions")


def _is_json_of(text: Column, customer_id: str) -> Column:
    return F.try_variant_get(text, "$.customer_id", "string") == customer_id


def personal_rows(customer_id: str) -> dict[str, Column]:
    """Per stored table, which rows are about the customer. IDs are compared exactly.

    A landed line counts as well if it only names the ID in quotes: it may be cut off or faulty and
    still hold the customer's data.
    """
    raw = _is_json_of(F.try_parse_json("payload"), customer_id)
    line = F.col("line")
    return {**{e.table: raw for e in ENTITIES},
            "landing_lines": line.contains(f'"{customer_id}"') | _is_json_of(parse_line(line), customer_id),
            "sync_log": F.col("distinct_id") == customer_id,
            **{name: F.col("customer_id") == customer_id for name in HISTORIES}}


def erase(tables: dict[str, DataFrame], customer_id: str, out_dir: str) -> DataFrame:
    """Writes every table to ``<out_dir>/<table>.parquet`` without the customer's rows.

    Returns the rows erased from and left in each table, counted while it is written. No row of the
    customer is stored on the way, in no intermediate table either. Other rows stay as they are.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    about = personal_rows(customer_id)

    def write(name: str):
        seen = Observation()
        erased = F.coalesce(about[name], F.lit(False))
        (tables[name].withColumn("_erased", erased)
         .observe(seen, F.count_if("_erased").alias("erased"), F.count_if(~F.col("_erased")).alias("left"))
         .where(~F.col("_erased")).drop("_erased")
         .write.parquet(f"{out_dir}/{name}.parquet"))
        return name, seen.get["erased"], seen.get["left"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(write, tables))
    return spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_remaining bigint")


def erase_customer(spark: SparkSession, root: str, out_dir: str | None = None, customer_id: str = "C00001",
                   histories: dict[str, DataFrame] | None = None) -> DataFrame:
    """Erases a customer from the raw tables, the landed lines, the delivery ledger and both histories.

    The new tables form a folder that all jobs can read in place of ``root``. Jobs never delete what
    they were given: drop the old folder once the new one is in use. Without stored ``histories``
    those of the daily runs are built from the raw tables, so erased rows of them are counted too.
    """
    w = Warehouse(spark, root)
    histories = histories or {"snapshot_customers": history.customer_history(w),
                              "snapshot_transactions": history.transaction_history(w)}
    stored = {**w.raws, **{t: w.tables.read(t) for t in ("landing_lines", "sync_log")}, **histories}
    return erase(stored, customer_id, out_dir or new_work_dir(spark, "erase_customer"))
