"""Streaming event export: deliver new export events at least once.

A stored table carries the events that still wait for a delivery. Each micro-batch adds its new
events to it, sends them in requests of at most 2,000, appends the receipts to the delivery log and
stores what is left. Delivered events are not read again: whether a new event was delivered before
is looked up in the log, among receipts of the same event times. A replayed micro-batch starts from
the table before it, so it may resend events, but the ledger keeps exactly one row per insert_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import EXPORT_BATCH_LIMIT
from ..operators import export as X
from ..sources.receipts import ReceiptLog
from .tables import VersionedTable


def start_event_sync(spark: SparkSession, export_source: str, export_schema, ledger: DataFrame,
                     transport: X.Transport, state_root: str, checkpoint: str,
                     start_at: str, batch_size: int = EXPORT_BATCH_LIMIT,
                     max_files_per_trigger: int = 1, clock=None, compact_every: int = 200):
    """Starts the sync over export-event files (parquet with properties) until consumed.

    Returns the query and the delivery log. The log is compacted every ``compact_every``
    micro-batches.
    """
    log = ReceiptLog(spark, f"{state_root}/ledger", X.read_ledger(ledger))
    waiting = VersionedTable(spark, f"{state_root}/waiting",
                             X.due_events(spark.createDataFrame([], export_schema), start_at))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            log.compact(batch_id)
        new = X.due_events(batch, start_at)
        first, last = new.agg(F.date_trunc("second", F.min("event_time")), F.max("event_time")).first()
        if first is not None:
            new = X.undelivered(new, log.ledger(batch_id, F.col("event_time").between(first, last)))
        pending = waiting.read_before(batch_id).unionByName(new).dropDuplicates(["insert_id"])
        receipts = log.write(batch_id, X.ledger_rows(
            X.deliver_events(pending, transport, batch_size=batch_size, clock=clock)))
        waiting.write(batch_id, X.undelivered(pending, receipts))

    stream = (spark.readStream.schema(export_schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(export_source))
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return query, log


def ledger_status(log: ReceiptLog) -> DataFrame:
    return log.ledger().select("insert_id", "sync_status").where(F.col("insert_id").isNotNull())
