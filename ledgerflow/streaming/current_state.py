"""Streaming current state of transactions.

Each micro-batch merges its raw versions into the stored state with the same
ranking as staging (business time, then load order, then the smaller hash),
so a late, older version is accepted but never replaces a newer one, and the
result does not depend on where micro-batches begin and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.ranking import latest_per_key
from ..operators import staging as S
from ..sources.raw import TRANSACTIONS, raw_columns
from .tables import VersionedTable

STATE_COLUMNS = ("transaction_id", "status", "amount", "status_updated_at", "loaded_at",
                 "_rank_time", "dt", "batch_id", "raw_record_hash")
CURRENT_COLUMNS = ("transaction_id", "status", "amount", "status_updated_at", "loaded_at")
# Most times that one run rewrites the state, however many files it reads.
REWRITES = 6


def _versions(raw: DataFrame) -> DataFrame:
    return S.transaction_versions(raw).select(*STATE_COLUMNS)


def merge_state(state: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Next state: the preferred version per transaction over the old state and the batch."""
    both = state.unionByName(_versions(raw_batch))
    return latest_per_key(both, ["transaction_id"], S.transaction_order())


def empty_state(spark: SparkSession, raw_schema) -> DataFrame:
    return _versions(spark.createDataFrame([], raw_schema))


def start_current_state(spark: SparkSession, raw_source: str, state_root: str, checkpoint: str,
                        raw_schema, max_files_per_trigger: int | None = None):
    """Starts the stream over raw transaction files in ``raw_source`` (parquet, fixed schema).

    Runs until the available files are consumed (``availableNow``); returns
    the query and the state table. Each micro-batch rewrites the whole state, so by
    default it reads a ``REWRITES``-th of the folder's files: what a run writes then grows
    with the data and not with the number of files as well.
    """
    if max_files_per_trigger is None:
        files = len(spark.read.schema(raw_schema).parquet(raw_source).inputFiles())
        max_files_per_trigger = max(1, -(-files // REWRITES))
    table = VersionedTable(spark, state_root, empty_state(spark, raw_schema))

    def process(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, merge_state(table.read_before(batch_id),
                                          batch.select(*raw_columns(TRANSACTIONS))))

    stream = (spark.readStream.schema(raw_schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(raw_source))
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return query, table


def current_transactions(table: VersionedTable) -> DataFrame:
    return table.latest().select(*CURRENT_COLUMNS)


def current_transactions_batch(raw_transactions: DataFrame) -> DataFrame:
    """The same result computed in one batch (for comparison and backfills)."""
    return S.latest_transactions(raw_transactions).select(*CURRENT_COLUMNS)



stream_current_state = start_current_state
