"""Diagnostics and maintenance jobs over the raw tables: ranges, duplicates, orphans, counts,
ID high-water marks, recent entities, retention, batch pruning and resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..operators import diagnostics as D
from ..operators import staging as S
from ..session import new_work_dir
from ..sources.raw import ENTITIES
from ..sources.rawstore import RawStore
from .warehouse import AS_OF, Warehouse


def _raws(spark, root):
    return Warehouse(spark, root).raws


def batch_id_ranges(spark: SparkSession, root: str) -> DataFrame:
    return D.batch_id_ranges(_raws(spark, root))


def batch_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    return D.batch_time_ranges(_raws(spark, root))


def raw_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return D.raw_duplicate_keys(_raws(spark, root))


def orphan_transactions_by_account(spark: SparkSession, root: str) -> DataFrame:
    r = _raws(spark, root)
    return D.orphan_transactions_by_account(r["raw_transactions"], r["raw_accounts"])


def rows_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return D.rows_by_batch(_raws(spark, root))


def rows_by_source_object(spark: SparkSession, root: str) -> DataFrame:
    return D.rows_by_source_object(_raws(spark, root))


def id_high_water(spark: SparkSession, root: str) -> DataFrame:
    return D.id_high_water(_raws(spark, root))


def recent_entities(spark: SparkSession, root: str) -> DataFrame:
    return D.recent_entities(_raws(spark, root))


def retention_plan(spark: SparkSession, root: str) -> DataFrame:
    return D.retention_plan(_raws(spark, root), AS_OF)




def staged_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per staged entity restaged from the given raw tables."""
    s = S.Staged(raws)
    parts = [(n, df) for n, df in (
        ("stg_customers", s.customers), ("stg_accounts", s.accounts),
        ("stg_merchants", s.merchants), ("stg_transactions", s.transactions),
        ("stg_product_events", s.product_events), ("stg_kyc_applications", s.kyc_applications))]
    return union_all([df.agg(F.count(F.lit(1)).alias("rows_remaining")).select(
        F.lit(n).alias("table_name"), "rows_remaining",
        F.lit(None).cast("timestamp").alias("min_loaded_at")) for n, df in parts])


def apply_retention(spark: SparkSession, root: str, work_dir: str | None = None,
                    as_of: str = AS_OF) -> DataFrame:
    """Rewrites each raw table without rows past retention; reports raw and restaged counts."""
    work_dir = work_dir or new_work_dir(spark, "apply_retention")
    store = RawStore.over_folder(spark, root, work_dir)
    kept = {}
    for e in ENTITIES:
        kept[e.table] = store.replace(e.table, D.apply_retention(store.read(e.table), e.table,
                                                                  as_of))
    raw_part = union_all([df.agg(F.count(F.lit(1)).alias("rows_remaining"),
                              F.min("loaded_at").alias("min_loaded_at"))
                       .select(F.lit(t).alias("table_name"), "rows_remaining", "min_loaded_at")
                       for t, df in kept.items()])
    return raw_part.unionByName(staged_counts(kept))


def keep_only_batch(spark: SparkSession, root: str, batch_id: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Keeps only one batch (default: greatest batch_id of raw_transactions) in every raw table."""
    work_dir = work_dir or new_work_dir(spark, "keep_only_batch")
    store = RawStore.over_folder(spark, root, work_dir)
    if batch_id is None:
        batch_id = store.read("raw_transactions").agg(F.max("batch_id")).first()[0]
    parts = []
    for e in ENTITIES:
        df = store.replace(e.table, D.keep_only_batch(store.read(e.table), batch_id))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_remaining"),
                            F.count_distinct("batch_id").alias("distinct_batches"))
                     .select(F.lit(e.table).alias("table_name"), "rows_remaining",
                             "distinct_batches"))
    return union_all(parts)


def reset_tables(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Empties the six raw tables, keeping their schemas; reports rows left and the columns."""
    work_dir = work_dir or new_work_dir(spark, "reset_tables")
    store = RawStore.over_folder(spark, root, work_dir)
    parts = []
    for e in ENTITIES:
        empty = store.replace(e.table, store.read(e.table).limit(0))
        parts.append(empty.agg(F.count(F.lit(1)).alias("rows_remaining")).select(
            F.lit(e.table).alias("table_name"), "rows_remaining",
            F.lit(",".join(empty.columns)).alias("columns")))
    return union_all(parts)


def batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Load status of every landed batch."""
    w = Warehouse(spark, root)
    return D.batch_status(w.tables.read("landing_objects"), w.raws)
