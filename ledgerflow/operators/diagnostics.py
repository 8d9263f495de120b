"""Raw-table diagnostics and retention: batch ranges, duplicates, orphans, row counts,
ID high-water marks, recent entities, retention plans and rewrites."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (ACCOUNT_ID_PATTERN, CUSTOMER_ID_PATTERN, MERCHANT_ID_PATTERN,
                               RETENTION_DAYS)
from ..functions.frames import union_all
from ..functions.ranking import latest_per_key, load_order
from ..functions.text import matches_whole
from ..functions.times import elapsed_minutes, parse_ts, ts_lit
from ..sources import raw as R
from ..sources.landing import key_parts

ID_FORMATS = (
    ("customers", R.CUSTOMERS, CUSTOMER_ID_PATTERN, 0),
    ("accounts", R.ACCOUNTS, ACCOUNT_ID_PATTERN, 900000),
    ("merchants", R.MERCHANTS, MERCHANT_ID_PATTERN, 0),
)




def _payload_id(raw: DataFrame, entity: R.Entity) -> DataFrame:
    return R.with_payload(raw, entity).withColumn("_id", F.col(f"p.{entity.id_field}"))


def _newest_batches(df: DataFrame, n: int) -> DataFrame:
    """Rows of the ``n`` greatest batch_ids per entity (a bounded top-n over the batch list)."""
    w = Window.partitionBy("entity").orderBy(F.col("batch_id").desc())
    top = (df.select("entity", "batch_id").distinct()
           .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r"))
    return df.join(top, ["entity", "batch_id"], "left_semi")


def batch_id_ranges(raws: dict[str, DataFrame], n: int = 25) -> DataFrame:
    """For the ``n`` newest batches per entity: count and min/max well-formed ID, as text and number."""
    parts = []
    for name, entity, pattern, _ in ID_FORMATS:
        df = _payload_id(raws[entity.table], entity)
        parts.append(df.where(matches_whole(F.col("_id"), pattern) & F.col("batch_id").isNotNull())
                     .select(F.lit(name).alias("entity"), "batch_id", "_id"))
    rows = _newest_batches(union_all(parts), n)
    num = F.substring(F.col("_id"), 2, 100).cast("bigint")
    return rows.groupBy("entity", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_id").alias("min_id"), F.max("_id").alias("max_id"),
        F.min(num).alias("min_number"), F.max(num).alias("max_number"))


def batch_time_ranges(raws: dict[str, DataFrame], n: int = 25) -> DataFrame:
    """For the ``n`` newest batches of transactions and product events: count, first and last time."""
    tx = R.with_payload(raws["raw_transactions"], R.TRANSACTIONS).select(
        F.lit("transactions").alias("entity"), "batch_id",
        parse_ts(F.col("p.transaction_timestamp")).alias("_t"))
    pe = R.with_payload(raws["raw_product_events"], R.PRODUCT_EVENTS).select(
        F.lit("product_events").alias("entity"), "batch_id",
        parse_ts(F.col("p.event_timestamp")).alias("_t"))
    rows = _newest_batches(union_all([tx, pe]).where(F.col("batch_id").isNotNull()), n)
    return rows.groupBy("entity", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_t").alias("first_time"),
        F.max("_t").alias("last_time"))


def raw_duplicate_keys(raws: dict[str, DataFrame]) -> DataFrame:
    """(table, object key, record hash) occurring in more than one row of a raw table."""
    parts = [df.groupBy("source_object_key", "raw_record_hash")
             .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
             .select(F.lit(name).alias("table_name"), "source_object_key", "raw_record_hash",
                     "occurrences")
             for name, df in raws.items()]
    return union_all(parts)


def orphan_transactions_by_account(raw_transactions: DataFrame,
                                   raw_accounts: DataFrame) -> DataFrame:
    """Raw transaction count per payload account ID found in no raw account row (null its own row)."""
    tx = _payload_id(raw_transactions, R.TRANSACTIONS).select(
        F.col("p.account_id").alias("account_id"))
    known = (_payload_id(raw_accounts, R.ACCOUNTS).select(F.col("_id").alias("account_id"))
             .where(F.col("account_id").isNotNull()).distinct())
    return (tx.join(known, "account_id", "left_anti").groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("transactions")))


def rows_by_batch(raws: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.groupBy("dt", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "dt", "batch_id", "rows")
                   for name, df in raws.items()])


def rows_by_source_object(raws: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.groupBy("source_object_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loaded_at").alias("loads"))
        .select(F.lit(name).alias("table_name"), "source_object_key", "rows", "loads")
        for name, df in raws.items()])


def id_high_water(raws: dict[str, DataFrame]) -> DataFrame:
    """Largest numeric suffix of well-formed customer, account and merchant IDs, with defaults."""
    parts = []
    for name, entity, pattern, default in ID_FORMATS:
        df = _payload_id(raws[entity.table], entity)
        parts.append(df.where(matches_whole(F.col("_id"), pattern)).agg(
            F.max(F.substring(F.col("_id"), 2, 100).cast("bigint")).alias("_m"))
            .select(F.lit(name).alias("entity"),
                    F.coalesce("_m", F.lit(default).cast("bigint")).alias("high_water")))
    return union_all(parts)


RECENT_LIMITS = (("customers", 5000), ("accounts", 10000), ("merchants", 1000),
                 ("transactions", 5000))


def recent_entities(raws: dict[str, DataFrame], limits=RECENT_LIMITS) -> DataFrame:
    """Latest raw version of the highest-numbered valid entities.

    Accounts need their customer in some raw customer row; transactions their
    account in some raw account row. Each top-k is a bounded ``orderBy.limit``.
    """
    lim = dict(limits)

    def latest(entity: R.Entity, extra=()):
        df = _payload_id(raws[entity.table], entity).select(
            F.col("_id").alias("business_id"), *[F.col(f"p.{c}").alias(c) for c in extra],
            "raw_record_hash", "loaded_at", "dt", "batch_id")
        return df.where(F.col("business_id").isNotNull())

    cust_ids = latest(R.CUSTOMERS).select(F.col("business_id").alias("customer_id")).distinct()
    acct_ids = latest(R.ACCOUNTS).select(F.col("business_id").alias("account_id")).distinct()
    out = []
    specs = (
        ("customers", latest(R.CUSTOMERS), CUSTOMER_ID_PATTERN, None),
        ("accounts", latest(R.ACCOUNTS, ["customer_id"]), ACCOUNT_ID_PATTERN,
         (cust_ids, "customer_id")),
        ("merchants", latest(R.MERCHANTS), MERCHANT_ID_PATTERN, None),
    )
    for name, df, pattern, parent in specs:
        df = latest_per_key(df.where(matches_whole(F.col("business_id"), pattern)),
                            ["business_id"], load_order())
        if parent is not None:
            df = df.join(parent[0], parent[1], "left_semi")
        num = F.substring(F.col("business_id"), 2, 100).cast("bigint")
        out.append(df.orderBy(num.desc()).limit(lim[name]).select(
            F.lit(name).alias("entity"), "business_id", "raw_record_hash", "loaded_at"))
    tx = latest(R.TRANSACTIONS, ["account_id"]).where(F.col("business_id") != "")
    tx = latest_per_key(tx, ["business_id"], load_order()).join(acct_ids, "account_id", "left_semi")
    out.append(tx.orderBy(F.col("business_id").desc()).limit(lim["transactions"]).select(
        F.lit("transactions").alias("entity"), "business_id", "raw_record_hash", "loaded_at"))
    return union_all(out)


def retention_cutoffs(as_of: str | _dt.datetime):
    return [(table, days, ts_lit(as_of) - F.make_dt_interval(F.lit(days)))
            for table, days in RETENTION_DAYS]


def retention_plan(raws: dict[str, DataFrame], as_of: str | _dt.datetime) -> DataFrame:
    """Dry run: rows per raw table loaded strictly before its retention cutoff, and the rest."""
    parts = []
    for table, days, cutoff in retention_cutoffs(as_of):
        old = F.col("loaded_at") < cutoff
        parts.append(raws[table].agg(
            F.count_if(old).alias("rows_to_delete"),
            F.count_if(~F.coalesce(old, F.lit(False))).alias("rows_to_keep"))
            .select(F.lit(table).alias("table_name"), F.lit(days).alias("retention_days"),
                    cutoff.alias("cutoff"), "rows_to_delete", "rows_to_keep"))
    return union_all(parts)


def apply_retention(raw: DataFrame, table: str, as_of: str | _dt.datetime) -> DataFrame:
    """The rows of one raw table that survive retention (a null load time is kept)."""
    days = dict(RETENTION_DAYS)[table]
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return raw.where(~F.coalesce(F.col("loaded_at") < cutoff, F.lit(False)))


def keep_only_batch(raw: DataFrame, batch_id: str) -> DataFrame:
    """Rows of one batch only; rows with a null batch are removed too."""
    return raw.where(F.col("batch_id") == F.lit(batch_id))


# Names by purpose.
raw_duplicates = raw_duplicate_keys
orphan_transactions = orphan_transactions_by_account


def batch_status(objects: DataFrame, raws) -> DataFrame:
    """Per batch of the landing layout: files landed and waiting, rows loaded and first delay.

    Batches come from the keys of landing objects and of raw rows. A file waits while it has
    content but no row in its entity's raw table.
    """
    rows = union_all([
        raws[e.table].groupBy(F.col("source_object_key").alias("object_key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first"),
             F.max("loaded_at").alias("last")).withColumn("own", F.col("object_key").startswith(e.name + "/"))
        for e in R.ENTITIES]).groupBy("object_key").agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.bool_or("own").alias("own"))
    files = objects.select("object_key", "size_bytes", F.lit(True).alias("landed"))
    entity, dt, batch = key_parts(F.col("object_key"))
    per_batch = (files.join(rows, "object_key", "full").where(entity.isNotNull())
                 .groupBy(dt.alias("dt"), batch.alias("batch_id")).agg(
        F.count("landed").alias("landed_files"),
        F.count_if((F.col("size_bytes") > 0) & ~F.coalesce("own", F.lit(False))).alias("waiting_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at")))
    due = F.try_to_timestamp("batch_id", F.lit("yyyyMMdd_HHmm"))
    return per_batch.withColumns({
        "delay_minutes": elapsed_minutes(due, F.col("first_loaded_at")),
        "status": F.when(F.col("waiting_files") == 0, "loaded")
        .when(F.col("loaded_rows") > 0, "partial").otherwise("waiting")})
