"""Incremental facts and slowly changing (type 2) history.

``incremental_upsert`` and ``sync_columns`` keep an incremental table up to
date by load-time mark. ``scd2_merge`` is one snapshot run over the current
state; ``scd2_backfill`` computes the history of many daily runs at once with
windows and interval joins, giving the same rows as running the daily merges
one after another.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.times import ts_lit

EMPTY_MARK = "1900-01-01 00:00:00"


# ---------------------------------------------------------------- incremental

def load_mark(target: DataFrame | None, watermark_col: str = "loaded_at"):
    """The target's greatest load time (a single scalar), or 1900-01-01 when empty or absent."""
    if target is None:
        return None
    mark = target.agg(F.max(watermark_col)).first()[0]
    return mark


def incremental_upsert(target: DataFrame | None, source: DataFrame, key: Sequence[str] | str,
                       watermark_col: str = "loaded_at") -> DataFrame:
    """Next state of an incremental table.

    Source rows with ``watermark_col >=`` the target's mark replace target rows
    with the same key; nothing is deleted. No target means a full build. The
    mark is one scalar read from the target, so the source filter is a literal
    that reaches the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return source
    mark = load_mark(target, watermark_col)
    mark_col = F.lit(mark).cast("timestamp") if mark is not None else ts_lit(EMPTY_MARK)
    fresh = source.where(F.col(watermark_col) >= mark_col)
    target = sync_columns(target, source.schema)
    kept = target.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """The target in the source's columns: new ones appear as null, removed ones go,
    changed types are cast."""
    have = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def add_missing_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """Additive form: adds the source's new columns as null and keeps every existing one."""
    have = set(target.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return target.select("*", *extra)


def drift(kept: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """Keys on which an incrementally kept table differs from its rebuild.

    ``drift`` is missing (only rebuilt), extra (only kept) or stale, with the differing columns of
    ``rebuilt`` in ascending order. Nulls are equal. The key is unique in both tables.
    """
    columns = sorted(set(rebuilt.columns) - {key})
    both = (kept.select(key, F.struct(*columns).alias("k"))
            .join(rebuilt.select(key, F.struct(*columns).alias("r")), key, "full"))
    stale = F.array_compact(F.array(*[
        F.when(~F.col(f"k.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in columns]))
    found = F.when(F.col("k").isNull(), "missing").when(F.col("r").isNull(), "extra") \
        .when(F.size(stale) > 0, "stale")
    return (both.select(key, found.alias("drift"), F.when(found == "stale", stale).alias("stale_columns"))
            .where(F.col("drift").isNotNull()))


# ---------------------------------------------------------------- SCD2, one run

def scd2_merge(history: DataFrame | None, current: DataFrame, key: str,
               updated_at: str = "updated_at") -> DataFrame:
    """One snapshot run. A new key opens a row (valid_from = its updated_at). A strictly
    newer updated_at closes the open row at that time and opens another. Equal or older
    does nothing, even if other values differ. Keys missing from ``current`` stay open.
    Returns the next history; the caller writes it.
    """
    cur = current.select(*current.columns)
    cols = cur.columns
    if history is None:
        return cur.select(*cols, F.col(updated_at).alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    open_rows = history.where(F.col("valid_to").isNull()).select(
        key, F.col(updated_at).alias("_open_updated"))
    joined = cur.join(open_rows, key, "left")
    newer = joined.where(F.col("_open_updated").isNull()
                         | (F.col(updated_at) > F.col("_open_updated")))
    new_rows = newer.select(*cols, F.col(updated_at).alias("valid_from"),
                            F.lit(None).cast("timestamp").alias("valid_to"))
    closing = newer.where(F.col("_open_updated").isNotNull()).select(
        key, F.col(updated_at).alias("_close_at"))
    hist = history.join(closing, key, "left")
    closed = hist.select(
        *[c for c in history.columns if c != "valid_to"],
        F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to")).alias("valid_to"))
    return closed.select(*history.columns).unionByName(new_rows.select(*history.columns))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """History rows that a run opened or closed: (record_id, change, valid_from, valid_to)."""
    was_open = before.where(F.col("valid_to").isNull()).select(key, "valid_from")
    is_open = F.col("valid_to").isNull()
    closed = after.where(~is_open).join(was_open, [key, "valid_from"], "left_semi")
    opened = after.where(is_open).join(was_open, [key, "valid_from"], "left_anti")
    return closed.withColumn("change", F.lit("closed")).unionByName(
        opened.withColumn("change", F.lit("opened"))).select(
        F.col(key).alias("record_id"), "change", "valid_from", "valid_to")


# ---------------------------------------------------------------- SCD2, many daily runs

def arrival_run(loaded_at: Column, first: _dt.date, last: _dt.date, at: _dt.time) -> Column:
    """Date of the first daily run (at time ``at`` UTC) that sees a row loaded at ``loaded_at``;
    null if no run in [first, last] sees it."""
    day = F.to_date(loaded_at)
    cut = F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" " + at.strftime("%H:%M:%S"))))
    run = F.when(loaded_at <= cut, day).otherwise(F.date_add(day, 1))
    run = F.greatest(run, F.lit(first))
    return F.when(run <= F.lit(last), run)


def state_intervals(versions: DataFrame, key: str, order: Sequence[Column], run_col: str = "_run"
                    ) -> DataFrame:
    """Per key, the state (best version so far) from each arrival run until the next.

    ``versions`` carries ``run_col`` (the run that first sees each version) and
    is ranked once per key by ``order`` (best first). The state at a run is the
    best-ranked version seen by then: a running minimum of the rank, joined
    back to its version. Adds ``_from`` and ``_to`` (exclusive, null = open).
    """
    ranked = versions.where(F.col(run_col).isNotNull()).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    per_run = ranked.groupBy(key, run_col).agg(F.min("_rank").alias("_m"))
    w = Window.partitionBy(key).orderBy(run_col)
    best = per_run.select(
        key, F.col(run_col).alias("_from"),
        F.min("_m").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_best"),
        F.lead(run_col).over(w).alias("_to"))
    return best.join(ranked.withColumnRenamed("_rank", "_best").drop(run_col), [key, "_best"])


def scd2_from_states(states: DataFrame, key: str, run_col: str, updated_at: str,
                     columns: Sequence[str]) -> DataFrame:
    """Applies the snapshot rule to a key's states in run order and closes intervals.

    A state is recorded when its updated_at is strictly later than every
    earlier state's (that maximum is the open row's updated_at at that run).
    ``opened_run`` and ``closed_run`` tell which runs wrote a row and its end.
    """
    w = Window.partitionBy(key).orderBy(run_col)
    prev_max = F.max(updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    recorded = states.withColumn("_prev", prev_max).where(
        F.col("_prev").isNull() | (F.col(updated_at) > F.col("_prev")))
    w2 = Window.partitionBy(key).orderBy(run_col)
    return recorded.select(*columns, F.col(updated_at).alias("valid_from"),
                           F.lead(updated_at).over(w2).alias("valid_to"),
                           F.col(run_col).alias("opened_run"), F.lead(run_col).over(w2).alias("closed_run"))


def history_after(stored: DataFrame, run: _dt.date | None = None) -> DataFrame:
    """The history as a run left it, from one that carries the runs; the last run by default.

    Rows of later runs are absent, and rows that a later run closed are open.
    """
    if run is not None:
        stored = stored.where(F.col("opened_run") <= F.lit(run)).withColumn(
            "valid_to", F.when(F.col("closed_run") <= F.lit(run), F.col("valid_to")))
    return stored.drop("opened_run", "closed_run")


def scd2_backfill(versions: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str],
                  first: _dt.date, last: _dt.date, at: _dt.time,
                  updated_at: str = "updated_at") -> DataFrame:
    """History of daily snapshot runs from ``first`` to ``last`` at ``at`` UTC over typed
    versions that need no parent (each key's current state is its best version so far)."""
    v = versions.withColumn("_run", arrival_run(F.col("loaded_at"), first, last, at))
    states = state_intervals(v, key, order).withColumnRenamed("_from", "_run")
    return scd2_from_states(states, key, "_run", updated_at, columns)


def staged_transaction_states(tx_versions: DataFrame, acct_versions: DataFrame,
                              cust_versions: DataFrame, tx_order: Sequence[Column],
                              acct_order: Sequence[Column], first: _dt.date, last: _dt.date,
                              at: _dt.time) -> DataFrame:
    """Transaction versions with the daily runs that stage them: from ``_start`` until before ``_end``.

    At a run, a transaction is staged when its current version's (account,
    customer) pair is a staged account at that run and the customer is staged.
    Each transaction state interval is split by the account's state intervals
    (an interval join on account_id), so a version may have several stretches.
    """
    def with_run(df):
        return df.withColumn("_run", arrival_run(F.col("loaded_at"), first, last, at))

    after_last = F.date_add(F.lit(last), 1)
    cust_first = (with_run(cust_versions).where(F.col("_run").isNotNull())
                  .groupBy("customer_id").agg(F.min("_run").alias("_cust_from")))
    acct = state_intervals(with_run(acct_versions), "account_id", acct_order).select(
        "account_id", F.col("_from").alias("_a_from"),
        F.coalesce("_to", after_last).alias("_a_to"), F.col("customer_id").alias("_a_customer"))
    tx = state_intervals(with_run(tx_versions), "transaction_id", tx_order).withColumn(
        "_to", F.coalesce("_to", after_last))
    pieces = tx.join(acct, "account_id").where(
        (F.col("_a_to") > F.col("_from")) & (F.col("_a_from") < F.col("_to"))
        & (F.col("_a_customer") == F.col("customer_id")))
    return (pieces.join(cust_first, "customer_id")
            .withColumn("_start", F.greatest("_from", "_a_from", "_cust_from"))
            .withColumn("_end", F.least("_to", "_a_to"))
            .where(F.col("_start") < F.col("_end")))


def scd2_backfill_with_parents(tx_versions: DataFrame, acct_versions: DataFrame,
                               cust_versions: DataFrame, tx_order: Sequence[Column],
                               acct_order: Sequence[Column], columns: Sequence[str],
                               first: _dt.date, last: _dt.date, at: _dt.time) -> DataFrame:
    """History of daily runs over staged transactions, whose staging needs parents.

    Within a stretch of runs the state is fixed, so only its first run can open a history row.
    """
    states = staged_transaction_states(tx_versions, acct_versions, cust_versions, tx_order, acct_order,
                                       first, last, at)
    return scd2_from_states(states, "transaction_id", "_start", "updated_at", columns)


def run_log(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Per daily run (column ``run``), the history rows that it opened and closed, and the rows and
    open rows that the history had after it. ``stored`` carries the runs."""
    changes = (stored.select(F.explode(F.array(
        F.struct(F.col("opened_run").alias("run"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.col("closed_run").alias("run"), F.lit(0).alias("o"), F.lit(1).alias("c")))).alias("_x"))
        .groupBy("_x.run").agg(F.sum("_x.o").alias("_o"), F.sum("_x.c").alias("_c")))
    so_far = Window.orderBy("run")  # one row a run
    return (runs.join(changes, "run", "left")
            .select("run", F.coalesce("_o", F.lit(0)).alias("opened_rows"),
                    F.coalesce("_c", F.lit(0)).alias("closed_rows"))
            .withColumn("history_rows", F.sum("opened_rows").over(so_far))
            .withColumn("open_rows", F.col("history_rows") - F.sum("closed_rows").over(so_far)))


# ---------------------------------------------------------------- daily snapshot runs

CUSTOMER_HISTORY_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "phone_number", "date_of_birth",
    "country", "city", "signup_channel", "customer_segment", "employment_status", "income_band",
    "risk_segment", "kyc_status", "created_at", "updated_at", "source_file_path",
)
TRANSACTION_HISTORY_COLUMNS = (
    "transaction_id", "account_id", "customer_id", "transaction_type", "transaction_timestamp",
    "status_updated_at", "updated_at", "amount", "currency", "merchant_id", "merchant_category",
    "status", "payment_method", "fee_amount", "failure_reason", "loaded_at",
)


def snap_customers(history: DataFrame | None, customers: DataFrame) -> DataFrame:
    """One daily snapshot run of staged customers (18 columns), keyed by customer_id."""
    return scd2_merge(history, customers.select(*CUSTOMER_HISTORY_COLUMNS), "customer_id")


def snap_transactions(history: DataFrame | None, transactions: DataFrame) -> DataFrame:
    """One daily snapshot run of staged transactions (16 columns), keyed by transaction_id."""
    return scd2_merge(history, transactions.select(*TRANSACTION_HISTORY_COLUMNS),
                      "transaction_id")


def history_as_of(history: DataFrame, at: str | _dt.datetime) -> DataFrame:
    """The version of each key valid at a point in time: valid_from <= at < valid_to (open rows
    have no end). Keys first seen after ``at`` are absent."""
    t = ts_lit(at)
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
