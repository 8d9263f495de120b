"""History jobs: customer and transaction snapshots from daily runs, history views,
the risk summary and the incremental transaction fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..functions.ranking import load_order
from ..operators import history as H
from ..operators import marts as M
from ..operators import models as N
from ..operators import staging as S
from ..session import new_work_dir
from ..sources import raw as R
from ..sources.store import publish
from .warehouse import Warehouse

# Daily snapshot runs at 21:30 UTC over the twelve weeks of data.
FIRST_RUN = _dt.date(2026, 6, 1)
LAST_RUN = _dt.date(2026, 8, 23)
RUN_AT = _dt.time(21, 30, 0)

CUSTOMER_SNAPSHOT_COLUMNS = ("customer_id", "email", "signup_channel", "customer_segment",
                             "risk_segment", "kyc_status", "updated_at")
TRANSACTION_SNAPSHOT_COLUMNS = ("transaction_id", "account_id", "customer_id", "status", "amount",
                                "fee_amount", "failure_reason", "updated_at")

# Load-time mark of the first incremental run in the two-run build.
INCREMENTAL_FIRST_CUTOFF = "2026-08-10 00:00:00"
INCREMENTAL_COLUMNS = ("transaction_id", "transaction_date", "amount", "currency",
                       "transaction_status", "account_type", "merchant_name", "loaded_at")


def customer_runs(w: Warehouse, first=FIRST_RUN, last=LAST_RUN, at=RUN_AT) -> DataFrame:
    """Customer history with the daily runs that opened and closed each row."""
    versions = S.customer_versions(w.raws["raw_customers"])
    return H.scd2_backfill(versions, "customer_id", S.customer_order(), CUSTOMER_SNAPSHOT_COLUMNS,
                           first, last, at)


def transaction_runs(w: Warehouse, first=FIRST_RUN, last=LAST_RUN, at=RUN_AT) -> DataFrame:
    """Transaction history with the daily runs that opened and closed each row."""
    r = w.raws
    return H.scd2_backfill_with_parents(
        S.transaction_versions(r["raw_transactions"]), S.account_versions(r["raw_accounts"]),
        S.customer_versions(r["raw_customers"]), S.transaction_order(),
        load_order(),
        TRANSACTION_SNAPSHOT_COLUMNS, first, last, at)


def customer_history(w: Warehouse, first=FIRST_RUN, last=LAST_RUN, at=RUN_AT) -> DataFrame:
    return H.history_after(customer_runs(w, first, last, at))


def transaction_history(w: Warehouse, first=FIRST_RUN, last=LAST_RUN, at=RUN_AT) -> DataFrame:
    return H.history_after(transaction_runs(w, first, last, at))


def snapshot_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Customer history of the daily runs.

    The stored table keeps what every run wrote: ``history_after`` reads the state after any run.
    """
    out_dir = out_dir or new_work_dir(spark, "snapshot_customers")
    return H.history_after(publish(customer_runs(Warehouse(spark, root)), f"{out_dir}/snap_customers"))


def snapshot_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transaction status history of the daily runs, stored with its runs like that of customers."""
    out_dir = out_dir or new_work_dir(spark, "snapshot_transactions")
    return H.history_after(publish(transaction_runs(Warehouse(spark, root)), f"{out_dir}/snap_transactions"))


def snapshot_run_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What every daily run changed in the two histories, which are stored with their runs.

    ``history_after`` reads either stored history as any run left it. A repeated job stores the same.
    """
    out_dir = out_dir or new_work_dir(spark, "snapshot_run_log")
    w = Warehouse(spark, root)
    runs = spark.range(1).select(F.explode(F.sequence(F.lit(FIRST_RUN), F.lit(LAST_RUN))).alias("run"))
    run_at = F.to_timestamp(F.concat_ws(" ", F.col("run").cast("string"), F.lit(RUN_AT.isoformat())))
    return union_all([
        H.run_log(publish(histories, f"{out_dir}/snap_{name}"), runs)
        .select(run_at.alias("run_at"), F.lit(name).alias("snapshot"), "opened_rows", "closed_rows",
                "history_rows", "open_rows")
        for name, histories in (("customers", customer_runs(w)), ("transactions", transaction_runs(w)))])


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_customer_history(customer_history(Warehouse(spark, root)))


def transaction_status_history(spark: SparkSession, root: str) -> DataFrame:
    return M.transaction_status_history(transaction_history(Warehouse(spark, root)))


def risk_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.risk_customer_summary(w.staged.customers, customer_history(w))


def raws_loaded_before(raws: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """The raw tables as they stood before a load time (rows loaded strictly earlier)."""
    mark = F.lit(cutoff).cast("timestamp")
    return {t: df.where(F.col("loaded_at") < mark) for t, df in raws.items()}


def touched_since(raw_transactions: DataFrame, mark) -> DataFrame:
    """All raw versions of the transactions that have a version loaded at or after ``mark``.

    A transaction whose staged version was loaded at or after the mark has
    such a version, so ranking only these keys gives the same fresh rows as
    ranking every key, while the scan for new keys is a pushed-down filter.
    """
    keys = (R.with_payload(raw_transactions.where(F.col("loaded_at") >= F.lit(mark)),
                           R.TRANSACTIONS)
            .select(F.col("p.transaction_id").alias("_tid")).where(F.col("_tid").isNotNull())
            .distinct())
    tagged = R.with_payload(raw_transactions, R.TRANSACTIONS).withColumn(
        "_tid", F.col("p.transaction_id"))
    return tagged.join(keys, "_tid", "left_semi").drop("_tid", "p")


def incremental_build(w: Warehouse, target_path: str, previous: DataFrame | None,
                      model: str = "enriched") -> DataFrame:
    """One incremental run of a transaction model of the warehouse, written to ``target_path``.

    With a previous target, only transactions with versions loaded since its
    mark are restaged and enriched; dimensions are staged in full.
    """
    source = getattr(w, model)
    if previous is None:
        return publish(source, target_path)
    mark = H.load_mark(previous)
    if mark is not None:
        raws = dict(w.raws)
        raws["raw_transactions"] = touched_since(w.raws["raw_transactions"], mark)
        narrow = Warehouse(w.spark, raws=raws, reference_codes=w.reference_codes, as_of=w.as_of)
        source = getattr(narrow, model)
    return publish(H.incremental_upsert(previous, source, "transaction_id"), target_path)


def two_runs(full: Warehouse, out_dir: str, model: str) -> DataFrame:
    """The incremental table after a run on the raw tables as of the first cutoff and a run on
    the full tables; rows not replaced keep the first run's values."""
    early = Warehouse(full.spark, raws=raws_loaded_before(full.raws, INCREMENTAL_FIRST_CUTOFF),
                      reference_codes=full.reference_codes)
    first = incremental_build(early, f"{out_dir}/run1", None, model)
    return incremental_build(full, f"{out_dir}/run2", first, model)


def incremental_transactions_enriched(spark: SparkSession, root: str,
                                      out_dir: str | None = None) -> DataFrame:
    """The transaction fact, kept incrementally."""
    out_dir = out_dir or new_work_dir(spark, "incremental_transactions_enriched")
    return two_runs(Warehouse(spark, root), out_dir, "enriched").select(*INCREMENTAL_COLUMNS)


def int_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The narrow transaction table, kept incrementally."""
    out_dir = out_dir or new_work_dir(spark, "int_transactions")
    return two_runs(Warehouse(spark, root), out_dir, "transactions")


def incremental_drift(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transactions on which the incrementally kept fact differs from a full rebuild."""
    out_dir = out_dir or new_work_dir(spark, "incremental_drift")
    w = Warehouse(spark, root)
    return H.drift(two_runs(w, out_dir, "enriched"), w.enriched, "transaction_id")


# ---------------------------------------------------------------- restated figures

# The daily build that first publishes a date's figures runs at this time on the next day.
PUBLISHED_AT = _dt.time(21, 0, 0)
FIGURES = ("transaction_count", "approved_transaction_count", "approved_transaction_amount")


def published_transactions(w: Warehouse, at: _dt.time = PUBLISHED_AT) -> DataFrame:
    """Transactions as the daily build after their date saw them, from the rows loaded by then.

    Each version of a transaction tells its own date, hence the one build that would publish it. It
    was published if it was the staged version at that build, so all builds take one pass.
    """
    r = w.raws
    states = H.staged_transaction_states(
        S.transaction_versions(r["raw_transactions"]), S.account_versions(r["raw_accounts"]),
        S.customer_versions(r["raw_customers"]), S.transaction_order(), load_order(),
        _dt.date(1900, 1, 1), _dt.date(9999, 12, 30), at)
    build = F.date_add(F.to_date("transaction_timestamp"), 1)
    return states.where((build >= F.col("_start")) & (build < F.col("_end")))


def finance_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily finance figures that differ from those first published for their date."""
    w = Warehouse(spark, root)
    now = N.daily_finance_metrics(w.transactions)
    then = N.daily_finance_metrics(N.int_transactions(published_transactions(w)))
    sides = union_all([
        df.where(F.col("transaction_date").isNotNull()).select(
            "transaction_date", "currency",
            *[(F.col(f) * int(side == mine)).alias(f"_{side}_{i}")
              for side in ("published", "current") for i, f in enumerate(FIGURES)])
        for mine, df in (("published", then), ("current", now))])
    types = ("bigint", "bigint", "decimal(38,2)")
    names = ("transaction_count", "approved_count", "approved_amount")
    both = sides.groupBy("transaction_date", "currency").agg(*[
        F.sum(f"_{side}_{i}").cast(types[i]).alias(f"{side}_{names[i]}")
        for i in range(3) for side in ("published", "current")])
    differs = F.lit(False)
    for n in names:
        differs = differs | (F.col(f"published_{n}") != F.col(f"current_{n}"))
    return both.where(differs).withColumn(
        "amount_change", (F.col("current_approved_amount") - F.col("published_approved_amount"))
        .cast("decimal(38,2)"))


# ---------------------------------------------------------------- one daily run

def snapshots_until(w: Warehouse, last: _dt.date, out_dir: str) -> dict[str, DataFrame]:
    """Stored histories of all daily runs up to ``last``."""
    return {"customers": publish(customer_history(w, last=last), f"{out_dir}/customers"),
            "transactions": publish(transaction_history(w, last=last), f"{out_dir}/transactions")}


def merge_daily_run(w: Warehouse, stored: dict[str, DataFrame], run_date: _dt.date,
                    out_dir: str) -> dict[str, DataFrame]:
    """Merges one daily run into the stored histories; the next histories go to ``out_dir``.

    The run sees the raw rows loaded up to its time on ``run_date``.
    """
    at = F.lit(_dt.datetime.combine(run_date, RUN_AT, _dt.timezone.utc))
    staged = S.Staged({t: df.where(F.col("loaded_at") <= at) for t, df in w.raws.items()})
    current = {"customers": staged.customers.select(*CUSTOMER_SNAPSHOT_COLUMNS),
               "transactions": staged.transactions.select(*TRANSACTION_SNAPSHOT_COLUMNS)}
    return {name: publish(H.scd2_merge(stored[name], df, df.columns[0]), f"{out_dir}/{name}")
            for name, df in current.items()}


def daily_snapshot_run(spark: SparkSession, root: str, out_dir: str | None = None,
                       run_date: _dt.date = _dt.date(2026, 8, 16)) -> DataFrame:
    """Merges one daily run into the histories of the runs before it; returns the rows that it
    opened or closed."""
    out_dir = out_dir or new_work_dir(spark, "daily_snapshot_run")
    w = Warehouse(spark, root)
    before = snapshots_until(w, run_date - _dt.timedelta(days=1), f"{out_dir}/before")
    after = merge_daily_run(w, before, run_date, f"{out_dir}/after")
    return union_all([H.changed_rows(before[n], after[n], after[n].columns[0])
                      .select(F.lit(n).alias("snapshot"), "*") for n in after])


# Point in time of the customer history lookup.
HISTORY_POINT = "2026-07-15 00:00:00"


def customer_history_points(spark: SparkSession, root: str, at: str = HISTORY_POINT) -> DataFrame:
    """Each customer's recorded version at one point in time, from the snapshot history."""
    return H.history_as_of(customer_history(Warehouse(spark, root)), at)
