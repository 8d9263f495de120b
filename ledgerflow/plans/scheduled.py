"""Scheduled builds: the full refresh, the nightly model build and the hourly product refresh.

Each layer is written to the shared work folder and the next layer reads the
stored tables, so every model is computed once per run and a lost executor
recomputes from the last stored layer instead of from the raw tables.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import FUNNELS
from ..functions.frames import union_all
from ..operators import export as X
from ..operators import marts as M
from ..operators import models as N
from ..operators import quality as Q
from ..operators import staging as S
from ..session import new_work_dir
from ..sources.lookups import lookup_tables
from ..sources.store import publish
from . import catalog
from .export import run_event_sync
from .history import RUN_AT, customer_history, merge_daily_run, snapshots_until, transaction_history
from .warehouse import Warehouse


class Build:
    """Writes results under one folder and keeps the read-back tables by name."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.tables: dict[str, DataFrame] = {}
        self.order: list[str] = []

    def write(self, name: str, df: DataFrame, listed: bool = True) -> DataFrame:
        stored = publish(df, f"{self.out_dir}/{name}")
        self.tables[name] = stored
        if listed:
            self.order.append(name)
        return stored

    def write_many(self, frames: dict[str, DataFrame], workers: int = 8,
                   unlisted: tuple[str, ...] = ()) -> None:
        """Writes independent results as concurrent Spark jobs (listed in the given order)."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            done = {n: pool.submit(publish, df, f"{self.out_dir}/{n}") for n, df in frames.items()}
            for n, f in done.items():
                self.tables[n] = f.result()
                if n not in unlisted:
                    self.order.append(n)

    def counts(self) -> DataFrame:
        parts = [self.tables[n].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows") for n in self.order]
        return union_all(parts)


def build_staging(w: Warehouse, b: Build) -> Warehouse:
    s = w.staged
    b.write_many({"stg_customers": s.customers, "stg_accounts_full": s.accounts_full,
                  "stg_merchants_full": s.merchants},
                 unlisted=("stg_accounts_full", "stg_merchants_full"))
    b.tables["stg_accounts"] = b.tables["stg_accounts_full"].select(*S.STG_ACCOUNTS_COLUMNS)
    b.tables["stg_merchants"] = b.tables["stg_merchants_full"].select(*S.STG_MERCHANTS_COLUMNS)
    b.order += ["stg_accounts", "stg_merchants"]
    stored = S.Staged.stored(w.raws, {**b.tables})
    # transactions, events and KYC filter on the stored parents
    b.write_many({
        "stg_transactions": S.stg_transactions(w.raws["raw_transactions"], stored.accounts,
                                               stored.customer_keys),
        "stg_product_events": S.stg_product_events(w.raws["raw_product_events"],
                                                   stored.customer_keys),
        "stg_kyc_applications": S.stg_kyc_applications(w.raws["raw_kyc_applications"],
                                                       stored.customer_keys),
        "lookup_tables": lookup_tables(w.reference_codes),
        "infer_merchants": S.infer_merchants(w.raws["raw_transactions"]),
    })
    return Warehouse(w.spark, raws=w.raws, reference_codes=w.reference_codes, as_of=w.as_of,
                     staged=S.Staged.stored(w.raws, b.tables))


def build_intermediate(w: Warehouse, b: Build) -> None:
    b.write_many({
        "int_customers": N.int_customers(w.staged.customers),
        "int_merchants": N.int_merchants(w.staged.merchants),
        "int_transactions": w.transactions,
        "customer_kyc_status": w.kyc_status,
        "customer_accounts": w.customer_accounts,
        "transactions_enriched_full": w.enriched_full,
        "daily_user_activity": w.user_activity,
        "kyc_funnel": w.kyc_funnel,
    }, unlisted=("transactions_enriched_full",))
    for name, attr in (("customer_kyc_status", "kyc_status"),
                       ("transactions_enriched_full", "enriched_full"),
                       ("daily_user_activity", "user_activity"), ("kyc_funnel", "kyc_funnel")):
        w.__dict__[attr] = b.tables[name]
    b.tables["transactions_enriched"] = w.enriched
    b.tables["incremental_transactions_enriched"] = w.enriched
    b.order += ["transactions_enriched", "incremental_transactions_enriched"]
    b.write_many({"customer_profile_full": w.profile_full,
                  "daily_finance_metrics": N.daily_finance_metrics(w.enriched)},
                 unlisted=("customer_profile_full",))
    w.__dict__["profile_full"] = b.tables["customer_profile_full"]
    b.tables["customer_profile"] = w.profile
    b.order.append("customer_profile")
    b.write("account_enriched", w.account_enriched)


def build_history(w: Warehouse, b: Build) -> None:
    """The histories of all daily runs at once, and their reports."""
    b.write_many({"snapshot_customers": customer_history(w),
                  "snapshot_transactions": transaction_history(w)})
    build_history_reports(w, b)


def build_history_reports(w: Warehouse, b: Build) -> None:
    b.write_many({
        "risk_customer_summary": M.risk_customer_summary(w.staged.customers,
                                                         b.tables["snapshot_customers"]),
        "dim_customer_history": M.dim_customer_history(b.tables["snapshot_customers"]),
        "transaction_status_history":
            M.transaction_status_history(b.tables["snapshot_transactions"])})


def build_marts(w: Warehouse, b: Build) -> None:
    e = w.enriched
    b.write("fin_transactions_current", M.fin_transactions_current(e, w.reference_codes))
    current = b.tables["fin_transactions_current"]
    marts = {
        "fin_daily_kpis": M.fin_daily_kpis(b.tables["daily_finance_metrics"]),
        "core_customer": M.core_customer(w.profile_full),
        "core_account": M.core_account(b.tables["account_enriched"]),
        "customer_account_summary": M.customer_account_summary(b.tables["customer_accounts"], e),
        "dim_customer_current": M.dim_customer_current(w.staged.customers, w.as_of),
        "fin_transactions": M.fin_transactions(e, w.reference_codes),
        "fin_daily_transactions": M.fin_daily_transactions(e),
        "fin_daily_finance_metrics": M.fin_daily_finance_metrics(e),
        "fin_daily_transaction_metrics": M.fin_daily_transaction_metrics(e),
        "merchant_performance": M.merchant_performance(w.transactions, w.staged.merchants, w.reference_codes),
        "transaction_kpis": M.transaction_kpis(e),
        "transaction_breakdowns": M.transaction_breakdowns(current),
        "failed_transactions": M.failed_transactions(current),
    }
    b.write_many(marts)


def build_product(w: Warehouse, b: Build) -> None:
    s = w.staged
    b.write("customer_activation", w.activation)
    export = b.write("events_export_full", X.events_export(s.product_events, s.kyc_applications,
                                                           True), listed=False)
    b.tables["events_export"] = export.select(*X.EXPORT_COLUMNS)
    b.order.append("events_export")
    b.tables["export_event_properties"] = export.select("insert_id", "event_properties")
    b.order.append("export_event_properties")
    funnels = [X.ordered_funnel(b.tables["events_export"], n, st) for n, st in FUNNELS]
    b.write_many({
        "signup_funnel": M.signup_funnel(b.tables["customer_activation"]),
        "daily_active_users": M.daily_active_users(b.tables["daily_user_activity"]),
        "daily_product_activity": M.daily_product_activity(s.product_events),
        "weekly_retention": M.weekly_retention(s.product_events),
        "kyc_risk_daily": M.kyc_risk_daily(b.tables["kyc_funnel"]),
        "export_profile": X.export_profile(b.tables["events_export"]),
        "ordered_funnels": funnels[0].unionByName(funnels[1]),
    })


def full_build(w: Warehouse, out_dir: str, tests: bool = True) -> Build:
    b = Build(out_dir)
    w2 = build_staging(w, b)
    build_intermediate(w2, b)
    build_history(w2, b)
    build_marts(w2, b)
    build_product(w2, b)
    if tests:
        b.write("quality_report", catalog.run_tests({**w.raws, **b.tables}, w.reference_codes),
                listed=False)
    return b


def full_refresh_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds every staged, intermediate, history, mart and export result from the raw tables,
    runs the data tests, and reports the row count of each written result."""
    out_dir = out_dir or new_work_dir(spark, "full_refresh_build")
    return full_build(Warehouse(spark, root), out_dir).counts()


def quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every declared data test over a fresh build, with its failure count and verdict."""
    out_dir = out_dir or new_work_dir(spark, "quality_report")
    return full_build(Warehouse(spark, root), out_dir).tables["quality_report"]


def not_null_checks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rows where a column declared never null holds null, over every layer of a fresh build."""
    out_dir = out_dir or new_work_dir(spark, "not_null_checks")
    w = Warehouse(spark, root)
    built = full_build(w, out_dir, tests=False).tables
    return catalog.not_null_failures({**w.raws, **catalog.seed_tables(w.reference_codes), **built})


NIGHTLY_STEPS = (
    ("source_freshness", _dt.time(21, 0)),
    ("intermediate", _dt.time(21, 0)),
    ("marts", _dt.time(21, 15)),
    ("snapshots", RUN_AT),
    ("tests", _dt.time(21, 45)),
)


def nightly_run(w: Warehouse, out_dir: str, run_date: _dt.date) -> DataFrame:
    """One scheduled daily run: freshness, intermediate build, marts, snapshots, then tests.

    The snapshot step merges this day's run into the histories of the runs before it. Returns one
    row per step with its scheduled UTC time and the rows of all tables that it wrote.
    """
    b = Build(out_dir)
    ends = []
    b.write("source_freshness", Q.source_freshness(
        w.raws, _dt.datetime.combine(run_date, NIGHTLY_STEPS[0][1])))
    ends.append(len(b.order))
    w2 = build_staging(w, b)
    build_intermediate(w2, b)
    ends.append(len(b.order))
    build_marts(w2, b)
    build_product(w2, b)
    ends.append(len(b.order))
    before = snapshots_until(w, run_date - _dt.timedelta(days=1), f"{out_dir}/snapshots_before")
    for name, history in merge_daily_run(w, before, run_date, f"{out_dir}/snapshots").items():
        b.tables[f"snapshot_{name}"] = history
        b.order.append(f"snapshot_{name}")
    build_history_reports(w2, b)
    ends.append(len(b.order))
    b.write("quality_report", catalog.run_tests({**w.raws, **b.tables}, w.reference_codes))
    ends.append(len(b.order))
    parts = []
    for i, (name, time) in enumerate(NIGHTLY_STEPS):
        written = b.order[ends[i - 1] if i else 0:ends[i]]
        at = _dt.datetime.combine(run_date, time, _dt.timezone.utc)
        parts.append(union_all([b.tables[t].agg(F.count(F.lit(1)).alias("n")) for t in written])
                     .agg(F.sum("n").alias("rows")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"),
            F.lit(at).alias("scheduled_at"), "rows"))
    return union_all(parts)


def nightly_model_build(spark: SparkSession, root: str, out_dir: str | None = None,
                        run_date: _dt.date = _dt.date(2026, 8, 23)) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "nightly_model_build")
    return nightly_run(Warehouse(spark, root), out_dir, run_date)


def hourly_refresh(w: Warehouse, out_dir: str, transport: X.Transport, ledger: DataFrame,
                   clock=None) -> Build:
    """Rebuilds the product results feeding dashboards and the export, then runs the event sync
    over the rebuilt export (the new ledger is kept as ``sync_log``).

    The staged product events are stored first, so their payloads are parsed once for all results."""
    b = Build(out_dir)
    kyc = w.staged.kyc_applications
    events = b.write("stg_product_events", w.staged.product_events, listed=False)
    b.write_many({
        "daily_user_activity": N.daily_user_activity(events),
        "kyc_funnel": w.kyc_funnel,
        "customer_activation": w.activation,
        "daily_product_activity": M.daily_product_activity(events),
        "events_export_full": X.events_export(events, kyc, True),
    }, unlisted=("events_export_full",))
    export = b.tables["events_export_full"]
    b.tables["events_export"] = export.select(*X.EXPORT_COLUMNS)
    b.order.append("events_export")
    b.tables["sync_log"] = run_event_sync(w, ledger, transport, f"{out_dir}/event_sync",
                                          clock=clock, export=export)
    return b
