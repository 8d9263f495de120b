"""Warehouse jobs: staging, intermediate models and marts built from the raw tables of a folder.

Every job reads ``<root>/<table>.parquet``, builds one lazy plan and returns
it; Catalyst prunes the payload parse to the fields used and pushes filters
to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import behaviour as B
from ..operators import marts as M
from ..operators import models as N
from ..operators import staging as S
from ..session import new_work_dir, use_utc
from ..sources.lookups import lookup_tables as _lookup_tables
from ..sources.raw import Tables
from ..sources.store import publish

# Reporting date of the profile and customer-age columns.
AS_OF = "2026-08-24 00:00:00"


class Warehouse:
    """Lazily built layers over one set of raw tables."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 raws: dict[str, DataFrame] | None = None,
                 reference_codes: DataFrame | None = None, as_of: str = AS_OF,
                 staged: S.Staged | None = None):
        use_utc(spark)
        self.spark = spark
        self.tables = Tables(spark, root) if root else None
        self._raws = raws
        self._codes = reference_codes
        self._staged = staged
        self.as_of = as_of

    @cached_property
    def raws(self) -> dict[str, DataFrame]:
        return self._raws if self._raws is not None else self.tables.raws()

    @cached_property
    def reference_codes(self) -> DataFrame:
        return self._codes if self._codes is not None else self.tables.reference_codes

    @cached_property
    def staged(self) -> S.Staged:
        return self._staged if self._staged is not None else S.Staged(self.raws)

    @cached_property
    def kyc_status(self) -> DataFrame:
        return N.customer_kyc_status(self.staged.kyc_applications)

    @cached_property
    def profile_full(self) -> DataFrame:
        return N.customer_profile(self.staged.customers, self.kyc_status, self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        return self.profile_full.select(*N.CUSTOMER_PROFILE_COLUMNS)

    @cached_property
    def account_enriched(self) -> DataFrame:
        return N.account_enriched(self.staged.accounts, self.reference_codes, self.profile)

    @cached_property
    def customer_accounts(self) -> DataFrame:
        return N.customer_accounts(self.staged.accounts, self.staged.customers)

    @cached_property
    def enriched_full(self) -> DataFrame:
        s = self.staged
        if self._staged is None:
            latest = S.latest_transactions(self.raws["raw_transactions"])
            return N.transactions_enriched_from_versions(latest, s.accounts_full, s.customers,
                                                         s.merchants, self.reference_codes)
        return N.transactions_enriched(s.transactions, s.accounts_full, s.customers, s.merchants,
                                       self.reference_codes)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_full.select(*N.TRANSACTIONS_ENRICHED_COLUMNS)

    @cached_property
    def transactions(self) -> DataFrame:
        """Staged transactions under their reporting names, for reports that need no dimension."""
        return N.int_transactions(self.staged.transactions)

    @cached_property
    def fin_current(self) -> DataFrame:
        return M.fin_transactions_current(self.transactions, self.reference_codes)

    @cached_property
    def user_activity(self) -> DataFrame:
        return N.daily_user_activity(self.staged.product_events)

    @cached_property
    def kyc_funnel(self) -> DataFrame:
        return N.kyc_funnel(self.staged.kyc_applications)

    @cached_property
    def activation(self) -> DataFrame:
        s = self.staged
        return M.customer_activation(s.customers, self.kyc_status, s.accounts, s.transactions)


# ---------------------------------------------------------------- staging

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.customers


def stg_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.accounts


def stg_merchants(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.merchants.select(*S.STG_MERCHANTS_COLUMNS)


def infer_merchants(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return S.infer_merchants(w.raws["raw_transactions"])


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.transactions


def stg_product_events(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.product_events


def stg_kyc_applications(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).staged.kyc_applications


def lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    return _lookup_tables(Warehouse(spark, root).reference_codes)


# ---------------------------------------------------------------- intermediate

def int_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The narrow customer table, stored."""
    out_dir = out_dir or new_work_dir(spark, "int_customers")
    return publish(N.int_customers(Warehouse(spark, root).staged.customers), out_dir)


def int_merchants(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The merchant dimension, stored."""
    out_dir = out_dir or new_work_dir(spark, "int_merchants")
    return publish(N.int_merchants(Warehouse(spark, root).staged.merchants), out_dir)


def customer_kyc_status(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kyc_status


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).profile


def account_enriched(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).account_enriched


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).customer_accounts


def transactions_enriched(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).enriched


def daily_finance_metrics(spark: SparkSession, root: str) -> DataFrame:
    return N.daily_finance_metrics(Warehouse(spark, root).transactions)


def daily_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).user_activity


def kyc_funnel(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).kyc_funnel


# ---------------------------------------------------------------- marts

def core_customer(spark: SparkSession, root: str) -> DataFrame:
    return M.core_customer(Warehouse(spark, root).profile_full)


def core_account(spark: SparkSession, root: str) -> DataFrame:
    return M.core_account(Warehouse(spark, root).account_enriched)


def customer_account_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.customer_account_summary(w.customer_accounts, w.transactions)


def dim_customer_current(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.dim_customer_current(w.staged.customers, w.as_of)


def fin_transactions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.fin_transactions(w.enriched, w.reference_codes)


def fin_transactions_current(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).fin_current


def fin_daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    return M.fin_daily_transactions(Warehouse(spark, root).enriched)


def fin_daily_finance_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.fin_daily_finance_metrics(Warehouse(spark, root).transactions)


def fin_daily_transaction_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.fin_daily_transaction_metrics(Warehouse(spark, root).transactions)


def merchant_performance(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return M.merchant_performance(w.transactions, w.staged.merchants, w.reference_codes)


def transaction_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.transaction_kpis(Warehouse(spark, root).transactions)


def transaction_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return M.transaction_breakdowns(Warehouse(spark, root).fin_current)


def failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return M.failed_transactions(Warehouse(spark, root).fin_current)


def customer_activation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).activation


def signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    return M.signup_funnel(Warehouse(spark, root).activation)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_active_users(Warehouse(spark, root).user_activity)


def daily_product_activity(spark: SparkSession, root: str) -> DataFrame:
    return M.daily_product_activity(Warehouse(spark, root).staged.product_events)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return M.weekly_retention(Warehouse(spark, root).staged.product_events)


def kyc_risk_daily(spark: SparkSession, root: str) -> DataFrame:
    return M.kyc_risk_daily(Warehouse(spark, root).kyc_funnel)


def merchant_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return M.merchant_daily_volume(Warehouse(spark, root).enriched)


def cohort_fee_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staged
    return B.cohort_fee_revenue(s.customers, s.transactions)


def session_event_flows(spark: SparkSession, root: str) -> DataFrame:
    return B.session_event_flows(Warehouse(spark, root).staged.product_events)


def transaction_velocity(spark: SparkSession, root: str) -> DataFrame:
    return B.transaction_velocity(Warehouse(spark, root).staged.transactions)
