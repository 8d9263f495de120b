"""Staging: typed current-state rows from the raw envelope logs.

Each model parses the payload once, normalises text, ranks the versions of a
key and keeps the first, and only then drops rows whose parents are not
staged (so an orphaned latest version removes the entity).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import DEFAULT_SUB_TYPES
from ..functions.ranking import latest_per_key, load_order
from ..functions.text import blank_to_null, lower_text, text_bool, upper_text
from ..functions.times import parse_date, parse_ts
from ..sources import raw as R

MONEY = "decimal(18,2)"

STG_CUSTOMERS_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "phone_number", "date_of_birth",
    "country", "city", "created_at", "updated_at", "signup_channel", "customer_segment",
    "employment_status", "income_band", "risk_segment", "kyc_status", "source_file_path", "dt",
    "batch_id", "loaded_at",
)
STG_ACCOUNTS_COLUMNS = (
    "account_id", "customer_id", "account_type", "account_sub_type", "plan_tier", "currency",
    "account_status", "opened_at", "closed_at", "initial_balance", "current_balance", "dt",
    "batch_id", "loaded_at",
)
STG_MERCHANTS_COLUMNS = (
    "merchant_id", "merchant_name", "merchant_category", "merchant_country", "merchant_city",
    "risk_tier", "is_high_risk", "onboarded_at", "updated_at", "dt", "batch_id", "loaded_at",
)
INFERRED_MERCHANTS_COLUMNS = (
    "merchant_id", "raw_merchant_id", "merchant_name", "merchant_category", "risk_tier",
    "is_high_risk",
)
STG_TRANSACTIONS_COLUMNS = (
    "transaction_id", "account_id", "customer_id", "transaction_type", "transaction_timestamp",
    "status_updated_at", "updated_at", "amount", "currency", "merchant_id", "merchant_category",
    "status", "payment_method", "fee_amount", "failure_reason", "dt", "batch_id", "loaded_at",
)
STG_PRODUCT_EVENTS_COLUMNS = (
    "event_id", "customer_id", "account_id", "session_id", "event_name", "event_timestamp",
    "platform", "device_type", "app_version", "screen_name", "feature_name", "event_properties",
    "dt", "batch_id", "loaded_at",
)
STG_KYC_COLUMNS = (
    "kyc_application_id", "raw_kyc_application_id", "customer_id", "submitted_at", "reviewed_at",
    "kyc_status", "kyc_level", "document_type", "country", "risk_score", "rejection_reason",
    "review_channel", "reviewer_type", "dt", "batch_id", "loaded_at",
)

_ENVELOPE = ("dt", "batch_id", "loaded_at", "raw_record_hash")


def _p(field: str):
    return F.col("p." + field)


# ---------------------------------------------------------------- versions
# ``*_versions`` type every raw row without ranking; staging keeps the first
# version per key. History and streaming jobs reuse the typed versions.

def customer_versions(raw_customers: DataFrame) -> DataFrame:
    df = R.with_payload(raw_customers, R.CUSTOMERS)
    payload_updated = parse_ts(_p("updated_at"))
    return df.select(
        _p("customer_id").alias("customer_id"),
        _p("first_name").alias("first_name"),
        _p("last_name").alias("last_name"),
        lower_text(_p("email")).alias("email"),
        blank_to_null(F.coalesce(_p("phone"), _p("phone_number"))).alias("phone"),
        blank_to_null(F.coalesce(_p("phone_number"), _p("phone"))).alias("phone_number"),
        parse_date(_p("date_of_birth")).alias("date_of_birth"),
        _p("country").alias("country"),
        _p("city").alias("city"),
        parse_ts(_p("created_at")).alias("created_at"),
        F.coalesce(payload_updated, F.col("loaded_at")).alias("updated_at"),
        lower_text(_p("signup_channel")).alias("signup_channel"),
        blank_to_null(_p("customer_segment")).alias("customer_segment"),
        blank_to_null(_p("employment_status")).alias("employment_status"),
        blank_to_null(_p("income_band")).alias("income_band"),
        blank_to_null(_p("risk_segment")).alias("risk_segment"),
        lower_text(_p("kyc_status")).alias("kyc_status"),
        F.col("source_object_key").alias("source_file_path"),
        *_ENVELOPE,
        payload_updated.alias("_rank_time"),
    ).where(F.col("customer_id").isNotNull())


def customer_keys(raw_customers: DataFrame) -> DataFrame:
    """The IDs stg_customers holds, without ranking versions.

    Existence does not depend on which version wins, so the parent checks of
    accounts, transactions, events and KYC use this cheaper distinct key set
    (partially aggregated before its shuffle, and one plan shared by all of them).
    """
    df = R.with_payload(raw_customers, R.CUSTOMERS)
    return df.select(_p("customer_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()).distinct()


def customer_order():
    return [F.col("_rank_time").desc_nulls_last(), *load_order()]


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Current row per customer: latest payload updated_at (nulls last), then load order."""
    latest = latest_per_key(customer_versions(raw_customers), ["customer_id"], customer_order())
    return latest.select(*STG_CUSTOMERS_COLUMNS)


def account_versions(raw_accounts: DataFrame) -> DataFrame:
    df = R.with_payload(raw_accounts, R.ACCOUNTS)
    acct_type = lower_text(_p("account_type"))
    sub_type = F.when(lower_text(_p("account_sub_type")).isNotNull(),
                      lower_text(_p("account_sub_type")))
    sub_type = sub_type.when(acct_type == "investment", lower_text(_p("investment_sub_type")))
    for typ, default in DEFAULT_SUB_TYPES:
        sub_type = sub_type.when(acct_type == typ, F.lit(default))
    plan = F.coalesce(lower_text(_p("plan_tier")),
                      F.when(acct_type == "plus", F.lit("plus")).otherwise(F.lit("free")))
    return df.select(
        _p("account_id").alias("account_id"),
        _p("customer_id").alias("customer_id"),
        acct_type.alias("account_type"),
        sub_type.alias("account_sub_type"),
        plan.alias("plan_tier"),
        upper_text(_p("currency")).alias("currency"),
        lower_text(_p("account_status")).alias("account_status"),
        parse_ts(_p("opened_at")).alias("opened_at"),
        parse_ts(_p("closed_at")).alias("closed_at"),
        blank_to_null(_p("initial_balance")).try_cast(MONEY).alias("initial_balance"),
        blank_to_null(_p("current_balance")).try_cast(MONEY).alias("current_balance"),
        F.col("source_object_key").alias("source_file_path"),
        *_ENVELOPE,
    ).where(F.col("account_id").isNotNull())


def latest_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Latest version per account by load order, before the customer filter."""
    return latest_per_key(account_versions(raw_accounts), ["account_id"], load_order())


def stg_accounts(raw_accounts: DataFrame, customers: DataFrame, full: bool = False) -> DataFrame:
    """Current row per account, kept only if its customer is staged.

    ``customers`` is stg_customers (only ``customer_id`` is read).
    """
    kept = latest_accounts(raw_accounts).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    return kept if full else kept.select(*STG_ACCOUNTS_COLUMNS)


def merchant_versions(raw_merchants: DataFrame) -> DataFrame:
    df = R.with_payload(raw_merchants, R.MERCHANTS)
    key = F.coalesce(blank_to_null(F.col("merchant_id")), blank_to_null(_p("merchant_id")))
    return df.select(
        key.alias("merchant_id"),
        _p("merchant_name").alias("merchant_name"),
        lower_text(_p("merchant_category")).alias("merchant_category"),
        upper_text(_p("merchant_country")).alias("merchant_country"),
        _p("merchant_city").alias("merchant_city"),
        lower_text(_p("risk_tier")).alias("risk_tier"),
        text_bool(_p("is_high_risk")).alias("is_high_risk"),
        parse_ts(_p("onboarded_at")).alias("onboarded_at"),
        parse_ts(_p("updated_at")).alias("updated_at"),
        *_ENVELOPE,
    ).where(F.col("merchant_id").isNotNull())


def stg_merchants(raw_merchants: DataFrame) -> DataFrame:
    """Current row per merchant by load order; key is the envelope ID, else the payload's."""
    latest = latest_per_key(merchant_versions(raw_merchants), ["merchant_id"], load_order())
    return latest.select(*STG_MERCHANTS_COLUMNS)


def infer_merchants(raw_transactions: DataFrame) -> DataFrame:
    """Stand-in merchant table from transactions, for when no merchant source exists.

    One merchant per non-empty merchant ID, taken from its last-loaded transaction.
    """
    df = R.with_payload(raw_transactions, R.TRANSACTIONS)
    rows = df.select(
        blank_to_null(_p("merchant_id")).alias("merchant_id"),
        lower_text(_p("merchant_category")).alias("merchant_category"),
        *_ENVELOPE,
    ).where(F.col("merchant_id").isNotNull())
    latest = latest_per_key(rows, ["merchant_id"], load_order())
    return latest.select(
        "merchant_id",
        F.concat(F.lit("raw_mer_"), F.md5(F.col("merchant_id"))).alias("raw_merchant_id"),
        F.concat(F.lit("Unknown Merchant "), F.col("merchant_id")).alias("merchant_name"),
        F.coalesce(F.col("merchant_category"), F.lit("unknown")).alias("merchant_category"),
        F.lit("low").alias("risk_tier"),
        F.lit(False).alias("is_high_risk"),
    )


MERCHANT_SOURCE_COLUMNS = ("merchant_id", "merchant_name", "merchant_category", "merchant_country",
                           "merchant_city", "risk_tier", "is_high_risk")


MERCHANT_DIMENSION_SCHEMA = (
    "merchant_id string, merchant_name string, merchant_category string, merchant_country string, "
    "merchant_city string, risk_tier string, is_high_risk boolean, onboarded_at timestamp, "
    "updated_at timestamp, dt date, batch_id string, loaded_at timestamp")

# Columns a merchant source must have to be used instead of inferring merchants.
REQUIRED_MERCHANT_COLUMNS = ("raw_merchant_id", "merchant_id", "payload", "source_file_path", "dt",
                             "batch_id", "loaded_at")


def merchant_dimension(raw_merchants: DataFrame | None, raw_transactions: DataFrame) -> DataFrame:
    """stg_merchants when a usable merchant source exists (all required columns present),
    else merchants inferred from transactions; with neither, an empty typed table."""
    usable = raw_merchants is not None and set(REQUIRED_MERCHANT_COLUMNS) <= {
        c.lower() for c in raw_merchants.columns}
    if usable:
        return stg_merchants(raw_merchants)
    if raw_transactions is None:
        return SparkSession.getActiveSession().createDataFrame([], MERCHANT_DIMENSION_SCHEMA)
    inferred = infer_merchants(raw_transactions)
    return inferred.select(
        "merchant_id", "merchant_name", "merchant_category",
        F.lit(None).cast("string").alias("merchant_country"),
        F.lit(None).cast("string").alias("merchant_city"),
        "risk_tier", "is_high_risk",
        F.lit(None).cast("timestamp").alias("onboarded_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("date").alias("dt"),
        F.lit(None).cast("string").alias("batch_id"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def transaction_versions(raw_transactions: DataFrame) -> DataFrame:
    df = R.with_payload(raw_transactions, R.TRANSACTIONS)
    rank_time = parse_ts(F.coalesce(_p("status_updated_at"), _p("updated_at")))
    updated = F.coalesce(parse_ts(F.coalesce(_p("updated_at"), _p("status_updated_at"))),
                         F.col("loaded_at"))
    return df.select(
        _p("transaction_id").alias("transaction_id"),
        _p("account_id").alias("account_id"),
        _p("customer_id").alias("customer_id"),
        lower_text(_p("transaction_type")).alias("transaction_type"),
        parse_ts(_p("transaction_timestamp")).alias("transaction_timestamp"),
        parse_ts(_p("status_updated_at")).alias("status_updated_at"),
        updated.alias("updated_at"),
        blank_to_null(_p("amount")).try_cast(MONEY).alias("amount"),
        upper_text(_p("currency")).alias("currency"),
        blank_to_null(_p("merchant_id")).alias("merchant_id"),
        lower_text(_p("merchant_category")).alias("merchant_category"),
        lower_text(_p("status")).alias("status"),
        _p("payment_method").alias("payment_method"),
        blank_to_null(_p("fee_amount")).try_cast(MONEY).alias("fee_amount"),
        _p("failure_reason").alias("failure_reason"),
        *_ENVELOPE,
        rank_time.alias("_rank_time"),
    ).where(F.col("transaction_id").isNotNull())


def transaction_order():
    return [F.col("_rank_time").desc_nulls_last(), *load_order()]


def latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Latest version per transaction by business time, before the parent filters."""
    return latest_per_key(transaction_versions(raw_transactions), ["transaction_id"],
                          transaction_order())


def stg_transactions(raw_transactions: DataFrame, accounts: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Current row per transaction, kept only if its (account, customer) pair and customer are staged.

    ``accounts`` is stg_accounts and ``customers`` stg_customers.
    """
    pairs = accounts.select("account_id", "customer_id")
    kept = (latest_transactions(raw_transactions)
            .join(pairs, ["account_id", "customer_id"], "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return kept.select(*STG_TRANSACTIONS_COLUMNS)


def product_event_versions(raw_product_events: DataFrame) -> DataFrame:
    df = R.with_payload(raw_product_events, R.PRODUCT_EVENTS)
    return df.select(
        _p("event_id").alias("event_id"),
        _p("customer_id").alias("customer_id"),
        blank_to_null(_p("account_id")).alias("account_id"),
        _p("session_id").alias("session_id"),
        _p("event_name").alias("event_name"),
        parse_ts(_p("event_timestamp")).alias("event_timestamp"),
        _p("platform").alias("platform"),
        _p("device_type").alias("device_type"),
        _p("app_version").alias("app_version"),
        _p("screen_name").alias("screen_name"),
        _p("feature_name").alias("feature_name"),
        _p("event_properties").alias("event_properties"),
        *_ENVELOPE,
    ).where(F.col("event_id").isNotNull())


def stg_product_events(raw_product_events: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per product event (latest load), case kept, customer must be staged."""
    latest = latest_per_key(product_event_versions(raw_product_events), ["event_id"], load_order())
    kept = latest.join(customers.select("customer_id"), "customer_id", "left_semi")
    return kept.select(*STG_PRODUCT_EVENTS_COLUMNS)


def kyc_versions(raw_kyc: DataFrame) -> DataFrame:
    df = R.with_payload(raw_kyc, R.KYC_APPLICATIONS)
    return df.select(
        _p("kyc_application_id").alias("kyc_application_id"),
        F.col("raw_kyc_application_id"),
        _p("customer_id").alias("customer_id"),
        parse_ts(_p("submitted_at")).alias("submitted_at"),
        parse_ts(_p("reviewed_at")).alias("reviewed_at"),
        lower_text(_p("kyc_status")).alias("kyc_status"),
        lower_text(_p("kyc_level")).alias("kyc_level"),
        _p("document_type").alias("document_type"),
        _p("country").alias("country"),
        blank_to_null(_p("risk_score")).try_cast(MONEY).alias("risk_score"),
        _p("rejection_reason").alias("rejection_reason"),
        _p("review_channel").alias("review_channel"),
        _p("reviewer_type").alias("reviewer_type"),
        *_ENVELOPE,
    ).where(F.col("kyc_application_id").isNotNull())


def stg_kyc_applications(raw_kyc: DataFrame, customers: DataFrame) -> DataFrame:
    """Current row per KYC application by load order, customer must be staged."""
    latest = latest_per_key(kyc_versions(raw_kyc), ["kyc_application_id"], load_order())
    kept = latest.join(customers.select("customer_id"), "customer_id", "left_semi")
    return kept.select(*STG_KYC_COLUMNS)


class Staged:
    """The six staged entities over one set of raw tables.

    Each is built on first use and is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, raws):
        self.raws = raws
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def stored(cls, raws, tables: dict[str, DataFrame]) -> "Staged":
        """Staged entities read back from stored tables (``stg_accounts_full`` carries the path)."""
        obj = cls(raws)
        names = {"stg_customers": "customers", "stg_accounts_full": "accounts_full",
                 "stg_merchants_full": "merchants", "stg_transactions": "transactions",
                 "stg_product_events": "product_events",
                 "stg_kyc_applications": "kyc_applications"}
        for table, attr in names.items():
            if table in tables:
                obj.__dict__[attr] = tables[table]
        if "stg_customers" in tables:
            obj.__dict__["customer_keys"] = tables["stg_customers"].select("customer_id")
        return obj

    @cached_property
    def customers(self) -> DataFrame:
        return stg_customers(self.raws["raw_customers"])

    @cached_property
    def customer_keys(self) -> DataFrame:
        return customer_keys(self.raws["raw_customers"])

    @cached_property
    def accounts_full(self) -> DataFrame:
        return stg_accounts(self.raws["raw_accounts"], self.customer_keys, full=True)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.accounts_full.select(*STG_ACCOUNTS_COLUMNS)

    @cached_property
    def merchants(self) -> DataFrame:
        return merchant_dimension(self.raws.get("raw_merchants"), self.raws["raw_transactions"])

    @cached_property
    def transactions(self) -> DataFrame:
        return stg_transactions(self.raws["raw_transactions"], self.accounts, self.customer_keys)

    @cached_property
    def product_events(self) -> DataFrame:
        return stg_product_events(self.raws["raw_product_events"], self.customer_keys)

    @cached_property
    def kyc_applications(self) -> DataFrame:
        return stg_kyc_applications(self.raws["raw_kyc_applications"], self.customer_keys)
