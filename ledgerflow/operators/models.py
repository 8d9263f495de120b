"""Intermediate models: KYC status, profiles, enriched accounts, the transaction fact, daily metrics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import FAILED_STATUSES_STRICT, KYC_FLAG_STATUSES, SUCCESS_STATUSES
from ..functions.times import elapsed_minutes, ts_lit, whole_years
from ..sources.lookups import lookup

TRANSACTIONS_ENRICHED_COLUMNS = (
    "transaction_id", "transaction_date", "transaction_ts", "account_id", "customer_id",
    "transaction_type", "transaction_type_label", "transaction_flow", "amount", "fee_amount",
    "currency", "transaction_status", "is_success", "failure_reason", "merchant_id",
    "merchant_name", "merchant_category", "merchant_risk_tier", "is_high_risk_merchant",
    "account_type", "account_sub_type", "plan_tier", "country", "signup_channel",
    "customer_segment", "risk_segment", "status_updated_at", "updated_at", "loaded_at",
)


def _status_flags(status_col: str, prefix: str) -> list:
    names = {"manual_review": "manual_review"}
    return [(F.col(status_col) == s).alias(f"{prefix}{names.get(s, s)}") for s in KYC_FLAG_STATUSES]


def customer_kyc_status(kyc: DataFrame) -> DataFrame:
    """Latest KYC application per customer, by coalesce(reviewed_at, submitted_at) desc.

    An application with neither time ranks first; ties go to the greater application ID.
    ``kyc`` is stg_kyc_applications.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.coalesce("reviewed_at", "submitted_at").desc_nulls_first(),
        F.col("kyc_application_id").desc())
    latest = kyc.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select(
        "customer_id",
        F.col("kyc_application_id").alias("latest_kyc_application_id"),
        F.col("kyc_status").alias("latest_kyc_status"),
        F.col("kyc_level").alias("latest_kyc_level"),
        F.col("risk_score").alias("latest_risk_score"),
        F.col("submitted_at").alias("latest_kyc_submitted_at"),
        F.col("reviewed_at").alias("latest_kyc_reviewed_at"),
        *_status_flags("kyc_status", "is_kyc_"),
    )


def int_customers(customers: DataFrame) -> DataFrame:
    """Narrow customer table for joins; customer_status is the customer row's kyc_status."""
    return customers.select(
        "customer_id", F.col("kyc_status").alias("customer_status"), "country", "created_at",
        "batch_id", "source_file_path", F.col("loaded_at").alias("ingested_at"))


def customer_profile(customers: DataFrame, kyc_status: DataFrame,
                     as_of: str | _dt.datetime) -> DataFrame:
    """Customers with latest KYC (flags defaulted to false), age in whole years and days since signup."""
    as_of_date = F.to_date(ts_lit(as_of))
    joined = customers.join(kyc_status, "customer_id", "left")
    flags = [f"is_kyc_{s}" for s in KYC_FLAG_STATUSES]
    return joined.select(
        "customer_id", "signup_channel", "customer_segment", "risk_segment", "country",
        "created_at", F.col("kyc_status").alias("customer_status"), "latest_kyc_status",
        "latest_kyc_level",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
        whole_years(F.col("date_of_birth"), as_of_date).alias("customer_age"),
        F.datediff(as_of_date, F.to_date("created_at")).alias("days_since_signup"),
        # kept for the reporting views; callers project what they need
        "first_name", "last_name", "email", "city", "employment_status", "income_band",
    )


CUSTOMER_PROFILE_COLUMNS = (
    "customer_id", "signup_channel", "customer_segment", "risk_segment", "country", "created_at",
    "customer_status", "latest_kyc_status", "latest_kyc_level", "is_kyc_approved",
    "is_kyc_rejected", "is_kyc_pending", "is_kyc_manual_review", "is_kyc_expired",
    "customer_age", "days_since_signup",
)


def int_accounts(accounts: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Accounts with type, subtype and plan labels from the code lists (exact, case-sensitive)."""
    types = lookup(reference_codes, "account_type").select(
        F.col("code").alias("account_type"), F.col("label").alias("account_type_label"),
        F.col("group_code").alias("account_type_group"))
    subs = lookup(reference_codes, "account_sub_type").select(
        F.col("code").alias("account_sub_type"), F.col("parent_code").alias("account_type"),
        F.col("label").alias("account_sub_type_label"),
        F.col("group_code").alias("account_sub_type_group"))
    plans = lookup(reference_codes, "plan_tier").select(
        F.col("code").alias("plan_tier"), F.col("label").alias("plan_tier_label"),
        F.col("rank").alias("plan_tier_rank"), F.col("is_paid").alias("is_paid_tier"))
    return (accounts.join(types, "account_type", "left")
            .join(subs, ["account_sub_type", "account_type"], "left")
            .join(plans, "plan_tier", "left"))


ACCOUNT_ENRICHED_COLUMNS = (
    "account_id", "customer_id", "account_type", "account_type_label", "account_type_group",
    "account_sub_type", "account_sub_type_label", "account_sub_type_group", "plan_tier",
    "plan_tier_label", "plan_tier_rank", "is_paid_tier", "currency", "account_status",
    "opened_at", "closed_at", "initial_balance", "current_balance", "signup_channel",
    "customer_segment", "latest_kyc_status", "risk_segment",
)


def account_enriched(accounts: DataFrame, reference_codes: DataFrame,
                     profile: DataFrame) -> DataFrame:
    """int_accounts plus the owner's channel, segment, latest KYC status and risk segment."""
    owners = profile.select("customer_id", "signup_channel", "customer_segment",
                            "latest_kyc_status", "risk_segment")
    return (int_accounts(accounts, reference_codes).join(owners, "customer_id", "left")
            .select(*ACCOUNT_ENRICHED_COLUMNS))


CUSTOMER_ACCOUNTS_COLUMNS = (
    "account_id", "customer_id", "account_type", "account_sub_type", "plan_tier",
    "account_status", "currency", "current_balance", "opened_at", "customer_status", "country",
    "customer_created_at",
)


def customer_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per account with its customer's status, country and creation time."""
    cust = customers.select("customer_id", F.col("kyc_status").alias("customer_status"),
                            "country", F.col("created_at").alias("customer_created_at"))
    return accounts.join(cust, "customer_id", "left").select(*CUSTOMER_ACCOUNTS_COLUMNS)


def int_merchants(merchants: DataFrame) -> DataFrame:
    """Reusable merchant dimension with reporting names."""
    return merchants.select(
        "merchant_id", "merchant_name", "merchant_category", "merchant_country", "merchant_city",
        F.col("risk_tier").alias("merchant_risk_tier"),
        F.col("is_high_risk").alias("is_high_risk_merchant"), "onboarded_at", "updated_at",
        "batch_id", F.col("loaded_at").alias("ingested_at"))


INT_TRANSACTIONS_COLUMNS = (
    "transaction_id", "account_id", "customer_id", "transaction_ts", "transaction_date",
    "status_updated_at", "updated_at", "amount", "currency", "transaction_type",
    "transaction_status", "payment_method", "merchant_id", "merchant_category", "fee_amount",
    "failure_reason", "batch_id", "loaded_at",
)


def int_transactions(transactions: DataFrame) -> DataFrame:
    """Staged transactions with their UTC date; time and status renamed for reporting.

    Kept incrementally with ``history.incremental_upsert`` on ``loaded_at``.
    """
    return transactions.withColumns({
        "transaction_ts": F.col("transaction_timestamp"),
        "transaction_date": F.to_date("transaction_timestamp"),
        "transaction_status": F.col("status")}).select(*INT_TRANSACTIONS_COLUMNS)


def _account_attributes(accounts_full: DataFrame) -> DataFrame:
    return accounts_full.select(
        "account_id", "customer_id", "account_type", "account_sub_type", "plan_tier",
        F.col("source_file_path").alias("_acct_path"))


def _enrich(with_account: DataFrame, customers: DataFrame, merchants: DataFrame,
            reference_codes: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", "country", "signup_channel", "customer_segment",
                            "risk_segment", F.col("source_file_path").alias("_cust_path"))
    merch = merchants.select(F.col("merchant_id").alias("_merchant"), "merchant_name",
                             F.col("risk_tier").alias("merchant_risk_tier"),
                             F.col("is_high_risk").alias("is_high_risk_merchant"))
    ttype = lookup(reference_codes, "transaction_type").select(
        F.col("code").alias("transaction_type"), F.col("label").alias("transaction_type_label"),
        F.col("group_code").alias("transaction_flow"))
    tstatus = lookup(reference_codes, "transaction_status").select(
        F.col("code").alias("status"), "is_success")
    # transactions without a merchant spread over keys of their own instead of meeting at null
    merchant_key = F.coalesce("merchant_id", F.concat(F.lit("\0"), "transaction_id"))
    df = (with_account.join(cust, "customer_id", "left")
          .withColumn("_merchant", merchant_key).join(merch, "_merchant", "left")
          .join(ttype, "transaction_type", "left")
          .join(tstatus, "status", "left"))
    return df.select(
        "transaction_id",
        F.to_date("transaction_timestamp").alias("transaction_date"),
        F.col("transaction_timestamp").alias("transaction_ts"),
        "account_id", "customer_id", "transaction_type", "transaction_type_label",
        "transaction_flow", "amount", "fee_amount", "currency",
        F.col("status").alias("transaction_status"), "is_success", "failure_reason",
        "merchant_id", "merchant_name", "merchant_category", "merchant_risk_tier",
        "is_high_risk_merchant", "account_type", "account_sub_type", "plan_tier", "country",
        "signup_channel", "customer_segment", "risk_segment", "status_updated_at", "updated_at",
        "loaded_at",
        F.coalesce("_acct_path", "_cust_path").alias("source_file_path"),
    )


def transactions_enriched(transactions: DataFrame, accounts_full: DataFrame,
                          customers: DataFrame, merchants: DataFrame,
                          reference_codes: DataFrame) -> DataFrame:
    """The central transaction fact: each staged transaction with its dimensions.

    Left joins only, each against a dimension unique on its key, so no row is
    dropped or repeated. ``accounts_full`` is stg_accounts with its
    ``source_file_path``. A hot account or customer is split by AQE's skew-join
    handling rather than landing whole on one task.
    """
    acct = _account_attributes(accounts_full).drop("customer_id")
    return _enrich(transactions.join(acct, "account_id", "left"), customers, merchants,
                   reference_codes)


def transactions_enriched_from_versions(latest_transactions: DataFrame, accounts_full: DataFrame,
                                        customers: DataFrame, merchants: DataFrame,
                                        reference_codes: DataFrame) -> DataFrame:
    """The transaction fact straight from the latest transaction versions.

    Staging keeps a transaction when its (account, customer) pair is a staged
    account, whose customer is then staged too; an inner join on that pair does
    the check and fetches the account's attributes in one step, so accounts are
    joined once instead of twice and no separate customer check is needed.
    """
    acct = _account_attributes(accounts_full)
    return _enrich(latest_transactions.join(acct, ["account_id", "customer_id"], "inner"),
                   customers, merchants, reference_codes)


def _rate(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _avg_exact(amount):
    """Average of a decimal column from its exact sum, as a double."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))


def daily_finance_metrics(enriched: DataFrame) -> DataFrame:
    """By transaction date and currency: counts by outcome, approved volume and success rate.

    Declined is counted apart from failed here. Amounts are not converted between currencies.
    """
    status = F.lower("transaction_status")
    ok = status.isin(*SUCCESS_STATUSES)
    approved_amount = F.when(ok, F.col("amount"))
    agg = enriched.groupBy("transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(ok).alias("approved_transaction_count"),
        F.count_if(status == "declined").alias("declined_transaction_count"),
        F.count_if(status.isin(*FAILED_STATUSES_STRICT)).alias("failed_transaction_count"),
        F.coalesce(F.sum(approved_amount), F.lit(0)).cast("decimal(38,2)")
        .alias("approved_transaction_amount"),
        _avg_exact(approved_amount).alias("average_approved_transaction_amount"),
    )
    return agg.withColumn("transaction_success_rate",
                          _rate(F.col("approved_transaction_count"), F.col("transaction_count")))


def daily_user_activity(events: DataFrame) -> DataFrame:
    """Per UTC day, customer and platform: events, sessions, first/last event and feature use.

    A feature flag is true if any event qualifies, false if some event is
    decided false, and null if every event's test is null.
    """
    feature = F.lower("feature_name")
    name = F.col("event_name")

    def used(names, word):
        return F.bool_or(name.isin(*names) | feature.contains(word))

    return events.groupBy(
        F.to_date("event_timestamp").alias("activity_date"), "customer_id", "platform"
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        used(["investment_tab_viewed"], "investment").alias("used_investment_feature"),
        used(["card_screen_viewed"], "card").alias("used_card_feature"),
        used(["transfer_started", "transfer_completed"], "transfer").alias("used_transfer_feature"),
    )


def kyc_funnel(kyc: DataFrame) -> DataFrame:
    """Per KYC application: fractional minutes from submission to review, and status flags."""
    return kyc.select(
        "kyc_application_id", "customer_id", "submitted_at", "reviewed_at", "kyc_status",
        "kyc_level", "risk_score",
        elapsed_minutes(F.col("submitted_at"), F.col("reviewed_at")).alias("time_to_review_minutes"),
        *_status_flags("kyc_status", "is_"),
    )
