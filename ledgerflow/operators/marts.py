"""Reporting marts: core, finance, growth, product and risk views over the models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import DAILY_ACTIVITY_EVENTS, FAILED_STATUSES, SUCCESS_STATUSES
from ..functions.times import elapsed_days, ts_lit
from ..sources.lookups import lookup
from .models import _avg_exact, _rate

SUM_TYPE = "decimal(38,2)"


def _success_flag(status: str = "transaction_status", listed_success: str = "_listed_success",
                  listed: str = "_listed"):
    """Code-list is_success when the status is listed, else membership of the success words."""
    return (F.when(F.col(status).isNull(), F.lit(None).cast("boolean"))
            .when(F.col(listed), F.col(listed_success))
            .otherwise(F.col(status).isin(*SUCCESS_STATUSES)))


def _with_status_codes(enriched: DataFrame, reference_codes: DataFrame) -> DataFrame:
    codes = lookup(reference_codes, "transaction_status").select(
        F.col("code").alias("transaction_status"), F.col("label").alias("transaction_status_label"),
        F.col("is_success").alias("_listed_success"), F.lit(True).alias("_listed"))
    return enriched.join(codes, "transaction_status", "left")


# ---------------------------------------------------------------- core

CORE_CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "country", "city", "signup_channel",
    "customer_segment", "employment_status", "income_band", "risk_segment", "customer_status",
    "created_at", "latest_kyc_status", "latest_kyc_level", "is_kyc_approved", "days_since_signup",
)


def core_customer(profile: DataFrame) -> DataFrame:
    """Customer reporting view: profile, signup and latest KYC, without phone or age."""
    return profile.select(*CORE_CUSTOMER_COLUMNS)


CORE_ACCOUNT_COLUMNS = (
    "account_id", "customer_id", "account_type_label", "account_sub_type_label",
    "plan_tier_label", "is_paid_tier", "current_balance", "latest_kyc_status", "risk_segment",
)


def core_account(account_enriched: DataFrame) -> DataFrame:
    return account_enriched.select(*CORE_ACCOUNT_COLUMNS)


def customer_account_summary(customer_accounts: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per account and each of its transactions; accounts without any appear once.

    Joined on account_id only, so a transaction on another customer's account
    still lands on that account. Not aggregated.
    """
    tx = enriched.select("account_id", "transaction_id", "transaction_ts", "amount",
                         "transaction_status")
    return customer_accounts.join(tx, "account_id", "left").select(
        "account_id", "customer_id", "account_type", "account_status", "customer_status",
        "transaction_id", "transaction_ts", "amount", "transaction_status")


def dim_customer_current(customers: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Current customers with full name, approval from the customer row and age in whole days."""
    return customers.select(
        "customer_id",
        F.when(F.col("first_name").isNull() & F.col("last_name").isNull(),
               F.lit(None).cast("string"))
        .otherwise(F.concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        "email", "country", "signup_channel", "kyc_status",
        (F.col("kyc_status") == "approved").alias("is_kyc_approved"),
        "created_at",
        elapsed_days(F.col("created_at"), ts_lit(as_of)).alias("customer_age_days"),
    )


def dim_customer_history(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("customer_id", "kyc_status", "customer_segment", "risk_segment",
                           "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def transaction_status_history(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("transaction_id", "status", "amount", "fee_amount", "failure_reason",
                           "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


# ---------------------------------------------------------------- finance

def fin_transactions(enriched: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Labelled transactions; success from the status code list, else the success words."""
    df = _with_status_codes(enriched, reference_codes)
    return df.select(
        "transaction_id", "transaction_date", "customer_id", "account_id",
        "transaction_type_label", "transaction_status", "transaction_status_label",
        _success_flag().alias("is_successful_transaction"), "amount", "currency",
        "merchant_name")


def fin_transactions_current(enriched: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Current transactions with successful, failed and pending flags."""
    df = _with_status_codes(enriched, reference_codes)
    status = F.col("transaction_status")
    return df.select(
        "transaction_id", "transaction_date", "transaction_type", "transaction_status", "amount",
        "fee_amount", "currency", "merchant_category", "failure_reason",
        F.coalesce("status_updated_at", "updated_at").alias("status_updated_at"),
        _success_flag().alias("is_successful"),
        status.isin(*FAILED_STATUSES).alias("is_failed"),
        (status == "pending").alias("is_pending"),
    )


FIN_DAILY_TRANSACTIONS_COLUMNS = (
    "transaction_id", "transaction_date", "transaction_ts", "customer_id", "account_id",
    "account_type", "plan_tier", "transaction_type", "transaction_status", "amount", "fee_amount",
    "currency", "merchant_id", "merchant_name", "merchant_category", "country", "signup_channel",
)


def fin_daily_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.select(*FIN_DAILY_TRANSACTIONS_COLUMNS)


def fin_daily_finance_metrics(enriched: DataFrame) -> DataFrame:
    """By date and currency; failed includes declined; volume and average over all statuses."""
    status = F.lower("transaction_status")
    agg = enriched.groupBy("transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(status.isin(*SUCCESS_STATUSES)).alias("completed_transaction_count"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed_transaction_count"),
        F.sum("amount").cast(SUM_TYPE).alias("gross_transaction_volume"),
        F.lit(0).cast(SUM_TYPE).alias("fee_revenue"),
        _avg_exact(F.col("amount")).alias("average_transaction_value"),
    )
    return agg.withColumn("transaction_success_rate",
                          _rate(F.col("completed_transaction_count"), F.col("transaction_count")))


def _daily_totals(df: DataFrame, keys: list) -> DataFrame:
    status = F.lower("transaction_status")
    done = status.isin(*SUCCESS_STATUSES)
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(done).alias("completed_transaction_count"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed_transaction_count"),
        F.count_if(status == "pending").alias("pending_transaction_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("gross_transaction_volume"),
        F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
        .alias("completed_transaction_volume"),
        F.coalesce(F.sum(F.when(done, F.col("fee_amount"))), F.lit(0)).cast(SUM_TYPE)
        .alias("fee_revenue"),
        _avg_exact(F.col("amount")).alias("average_transaction_amount"),
    )
    return agg.withColumn("transaction_success_rate",
                          _rate(F.col("completed_transaction_count"), F.col("transaction_count")))


def fin_daily_transaction_metrics(enriched: DataFrame) -> DataFrame:
    """Daily totals across all currencies (amounts of different currencies added as they are)."""
    return _daily_totals(enriched, ["transaction_date"])


def merchant_performance(transactions: DataFrame, merchants: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Per merchant and its attributes: outcome counts, volume, fees, first/latest transaction.

    merchant_category is the transaction's own, so one merchant may span rows. Currencies are
    added as they are. Transactions are summed up first, so merchants join one row each.
    """
    status = lookup(reference_codes, "transaction_status").select(
        F.col("code").alias("transaction_status"), "is_success")
    ok = F.coalesce(F.col("is_success"), F.lit(False))
    totals = (transactions.where(F.col("merchant_id").isNotNull()).join(status, "transaction_status", "left")
              .groupBy("merchant_id", "merchant_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(ok).alias("successful_transaction_count"),
        F.count_if(~ok).alias("unsuccessful_transaction_count"),
        F.sum("amount").cast(SUM_TYPE).alias("gross_transaction_volume"),
        _avg_exact(F.col("amount")).alias("average_transaction_value"),
        F.coalesce(F.sum("fee_amount"), F.lit(0)).cast(SUM_TYPE).alias("fee_revenue"),
        F.min("transaction_ts").alias("first_transaction_ts"),
        F.max("transaction_ts").alias("latest_transaction_ts"),
        F.max("loaded_at").alias("latest_ingested_at"),
    ))
    attributes = merchants.select(
        "merchant_id", "merchant_name", "merchant_country", "merchant_city",
        F.col("risk_tier").alias("merchant_risk_tier"), F.col("is_high_risk").alias("is_high_risk_merchant"))
    return totals.join(attributes, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "merchant_category", "merchant_country", "merchant_city",
        "merchant_risk_tier", "is_high_risk_merchant", *totals.columns[2:])


# ---------------------------------------------------------------- growth and product

def customer_activation(customers: DataFrame, kyc_status: DataFrame, accounts: DataFrame,
                        transactions: DataFrame) -> DataFrame:
    """Per customer: KYC, approval, account, first completed transaction and days to activation.

    Accounts and transactions are reduced to one row per customer before the
    joins (partial aggregation runs map-side, so a busy customer is not shipped whole).
    """
    kyc = kyc_status.select("customer_id", F.lit(True).alias("has_kyc"),
                            F.col("is_kyc_approved").alias("_approved"))
    acct = accounts.groupBy("customer_id").agg(F.lit(True).alias("has_account"))
    first_tx = (transactions.where(F.col("status") == "completed")
                .groupBy("customer_id")
                .agg(F.min("transaction_timestamp").alias("first_transaction_at"),
                     F.lit(True).alias("_has_completed")))
    df = (customers.select("customer_id", "created_at", "signup_channel")
          .join(kyc, "customer_id", "left").join(acct, "customer_id", "left")
          .join(first_tx, "customer_id", "left"))
    return df.select(
        "customer_id", F.to_date("created_at").alias("signup_date"), "signup_channel",
        F.coalesce("has_kyc", F.lit(False)).alias("has_kyc"),
        F.coalesce("_approved", F.lit(False)).alias("is_kyc_approved"),
        F.coalesce("has_account", F.lit(False)).alias("has_account"),
        F.coalesce("_has_completed", F.lit(False)).alias("has_completed_transaction"),
        "first_transaction_at",
        F.col("first_transaction_at").alias("activated_at"),
        elapsed_days(F.col("created_at"), F.col("first_transaction_at")).alias("days_to_activation"),
    )


def signup_funnel(activation: DataFrame) -> DataFrame:
    """By signup date and channel: independent step flags counted, and the activation rate."""
    agg = activation.groupBy("signup_date", "signup_channel").agg(
        F.count(F.lit(1)).alias("customers_signed_up"),
        F.count_if("has_kyc").alias("kyc_submitted"),
        F.count_if("is_kyc_approved").alias("kyc_approved"),
        F.count_if("has_account").alias("accounts_opened"),
        F.count_if("has_completed_transaction").alias("activated_customers"),
    )
    return agg.withColumn("activation_rate",
                          _rate(F.col("activated_customers"), F.col("customers_signed_up")))


def daily_active_users(user_activity: DataFrame) -> DataFrame:
    """By date and platform over the user-day table (one row per customer, so counts are distinct)."""
    return user_activity.groupBy("activity_date", "platform").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("event_count").cast("bigint").alias("total_events"),
        F.sum("session_count").cast("bigint").alias("total_sessions"),
        F.count_if("used_investment_feature").alias("investment_users"),
        F.count_if("used_card_feature").alias("card_users"),
        F.count_if("used_transfer_feature").alias("transfer_users"),
    )


def daily_product_activity(events: DataFrame) -> DataFrame:
    """By UTC event date: events, distinct customers and sessions, and seven named event counts."""
    name = F.col("event_name")
    return events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("session_id").alias("sessions"),
        *[F.count_if(name == ev).alias(col) for col, ev in DAILY_ACTIVITY_EVENTS],
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """By first week and weeks since then: customers active again and their share of the cohort.

    Weeks start on Monday 00:00 UTC; events without a time don't count. Events are cut to one row
    per customer and week before anything is compared.
    """
    weeks = (events.where(F.col("event_timestamp").isNotNull())
             .select("customer_id", F.to_date(F.date_trunc("week", "event_timestamp")).alias("week"))
             .distinct())
    first = F.min("week").over(Window.partitionBy("customer_id"))
    active = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", F.expr("cast(datediff(week, cohort_week) / 7 as int)")
                       .alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # the whole cohort is active in its first week
    size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active_customers",
        _rate(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"))


# ---------------------------------------------------------------- risk

def kyc_risk_daily(funnel: DataFrame) -> DataFrame:
    """By submission date, status and level: counts, average risk, status counts and rates."""
    agg = funnel.groupBy(F.to_date("submitted_at").alias("submitted_date"), "kyc_status",
                         "kyc_level").agg(
        F.count(F.lit(1)).alias("application_count"),
        _avg_exact(F.col("risk_score")).alias("avg_risk_score"),
        F.count_if("is_approved").alias("approved_count"),
        F.count_if("is_rejected").alias("rejected_count"),
        F.count_if("is_manual_review").alias("manual_review_count"),
        F.count_if("is_pending").alias("pending_count"),
    )
    return (agg.withColumn("approval_rate", _rate(F.col("approved_count"), F.col("application_count")))
            .withColumn("manual_review_rate",
                        _rate(F.col("manual_review_count"), F.col("application_count"))))


def risk_customer_summary(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per customer from its history: versions, first/latest seen, ever manual review or rejected.

    A customer with no history falls back to its current row, counted once.
    """
    hist = snapshot.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min("valid_from").alias("_first"),
        F.max("valid_from").alias("_latest"),
        F.bool_or(F.col("kyc_status") == "manual_review").alias("_ever_mr"),
        F.bool_or(F.col("kyc_status") == "rejected").alias("_ever_rej"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("valid_from"))).alias("_open_from"),
    )
    df = customers.join(hist, "customer_id", "left")
    has = F.col("_versions").isNotNull()
    return df.select(
        "customer_id", F.col("kyc_status").alias("current_kyc_status"), "risk_segment",
        F.coalesce("_versions", F.lit(1).cast("bigint")).alias("version_count"),
        F.when(has, F.col("_first")).otherwise(F.col("updated_at")).alias("first_seen_at"),
        F.when(has, F.col("_latest")).otherwise(F.col("updated_at")).alias("latest_seen_at"),
        F.when(has, F.col("_ever_mr")).otherwise(F.col("kyc_status") == "manual_review")
        .alias("ever_manual_review"),
        F.when(has, F.col("_ever_rej")).otherwise(F.col("kyc_status") == "rejected")
        .alias("ever_rejected"),
        F.when(has, F.col("_open_from")).otherwise(F.col("updated_at"))
        .alias("current_version_started_at"),
    )


# ---------------------------------------------------------------- dashboards

def transaction_kpis(enriched: DataFrame) -> DataFrame:
    """Headline numbers over all current transactions, with the daily metrics' definitions."""
    return _daily_totals(enriched, []).select(
        "transaction_count", "gross_transaction_volume", "fee_revenue", "transaction_success_rate")


def transaction_breakdowns(current: DataFrame) -> DataFrame:
    """Count and volume by status, by type and by merchant category, in one grouping-sets pass."""
    df = current.select("transaction_status", "transaction_type", "merchant_category", "amount")
    agg = (df.groupingSets([["transaction_status"], ["transaction_type"], ["merchant_category"]],
                           "transaction_status", "transaction_type", "merchant_category")
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.sum("amount").cast(SUM_TYPE).alias("volume"),
                F.grouping_id().alias("_gid")))
    # grouping_id bits: status=4, type=2, category=1; the set's own column has bit 0
    dim = (F.when(F.col("_gid") == 3, F.lit("status"))
           .when(F.col("_gid") == 5, F.lit("type"))
           .otherwise(F.lit("merchant_category")))
    value = (F.when(F.col("_gid") == 3, F.col("transaction_status"))
             .when(F.col("_gid") == 5, F.col("transaction_type"))
             .otherwise(F.col("merchant_category")))
    return agg.select(dim.alias("dimension"), value.alias("value"), "transaction_count", "volume")


def failed_transactions(current: DataFrame) -> DataFrame:
    """Failed, declined and errored transactions with their reasons."""
    return current.where(F.col("is_failed")).select(
        "transaction_id", "transaction_date", "transaction_status", "failure_reason", "amount",
        "currency", "transaction_type", "merchant_category")


FIN_DAILY_KPIS_COLUMNS = (
    "transaction_date", "currency", "transaction_count", "approved_transaction_count",
    "declined_transaction_count", "failed_transaction_count", "approved_transaction_amount",
    "average_approved_transaction_amount", "transaction_success_rate",
)


def fin_daily_kpis(daily_metrics: DataFrame) -> DataFrame:
    """Publishes the daily finance metrics as the finance KPI table."""
    return daily_metrics.select(*FIN_DAILY_KPIS_COLUMNS)


def merchant_daily_volume(enriched: DataFrame) -> DataFrame:
    """Per merchant and transaction date: transactions, successful ones (code-list flag),
    volume and fees. The per-day form of the merchant performance report; currencies are
    added as they are."""
    ok = F.col("is_success") == F.lit(True)
    return (enriched.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id", "transaction_date").agg(
                F.count(F.lit(1)).alias("transaction_count"),
                F.count_if(ok).alias("successful_transaction_count"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("gross_transaction_volume"),
                F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0)).cast(SUM_TYPE)
                .alias("successful_volume"),
                F.coalesce(F.sum("fee_amount"), F.lit(0)).cast(SUM_TYPE).alias("fee_revenue")))
