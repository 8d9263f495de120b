"""What customers do over time: fees by signup cohort, paths through app sessions, and how fast
transactions follow each other.

A single customer or session may hold a large share of all rows, so none of these jobs needs all
rows of one customer or session in one task: rows are also split by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import FAILED_STATUSES, SUCCESS_STATUSES


def cohort_fee_revenue(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Fees of each signup cohort by currency and months since signup, also summed up to each month.

    A cohort is a signup month and channel. Its size counts every customer of it; customers without
    a signup time are in none. A month without a successful transaction has no row.
    """
    members = customers.where(F.col("created_at").isNotNull()).select(
        "customer_id", "signup_channel", F.trunc("created_at", "month").alias("cohort_month"))
    sizes = members.groupBy("cohort_month", F.col("signup_channel").alias("_channel")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    paid = (transactions.where(F.col("transaction_timestamp").isNotNull()
                               & F.lower("status").isin(*SUCCESS_STATUSES))
            .groupBy("customer_id", "currency", F.trunc("transaction_timestamp", "month").alias("_month"))
            .agg(F.coalesce(F.sum("fee_amount"), F.lit(0)).alias("_fees")))  # one row a customer and month
    months = F.months_between("_month", "cohort_month").cast("int")
    found = (paid.join(members, "customer_id")
             .groupBy("cohort_month", "signup_channel", "currency", months.alias("month_number"))
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("_fees").cast("decimal(38,2)").alias("fee_revenue")))
    so_far = Window.partitionBy("cohort_month", "signup_channel", "currency").orderBy("month_number")
    return (found.withColumn("cumulative_fee_revenue", F.sum("fee_revenue").over(so_far).cast("decimal(38,2)"))
            .withColumnRenamed("cohort_month", "_cohort")
            .join(sizes, (F.col("_cohort") == F.col("cohort_month"))
                  & F.col("signup_channel").eqNullSafe(F.col("_channel")))
            .select("cohort_month", "signup_channel", "currency", "month_number", "cohort_size",
                    "active_customers", "fee_revenue", "cumulative_fee_revenue",
                    (F.col("cumulative_fee_revenue").cast("double") / F.col("cohort_size"))
                    .alias("revenue_per_customer")))


def session_event_flows(events: DataFrame) -> DataFrame:
    """How often each event is followed by each other one within a session, or ends the session.

    Followers within a day come from a window over the session's day. The last event of a day is
    followed by the first one of the session's next day, for which a row a day is enough.
    """
    session = ["customer_id", "session_id"]
    steps = (events.where(F.col("event_timestamp").isNotNull() & F.col("event_name").isNotNull()
                          & (F.col("session_id") != ""))
             .select(*session, F.to_date("event_timestamp").alias("_day"),
                     F.struct("event_timestamp", "event_id", "event_name").alias("_step")))
    by_day = Window.partitionBy(*session, "_day").orderBy("_step")
    within = steps.select(*session, F.col("_step.event_name").alias("event_name"),
                          F.lead("_step.event_name").over(by_day).alias("next_event_name")
                          ).where(F.col("next_event_name").isNotNull())
    days = steps.groupBy(*session, "_day").agg(F.min("_step").alias("_first"), F.max("_step").alias("_last"))
    between = days.select(*session, F.col("_last.event_name").alias("event_name"),
                          F.lead("_first.event_name").over(Window.partitionBy(*session).orderBy("_day"))
                          .alias("next_event_name"))
    pair = ["event_name", "next_event_name"]
    flows = (within.unionByName(between).groupBy(*session, *pair).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(*pair).agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("session_count")))
    return flows.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("event_name")))


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """Each transaction with its customer's activity in the hour and the 24 hours up to it.

    Every transaction adds to the customer's figures when it happens and is taken off again once it
    is too old, so each figure is a running sum, however many transactions a window holds. A
    merchant is taken off early if the customer comes back to it, and so counts once. A day's figures
    need that day and the one before, so every transaction is put into both its own day and the next.
    """
    at = F.col("transaction_timestamp")
    day = F.to_date(at)
    rows = transactions.where(at.isNotNull()).select(
        "transaction_id", "customer_id", "merchant_id", "currency", at.alias("_at"), day.alias("_own"),
        F.coalesce("amount", F.lit(0)).alias("_amount"),
        F.coalesce(F.lower("status").isin(*FAILED_STATUSES), F.lit(False)).cast("int").alias("_failed"),
        F.explode(F.array(day, F.date_add(day, 1))).alias("_day"))
    again = F.lead("_at").over(Window.partitionBy("customer_id", "_day", "merchant_id").orderBy("_at"))
    rows = rows.withColumn("_again", again)

    def change(when, hour=0, whole_day=0, merchant=0):
        known = F.when(F.col("merchant_id").isNotNull(), merchant).otherwise(0)
        return F.struct(when.alias("at"), F.lit(hour).alias("hour"), F.lit(whole_day).alias("day"),
                        (F.col("_failed") * whole_day).alias("failed"), known.alias("merchants"),
                        (F.col("_amount") * whole_day).cast("decimal(38,2)").alias("amount"))

    old = F.col("_at") + F.expr("interval 24 hours")
    changes = F.array(change(F.col("_at"), 1, 1, 1),
                      change(F.col("_at") + F.expr("interval 1 hour"), hour=-1),
                      change(old, whole_day=-1),
                      change(F.least(old, "_again"), merchant=-1))
    steps = rows.select("transaction_id", "customer_id", "currency", "_own", "_day",
                        F.posexplode(changes).alias("_kind", "_c")).where(F.to_date("_c.at") <= F.col("_day"))
    so_far = Window.partitionBy("customer_id", "_day").orderBy("_c.at")
    in_currency = Window.partitionBy("customer_id", "_day", "currency").orderBy("_c.at")
    figures = steps.select(
        "*", *[F.sum(f"_c.{c}").over(so_far).alias(name) for c, name in (
            ("hour", "transactions_1h"), ("day", "transactions_24h"), ("failed", "failed_24h"),
            ("merchants", "merchants_24h"))],
        F.sum("_c.amount").over(in_currency).cast("decimal(38,2)").alias("amount_24h"))
    return figures.where((F.col("_kind") == 0) & (F.col("_own") == F.col("_day"))).select(
        "transaction_id", "customer_id", F.col("_c.at").alias("transaction_timestamp"), "transactions_1h",
        "transactions_24h", "failed_24h", "merchants_24h", "amount_24h")
