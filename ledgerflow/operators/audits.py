"""Pre-load audits of one landed batch: references, domains, business rules and time bounds.

Records are the valid lines (see ``sources.landing.validate_lines``) of the
batch's files, repeats included. Each audit returns one (check_name, value)
row per check, zero included, computed with one aggregate per entity and anti
joins inside the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (ACCOUNT_TYPES, DOCUMENT_TYPES, INVESTMENT_SUB_TYPES, KYC_LEVELS,
                               KYC_STATUSES, PRODUCT_EVENT_NAMES, REVIEW_CHANNELS, REVIEWER_TYPES,
                               SIGNUP_CHANNELS, TRANSACTION_TYPES)
from ..functions.frames import union_all
from ..functions.times import parse_ts
from ..sources import landing as L


def latest_landing_batch(lines: DataFrame) -> DataFrame:
    """One-row frame: the greatest batch_id among on-layout landing keys."""
    _, _, batch = L.key_parts(F.col("object_key"))
    return lines.select(batch.alias("batch_id")).agg(F.max("batch_id").alias("batch_id"))


def batch_lines(lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Landing lines of the batch's files, found by their key."""
    _, _, path_batch = L.key_parts(F.col("object_key"))
    return (lines.withColumn("_batch", path_batch)
            .join(batch.select(F.col("batch_id").alias("_batch")), "_batch", "left_semi")
            .drop("_batch"))


def batch_records(lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Valid lines of the batch's files with entity, dt of the path and the parsed document."""
    return L.validate_lines(batch_lines(lines, batch)).where(F.col("reason").isNull())


def field(name: str) -> Column:
    """A record field as text (numbers and objects as their JSON text)."""
    return F.try_variant_get(F.col("doc"), f"$.{name}", "string")


def _of(records: DataFrame, by: Sequence[str], entity: str, names: Sequence[str]) -> DataFrame:
    return records.where(F.col("entity") == entity).select(
        "object_key", "line_number", "path_dt", *by, *[field(n).alias(n) for n in names])


def _named_counts(by: Sequence[str], df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` (for each group of ``by``), unpivoted to (check_name, value)."""
    agg = df.groupBy(*by).agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n)
                                for n, c in counts.items()])
    return agg.unpivot(list(by), list(counts), "check_name", "value")


def _blank_text(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^(?U)\s*\z")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def audit_references(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    of, count = partial(_of, records, by), partial(_named_counts, by)
    cust = of("customers", ["customer_id"])
    acct = of("accounts", ["account_id", "customer_id"])
    tx = of("transactions", ["account_id", "customer_id"])
    pe = of("product_events", ["account_id", "customer_id"])
    kyc = of("kyc_applications", ["customer_id"])
    cust_ids = cust.select(*by, "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    customer = [*by, "customer_id"]
    # accounts by ID: a later record replaces an earlier one in file order
    w = Window.partitionBy(*by, "account_id").orderBy(F.col("object_key").desc(),
                                                 F.col("line_number").desc())
    accounts_by_id = (acct.where(F.col("account_id").isNotNull())
                      .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                      .select(*by, "account_id", F.col("customer_id").alias("_owner"),
                              F.lit(True).alias("_found")))

    def with_owner(df):
        return df.join(accounts_by_id, [*by, "account_id"], "left")

    tx_o = with_owner(tx)
    pe_o = with_owner(pe.where(~_missing(F.col("account_id"))))
    parts = [
        count(acct.join(cust_ids, customer, "left_anti"),
                      {"accounts_without_customer": F.count(F.lit(1))}),
        count(tx_o, {
            "transactions_without_account": F.count_if(F.col("_found").isNull()),
            "transaction_customer_mismatch": F.count_if(
                F.col("_found") & ~F.col("customer_id").eqNullSafe(F.col("_owner")))}),
        count(pe.join(cust_ids, customer, "left_anti"),
                      {"product_events_without_customer": F.count(F.lit(1))}),
        count(pe_o, {
            "product_events_without_account": F.count_if(F.col("_found").isNull()),
            "product_event_customer_account_mismatch": F.count_if(
                F.col("_found") & ~F.col("customer_id").eqNullSafe(F.col("_owner")))}),
        count(kyc.join(cust_ids, customer, "left_anti"),
                      {"kyc_applications_without_customer": F.count(F.lit(1))}),
        count(cust_ids.join(acct.select(*customer), customer, "left_anti"),
                      {"customers_without_account": F.count(F.lit(1))}),
        count(cust_ids.join(kyc.select(*customer), customer, "left_anti"),
                      {"customers_without_kyc": F.count(F.lit(1))}),
    ]
    return union_all(parts)


def _not_in(c: Column, values: Sequence[str]) -> Column:
    return c.isNull() | ~c.isin(*values)


def audit_domains(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    of, count = partial(_of, records, by), partial(_named_counts, by)
    cust = of("customers", ["signup_channel"])
    acct = of("accounts", ["account_type"])
    tx = of("transactions", ["transaction_type"])
    pe = of("product_events", ["event_name", "event_properties"])
    kyc = of("kyc_applications", ["kyc_status", "kyc_level", "document_type",
                                            "review_channel", "reviewer_type", "risk_score"])
    channel = F.col("signup_channel")
    channel_blank = _blank_text(channel)
    status = F.col("kyc_status")
    risk = F.col("risk_score").try_cast("double")
    props = F.try_parse_json(F.col("event_properties"))
    props_object = F.coalesce(F.schema_of_variant(props).startswith("OBJECT"), F.lit(False))
    parts = [
        count(cust, {
            "customers_with_null_signup_channel": F.count_if(channel_blank),
            "customers_with_invalid_signup_channel": F.count_if(
                ~channel_blank & ~F.lower(F.regexp_replace(channel, r"(?U)^\s+|\s+\z", ""))
                .isin(*SIGNUP_CHANNELS))}),
        count(kyc, {
            "null_kyc_status": F.count_if(_blank_text(status)),
            "invalid_kyc_status": F.count_if(~_blank_text(status) & ~status.isin(*KYC_STATUSES)),
        }),
        count(acct, {"invalid_account_type": F.count_if(
            _not_in(F.col("account_type"), ACCOUNT_TYPES))}),
        count(tx, {"invalid_transaction_type": F.count_if(
            _not_in(F.col("transaction_type"), TRANSACTION_TYPES))}),
        count(pe, {"invalid_product_event_name": F.count_if(
            _not_in(F.col("event_name"), PRODUCT_EVENT_NAMES))}),
        count(kyc, {
            "invalid_kyc_level": F.count_if(_not_in(F.col("kyc_level"), KYC_LEVELS)),
            "invalid_document_type": F.count_if(_not_in(F.col("document_type"), DOCUMENT_TYPES)),
            "invalid_review_channel": F.count_if(_not_in(F.col("review_channel"),
                                                         REVIEW_CHANNELS)),
            "invalid_reviewer_type": F.count_if(_not_in(F.col("reviewer_type"), REVIEWER_TYPES)),
            "invalid_risk_score": F.count_if(
                risk.isNull() | ~((risk >= 0) & (risk <= 100))),
        }),
        count(pe, {"invalid_product_event_properties": F.count_if(~props_object)}),
    ]
    return union_all(parts)


def audit_business_rules(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    of, count = partial(_of, records, by), partial(_named_counts, by)
    acct = of("accounts", ["account_type", "investment_sub_type"])
    kyc = of("kyc_applications", ["kyc_status", "reviewed_at", "rejection_reason"])
    atype = F.col("account_type")
    sub = F.col("investment_sub_type")
    is_inv = F.coalesce(atype == "investment", F.lit(False))
    status = F.col("kyc_status")
    no_review = _missing(F.col("reviewed_at"))
    no_reason = _missing(F.col("rejection_reason"))
    parts = [
        count(acct, {
            "investment_accounts_without_valid_sub_type": F.count_if(
                is_inv & _not_in(sub, INVESTMENT_SUB_TYPES)),
            "non_investment_accounts_with_investment_sub_type": F.count_if(
                ~is_inv & ~_missing(sub)),
        }),
        count(kyc, {
            "approved_kyc_without_reviewed_at": F.count_if((status == "approved") & no_review),
            "rejected_kyc_without_reviewed_at": F.count_if((status == "rejected") & no_review),
            "rejected_kyc_without_rejection_reason": F.count_if(
                (status == "rejected") & no_reason),
            "pending_kyc_with_review_or_rejection_reason": F.count_if(
                (status == "pending") & ~(no_review & no_reason)),
        }),
    ]
    return union_all(parts)


TIME_FIELDS = (
    ("customers", "created_at"), ("customers", "updated_at"),
    ("transactions", "transaction_timestamp"), ("kyc_applications", "submitted_at"),
    ("kyc_applications", "reviewed_at"), ("accounts", "opened_at"),
)


def audit_time_bounds(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unparseable or future-dated timestamps; the limit is the batch date at 23:59:59 UTC."""
    of, count = partial(_of, records, by), partial(_named_counts, by)
    limit = (F.col("path_dt").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(23),
                                                                      F.lit(59), F.lit(59)))
    pe = of("product_events", ["event_timestamp"])
    ts = parse_ts(F.col("event_timestamp"))
    parts = [count(pe, {"invalid_product_event_timestamp": F.count_if(
        ts.isNull() | (ts > limit))})]
    values = []
    for entity, name in TIME_FIELDS:
        values.append(of(entity, [name]).select(F.col(name).alias("v"), "path_dt", *by))
    vals = union_all(values).where(~_missing(F.col("v")))
    t = parse_ts(F.col("v"))
    parts.append(count(vals, {"invalid_timestamps": F.count_if(t.isNull() | (t > limit))}))
    return union_all(parts)


# Files that every batch needs; merchants come only now and then.
REQUIRED_FILES = ("customers", "accounts", "transactions", "product_events", "kyc_applications")


def check_counts_by_batch(records: DataFrame) -> DataFrame:
    """Every check of the four audits for every batch: (dt, batch_id, check_name, value).

    Batches are those of the files' paths; a batch without records of an entity may lack its checks.
    """
    by = ("of_dt", "of_batch")
    records = records.withColumns({"of_dt": F.col("path_dt"), "of_batch": F.col("path_batch_id")})
    audits = (audit_references, audit_domains, audit_business_rules, audit_time_bounds)
    return union_all([audit(records, by) for audit in audits]).select(
        F.col("of_dt").alias("dt"), F.col("of_batch").alias("batch_id"), "check_name", "value")


def audit_batches(records: DataFrame, checks: DataFrame, objects: DataFrame,
                  expected: dict[str, int] | None = None) -> DataFrame:
    """One verdict per landed batch from its files, records and check counts.

    A batch with missing files is not looked at further. ``expected`` totals of customers or
    transactions add an error each when they differ.
    """
    entity, dt, batch = L.key_parts(F.col("object_key"))
    present = F.count_distinct(F.when(F.col("entity").isin(*REQUIRED_FILES), F.col("entity")))
    files = (objects.select(entity.alias("entity"), dt.alias("dt"), batch.alias("batch_id"))
             .where(F.col("entity").isNotNull()).groupBy("dt", "batch_id")
             .agg((F.lit(len(REQUIRED_FILES)) - present).alias("missing_files")))
    totals = records.groupBy(F.col("path_dt").alias("dt"), F.col("path_batch_id").alias("batch_id")).agg(
        *[F.count_if(F.col("entity") == e).alias(e) for e in ("customers", "transactions")])
    errors = checks.groupBy("dt", "batch_id").agg(F.sum("value").alias("errors"))
    whole = F.col("missing_files") == 0
    found = (files.join(totals, ["dt", "batch_id"], "left").join(errors, ["dt", "batch_id"], "left")
             .withColumns({e: F.when(whole, F.coalesce(e, F.lit(0))) for e in ("customers", "transactions")}))
    total = F.coalesce("errors", F.lit(0))
    for e, n in (expected or {}).items():
        total = total + (F.col(e) != n).cast("bigint")
    return (found.withColumn("total_errors", F.when(whole, total).otherwise(F.col("missing_files")))
            .select("dt", "batch_id", "missing_files", "customers", "transactions", "total_errors",
                    (F.col("total_errors") == 0).alias("passed")))


def audit_batch_bounds(records: DataFrame, expected: dict[str, int] | None = None,
                       expected_entities=REQUIRED_FILES) -> DataFrame:
    """Time bounds plus the batch-level checks: files expected but absent, customer and
    transaction totals unlike ``expected`` (e.g. {"customers": 5}), and the total of every
    audit count."""
    spark = records.sparkSession
    present = records.select("entity").distinct().withColumn("_p", F.lit(1))
    wanted = spark.createDataFrame([(e,) for e in expected_entities], "entity string")
    missing = wanted.join(present, "entity", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit("missing_files").alias("check_name"), "value")
    parts = [audit_time_bounds(records), missing]
    for entity, n in (expected or {}).items():
        parts.append(records.where(F.col("entity") == entity).agg(
            (F.count(F.lit(1)) != F.lit(n)).cast("bigint").alias("value")).select(
            F.lit(f"expected_{entity}_mismatch").alias("check_name"), "value"))
    bounds = union_all(parts)
    every = union_all([audit_references(records), audit_domains(records),
                    audit_business_rules(records), bounds])
    total = every.agg(F.sum("value").cast("bigint").alias("value")).select(
        F.lit("total_errors").alias("check_name"), "value")
    return bounds.unionByName(total)
