"""Data quality: declared tests (not null, unique, accepted values, relationships), custom checks,
freshness, batch integrity and layer reconciliation.

Each check returns failing rows; no rows means the check passes. Reports turn
them into (check, failures) rows. Counting is done with aggregates and anti
joins on executors; nothing is collected except where a single batch ID is
chosen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import FRESHNESS_LIMITS
from ..functions.frames import union_all
from ..functions.ranking import latest_per_key, load_order
from ..functions.text import blank_to_null
from ..functions.times import elapsed_minutes, ts_lit
from ..sources import raw as R


# ---------------------------------------------------------------- generic checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null key values that occur more than once, with their count."""
    cols = list(cols)
    keyed = df.where(F.lit(True) if not cols else
                     F.expr(" and ".join(f"`{c}` is not null" for c in cols)))
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null value lies outside the list (exact, case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, parent_col: str,
                        where: Column | None = None) -> DataFrame:
    """Child rows whose non-null reference has no parent row (anti join on the key)."""
    rows = child.where(F.col(col).isNotNull())
    if where is not None:
        rows = rows.where(where)
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return rows.join(keys, col, "left_anti")


def relationship_failures(child: DataFrame, table: str, key: str,
                          checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every relationship test of one child table in one pass over the child.

    ``checks`` holds (column, parent, parent column). Each parent key set is
    joined on as a flag, so the child is computed once however many references
    it has. Returns (check_name, row_key, orphan_value) for non-null orphans.
    """
    cols = [c for c, _, _ in checks]
    df = child.select(key, *[c for c in dict.fromkeys(cols) if c != key])
    for i, (col, parent, pcol) in enumerate(checks):
        keys = (parent.select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
                .withColumn(f"_found{i}", F.lit(True)))
        df = df.join(keys, col, "left")
    failures = F.array_compact(F.array(*[
        F.when(F.col(col).isNotNull() & F.col(f"_found{i}").isNull(),
               F.struct(F.lit(f"{table}.{col}").alias("check_name"),
                        F.col(col).cast("string").alias("orphan_value")))
        for i, (col, _, _) in enumerate(checks)]))
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(failures).alias("f"))
            .select("f.check_name", "row_key", "f.orphan_value"))


def check_subtype_matches_type(accounts: DataFrame, sub_types: DataFrame) -> DataFrame:
    """Accounts whose (subtype, type) pair is not a listed subtype of that type; nulls fail."""
    pairs = sub_types.select(F.col("code").alias("account_sub_type"),
                             F.col("parent_code").alias("account_type"))
    return accounts.join(pairs, ["account_sub_type", "account_type"], "left_anti")


def check_subtype_populated(accounts: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Staged subtype is null although the latest raw version had a subtype or legacy subtype."""
    p = R.with_payload(raw_accounts, R.ACCOUNTS)
    latest = latest_per_key(
        p.select(F.col("p.account_id").alias("account_id"),
                 blank_to_null(F.col("p.account_sub_type")).alias("_sub"),
                 blank_to_null(F.col("p.investment_sub_type")).alias("_inv"),
                 *["dt", "batch_id", "loaded_at", "raw_record_hash"])
        .where(F.col("account_id").isNotNull()),
        ["account_id"], load_order())
    offered = latest.where(F.col("_sub").isNotNull() | F.col("_inv").isNotNull()).select("account_id")
    return accounts.where(F.col("account_sub_type").isNull()).join(offered, "account_id", "inner")


def check_amount_non_negative(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("amount") < 0)


# ---------------------------------------------------------------- freshness

def source_freshness(raws: dict[str, DataFrame], as_of: str | _dt.datetime) -> DataFrame:
    """Newest load per raw source and overall, graded pass / warn / error against its limits."""
    parts = [df.agg(F.max("loaded_at").alias("max_loaded_at")).select(
        F.lit(name).alias("source"), "max_loaded_at") for name, df in raws.items()]
    per = union_all(parts)
    overall = per.agg(F.max("max_loaded_at").alias("max_loaded_at")).select(
        F.lit("all").alias("source"), "max_loaded_at")
    df = per.unionByName(overall)
    age = elapsed_minutes(F.col("max_loaded_at"), ts_lit(as_of))
    warn_d, err_d = FRESHNESS_LIMITS["default"]
    warn_m, err_m = FRESHNESS_LIMITS["raw_merchants"]
    is_m = F.col("source") == "raw_merchants"
    warn = F.when(is_m, F.lit(warn_m)).otherwise(F.lit(warn_d))
    err = F.when(is_m, F.lit(err_m)).otherwise(F.lit(err_d))
    df = df.withColumn("age_minutes", age)
    status = (F.when(F.col("age_minutes") > err, F.lit("error"))
              .when(F.col("age_minutes") > warn, F.lit("warn")).otherwise(F.lit("pass")))
    return df.select("source", "max_loaded_at", "age_minutes", status.alias("status"))


# ---------------------------------------------------------------- batch checks

def _fields(raw: DataFrame, entity: R.Entity, names: Sequence[str]) -> DataFrame:
    p = R.with_payload(raw, entity)
    return p.select("batch_id", *[F.col(f"p.{n}").alias(n) for n in names])


def batch_integrity_all(raws: dict[str, DataFrame], batch_id: str | None = None,
                        checks: Sequence[str] | None = None) -> DataFrame:
    """Row counts and referential checks within each batch (check_name, batch_id, value).

    Parents are rows of the same batch, except KYC's customer, looked up in any
    batch. Mismatch checks count joined (child, account row) pairs.
    ``batch_id`` narrows the scans to one batch, ``checks`` the checks that are built.
    """
    cust = _fields(raws["raw_customers"], R.CUSTOMERS, ["customer_id"])
    acct = _fields(raws["raw_accounts"], R.ACCOUNTS, ["account_id", "customer_id"])
    merch = R.with_payload(raws["raw_merchants"], R.MERCHANTS).select(
        "batch_id", F.col("p.merchant_id").alias("merchant_id"))
    tx = _fields(raws["raw_transactions"], R.TRANSACTIONS,
                 ["transaction_id", "account_id", "customer_id", "merchant_id"])
    pe = _fields(raws["raw_product_events"], R.PRODUCT_EVENTS, ["event_id", "account_id",
                                                                "customer_id"])
    kyc = _fields(raws["raw_kyc_applications"], R.KYC_APPLICATIONS, ["customer_id"])
    kyc_parents = cust
    if batch_id is not None:
        cust, acct, merch, tx, pe, kyc = (d.where(F.col("batch_id") == batch_id)
                                          for d in (cust, acct, merch, tx, pe, kyc))

    def count(df: DataFrame, name: str) -> DataFrame | None:
        if checks is not None and name not in checks:
            return None
        return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("check_name"), "batch_id", "value")

    def keys(df, col):
        return df.select("batch_id", col).where(F.col(col).isNotNull()).distinct()

    def nonempty(c):
        return blank_to_null(F.col(c)).isNotNull()

    acct_owner = acct.select("batch_id", "account_id", F.col("customer_id").alias("_owner"))
    parts = [
        count(cust, "raw_customers"), count(acct, "raw_accounts"), count(merch, "raw_merchants"),
        count(tx, "raw_transactions"), count(pe, "raw_product_events"),
        count(kyc, "raw_kyc_applications"),
        count(acct.join(keys(cust, "customer_id"), ["batch_id", "customer_id"], "left_anti"),
              "accounts_without_customer"),
        count(tx.join(keys(acct, "account_id"), ["batch_id", "account_id"], "left_anti"),
              "transactions_without_account"),
        count(tx.join(acct_owner, ["batch_id", "account_id"]).where(
            F.col("customer_id") != F.col("_owner")), "transaction_customer_mismatch"),
        count(tx.where(nonempty("merchant_id")).join(keys(merch, "merchant_id"),
                                                     ["batch_id", "merchant_id"], "left_anti"),
              "transactions_without_merchant"),
        count(pe.join(keys(cust, "customer_id"), ["batch_id", "customer_id"], "left_anti"),
              "product_events_without_customer"),
        count(pe.where(nonempty("account_id")).join(keys(acct, "account_id"),
                                                    ["batch_id", "account_id"], "left_anti"),
              "product_events_without_account"),
        count(pe.where(nonempty("account_id")).join(acct_owner, ["batch_id", "account_id"])
              .where(F.col("customer_id") != F.col("_owner")),
              "product_event_customer_account_mismatch"),
        count(kyc.join(kyc_parents.select("customer_id").where(F.col("customer_id").isNotNull())
                       .distinct(), "customer_id", "left_anti"),
              "kyc_applications_without_customer"),
        count(cust.join(keys(kyc, "customer_id"), ["batch_id", "customer_id"], "left_anti"),
              "customers_without_kyc"),
    ]
    return union_all([p for p in parts if p is not None])


BATCH_CHECKS = (
    "raw_customers", "raw_accounts", "raw_merchants", "raw_transactions", "raw_product_events",
    "raw_kyc_applications", "accounts_without_customer", "transactions_without_account",
    "transaction_customer_mismatch", "transactions_without_merchant",
    "product_events_without_customer", "product_events_without_account",
    "product_event_customer_account_mismatch", "kyc_applications_without_customer",
    "customers_without_kyc",
)


def batch_integrity(raws: dict[str, DataFrame], batch_id: str | None = None) -> DataFrame:
    """Counts and checks for one batch (default: the greatest batch_id of raw_transactions).

    The batch is read first, so that it filters every scan; each check gets a row, zero included.
    """
    transactions = raws["raw_transactions"]
    if batch_id is None:
        batch_id = transactions.agg(F.max("batch_id")).first()[0] or ""
    got = batch_integrity_all(raws, batch_id)
    spark = transactions.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(BATCH_CHECKS)],
                                  "check_name string, _order int")
    return (names.join(got, "check_name", "left")
            .select("check_name", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))


GATE_ORDER = (
    ("raw_customers", "no_customers", "count"), ("raw_accounts", "no_accounts", "count"),
    ("raw_transactions", "no_transactions", "count"),
    ("accounts_without_customer", "accounts_without_customer", "zero"),
    ("transactions_without_account", "transactions_without_account", "zero"),
    ("transaction_customer_mismatch", "transaction_customer_mismatch", "zero"),
)


def batch_gate(raws: dict[str, DataFrame]) -> DataFrame:
    """Pass or fail every batch of raw_transactions: needs customers, accounts and transactions,
    and no account or transaction reference faults. reason names the first failing condition."""
    batches = raws["raw_transactions"].select("batch_id").where(F.col("batch_id").isNotNull()) \
        .distinct()
    checks = batch_integrity_all(raws, checks=[c for c, _, _ in GATE_ORDER])
    wide = checks.groupBy("batch_id").pivot("check_name", [c for c, _, _ in GATE_ORDER]).agg(
        F.first("value"))
    df = batches.join(wide, "batch_id", "left")
    reason = None
    for col, label, kind in GATE_ORDER:
        v = F.coalesce(F.col(col), F.lit(0))
        bad = (v <= 0) if kind == "count" else (v > 0)
        reason = F.when(bad, F.lit(label)) if reason is None else reason.when(bad, F.lit(label))
    return df.select("batch_id", reason.isNull().alias("passed"), reason.alias("reason"))


def transaction_reference_faults(raw_transactions: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Classifies each raw transaction version with a broken account reference.

    Owner of an account is the customer of its latest raw version. First fault
    that applies: null_account, null_customer, unknown_account, wrong_owner.
    """
    a = R.with_payload(raw_accounts, R.ACCOUNTS).select(
        F.col("p.account_id").alias("account_id"), F.col("p.customer_id").alias("_owner"),
        "dt", "batch_id", "loaded_at", "raw_record_hash").where(F.col("account_id").isNotNull())
    owners = latest_per_key(a, ["account_id"], load_order()).select(
        "account_id", "_owner", F.lit(True).alias("_known"))
    t = R.with_payload(raw_transactions, R.TRANSACTIONS).select(
        "raw_transaction_id", F.col("p.transaction_id").alias("transaction_id"),
        F.col("p.account_id").alias("account_id"), F.col("p.customer_id").alias("customer_id"))
    df = t.join(owners, "account_id", "left")
    fault = (F.when(blank_to_null(F.col("account_id")).isNull(), F.lit("null_account"))
             .when(blank_to_null(F.col("customer_id")).isNull(), F.lit("null_customer"))
             .when(F.col("_known").isNull(), F.lit("unknown_account"))
             .when(~F.col("_owner").eqNullSafe(F.col("customer_id")), F.lit("wrong_owner")))
    return (df.select("raw_transaction_id", "transaction_id", fault.alias("fault"))
            .where(F.col("fault").isNotNull()))

