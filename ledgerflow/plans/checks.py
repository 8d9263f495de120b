"""Data-quality and audit jobs over the raw, staged and modelled tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import (ACCOUNT_TYPES, CUSTOMER_ID_PATTERN, ACCOUNT_ID_PATTERN,
                               INVESTMENT_SUB_TYPES, KYC_LEVELS, MERCHANT_ID_PATTERN,
                               PRODUCT_EVENT_NAMES, RISK_TIERS)
from ..functions.frames import union_all
from ..functions.text import blank_to_null, matches_whole
from ..operators import audits as A
from ..operators import quality as Q
from ..session import new_work_dir
from ..sources import landing as L
from ..sources import raw as R
from ..sources.lookups import lookup
from ..sources.store import publish
from .warehouse import AS_OF, Warehouse




def _tag(df: DataFrame, name: str, key: str, value: str, key_alias: str, value_alias: str):
    return df.select(F.lit(name).alias("check_name"), F.col(key).cast("string").alias(key_alias),
                     F.col(value).cast("string").alias(value_alias))


# ---------------------------------------------------------------- staged checks

UNIQUE_KEYS = (
    ("stg_customers", "customer_id"), ("stg_accounts", "account_id"),
    ("stg_merchants", "merchant_id"), ("stg_transactions", "transaction_id"),
    ("stg_product_events", "event_id"), ("stg_kyc_applications", "kyc_application_id"),
    ("raw_product_events", "raw_product_event_id"),
    ("raw_kyc_applications", "raw_kyc_application_id"),
)


def _staged_tables(w: Warehouse) -> dict[str, DataFrame]:
    s = w.staged
    return {"stg_customers": s.customers, "stg_accounts": s.accounts,
            "stg_merchants": s.merchants, "stg_transactions": s.transactions,
            "stg_product_events": s.product_events, "stg_kyc_applications": s.kyc_applications,
            **w.raws}


def unique_checks(spark: SparkSession, root: str) -> DataFrame:
    """Business keys repeated in the staged tables and load IDs repeated in event and KYC raws."""
    t = _staged_tables(Warehouse(spark, root))
    return union_all([
        Q.check_unique(t[table], [col]).select(
            F.lit(f"{table}.{col}").alias("check_name"), F.col(col).alias("key_value"),
            "occurrences")
        for table, col in UNIQUE_KEYS])


def accepted_values_checks(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose risk tier, event name or KYC level is outside its list."""
    s = Warehouse(spark, root).staged
    specs = ((s.merchants, "stg_merchants", "merchant_id", "risk_tier", RISK_TIERS),
             (s.product_events, "stg_product_events", "event_id", "event_name",
              PRODUCT_EVENT_NAMES),
             (s.kyc_applications, "stg_kyc_applications", "kyc_application_id", "kyc_level",
              KYC_LEVELS))
    return union_all([_tag(Q.check_accepted_values(df, col, values), f"{table}.{col}", key, col,
                        "row_key", "bad_value")
                   for df, table, key, col, values in specs])


def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    """Staged child rows whose non-null reference has no parent (one pass per child table)."""
    w = Warehouse(spark, root)
    s = w.staged
    plan_codes = lookup(w.reference_codes, "plan_tier")
    type_codes = lookup(w.reference_codes, "account_type")
    return union_all([
        Q.relationship_failures(s.accounts, "stg_accounts", "account_id", [
            ("customer_id", s.customers, "customer_id"), ("plan_tier", plan_codes, "code"),
            ("account_type", type_codes, "code")]),
        Q.relationship_failures(s.transactions, "stg_transactions", "transaction_id", [
            ("account_id", s.accounts, "account_id"), ("customer_id", s.customers, "customer_id"),
            ("merchant_id", s.merchants, "merchant_id")]),
        Q.relationship_failures(s.product_events, "stg_product_events", "event_id", [
            ("customer_id", s.customers, "customer_id")]),
        Q.relationship_failures(s.kyc_applications, "stg_kyc_applications",
                                "kyc_application_id", [("customer_id", s.customers, "customer_id")]),
    ])


def account_subtype_checks(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose subtype does not fit their type, or is null although the raw data had one."""
    w = Warehouse(spark, root)
    accts = w.staged.accounts
    subs = lookup(w.reference_codes, "account_sub_type")
    cols = ["account_id", "account_type", "account_sub_type"]
    return union_all([
        Q.check_subtype_matches_type(accts, subs).select(
            F.lit("subtype_matches_type").alias("check_name"), *cols),
        Q.check_subtype_populated(accts, w.raws["raw_accounts"]).select(
            F.lit("subtype_populated").alias("check_name"), *cols),
    ])


def negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_amount_non_negative(Warehouse(spark, root).staged.transactions).select(
        "transaction_id", "amount")


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return Q.source_freshness(Warehouse(spark, root).raws, AS_OF)


def batch_integrity(spark: SparkSession, root: str) -> DataFrame:
    return Q.batch_integrity(Warehouse(spark, root).raws)


def batch_gate(spark: SparkSession, root: str) -> DataFrame:
    return Q.batch_gate(Warehouse(spark, root).raws)


def transaction_reference_faults(spark: SparkSession, root: str) -> DataFrame:
    r = Warehouse(spark, root).raws
    return Q.transaction_reference_faults(r["raw_transactions"], r["raw_accounts"])


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Row counts from raw to staged to fact, and fact rows lacking their account or customer."""
    w = Warehouse(spark, root)
    t = _staged_tables(w)

    def count(layer, name, df):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")

    parts = [count("raw", e.table, w.raws[e.table]) for e in R.ENTITIES]
    parts += [count("staging", n, t[n]) for n in ("stg_customers", "stg_accounts", "stg_merchants",
                                                  "stg_transactions", "stg_product_events",
                                                  "stg_kyc_applications")]
    fact = w.enriched
    parts.append(count("fact", "transactions_enriched", fact))
    parts.append(count("fact", "enriched_without_account",
                       fact.join(w.staged.accounts.select("account_id"), "account_id", "left_anti")))
    parts.append(count("fact", "enriched_without_customer",
                       fact.join(w.staged.customers.select("customer_id"), "customer_id",
                                 "left_anti")))
    return union_all(parts)


# ---------------------------------------------------------------- raw constraints

def enforce_constraints(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw rows breaking the raw tables' format and domain checks, with the checks broken.

    A check whose value is null passes. Event and KYC load IDs must be unique.
    """
    def p(entity, raw):
        return R.with_payload(raw, entity)

    def fail(cond):
        return F.coalesce(~cond, F.lit(False))

    def rows(table, raw_id, df, checks):
        names = F.array_compact(F.array(*[F.when(fail(c), F.lit(n)) for n, c in checks]))
        return df.select(F.lit(table).alias("table_name"), F.col(raw_id).alias("raw_id"),
                         "source_object_key", F.array_sort(names).alias("violations"))

    def fmt(c, pattern):
        return F.when(c.isNotNull(), matches_whole(c, pattern))

    cust = rows("raw_customers", "raw_customer_id", raws["raw_customers"],
                [("customer_id_format", fmt(F.col("customer_id"), CUSTOMER_ID_PATTERN))])
    a = p(R.ACCOUNTS, raws["raw_accounts"])
    atype, sub = F.col("p.account_type"), F.col("p.investment_sub_type")
    inv_ok = (((atype == "investment") & sub.isin(*INVESTMENT_SUB_TYPES))
              | ((atype != "investment") & blank_to_null(sub).isNull()))
    acct = rows("raw_accounts", "raw_account_id", a, [
        ("account_id_format", fmt(F.col("p.account_id"), ACCOUNT_ID_PATTERN)),
        ("account_customer_id_format", fmt(F.col("p.customer_id"), CUSTOMER_ID_PATTERN)),
        ("account_type", atype.isin(*ACCOUNT_TYPES)),
        ("investment_sub_type", inv_ok)])
    m = p(R.MERCHANTS, raws["raw_merchants"])
    merch = rows("raw_merchants", "raw_merchant_id", m, [
        ("merchant_id_format", fmt(F.col("merchant_id"), MERCHANT_ID_PATTERN)),
        ("risk_tier", F.col("p.risk_tier").isin(*RISK_TIERS))])
    t = p(R.TRANSACTIONS, raws["raw_transactions"])
    tx = rows("raw_transactions", "raw_transaction_id", t, [
        ("transaction_account_id_format", fmt(F.col("p.account_id"), ACCOUNT_ID_PATTERN)),
        ("transaction_customer_id_format", fmt(F.col("p.customer_id"), CUSTOMER_ID_PATTERN))])
    dup_parts = []
    for e in (R.PRODUCT_EVENTS, R.KYC_APPLICATIONS):
        df = raws[e.table]
        repeated = Q.check_unique(df, [e.raw_id]).select(e.raw_id, F.lit(False).alias("_u"))
        dup_parts.append(rows(e.table, e.raw_id, df.join(repeated, e.raw_id, "left"),
                              [("duplicate_raw_id", F.col("_u"))]))
    out = union_all([cust, acct, merch, tx, *dup_parts])
    return out.where(F.size("violations") > 0)


def enforce_raw_constraints(spark: SparkSession, root: str) -> DataFrame:
    return enforce_constraints(Warehouse(spark, root).raws)


# ---------------------------------------------------------------- landing audits

def _landing_records(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch's valid lines, stored once: every check reads them anew.

    The batch's lines are stored before they are parsed; else Spark parses all lines and then
    picks the batch's.
    """
    lines = Warehouse(spark, root).tables.read("landing_lines")
    work_dir = new_work_dir(spark, "landing_records")
    mine = publish(A.batch_lines(lines, A.latest_landing_batch(lines)), f"{work_dir}/lines")
    return (publish(L.validate_lines(mine).drop("doc"), f"{work_dir}/records")
            .where(F.col("reason").isNull()).withColumn("doc", F.try_parse_json("line")))


def audit_landing_references(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_references(_landing_records(spark, root))


def audit_landing_domains(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_domains(_landing_records(spark, root))


def audit_landing_business_rules(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_business_rules(_landing_records(spark, root))


def audit_landing_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_time_bounds(_landing_records(spark, root))


def audit_landing_batches(spark: SparkSession, root: str, expected: dict[str, int] | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """A verdict for every landed batch before it is loaded; each check's count per batch is
    stored beside it as ``checks``."""
    work_dir = work_dir or new_work_dir(spark, "audit_landing_batches")
    t = Warehouse(spark, root).tables
    valid = L.validate_lines(t.read("landing_lines")).where(F.col("reason").isNull()).drop("doc")
    records = publish(valid, f"{work_dir}/records").withColumn("doc", F.try_parse_json("line"))
    counts = publish(A.check_counts_by_batch(records), f"{work_dir}/checks")
    return A.audit_batches(records, counts, t.read("landing_objects"), expected)
