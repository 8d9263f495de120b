"""The declared data tests of every layer, and the runner that counts their failures.

Tests are data: (kind, table, column, argument). The runner evaluates all
not-null tests of a table in one aggregate, each uniqueness test with one
grouping, relationships with anti joins, and accepted values with a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import KYC_LEVELS, PRODUCT_EVENT_NAMES, RISK_TIERS
from ..functions.frames import union_all
from ..operators import quality as Q
from ..sources.lookups import codes

RAW_NOT_NULL = ("payload", "batch_id", "dt", "raw_record_hash", "source_object_key", "loaded_at")

# Seeds as named tables over the code list: seed -> (lookup, key column, {column: code-list column})
SEEDS = {
    "seed_account_types": ("account_type", "account_type", {
        "account_type_label": "label", "account_type_group": "group_code"}),
    "seed_account_sub_types": ("account_sub_type", "account_sub_type", {
        "account_type": "parent_code", "account_sub_type_label": "label",
        "account_sub_type_group": "group_code"}),
    "seed_plan_tiers": ("plan_tier", "plan_tier", {
        "plan_tier_label": "label", "plan_tier_rank": "rank", "is_paid_tier": "is_paid"}),
    "seed_transaction_types": ("transaction_type", "transaction_type", {
        "transaction_type_label": "label", "transaction_flow": "group_code"}),
    "seed_transaction_statuses": ("transaction_status", "transaction_status", {
        "transaction_status_label": "label", "is_success": "is_success",
        "is_terminal": "is_terminal"}),
    "seed_signup_channels": ("signup_channel", "signup_channel", {
        "signup_channel_label": "label", "channel_group": "group_code", "is_paid": "is_paid"}),
    "seed_kyc_statuses": ("kyc_status", "kyc_status", {
        "kyc_status_label": "label", "is_approved": "is_approved", "is_terminal": "is_terminal"}),
}


def seed_tables(reference_codes: DataFrame) -> dict[str, DataFrame]:
    out = {}
    for seed, (lookup_name, key, cols) in SEEDS.items():
        df = codes(reference_codes).where(F.col("lookup") == lookup_name)
        out[seed] = df.select(F.col("code").alias(key),
                              *[F.col(src).alias(dst) for dst, src in cols.items()],
                              F.col("is_active"))
    return out


def _seed_tests():
    tests = []
    for seed, (_, key, cols) in SEEDS.items():
        for c in (key, *cols, "is_active"):
            tests.append(("not_null", seed, c, None))
        tests.append(("unique", seed, key, None))
    tests.append(("unique", "seed_plan_tiers", "plan_tier_rank", None))
    tests.append(("relationships", "seed_account_sub_types", "account_type",
                  ("seed_account_types", "account_type")))
    return tests


RAW_TABLES_TESTED = ("raw_customers", "raw_accounts", "raw_transactions", "raw_product_events",
                     "raw_kyc_applications")

TESTS = (
    [("not_null", t, c, None) for t in RAW_TABLES_TESTED for c in RAW_NOT_NULL]
    + _seed_tests()
    + [
        ("not_null", "stg_customers", "customer_id", None),
        ("unique", "stg_customers", "customer_id", None),
        ("relationships", "stg_customers", "signup_channel", ("seed_signup_channels", "signup_channel")),
        ("relationships", "stg_customers", "kyc_status", ("seed_kyc_statuses", "kyc_status")),
        ("not_null", "stg_accounts", "account_id", None),
        ("unique", "stg_accounts", "account_id", None),
        ("not_null", "stg_accounts", "customer_id", None),
        ("relationships", "stg_accounts", "customer_id", ("stg_customers", "customer_id")),
        ("not_null", "stg_accounts", "account_type", None),
        ("relationships", "stg_accounts", "account_type", ("seed_account_types", "account_type")),
        ("not_null", "stg_accounts", "account_sub_type", None),
        ("relationships", "stg_accounts", "account_sub_type",
         ("seed_account_sub_types", "account_sub_type")),
        ("not_null", "stg_accounts", "plan_tier", None),
        ("relationships", "stg_accounts", "plan_tier", ("seed_plan_tiers", "plan_tier")),
        ("not_null", "stg_merchants", "merchant_id", None),
        ("unique", "stg_merchants", "merchant_id", None),
        ("not_null", "stg_merchants", "merchant_name", None),
        ("not_null", "stg_merchants", "merchant_category", None),
        ("not_null", "stg_merchants", "risk_tier", None),
        ("accepted_values", "stg_merchants", "risk_tier", RISK_TIERS),
        ("not_null", "stg_merchants", "is_high_risk", None),
        ("not_null", "stg_transactions", "transaction_id", None),
        ("unique", "stg_transactions", "transaction_id", None),
        ("not_null", "stg_transactions", "account_id", None),
        ("relationships", "stg_transactions", "account_id", ("stg_accounts", "account_id")),
        ("not_null", "stg_transactions", "customer_id", None),
        ("relationships", "stg_transactions", "customer_id", ("stg_customers", "customer_id")),
        ("relationships", "stg_transactions", "transaction_type",
         ("seed_transaction_types", "transaction_type")),
        ("relationships", "stg_transactions", "status",
         ("seed_transaction_statuses", "transaction_status")),
        ("not_null", "stg_product_events", "event_id", None),
        ("unique", "stg_product_events", "event_id", None),
        ("not_null", "stg_product_events", "customer_id", None),
        ("relationships", "stg_product_events", "customer_id", ("stg_customers", "customer_id")),
        ("accepted_values", "stg_product_events", "event_name", PRODUCT_EVENT_NAMES),
        ("not_null", "stg_kyc_applications", "kyc_application_id", None),
        ("unique", "stg_kyc_applications", "kyc_application_id", None),
        ("not_null", "stg_kyc_applications", "customer_id", None),
        ("relationships", "stg_kyc_applications", "customer_id", ("stg_customers", "customer_id")),
        ("relationships", "stg_kyc_applications", "kyc_status", ("seed_kyc_statuses", "kyc_status")),
        ("accepted_values", "stg_kyc_applications", "kyc_level", KYC_LEVELS),
        ("not_null", "int_customers", "customer_id", None),
        ("unique", "int_customers", "customer_id", None),
        ("not_null", "int_merchants", "merchant_id", None),
        ("unique", "int_merchants", "merchant_id", None),
        ("not_null", "int_transactions", "transaction_id", None),
        ("unique", "int_transactions", "transaction_id", None),
        ("not_null", "customer_accounts", "account_id", None),
        ("unique", "customer_accounts", "account_id", None),
        ("not_null", "account_enriched", "account_id", None),
        ("unique", "account_enriched", "account_id", None),
        ("not_null", "transactions_enriched", "transaction_id", None),
        ("unique", "transactions_enriched", "transaction_id", None),
        ("relationships", "transactions_enriched", "merchant_id", ("stg_merchants", "merchant_id")),
        ("not_null", "daily_finance_metrics", "transaction_date", None),
        ("not_null", "daily_finance_metrics", "currency", None),
        ("not_null", "customer_kyc_status", "customer_id", None),
        ("unique", "customer_kyc_status", "customer_id", None),
        ("not_null", "customer_kyc_status", "latest_kyc_application_id", None),
        ("not_null", "core_customer", "customer_id", None),
        ("unique", "core_customer", "customer_id", None),
        ("not_null", "core_account", "account_id", None),
        ("unique", "core_account", "account_id", None),
        ("not_null", "customer_account_summary", "customer_id", None),
        ("not_null", "customer_account_summary", "account_id", None),
        ("not_null", "dim_customer_current", "customer_id", None),
        ("unique", "dim_customer_current", "customer_id", None),
        ("not_null", "dim_customer_history", "customer_id", None),
        ("not_null", "fin_transactions", "transaction_id", None),
        ("unique", "fin_transactions", "transaction_id", None),
        ("not_null", "fin_daily_transactions", "transaction_id", None),
        ("not_null", "fin_daily_kpis", "transaction_date", None),
        ("not_null", "fin_daily_kpis", "currency", None),
        ("not_null", "fin_daily_finance_metrics", "transaction_date", None),
        ("not_null", "fin_daily_transaction_metrics", "transaction_date", None),
        ("not_null", "transaction_status_history", "transaction_id", None),
        ("not_null", "fin_transactions_current", "transaction_id", None),
        ("unique", "fin_transactions_current", "transaction_id", None),
        ("not_null", "merchant_performance", "merchant_id", None),
        ("unique", "merchant_performance", "merchant_id", None),
        ("not_null", "customer_activation", "customer_id", None),
        ("unique", "customer_activation", "customer_id", None),
        ("not_null", "daily_active_users", "activity_date", None),
        ("not_null", "daily_product_activity", "event_date", None),
        ("not_null", "signup_funnel", "signup_date", None),
        ("not_null", "kyc_risk_daily", "submitted_date", None),
        ("not_null", "risk_customer_summary", "customer_id", None),
        ("unique", "risk_customer_summary", "customer_id", None),
        ("not_null", "events_export", "event_name", None),
        ("not_null", "events_export", "distinct_id", None),
        ("not_null", "events_export", "event_time", None),
        ("not_null", "events_export", "insert_id", None),
        ("unique", "events_export", "insert_id", None),
        # hand-written account and transaction tests
        ("subtype_matches_type", "stg_accounts", "account_sub_type", None),
        ("not_null", "stg_accounts", "account_sub_type", "account_subtype_not_null"),
        ("not_null", "stg_accounts", "plan_tier", "plan_tier_not_null"),
        ("relationships", "stg_accounts", "plan_tier",
         ("seed_plan_tiers", "plan_tier", "plan_tier_listed_when_present")),
        ("subtype_populated", "stg_accounts", "account_sub_type", None),
        ("non_negative", "stg_transactions", "amount", None),
    ]
)

CUSTOM_NAMES = {
    "subtype_matches_type": "account_subtype_matches_type",
    "subtype_populated": "account_subtype_populated",
    "non_negative": "transaction_amount_non_negative",
}

ROW_KEYS = {
    "raw_customers": "raw_customer_id", "raw_accounts": "raw_account_id",
    "raw_merchants": "raw_merchant_id", "raw_transactions": "raw_transaction_id",
    "raw_product_events": "raw_product_event_id", "raw_kyc_applications": "raw_kyc_application_id",
    **{seed: key for seed, (_, key, _) in SEEDS.items()},
    "int_customers": "customer_id", "int_merchants": "merchant_id",
    "int_transactions": "transaction_id",
    "stg_customers": "customer_id", "stg_accounts": "account_id", "stg_merchants": "merchant_id",
    "stg_transactions": "transaction_id", "stg_product_events": "event_id",
    "stg_kyc_applications": "kyc_application_id", "customer_accounts": "account_id",
    "account_enriched": "account_id", "transactions_enriched": "transaction_id",
    "customer_kyc_status": "customer_id", "core_customer": "customer_id",
    "core_account": "account_id", "dim_customer_current": "customer_id",
    "fin_transactions": "transaction_id", "fin_daily_transactions": "transaction_id",
    "fin_transactions_current": "transaction_id", "merchant_performance": "merchant_id",
    "customer_activation": "customer_id", "risk_customer_summary": "customer_id",
    "events_export": "insert_id", "dim_customer_history": "customer_id",
    "transaction_status_history": "transaction_id", "customer_account_summary": "account_id",
}


def test_name(kind: str, table: str, column: str, arg) -> str:
    if kind == "not_null" and isinstance(arg, str):
        return arg
    if kind == "relationships":
        if len(arg) > 2:
            return arg[2]
        return f"relationships:{table}.{column}->{arg[0]}.{arg[1]}"
    if kind in CUSTOM_NAMES:
        return CUSTOM_NAMES[kind]
    return f"{kind}:{table}.{column}"




def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows holding null in a column declared never null: (check_name, table_name, column_name, row_key).

    One pass per table: rows with any declared null are kept and exploded to
    one row per null column. A declared table that is missing is an error.
    """
    by_table: dict[str, list[str]] = {}
    for kind, table, column, _ in TESTS:
        if kind == "not_null" and column not in by_table.get(table, []):
            by_table.setdefault(table, []).append(column)
    parts = []
    for table, cols in by_table.items():
        df = tables[table]
        key = ROW_KEYS.get(table)
        any_null = None
        for c in cols:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(df.where(any_null).select(
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("row_key"),
            F.explode(nulls).alias("column_name")).select(
            F.concat(F.lit(table + "."), F.col("column_name")).alias("check_name"),
            F.lit(table).alias("table_name"), "column_name", "row_key"))
    return union_all(parts)


def run_tests(tables: dict[str, DataFrame], seed_codes: DataFrame) -> DataFrame:
    """Failure count and pass/fail verdict of every declared test; a missing table is an error."""
    tables = {**seed_tables(seed_codes), **tables}
    parts = []
    nn: dict[str, list[tuple[str, str]]] = {}
    for kind, table, column, arg in TESTS:
        name = test_name(kind, table, column, arg)
        df = tables[table]
        if kind == "not_null":
            nn.setdefault(table, []).append((name, column))
            continue
        if kind == "unique":
            failed = Q.check_unique(df, [column])
        elif kind == "relationships":
            failed = Q.check_relationships(df, column, tables[arg[0]], arg[1])
        elif kind == "accepted_values":
            failed = Q.check_accepted_values(df, column, arg)
        elif kind == "subtype_matches_type":
            subs = tables["seed_account_sub_types"].select(
                F.col("account_sub_type").alias("code"), F.col("account_type").alias("parent_code"))
            failed = Q.check_subtype_matches_type(df, subs)
        elif kind == "subtype_populated":
            failed = Q.check_subtype_populated(df, tables["raw_accounts"])
        elif kind == "non_negative":
            failed = Q.check_amount_non_negative(df)
        else:
            raise ValueError(kind)
        parts.append(failed.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), F.lit(table).alias("table_name"), "failures"))
    for table, checks in nn.items():
        agg = tables[table].agg(*[F.count_if(F.col(col).isNull()).alias(f"c{i}")
                                  for i, (_, col) in enumerate(checks)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("test_name"), F.col(f"c{i}").alias("failures"))
            for i, (name, _) in enumerate(checks)])).alias("t")).select(
            F.col("t.test_name").alias("test_name"), F.lit(table).alias("table_name"),
            F.col("t.failures").alias("failures")))
    out = union_all(parts)
    return out.select("test_name", "table_name", F.col("failures").cast("bigint").alias("failures"),
                      F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
                      .alias("status"))
