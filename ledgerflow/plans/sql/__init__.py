"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``<name>.sql`` reads the input tables by name; ``DEPENDS`` lists the
results another statement reads, which ``statement`` supplies as CTEs. The staged tables
in ``STAGED`` and the reports in ``REPORTS`` have no statement: they must exist as tables.
"""

from __future__ import annotations

from importlib import resources

STAGED = ("stg_customers", "stg_accounts", "stg_merchants", "stg_transactions",
          "stg_product_events", "stg_kyc_applications")
REPORTS = ("daily_user_activity", "customer_activation")
_TX = ("stg_customers", "stg_accounts", "stg_transactions")
_FACT = (*_TX, "stg_accounts_full", "stg_merchants", "transactions_enriched")
_PROFILE = ("stg_customers", "stg_kyc_applications", "customer_kyc_status", "customer_profile")
DEPENDS = {
    "daily_finance_metrics": ("stg_transactions",),
    "fin_daily_kpis": ("stg_transactions",),
    "customer_kyc_status": ("stg_kyc_applications",),
    "kyc_funnel": ("stg_kyc_applications",),
    "kyc_risk_daily": ("stg_kyc_applications", "kyc_funnel"),
    "daily_active_users": ("stg_product_events", "daily_user_activity"),
    "daily_product_activity": ("stg_product_events",),
    "signup_funnel": (*_TX, "stg_kyc_applications", "customer_kyc_status",
                      "customer_activation"),
    "stg_accounts_full": ("stg_accounts",),
    "transactions_enriched": _FACT[:-1],
    "fin_transactions": _FACT,
    "fin_transactions_current": _FACT,
    "fin_daily_finance_metrics": _FACT,
    "fin_daily_transaction_metrics": _FACT,
    "transaction_kpis": _FACT,
    "merchant_performance": _FACT,
    "merchant_daily_volume": _FACT,
    "transaction_breakdowns": (*_FACT, "fin_transactions_current"),
    "failed_transactions": (*_FACT, "fin_transactions_current"),
    "customer_profile": _PROFILE[:-1],
    "dim_customer_current": ("stg_customers",),
    "customer_accounts": ("stg_customers", "stg_accounts"),
    "account_enriched": ("stg_accounts", *_PROFILE),
    "negative_amounts": ("stg_transactions",),
    "cohort_fee_revenue": ("stg_customers", "stg_transactions"),
    "session_event_flows": ("stg_product_events",),
    "transaction_velocity": ("stg_transactions",),
    "fin_daily_transactions": _FACT,
    "customer_account_summary": (*_FACT, "customer_accounts"),
    "unique_checks": (*_TX, "stg_merchants", "stg_product_events", "stg_kyc_applications"),
    "accepted_values_checks": ("stg_merchants", "stg_product_events", "stg_kyc_applications"),
    "relationship_checks": (*_TX, "stg_merchants", "stg_product_events",
                            "stg_kyc_applications"),
    "account_subtype_checks": ("stg_accounts",),
    "core_customer": _PROFILE,
    "core_account": ("stg_accounts", *_PROFILE, "account_enriched"),
    "reconcile_layers": (*_FACT, "stg_product_events", "stg_kyc_applications"),
    "dim_customer_history": ("snapshot_customers",),
    "customer_history_points": ("snapshot_customers",),
    "transaction_status_history": ("snapshot_transactions",),
    "risk_customer_summary": ("stg_customers", "snapshot_customers"),
}
ALIASES = {"fin_daily_kpis": "daily_finance_metrics"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(set(names) | set(ALIASES))


def reads_staged(name: str) -> bool:
    """Whether the statement needs the staged tables beside the input tables."""
    return any(d in STAGED + REPORTS or reads_staged(d) for d in DEPENDS.get(name, ()))


def _inline(name: str) -> str:
    """A dependency's own statement, with the dependencies it reads as nested CTEs."""
    return statement(name) if name in DEPENDS else _text(name)


def statement(name: str) -> str:
    """The full statement for ``name`` with the results it reads inlined as CTEs."""
    body = _text(ALIASES.get(name, name))
    deps = [d for d in DEPENDS.get(name, ()) if d not in STAGED + REPORTS]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} as (\n{_inline(d)}\n)" for d in deps)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().lower().startswith("with "):
        return f"with {ctes},\n{code.lstrip()[5:]}"
    return f"with {ctes}\n{code}"
