"""Code lists and fixed values of the fintech domain, stated once."""

from __future__ import annotations

# Status words that count as a successful transaction.
SUCCESS_STATUSES = ("approved", "completed", "success", "succeeded")
# Failed statuses in the daily finance metrics (declined counted apart).
FAILED_STATUSES_STRICT = ("failed", "error")
# Failed statuses in the finance marts and dashboards.
FAILED_STATUSES = ("failed", "declined", "error")

# KYC statuses that get a flag of their own.
KYC_FLAG_STATUSES = ("approved", "rejected", "pending", "manual_review", "expired")

# Product event names the app emits.
PRODUCT_EVENT_NAMES = (
    "app_opened", "signup_started", "signup_completed", "kyc_started", "kyc_submitted",
    "kyc_status_viewed", "account_created", "deposit_started", "deposit_completed",
    "transfer_started", "transfer_completed", "investment_tab_viewed", "crypto_buy_clicked",
    "card_screen_viewed",
)
# Onboarding and transfer events counted in the daily product activity report.
DAILY_ACTIVITY_EVENTS = (
    ("app_opens", "app_opened"),
    ("signup_started", "signup_started"),
    ("signup_completed", "signup_completed"),
    ("kyc_started", "kyc_started"),
    ("kyc_submitted", "kyc_submitted"),
    ("transfer_started", "transfer_started"),
    ("transfer_completed", "transfer_completed"),
)

KYC_LEVELS = ("basic", "standard", "enhanced")
KYC_STATUSES = ("approved", "rejected", "pending", "manual_review", "expired")
DOCUMENT_TYPES = ("passport", "national_id", "driving_license", "residence_permit")
REVIEW_CHANNELS = ("automated", "manual", "hybrid")
REVIEWER_TYPES = ("system", "internal_reviewer", "vendor_reviewer")
INVESTMENT_SUB_TYPES = ("crypto", "etf", "cfd", "fx")
ACCOUNT_TYPES = ("savings", "plus", "investment", "super", "salary")
TRANSACTION_TYPES = ("card_payment", "bank_transfer", "withdrawal", "deposit")
SIGNUP_CHANNELS = ("organic", "social", "paid_search", "referral", "partner")
RISK_TIERS = ("low", "medium", "high")

# Default account subtype when the payload has none, by account type
# (investment falls back to the legacy investment_sub_type field instead).
DEFAULT_SUB_TYPES = (
    ("plus", "standard_checking"),
    ("savings", "instant_access"),
    ("super", "retirement_super"),
    ("salary", "salary_account"),
)

# Product event name -> export event name.
EXPORT_EVENT_NAMES = (
    ("signup_completed", "User Registered"),
    ("kyc_submitted", "KYC Submitted"),
    ("pin_set", "PIN Set"),
    ("account_created", "Account Activated"),
    ("deposit_completed", "Account Activated"),
    ("transfer_started", "Transaction Started"),
    ("transfer_completed", "Transaction Completed"),
    ("crypto_buy_clicked", "Feature Used"),
    ("card_tapped", "Feature Used"),
    ("billpay_initiated", "Feature Used"),
)

# Ordered funnels over export events.
FUNNELS = (
    ("onboarding", ("User Registered", "KYC Submitted", "KYC Approved", "Account Activated")),
    ("engagement", ("Account Activated", "Feature Used", "Transaction Completed")),
)

# Business-ID formats.
CUSTOMER_ID_PATTERN = "C[0-9]{5}"
ACCOUNT_ID_PATTERN = "A[0-9]{6}"
MERCHANT_ID_PATTERN = "M[0-9]{6}"

# Raw retention in days per raw table.
RETENTION_DAYS = (
    ("raw_customers", 30),
    ("raw_accounts", 30),
    ("raw_merchants", 30),
    ("raw_transactions", 7),
    ("raw_product_events", 7),
    ("raw_kyc_applications", 14),
)

# Freshness limits in minutes: (warn after, error after).
FRESHNESS_LIMITS = {"default": (15.0, 20.0), "raw_merchants": (12 * 60.0, 24 * 60.0)}

# Largest request of the event export and the response body kept in the ledger.
EXPORT_BATCH_LIMIT = 2000
RESPONSE_BODY_LIMIT = 2000
TRUNCATION_SUFFIX = "...(truncated)"
PIPELINE_SOURCE = "warehouse_export"
