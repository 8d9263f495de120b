"""The six raw envelope tables and how to read them.

Each raw table is an append-only log of loaded record versions: a load ID,
the record as JSON text (``payload``), where it came from, its batch, a hash
and a load time. Payloads are parsed once with an explicit all-text schema:
unknown keys are ignored, missing keys read as null, and nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Entity:
    name: str          # landing folder and file name, e.g. "customers"
    table: str         # raw table, e.g. "raw_customers"
    raw_id: str        # first column of the raw table
    id_field: str      # business ID field of the payload
    id_prefix: str     # prefix of a generated load ID
    fields: tuple[str, ...]
    envelope_id: str | None = None  # business ID copied to the envelope, if any

    @property
    def payload_schema(self) -> StructType:
        return StructType([StructField(f, StringType()) for f in self.fields])


CUSTOMERS = Entity(
    "customers", "raw_customers", "raw_customer_id", "customer_id", "raw_cust_",
    ("customer_id", "first_name", "last_name", "email", "phone", "phone_number", "date_of_birth",
     "country", "city", "signup_channel", "customer_segment", "employment_status", "income_band",
     "risk_segment", "kyc_status", "created_at", "updated_at", "dt", "batch_id"),
    envelope_id="customer_id",
)
ACCOUNTS = Entity(
    "accounts", "raw_accounts", "raw_account_id", "account_id", "raw_acct_",
    ("account_id", "customer_id", "account_type", "account_sub_type", "investment_sub_type",
     "plan_tier", "currency", "account_status", "opened_at", "closed_at", "initial_balance",
     "current_balance", "updated_at", "dt", "batch_id"),
)
MERCHANTS = Entity(
    "merchants", "raw_merchants", "raw_merchant_id", "merchant_id", "raw_mer_",
    ("merchant_id", "merchant_name", "merchant_category", "merchant_country", "merchant_city",
     "risk_tier", "is_high_risk", "onboarded_at", "updated_at", "dt", "batch_id"),
    envelope_id="merchant_id",
)
TRANSACTIONS = Entity(
    "transactions", "raw_transactions", "raw_transaction_id", "transaction_id", "raw_txn_",
    ("transaction_id", "account_id", "customer_id", "transaction_type", "amount", "currency",
     "status", "merchant_id", "merchant_category", "payment_method", "fee_amount",
     "failure_reason", "transaction_timestamp", "status_updated_at", "updated_at", "dt",
     "batch_id"),
)
PRODUCT_EVENTS = Entity(
    "product_events", "raw_product_events", "raw_product_event_id", "event_id", "raw_pe_",
    ("event_id", "customer_id", "account_id", "session_id", "event_name", "event_timestamp",
     "platform", "device_type", "app_version", "screen_name", "feature_name",
     "event_properties", "dt", "batch_id"),
)
KYC_APPLICATIONS = Entity(
    "kyc_applications", "raw_kyc_applications", "raw_kyc_application_id", "kyc_application_id",
    "raw_kyc_",
    ("kyc_application_id", "customer_id", "submitted_at", "reviewed_at", "kyc_status",
     "kyc_level", "document_type", "country", "risk_score", "rejection_reason",
     "review_channel", "reviewer_type", "dt", "batch_id"),
)

ENTITIES: tuple[Entity, ...] = (
    CUSTOMERS, ACCOUNTS, MERCHANTS, TRANSACTIONS, PRODUCT_EVENTS, KYC_APPLICATIONS,
)
BY_NAME = {e.name: e for e in ENTITIES}
BY_TABLE = {e.table: e for e in ENTITIES}

ENVELOPE_COLUMNS = (
    "payload", "source_system", "source_bucket", "source_object_key", "source_file_path",
    "dt", "batch_id", "raw_record_hash", "loaded_at",
)


def raw_columns(entity: Entity) -> list[str]:
    cols = [entity.raw_id]
    if entity.envelope_id:
        cols.append(entity.envelope_id)
    return cols + list(ENVELOPE_COLUMNS)


def with_payload(raw: DataFrame, entity: Entity, alias: str = "p") -> DataFrame:
    """Adds the parsed payload struct as column ``alias``; a malformed payload gives null fields."""
    return raw.withColumn(alias, F.from_json(F.col("payload"), entity.payload_schema))


class Tables:
    """Reads the named tables of one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def raw(self, entity: Entity | str) -> DataFrame:
        e = entity if isinstance(entity, Entity) else (BY_NAME.get(entity) or BY_TABLE[entity])
        return self.read(e.table)

    def raws(self) -> "LazyTables":
        return LazyTables(self, [e.table for e in ENTITIES])

    @property
    def customers(self) -> DataFrame:
        return self.read("raw_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.read("raw_accounts")

    @property
    def merchants(self) -> DataFrame:
        return self.read("raw_merchants")

    @property
    def transactions(self) -> DataFrame:
        return self.read("raw_transactions")

    @property
    def product_events(self) -> DataFrame:
        return self.read("raw_product_events")

    @property
    def kyc_applications(self) -> DataFrame:
        return self.read("raw_kyc_applications")

    @property
    def reference_codes(self) -> DataFrame:
        return self.read("reference_codes")


class LazyTables(Mapping):
    """Raw tables by name, each read on first use (a job that needs two tables opens two)."""

    def __init__(self, tables: Tables, names: list[str]):
        self._tables = tables
        self._names = list(names)
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = self._tables.read(name)
        return self._read[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
