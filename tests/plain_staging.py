"""The staging rules in plain Python, row by row, for comparison with the Spark models."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq

TIME, MONEY = pa.timestamp("us", "UTC"), pa.decimal128(18, 2)
#: How a value is read: as it is, or null if empty and then typed.
TYPES = {"text": pa.string(), "filled": pa.string(), "lower": pa.string(), "upper": pa.string(),
         "time": TIME, "date": pa.date32(), "money": MONEY, "flag": pa.bool_()}

#: Per entity: the ID, then how each column is read; a column reads the field of its own name.
COLUMNS = {
    "customers": {
        "text": "customer_id first_name last_name country city", "lower": "email signup_channel kyc_status",
        "filled": "phone phone_number customer_segment employment_status income_band risk_segment",
        "date": "date_of_birth", "time": "created_at updated_at"},
    "accounts": {
        "text": "account_id customer_id", "lower": "account_type account_sub_type plan_tier account_status",
        "upper": "currency", "time": "opened_at closed_at", "money": "initial_balance current_balance"},
    "merchants": {
        "filled": "merchant_id", "text": "merchant_name merchant_city", "lower": "merchant_category risk_tier",
        "upper": "merchant_country", "flag": "is_high_risk", "time": "onboarded_at updated_at"},
    "transactions": {
        "text": "transaction_id account_id customer_id payment_method failure_reason", "upper": "currency",
        "lower": "transaction_type merchant_category status", "filled": "merchant_id",
        "time": "transaction_timestamp status_updated_at updated_at", "money": "amount fee_amount"},
    "product_events": {
        "text": "event_id customer_id session_id event_name platform device_type app_version screen_name "
                "feature_name event_properties", "filled": "account_id", "time": "event_timestamp"},
    "kyc_applications": {
        "text": "kyc_application_id customer_id document_type country rejection_reason review_channel "
                "reviewer_type", "lower": "kyc_status kyc_level", "time": "submitted_at reviewed_at",
        "money": "risk_score"},
}
#: Older payloads carry the value under another name.
STAND_INS = {"phone": "phone_number", "phone_number": "phone"}
#: Accounts without a subtype get their type's usual one.
SUB_TYPES = {"plus": "standard_checking", "savings": "instant_access", "super": "retirement_super",
             "salary": "salary_account"}


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, default=str).strip('"')


def _read(kind: str, value: str | None):
    if kind == "text" or value is None:
        return value
    if value == "":
        return None
    try:
        if kind == "time":
            at = dt.datetime.fromisoformat(value)
            return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
        if kind == "date":
            return dt.date.fromisoformat(value)
        if kind == "money":
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (ValueError, InvalidOperation):
        return None
    if kind == "flag":
        return {"true": True, "false": False}.get(value.lower())
    return {"lower": value.lower(), "upper": value.upper()}.get(kind, value)


class PlainStaging:
    """Typed versions of all raw rows of a folder, from which any day's tables can be made."""

    def __init__(self, root: str):
        self.versions = {}
        for entity, kinds in COLUMNS.items():
            rows = pq.read_table(f"{root}/raw_{entity}.parquet").to_pylist()
            self.versions[entity] = [v for v in (self._version(entity, kinds, r) for r in rows)
                                     if v[next(iter(kinds.values())).split()[0]] is not None]

    def _version(self, entity: str, kinds: dict[str, str], raw: dict) -> dict:
        fields = {k: _text(v) for k, v in json.loads(raw["payload"], parse_float=Decimal).items()}
        if entity == "merchants" and raw["merchant_id"]:
            fields["merchant_id"] = raw["merchant_id"]
        if entity == "transactions":
            newest = fields.get("status_updated_at"), fields.get("updated_at")
            rank = _read("time", newest[0] if newest[0] is not None else newest[1])
            fields["updated_at"] = newest[1] if newest[1] is not None else newest[0]
        out = {}
        for kind, names in kinds.items():
            for name in names.split():
                value = fields.get(name)
                out[name] = _read(kind, fields.get(STAND_INS.get(name)) if value is None else value)
        if entity == "accounts":
            given = _read("lower", fields.get("investment_sub_type")) if out["account_type"] == "investment" \
                else SUB_TYPES.get(out["account_type"])
            out["account_sub_type"] = out["account_sub_type"] or given
            out["plan_tier"] = out["plan_tier"] or ("plus" if out["account_type"] == "plus" else "free")
        if entity == "customers":
            rank = out["updated_at"]
        if entity in ("customers", "transactions"):
            out["updated_at"] = out["updated_at"] or raw["loaded_at"]
            out["_rank"] = rank
        if entity == "kyc_applications":
            out["raw_kyc_application_id"] = raw["raw_kyc_application_id"]
        out["source_file_path"] = raw["source_object_key"]
        return out | {k: raw[k] for k in ("dt", "batch_id", "loaded_at", "raw_record_hash")}

    def latest(self, entity: str, cut: dt.datetime | None = None) -> list[dict]:
        """The version of each ID that counts, among the rows loaded by ``cut``."""
        key = next(iter(COLUMNS[entity].values())).split()[0]
        rows = [v for v in self.versions[entity] if cut is None or v["loaded_at"] <= cut]
        rows.sort(key=lambda v: v["raw_record_hash"])
        for name in ("batch_id", "dt", "loaded_at", "_rank"):  # the last sort decides first
            rows.sort(key=lambda v: (False,) if v.get(name) is None else (True, v[name]), reverse=True)
        out: dict = {}
        for v in rows:
            out.setdefault(v[key], v)
        return list(out.values())

    def tables(self, cut: dt.datetime | None = None) -> dict[str, list[dict]]:
        """All staged tables; rows whose parents aren't staged are left out."""
        out = {e: self.latest(e, cut) for e in COLUMNS}
        customers = {r["customer_id"] for r in out["customers"]}
        for entity in ("accounts", "product_events", "kyc_applications", "transactions"):
            out[entity] = [r for r in out[entity] if r["customer_id"] in customers]
        owned = {(r["account_id"], r["customer_id"]) for r in out["accounts"]}
        out["transactions"] = [r for r in out["transactions"] if (r["account_id"], r["customer_id"]) in owned]
        return out

    def arrow(self) -> dict[str, pa.Table]:
        """The staged tables by name, typed."""
        made = {}
        for entity, rows in self.tables().items():
            kinds = {n: TYPES[k] for k, names in COLUMNS[entity].items() for n in names.split()}
            if entity == "customers":
                kinds["source_file_path"] = pa.string()
            if entity == "kyc_applications":
                kinds["raw_kyc_application_id"] = pa.string()
            kinds |= {"dt": pa.date32(), "batch_id": pa.string(), "loaded_at": TIME}
            made[f"stg_{entity}"] = pa.Table.from_pylist(rows, schema=pa.schema(kinds.items()))
        return made
