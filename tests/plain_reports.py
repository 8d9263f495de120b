"""Reports whose rules are stated in plain Python: user activity by day, and customer activation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa

TIME = pa.timestamp("us", tz="UTC")
FEATURES = {"investment": {"investment_tab_viewed"}, "card": {"card_screen_viewed"},
            "transfer": {"transfer_started", "transfer_completed"}}


def _uses(event: dict, feature: str) -> bool | None:
    if event["event_name"] in FEATURES[feature]:
        return True
    return None if event["feature_name"] is None else feature in event["feature_name"].lower()


def _any(answers: list[bool | None]) -> bool | None:
    """True beats false, and false beats unknown."""
    return True if True in answers else False if False in answers else None


def daily_user_activity(events: list[dict]) -> pa.Table:
    groups = defaultdict(list)
    for e in events:
        at = e["event_timestamp"]
        groups[at and at.date(), e["customer_id"], e["platform"]].append(e)
    rows = []
    for (day, customer, platform), held in groups.items():
        times = [e["event_timestamp"] for e in held if e["event_timestamp"]]
        rows.append({"activity_date": day, "customer_id": customer, "platform": platform, "event_count": len(held),
                     "session_count": len({e["session_id"] for e in held} - {None}),
                     "first_event_at": min(times, default=None), "last_event_at": max(times, default=None),
                     **{f"used_{f}_feature": _any([_uses(e, f) for e in held]) for f in FEATURES}})
    return pa.Table.from_pylist(rows, pa.schema([
        ("activity_date", pa.date32()), ("customer_id", pa.string()), ("platform", pa.string()),
        ("event_count", pa.int64()), ("session_count", pa.int64()), ("first_event_at", TIME), ("last_event_at", TIME),
        *((f"used_{f}_feature", pa.bool_()) for f in FEATURES)]))


def customer_activation(customers: list[dict], accounts: list[dict], transactions: list[dict],
                        approved: dict[str, bool | None]) -> pa.Table:
    """``approved`` has the answer for every customer with an identity check."""
    holders = {a["customer_id"] for a in accounts}
    completed = defaultdict(list)
    for t in transactions:
        if t["status"] == "completed":
            completed[t["customer_id"]].append(t["transaction_timestamp"])
    rows = []
    for c in customers:
        customer, since = c["customer_id"], c["created_at"]
        first = min((t for t in completed[customer] if t), default=None)
        rows.append({"customer_id": customer, "signup_date": since and since.date(),
                     "signup_channel": c["signup_channel"], "has_kyc": customer in approved,
                     "is_kyc_approved": bool(approved.get(customer)), "has_account": customer in holders,
                     "has_completed_transaction": bool(completed[customer]), "first_transaction_at": first,
                     "activated_at": first,
                     "days_to_activation": int((first - since) / dt.timedelta(days=1)) if first and since else None})
    return pa.Table.from_pylist(rows, pa.schema([
        ("customer_id", pa.string()), ("signup_date", pa.date32()), ("signup_channel", pa.string()),
        ("has_kyc", pa.bool_()), ("is_kyc_approved", pa.bool_()), ("has_account", pa.bool_()),
        ("has_completed_transaction", pa.bool_()), ("first_transaction_at", TIME), ("activated_at", TIME),
        ("days_to_activation", pa.int32())]))
