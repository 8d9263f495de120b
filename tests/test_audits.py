"""Pre-load landing audits against a plain-Python statement of the same counts."""

import json
import math
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from ledgerflow.functions import codes as C
from ledgerflow.plans import checks

LAYOUT = re.compile(r"^(customers|accounts|merchants|transactions|product_events|kyc_applications)"
                    r"/dt=(\d{4}-\d{2}-\d{2})/batch_id=(\d{8}_\d{4})/\1\.jsonl\Z")
IDS = {"customers": "customer_id", "accounts": "account_id", "merchants": "merchant_id",
       "transactions": "transaction_id", "product_events": "event_id",
       "kyc_applications": "kyc_application_id"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _records(root):
    lines = pd.read_parquet(f"{root}/landing_lines.parquet")
    keys = [(k, LAYOUT.match(k)) for k in lines.object_key.unique()]
    batch = max(m.group(3) for _, m in keys if m)
    recs = {e: [] for e in IDS}
    day = None
    for r in lines.sort_values(["object_key", "line_number"]).itertuples():
        m = LAYOUT.match(r.object_key)
        if not m or m.group(3) != batch or r.line.strip() == "":
            continue
        try:
            doc = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        bid = doc.get(IDS[m.group(1)])
        if not isinstance(bid, str) or bid == "":
            continue
        recs[m.group(1)].append({k: _text(v) for k, v in doc.items()})
        day = m.group(2)
    return recs, day


def _parse(ts):
    try:
        v = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except (ValueError, AttributeError):
        return None
    return v if v.tzinfo else v.replace(tzinfo=timezone.utc)


def expected(root):
    r, day = _records(root)
    cust = {c.get("customer_id") for c in r["customers"]}
    by_id = {}
    for a in r["accounts"]:
        by_id[a.get("account_id")] = a
    out = {}
    out["accounts_without_customer"] = sum(a.get("customer_id") not in cust for a in r["accounts"])
    out["transactions_without_account"] = sum(t.get("account_id") not in by_id for t in r["transactions"])
    out["transaction_customer_mismatch"] = sum(
        t.get("account_id") in by_id and by_id[t.get("account_id")].get("customer_id") != t.get("customer_id")
        for t in r["transactions"])
    pe = r["product_events"]
    out["product_events_without_customer"] = sum(p.get("customer_id") not in cust for p in pe)
    with_acct = [p for p in pe if p.get("account_id") not in (None, "")]
    out["product_events_without_account"] = sum(p["account_id"] not in by_id for p in with_acct)
    out["product_event_customer_account_mismatch"] = sum(
        p["account_id"] in by_id and by_id[p["account_id"]].get("customer_id") != p.get("customer_id")
        for p in with_acct)
    k = r["kyc_applications"]
    out["kyc_applications_without_customer"] = sum(x.get("customer_id") not in cust for x in k)
    acct_customers = {a.get("customer_id") for a in r["accounts"]}
    kyc_customers = {x.get("customer_id") for x in k}
    out["customers_without_account"] = len({c for c in cust if c is not None} - acct_customers)
    out["customers_without_kyc"] = len({c for c in cust if c is not None} - kyc_customers)
    # domains
    ch = [c.get("signup_channel") for c in r["customers"]]
    out["customers_with_null_signup_channel"] = sum(v is None or v.strip() == "" for v in ch)
    out["customers_with_invalid_signup_channel"] = sum(
        not (v is None or v.strip() == "") and v.strip().lower() not in C.SIGNUP_CHANNELS for v in ch)
    st = [x.get("kyc_status") for x in k]
    out["null_kyc_status"] = sum(v is None or v.strip() == "" for v in st)
    out["invalid_kyc_status"] = sum(not (v is None or v.strip() == "") and v not in C.KYC_STATUSES
                                    for v in st)
    out["invalid_account_type"] = sum(a.get("account_type") not in C.ACCOUNT_TYPES for a in r["accounts"])
    out["invalid_transaction_type"] = sum(t.get("transaction_type") not in C.TRANSACTION_TYPES
                                          for t in r["transactions"])
    out["invalid_product_event_name"] = sum(p.get("event_name") not in C.PRODUCT_EVENT_NAMES for p in pe)
    out["invalid_kyc_level"] = sum(x.get("kyc_level") not in C.KYC_LEVELS for x in k)
    out["invalid_document_type"] = sum(x.get("document_type") not in C.DOCUMENT_TYPES for x in k)
    out["invalid_review_channel"] = sum(x.get("review_channel") not in C.REVIEW_CHANNELS for x in k)
    out["invalid_reviewer_type"] = sum(x.get("reviewer_type") not in C.REVIEWER_TYPES for x in k)

    def bad_risk(v):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return True
        return math.isnan(f) or not (0 <= f <= 100)
    out["invalid_risk_score"] = sum(bad_risk(x.get("risk_score")) for x in k)

    def not_object(v):
        try:
            return not isinstance(json.loads(v), dict)
        except (TypeError, ValueError):
            return True
    out["invalid_product_event_properties"] = sum(not_object(p.get("event_properties")) for p in pe)
    # business rules
    acc = r["accounts"]
    out["investment_accounts_without_valid_sub_type"] = sum(
        a.get("account_type") == "investment" and a.get("investment_sub_type") not in C.INVESTMENT_SUB_TYPES
        for a in acc)
    out["non_investment_accounts_with_investment_sub_type"] = sum(
        a.get("account_type") != "investment" and a.get("investment_sub_type") not in (None, "")
        for a in acc)
    out["approved_kyc_without_reviewed_at"] = sum(x.get("kyc_status") == "approved" and not x.get("reviewed_at") for x in k)
    out["rejected_kyc_without_reviewed_at"] = sum(x.get("kyc_status") == "rejected" and not x.get("reviewed_at") for x in k)
    out["rejected_kyc_without_rejection_reason"] = sum(
        x.get("kyc_status") == "rejected" and not x.get("rejection_reason") for x in k)
    out["pending_kyc_with_review_or_rejection_reason"] = sum(
        x.get("kyc_status") == "pending" and bool(x.get("reviewed_at") or x.get("rejection_reason")) for x in k)
    # time bounds
    limit = datetime.fromisoformat(f"{day}T23:59:59+00:00")

    def late_or_bad(v):
        t = _parse(v)
        return t is None or t > limit
    out["invalid_product_event_timestamp"] = sum(late_or_bad(p.get("event_timestamp")) for p in pe)
    fields = [("customers", "created_at"), ("customers", "updated_at"),
              ("transactions", "transaction_timestamp"), ("kyc_applications", "submitted_at"),
              ("kyc_applications", "reviewed_at"), ("accounts", "opened_at")]
    out["invalid_timestamps"] = sum(late_or_bad(rec.get(f)) for e, f in fields for rec in r[e]
                                    if rec.get(f) not in (None, ""))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_plain_counts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = expected(root)
    got = {}
    for job in (checks.audit_landing_references, checks.audit_landing_domains,
                checks.audit_landing_business_rules, checks.audit_landing_time_bounds):
        for row in job(spark, root).collect():
            got[row.check_name] = row.value
    assert got == want


def test_batch_bounds_totals(spark, data_root):
    from ledgerflow.operators import audits as A
    root = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{root}/landing_lines.parquet")
    records = A.batch_records(lines, A.latest_landing_batch(lines))
    got = {r.check_name: r.value for r in A.audit_batch_bounds(
        records, expected={"customers": 10 ** 9}).collect()}
    want = expected(root)
    assert got["expected_customers_mismatch"] == 1
    assert got["missing_files"] >= 0
    assert got["total_errors"] == sum(want.values()) + got["missing_files"] + 1


def test_checks_read_the_stored_lines_of_the_latest_batch(spark, sf001):
    records = checks._landing_records(spark, sf001)
    assert records.select("path_batch_id").distinct().count() == 1
    assert not any("landing_lines" in path for path in records.inputFiles())
