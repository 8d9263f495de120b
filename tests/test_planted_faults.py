"""Checks must fire: small made-up raw tables with one planted fault per check."""

import datetime as dt
import json

import pytest

from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.plans import checks
from ledgerflow.sources import raw as R

T0 = dt.datetime(2026, 8, 1, 1, 0, 0)
KEY = "{e}/dt=2026-08-01/batch_id=20260801_0000/{e}.jsonl"


def _raw(spark, sf001, entity, payloads, envelope_id=None, raw_ids=None):
    """Raw envelope rows around made-up payloads, in the given table's schema."""
    schema = spark.read.parquet(f"{sf001}/{entity.table}.parquet").schema
    rows = []
    for i, p in enumerate(payloads):
        row = {entity.raw_id: (raw_ids[i] if raw_ids else f"{entity.id_prefix}{i:032d}"),
               "payload": json.dumps(p, sort_keys=True), "source_system": "local_file",
               "source_bucket": "local", "source_object_key": KEY.format(e=entity.name),
               "source_file_path": KEY.format(e=entity.name), "dt": dt.date(2026, 8, 1),
               "batch_id": "20260801_0000", "raw_record_hash": f"h{i}", "loaded_at": T0}
        if entity.envelope_id:
            row[entity.envelope_id] = p.get(entity.envelope_id) if envelope_id is None \
                else envelope_id[i]
        rows.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def raws(spark, sf001):
    # made-up bank records for the test, each carrying one planted fault
    customers = [{"customer_id": "C00001", "kyc_status": "approved", "signup_channel": "organic"},
                 {"customer_id": "C1", "kyc_status": "pending", "signup_channel": "partner"}]
    accounts = [
        {"account_id": "A100001", "customer_id": "C00001", "account_type": "savings"},
        {"account_id": "A100002", "customer_id": "C00001", "account_type": "crypto_wallet"},
        {"account_id": "A100003", "customer_id": "C00001", "account_type": "investment",
         "investment_sub_type": "gold"},
        {"account_id": "A100004", "customer_id": "C09999", "account_type": "plus"},
    ]
    merchants = [{"merchant_id": "M000001", "risk_tier": "extreme", "merchant_name": "Shop"}]
    transactions = [
        {"transaction_id": "t1", "account_id": "A100001", "customer_id": "C00001",
         "amount": -5.5, "status": "completed", "merchant_id": "M000404"},
        {"transaction_id": "t2", "account_id": "A100001", "customer_id": "C1",
         "amount": 3, "status": "completed"},
        {"transaction_id": "t3", "account_id": "", "customer_id": "C00001", "amount": 1},
        {"transaction_id": "t4", "account_id": "A999999", "customer_id": "C00001", "amount": 1},
    ]
    events = [{"event_id": "e1", "customer_id": "C00001", "event_name": "app_opened"},
              {"event_id": "e2", "customer_id": "C00001", "event_name": "teleported"}]
    kyc = [{"kyc_application_id": "k1", "customer_id": "C00001", "kyc_level": "ultra",
            "kyc_status": "approved"}]
    return {
        "raw_customers": _raw(spark, sf001, R.CUSTOMERS, customers),
        "raw_accounts": _raw(spark, sf001, R.ACCOUNTS, accounts),
        "raw_merchants": _raw(spark, sf001, R.MERCHANTS, merchants),
        "raw_transactions": _raw(spark, sf001, R.TRANSACTIONS, transactions),
        "raw_product_events": _raw(spark, sf001, R.PRODUCT_EVENTS, events,
                                   raw_ids=["raw_pe_dup", "raw_pe_dup"]),
        "raw_kyc_applications": _raw(spark, sf001, R.KYC_APPLICATIONS, kyc),
    }


def test_raw_constraints_fire(raws):
    got = {(r.table_name, r.raw_id): list(r.violations)
           for r in checks.enforce_constraints(raws).collect()}
    assert got[("raw_customers", "raw_cust_" + "1".zfill(32))] == ["customer_id_format"]
    assert got[("raw_accounts", "raw_acct_" + "1".zfill(32))] == ["account_type"]
    assert got[("raw_accounts", "raw_acct_" + "2".zfill(32))] == ["investment_sub_type"]
    assert got[("raw_merchants", "raw_mer_" + "0".zfill(32))] == ["risk_tier"]
    assert got[("raw_transactions", "raw_txn_" + "1".zfill(32))] == ["transaction_customer_id_format"]
    assert got[("raw_transactions", "raw_txn_" + "2".zfill(32))] == ["transaction_account_id_format"]
    assert got[("raw_product_events", "raw_pe_dup")] == ["duplicate_raw_id"]


def test_staged_checks_fire(raws):
    s = S.Staged(raws)
    assert [r.transaction_id for r in Q.check_amount_non_negative(s.transactions).collect()] == ["t1"]
    bad_events = Q.check_accepted_values(s.product_events, "event_name", ["app_opened"]).collect()
    assert [r.event_id for r in bad_events] == ["e2"]
    orphans = Q.check_relationships(s.transactions, "merchant_id", s.merchants, "merchant_id")
    assert [r.transaction_id for r in orphans.collect()] == ["t1"]
    dups = Q.check_unique(raws["raw_product_events"], ["raw_product_event_id"]).collect()
    assert [(r.raw_product_event_id, r.occurrences) for r in dups] == [("raw_pe_dup", 2)]


def test_reference_faults_fire(raws):
    got = {r.transaction_id: r.fault for r in Q.transaction_reference_faults(
        raws["raw_transactions"], raws["raw_accounts"]).collect()}
    assert got == {"t2": "wrong_owner", "t3": "null_account", "t4": "unknown_account"}


def test_batch_checks_fire(raws):
    got = {r.check_name: r.value for r in Q.batch_integrity(raws).collect()}
    assert got["accounts_without_customer"] == 1
    assert got["transactions_without_account"] == 2
    assert got["transaction_customer_mismatch"] == 1
    assert got["transactions_without_merchant"] == 1
    gate = Q.batch_gate(raws).collect()
    assert [(r.passed, r.reason) for r in gate] == [(False, "accounts_without_customer")]
