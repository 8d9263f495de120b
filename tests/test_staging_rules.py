"""Staging rules on small made-up raw rows: ranking, normalising, defaults and parents."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerflow.functions.times import parse_date, parse_ts, whole_years
from ledgerflow.operators import staging as S
from ledgerflow.sources import raw as R

T1 = dt.datetime(2026, 8, 1, 1, 0, 0)
T2 = dt.datetime(2026, 8, 2, 1, 0, 0)


def _raw(spark, sf001, entity, rows):
    """rows: (payload dict, loaded_at, record hash); envelope in the given table's schema."""
    schema = spark.read.parquet(f"{sf001}/{entity.table}.parquet").schema
    out = []
    for i, (payload, loaded, h) in enumerate(rows):
        key = f"{entity.name}/dt=2026-08-01/batch_id=20260801_0000/{entity.name}.jsonl"
        row = {entity.raw_id: f"r{i}", "payload": json.dumps(payload), "source_system": "local_file",
               "source_bucket": "local", "source_object_key": key, "source_file_path": key,
               "dt": loaded.date(), "batch_id": loaded.strftime("%Y%m%d_0000"),
               "raw_record_hash": h, "loaded_at": loaded}
        if entity.envelope_id:
            row[entity.envelope_id] = payload.get(entity.envelope_id)
        out.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def test_customer_ranking_and_normalising(spark, sf001):
    # made-up customer versions for the test
    rows = [
        ({"customer_id": "C00001", "email": "A@X.example", "updated_at": "2026-08-01T10:00:00+02:00",
          "phone": "", "phone_number": "+1 555", "signup_channel": "Referral",
          "customer_segment": "", "date_of_birth": "2000-02-29"}, T1, "b"),
        # loaded later but older business time: loses
        ({"customer_id": "C00001", "email": "old@x.example", "updated_at": "2026-07-01T00:00:00+00:00"},
         T2, "a"),
        # no updated_at ranks last
        ({"customer_id": "C00001", "email": "none@x.example"}, T2, "c"),
        ({"customer_id": "C00002", "phone": "+2 222", "kyc_status": "APPROVED"}, T1, "d"),
    ]
    got = {r.customer_id: r for r in S.stg_customers(_raw(spark, sf001, R.CUSTOMERS, rows)).collect()}
    c1 = got["C00001"]
    assert c1.email == "a@x.example" and c1.signup_channel == "referral"
    assert c1.updated_at == dt.datetime(2026, 8, 1, 8, 0, 0)
    # an empty phone hides phone_number on the phone column, and is itself kept as the fallback
    assert c1.phone is None and c1.phone_number == "+1 555"
    assert c1.customer_segment is None
    c2 = got["C00002"]
    assert c2.phone == "+2 222" == c2.phone_number and c2.kyc_status == "approved"
    assert c2.updated_at == T1


def test_equal_business_time_breaks_on_load_then_hash(spark, sf001):
    rows = [({"customer_id": "C00003", "first_name": "Z", "updated_at": "2026-08-01T00:00:00+00:00"}, T1, "b"),
            ({"customer_id": "C00003", "first_name": "Y", "updated_at": "2026-08-01T00:00:00+00:00"}, T1, "a")]
    got = S.stg_customers(_raw(spark, sf001, R.CUSTOMERS, rows)).collect()
    assert [r.first_name for r in got] == ["Y"]


def test_account_defaults_and_orphans(spark, sf001):
    customers = _raw(spark, sf001, R.CUSTOMERS, [({"customer_id": "C00001"}, T1, "h")])
    # made-up accounts for the test
    rows = [
        ({"account_id": "A1", "customer_id": "C00001", "account_type": "Plus", "currency": "eur"}, T1, "a"),
        ({"account_id": "A2", "customer_id": "C00001", "account_type": "investment",
          "investment_sub_type": "ETF"}, T1, "b"),
        ({"account_id": "A3", "customer_id": "C00001", "account_type": "savings",
          "account_sub_type": "", "plan_tier": "Premium"}, T1, "c"),
        # latest version of A4 is orphaned: the account disappears
        ({"account_id": "A4", "customer_id": "C00001", "account_type": "super"}, T1, "d"),
        ({"account_id": "A4", "customer_id": "C09999", "account_type": "super"}, T2, "e"),
        ({"account_id": "A5", "customer_id": "C00001", "account_type": "salary",
          "initial_balance": 12.345}, T1, "f"),
    ]
    keys = S.customer_keys(customers)
    got = {r.account_id: r for r in S.stg_accounts(_raw(spark, sf001, R.ACCOUNTS, rows), keys).collect()}
    assert set(got) == {"A1", "A2", "A3", "A5"}
    assert (got["A1"].account_type, got["A1"].account_sub_type, got["A1"].plan_tier,
            got["A1"].currency) == ("plus", "standard_checking", "plus", "EUR")
    assert got["A2"].account_sub_type == "etf" and got["A2"].plan_tier == "free"
    assert got["A3"].account_sub_type == "instant_access" and got["A3"].plan_tier == "premium"
    assert str(got["A5"].initial_balance) == "12.35" and got["A5"].account_sub_type == "salary_account"


def test_transaction_ranking_and_parent_pair(spark, sf001):
    customers = _raw(spark, sf001, R.CUSTOMERS, [({"customer_id": "C00001"}, T1, "h"),
                                                 ({"customer_id": "C00002"}, T1, "i")])
    accounts = _raw(spark, sf001, R.ACCOUNTS, [({"account_id": "A1", "customer_id": "C00001"}, T1, "a")])
    # made-up transaction versions for the test
    rows = [
        ({"transaction_id": "t1", "account_id": "A1", "customer_id": "C00001", "status": "Pending",
          "status_updated_at": "2026-08-01T00:00:00+00:00", "updated_at": "2026-08-05T00:00:00+00:00",
          "amount": 10, "merchant_id": ""}, T2, "a"),
        ({"transaction_id": "t1", "account_id": "A1", "customer_id": "C00001", "status": "COMPLETED",
          "status_updated_at": "2026-08-02T00:00:00+00:00", "amount": 10.5}, T1, "b"),
        # account of another customer: dropped
        ({"transaction_id": "t2", "account_id": "A1", "customer_id": "C00002", "amount": 1}, T1, "c"),
    ]
    keys = S.customer_keys(customers)
    accts = S.stg_accounts(accounts, keys)
    got = S.stg_transactions(_raw(spark, sf001, R.TRANSACTIONS, rows), accts, keys).collect()
    assert [(r.transaction_id, r.status, str(r.amount)) for r in got] == [("t1", "completed", "10.50")]
    # the output updated_at prefers updated_at, then status_updated_at, then the load time
    assert got[0].updated_at == dt.datetime(2026, 8, 2) and got[0].merchant_id is None


def test_profile_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame(
        [("C1", dt.date(2000, 2, 29)), ("C2", dt.date(2000, 8, 24)), ("C3", dt.date(2000, 8, 25))],
        "customer_id string, date_of_birth date")
    got = {r.customer_id: r.age for r in df.select(
        "customer_id", whole_years(F.col("date_of_birth"), F.lit(dt.date(2026, 8, 24))).alias("age")).collect()}
    assert got == {"C1": 26, "C2": 26, "C3": 25}
    leap = {r.age for r in df.where("customer_id = 'C1'").select(
        whole_years(F.col("date_of_birth"), F.lit(dt.date(2027, 2, 28))).alias("age")).collect()}
    assert leap == {26}


def test_a_time_without_a_date_is_no_time(spark):
    texts = ["2026-06-01T12:30:00+02:00", "2026-06-01", "12:30", " 12:30:15", "T12:30", "T1", "soon", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0] is not None, r[1] is not None) for r in df.select(parse_ts(df.t), parse_date(df.t)).collect()]
    assert got == [(True, True)] * 2 + [(False, False)] * 6
