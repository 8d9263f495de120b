"""Event export: insert IDs, pending selection, request shaping, delivery and the ledger."""

import datetime as dt
import json
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerflow.operators import export as X
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.raw import ENTITIES
from ledgerflow.sources.receipts import ReceiptLog

from .compare import rows


class Recorder:
    """Stand-in transport: answers with a fixed code, or fails to connect."""

    def __init__(self, code, body="ok", fail=False):
        self.code, self.body, self.fail = code, body, fail

    def __call__(self, bodies):
        if self.fail:
            raise ConnectionError("no route")
        return self.code, self.body


def test_insert_time_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 2, 4, 0, 0, 120000),),
                                (dt.datetime(2026, 5, 2, 4, 0, 0),)], "t timestamp")
    got = [r[0] for r in df.select(X.insert_time_text(F.col("t"))).collect()]
    assert got == ["2026-05-02 04:00:00.12+00", "2026-05-02 04:00:00+00"]


def test_payload_overrides_and_time(spark):
    # made-up pending event for the test
    pending = spark.createDataFrame(
        [("i1", "s1", "Feature Used", "C1", dt.datetime(2026, 6, 1, 0, 0, 1, 900000), "src",
          {"time": "x", "platform": "ios", "distinct_id": "other"})],
        "insert_id string, source_event_id string, event_name string, distinct_id string, "
        "event_time timestamp, event_source string, event_properties map<string,string>")
    body = json.loads(X.import_payloads(pending).first().payload)
    assert body["event"] == "Feature Used"
    p = body["properties"]
    assert p["time"] == 1780272001 and p["distinct_id"] == "C1" and p["$insert_id"] == "i1"
    assert p["platform"] == "ios" and p["pipeline_source"] == "warehouse_export"


def _expected_props(ev):
    out = {}
    if ev["event_source"] == "stg_product_events":
        try:
            doc = json.loads(ev["props_text"]) if ev["props_text"] is not None else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}

        def text(v):
            if v is None:
                return None
            if isinstance(v, bool):
                return "true" if v else "false"
            return v if isinstance(v, str) else json.dumps(v)
        pairs = [("platform", ev["platform"]), ("feature_name", ev["feature_name"]),
                 ("channel", text(doc.get("channel"))), ("account_type", text(doc.get("account_type"))),
                 ("product_area", text(doc.get("product_area"))), ("country", text(doc.get("country"))),
                 ("raw_event_name", ev["raw_event_name"]), ("event_source", "stg_product_events"),
                 ("session_id", ev["session_id"]), ("account_id", ev["account_id"])]
    else:
        pairs = [("kyc_status", ev["kyc_status"]), ("kyc_level", ev["kyc_level"]),
                 ("country", ev["country"]), ("channel", ev["review_channel"]),
                 ("product_area", "kyc"), ("event_source", "stg_kyc_applications")]
    for k, v in pairs:
        if v is not None:
            out[k] = v
    return out


class Sizes:
    """Stand-in transport that accepts and answers with the number of events in the request."""

    def __call__(self, bodies):
        return 200, str(len(bodies))


class StopsAt:
    """Stand-in transport that accepts requests, but ends its process at the one with a certain event."""

    def __init__(self, insert_id):
        self.insert_id = insert_id

    def __call__(self, bodies):
        if any(b["properties"]["$insert_id"] == self.insert_id for b in bodies):
            time.sleep(5)
            raise SystemExit(1)
        return 200, "ok"


def test_compacted_log_reads_the_same(spark, tmp_path):
    # made-up receipts for the test: the last request of an id wins
    base = X.read_ledger(spark.createDataFrame([], X.RECEIPT_SCHEMA))
    log = ReceiptLog(spark, str(tmp_path), base)

    def receipts(**status):
        at = dt.datetime(2026, 6, 1)
        return spark.createDataFrame([(i, "e", "c", "s", at, "t", s, 200, "", at) for i, s in status.items()],
                                     X.RECEIPT_SCHEMA)

    log.write(0, receipts(a="failed", b="success"))
    log.write(1, receipts(a="success", c="failed"))
    status = lambda df: {r.insert_id: r.sync_status for r in df.collect()}
    assert status(log.ledger(1)) == {"a": "failed", "b": "success"}
    assert status(log.ledger()) == {"a": "success", "b": "success", "c": "failed"}
    log.compact(1)
    log.write(2, receipts(c="success"))
    assert status(log.ledger()) == {"a": "success", "b": "success", "c": "success"}
    assert status(log.ledger(2)) == {"a": "success", "b": "success", "c": "failed"}
    assert ReceiptLog(spark, str(tmp_path), base).next_number() == 3
