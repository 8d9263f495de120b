"""After a customer is erased, nothing stored brings them back."""

import json

import pandas as pd
import pytest

from ledgerflow.plans.erasure import HISTORIES, erase, erase_customer
from ledgerflow.sources.raw import ENTITIES

CUSTOMER = "C00001"


def _holds(text):
    try:
        doc = json.loads(text)
        return isinstance(doc, dict) and doc.get("customer_id") == CUSTOMER
    except (TypeError, ValueError):
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_the_customers_rows_go(spark, data_root, folder, tmp_path):
    root, out = f"{data_root}/{folder}", str(tmp_path / "erased")
    got = {r.table_name: (r.rows_erased, r.rows_remaining) for r in erase_customer(spark, root, out).collect()}
    for e in ENTITIES:
        raw = pd.read_parquet(f"{root}/{e.table}.parquet")["payload"]
        gone = sum(map(_holds, raw))
        assert got[e.table] == (gone, len(raw) - gone)
    lines = pd.read_parquet(f"{root}/landing_lines.parquet")["line"]
    gone = sum(_holds(t) or f'"{CUSTOMER}"' in (t or "") for t in lines)
    assert got["landing_lines"] == (gone, len(lines) - gone)
    log = pd.read_parquet(f"{root}/sync_log.parquet")["distinct_id"]
    assert got["sync_log"] == ((log == CUSTOMER).sum(), (log != CUSTOMER).sum())
    assert got["snapshot_customers"][0] > 0

    # the new folder stands in for the old one
    histories = {h: spark.read.parquet(f"{out}/{h}.parquet") for h in HISTORIES}
    again = erase_customer(spark, out, str(tmp_path / "again"), histories=histories).collect()
    assert {r.table_name: (r.rows_erased, r.rows_remaining) for r in again} == {
        t: (0, left) for t, (_, left) in got.items()}
    rebuilt = erase_customer(spark, out, str(tmp_path / "rebuilt")).collect()
    assert all(r.rows_erased == 0 for r in rebuilt)


def test_odd_lines_and_empty_tables(spark, tmp_path):
    """Made-up lines: cut off, with an escaped ID, of another customer, and null."""
    lines = spark.createDataFrame([('{"customer_id": "C00001", "x',), (r'{"customer_id": "C0000\u0031"}',),
                                   ('{"customer_id": "C000011"}',), (None,)], "line string")
    log = spark.createDataFrame([], "distinct_id string")
    got = {tuple(r) for r in erase({"landing_lines": lines, "sync_log": log}, CUSTOMER, str(tmp_path)).collect()}
    assert got == {("landing_lines", 2, 2), ("sync_log", 0, 0)}
