"""Comparing a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from functools import lru_cache

import duckdb
import pandas as pd

from ledgerflow.plans import sql as refsql

from . import plain_reports
from .plain_staging import PlainStaging

TABLES = (
    "raw_customers", "raw_accounts", "raw_merchants", "raw_transactions", "raw_product_events",
    "raw_kyc_applications", "landing_lines", "landing_objects", "sync_log", "reference_codes",
)


@lru_cache(maxsize=2)
def staged(root: str) -> dict:
    """The staged tables of a folder by the plain-Python rules."""
    return PlainStaging(root).arrow()


@lru_cache(maxsize=2)
def reports(root: str) -> dict:
    """The reports without a statement, by the plain-Python rules."""
    rows = {name: table.to_pylist() for name, table in staged(root).items()}
    kyc = duck(root, refsql.statement("customer_kyc_status"), staged(root))
    approved = {c: None if pd.isna(a) else bool(a) for c, a in zip(kyc["customer_id"], kyc["is_kyc_approved"])}
    return {"daily_user_activity": plain_reports.daily_user_activity(rows["stg_product_events"]),
            "customer_activation": plain_reports.customer_activation(
                rows["stg_customers"], rows["stg_accounts"], rows["stg_transactions"], approved)}


def duck(root: str, sql: str, tables: dict | None = None) -> pd.DataFrame:
    """The rows of a statement over a folder's input tables and the given ones."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    for name, table in (tables or {}).items():
        con.register(name, table)
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame):
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows(got, columns), rows(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
