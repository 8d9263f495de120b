"""Platform and history jobs against plain statements of their rules."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import audits as A
from ledgerflow.operators import history as H
from ledgerflow.operators import marts as M
from ledgerflow.plans import checks, history, maintenance, warehouse
from ledgerflow.sources import landing as L
from ledgerflow.sources.raw import ENTITIES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_retention_counts_customers_once_a_week(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    events = warehouse.stg_product_events(spark, root).select("customer_id", "event_timestamp").toPandas()
    weeks = {}
    for r in events.dropna(subset=["event_timestamp"]).itertuples():
        day = r.event_timestamp.date()
        weeks.setdefault(r.customer_id, set()).add(day - dt.timedelta(days=day.weekday()))
    expected, size = {}, {}
    for active in weeks.values():
        size[min(active)] = size.get(min(active), 0) + 1
        for week in active:
            key = min(active), (week - min(active)).days // 7
            expected[key] = expected.get(key, 0) + 1
    got = warehouse.weekly_retention(spark, root).collect()
    assert {(r.cohort_week, r.week_number): (r.cohort_size, r.active_customers, r.retention_rate) for r in got} \
        == {k: (size[k[0]], n, n / size[k[0]]) for k, n in expected.items()}


def test_weekly_retention_of_no_events(spark, sf001):
    events = warehouse.stg_product_events(spark, sf001).limit(0)
    assert M.weekly_retention(events).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_status_follows_files_and_rows(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    objects = pd.read_parquet(f"{root}/landing_objects.parquet")
    rows = pd.concat([pd.read_parquet(f"{root}/{e.table}.parquet", columns=["source_object_key", "loaded_at"])
                      .assign(table=e.name) for e in ENTITIES])
    expected = {}
    loaded = set(zip(rows.table, rows.source_object_key))
    for key, size in zip(objects.object_key, objects.size_bytes):
        if part := re.match(L.LAYOUT.replace(r"\z", r"\Z"), key):
            b = expected.setdefault(part.group(3), [0, 0, 0])
            b[0] += 1
            b[1] += size > 0 and (part.group(1), key) not in loaded
    for key in rows.source_object_key:
        if part := re.match(L.LAYOUT.replace(r"\z", r"\Z"), key):
            expected.setdefault(part.group(3), [0, 0, 0])[2] += 1
    got = maintenance.batch_status(spark, root).collect()
    assert {r.batch_id: [r.landed_files, r.waiting_files, r.loaded_rows] for r in got} == expected
    for r in got:
        assert r.status == ("loaded" if not r.waiting_files else "partial" if r.loaded_rows else "waiting")


def test_drift_names_missing_extra_and_stale_rows(spark):
    kept = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 6)], "id int, x string, y int")
    rebuilt = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 1)], "id int, x string, y int")
    got = {r.id: (r.drift, r.stale_columns) for r in H.drift(kept, rebuilt, "id").collect()}
    assert got == {2: ("stale", ["x", "y"]), 3: ("extra", None), 4: ("missing", None)}


def test_daily_run_equals_the_history_of_all_runs(spark, sf001, tmp_path):
    w = warehouse.Warehouse(spark, sf001)
    day = dt.date(2026, 8, 16)
    before = history.snapshots_until(w, day - dt.timedelta(days=1), f"{tmp_path}/before")
    after = history.merge_daily_run(w, before, day, f"{tmp_path}/after")
    every = history.snapshots_until(w, day, f"{tmp_path}/every")
    again = history.merge_daily_run(w, after, day, f"{tmp_path}/again")
    for name, rows in after.items():
        for other in (every[name], again[name]):
            assert rows.exceptAll(other).count() == 0 == other.exceptAll(rows).count()
        assert H.changed_rows(rows, again[name], rows.columns[0]).count() == 0
        assert H.changed_rows(before[name], rows, rows.columns[0]).count() > 0


def test_batch_audit_sums_the_single_batch_audits(spark, sf001, tmp_path):
    got = {r.batch_id: r for r in checks.audit_landing_batches(spark, sf001, work_dir=str(tmp_path)).collect()}
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    whole = sorted(b for b, r in got.items() if r.missing_files == 0)
    for batch in whole[-2:]:
        records = A.batch_records(lines, spark.createDataFrame([(batch,)], "batch_id string"))
        counts = [audit(records).agg(F.sum("value")).first()[0] for audit in (
            A.audit_references, A.audit_domains, A.audit_business_rules, A.audit_time_bounds)]
        assert got[batch].total_errors == sum(counts)
        assert got[batch].customers == records.where("entity = 'customers'").count()
    more = checks.audit_landing_batches(spark, sf001, {"customers": -1}, str(tmp_path / "more"))
    assert {r.batch_id: r.total_errors for r in more.collect()} == {
        b: r.total_errors + (r.missing_files == 0) for b, r in got.items()}
