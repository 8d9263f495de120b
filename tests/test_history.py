"""History: the many-run backfill equals running the daily snapshot merge run by run."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import history as H
from ledgerflow.plans import history as PH
from ledgerflow.plans.warehouse import Warehouse

from .compare import rows
from .plain_staging import PlainStaging


def _runs():
    d = PH.FIRST_RUN
    while d <= PH.LAST_RUN:
        yield dt.datetime.combine(d, PH.RUN_AT)
        d += dt.timedelta(days=1)


def _daily_merge(root, entity, key, columns):
    """Brute force: stage the raw rows loaded by each cut-off and merge, all in plain Python."""
    history, open_row, staging = [], {}, PlainStaging(root)
    for cut in _runs():
        for rec in staging.tables(cut.replace(tzinfo=dt.timezone.utc))[entity]:
            k = rec[key]
            if k not in open_row:
                history.append({**{c: rec[c] for c in columns}, "valid_from": rec["updated_at"],
                                "valid_to": None})
                open_row[k] = len(history) - 1
            elif rec["updated_at"] > history[open_row[k]]["updated_at"]:
                history[open_row[k]]["valid_to"] = rec["updated_at"]
                history.append({**{c: rec[c] for c in columns}, "valid_from": rec["updated_at"],
                                "valid_to": None})
                open_row[k] = len(history) - 1
    return pd.DataFrame(history, columns=[*columns, "valid_from", "valid_to"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history_equals_daily_runs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = PH.customer_history(Warehouse(spark, root)).toPandas()
    want = _daily_merge(root, "customers", "customer_id", list(PH.CUSTOMER_SNAPSHOT_COLUMNS))
    cols = list(want.columns)
    assert rows(got, cols) == rows(want, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transaction_history_equals_daily_runs(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = PH.transaction_history(Warehouse(spark, root)).toPandas()
    want = _daily_merge(root, "transactions", "transaction_id",
                        list(PH.TRANSACTION_SNAPSHOT_COLUMNS))
    cols = list(want.columns)
    assert rows(got, cols) == rows(want, cols)


def test_history_intervals_do_not_overlap(spark, sf001):
    hist = PH.customer_history(Warehouse(spark, sf001))
    open_rows = hist.where(F.col("valid_to").isNull()).groupBy("customer_id").count()
    assert open_rows.where("count != 1").count() == 0
    assert hist.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_scd2_merge_rules(spark):
    schema = "k string, v string, updated_at timestamp"
    t = dt.datetime
    first = spark.createDataFrame([("a", "x", t(2026, 1, 1)), ("b", "y", t(2026, 1, 1))], schema)
    hist = H.scd2_merge(None, first, "k")
    # same time with other values: nothing; newer: close and open; b vanished: stays open
    second = spark.createDataFrame([("a", "changed", t(2026, 1, 1)), ("c", "z", t(2026, 1, 2))],
                                   schema)
    hist = H.scd2_merge(hist, second, "k")
    third = spark.createDataFrame([("a", "new", t(2026, 1, 3))], schema)
    hist = H.scd2_merge(hist, third, "k")
    again = H.scd2_merge(hist, third, "k")
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in again.collect())
    assert got == [
        ("a", "new", t(2026, 1, 3), None),
        ("a", "x", t(2026, 1, 1), t(2026, 1, 3)),
        ("b", "y", t(2026, 1, 1), None),
        ("c", "z", t(2026, 1, 2), None),
    ]


def test_incremental_rerun_changes_nothing(spark, sf001, tmp_path):
    w = Warehouse(spark, sf001)
    first = PH.incremental_build(w, str(tmp_path / "t1"), None)
    again = PH.incremental_build(w, str(tmp_path / "t2"), first)
    cols = first.columns
    assert rows(first.toPandas(), cols) == rows(again.toPandas(), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_keeps_old_rows_and_adds_new(spark, data_root, folder, tmp_path):
    full = Warehouse(spark, f"{data_root}/{folder}")
    early = Warehouse(spark, raws=PH.raws_loaded_before(full.raws, "2026-08-10 00:00:00"),
                      reference_codes=full.reference_codes)
    run1 = PH.incremental_build(early, str(tmp_path / "r1"), None)
    run2 = PH.incremental_build(full, str(tmp_path / "r2"), run1)
    mark = run1.agg(F.max("loaded_at")).first()[0]
    fresh = full.enriched.where(F.col("loaded_at") >= F.lit(mark))
    expected_ids = {r[0] for r in run1.select("transaction_id").collect()} | {
        r[0] for r in fresh.select("transaction_id").collect()}
    got_ids = [r[0] for r in run2.select("transaction_id").collect()]
    assert len(got_ids) == len(set(got_ids))
    assert set(got_ids) == expected_ids
    # rows not replaced keep the first run's values
    kept = run1.join(fresh.select("transaction_id"), "transaction_id", "left_anti")
    cols = run1.columns
    same = run2.join(kept.select("transaction_id"), "transaction_id", "left_semi").select(*cols)
    assert rows(same.toPandas(), cols) == rows(kept.toPandas(), cols)


def test_sync_columns_adds_drops_and_retypes(spark):
    old = spark.createDataFrame([("t1", "1.50", "x")], "id string, fee string, legacy string")
    new_schema = spark.createDataFrame([], "id string, fee decimal(18,2), flow string").schema
    got = H.sync_columns(old, new_schema)
    assert got.columns == ["id", "fee", "flow"]
    assert dict(got.dtypes)["fee"] == "decimal(18,2)"
    r = got.first()
    assert (r.id, float(r.fee), r.flow) == ("t1", 1.5, None)


def test_int_transactions_renames(spark, sf001):
    from ledgerflow.operators import models as N
    s = Warehouse(spark, sf001).staged
    df = N.int_transactions(s.transactions)
    assert list(df.columns) == list(N.INT_TRANSACTIONS_COLUMNS)
    assert df.count() == s.transactions.count()
    bad = df.where(F.col("transaction_date") != F.to_date("transaction_ts")).count()
    assert bad == 0


def test_merchants_inferred_without_a_usable_source(spark, sf001):
    from ledgerflow.operators import staging as S
    raw_m = spark.read.parquet(f"{sf001}/raw_merchants.parquet")
    raw_t = spark.read.parquet(f"{sf001}/raw_transactions.parquet")
    staged = S.merchant_dimension(raw_m, raw_t)
    assert staged.count() == S.stg_merchants(raw_m).count()
    lacking = S.merchant_dimension(raw_m.drop("source_file_path"), raw_t)
    inferred = S.infer_merchants(raw_t)
    assert lacking.count() == inferred.count()
    assert lacking.where("risk_tier != 'low' or is_high_risk").count() == 0
    assert S.merchant_dimension(None, None).count() == 0


def test_daily_snapshot_runs_match_backfill(spark, sf001):
    """Three daily runs of the one-run merge equal the backfill limited to those runs."""
    from ledgerflow.operators import staging as S
    w = Warehouse(spark, sf001)
    raw = w.raws["raw_customers"]
    runs = [dt.datetime(2026, 6, d, 21, 30) for d in (1, 2, 3)]
    hist = None
    for cut in runs:
        current = S.stg_customers(raw.where(F.col("loaded_at") <= F.lit(cut)))
        hist = H.snap_customers(hist, current)
    got = hist.select(*PH.CUSTOMER_SNAPSHOT_COLUMNS, "valid_from", "valid_to").toPandas()
    want = PH.customer_history(w, first=dt.date(2026, 6, 1), last=dt.date(2026, 6, 3)).toPandas()
    cols = list(want.columns)
    assert rows(got, cols) == rows(want, cols)


@pytest.mark.parametrize("name", ["customers", "transactions"])
def test_stored_history_tells_the_state_after_every_run(spark, sf001, tmp_path, name):
    w = Warehouse(spark, sf001)
    getattr(PH, f"snapshot_{name}")(spark, sf001, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/snap_{name}")
    of_runs = {"customers": PH.customer_history, "transactions": PH.transaction_history}[name]
    for run in (dt.date(2026, 6, 1), dt.date(2026, 7, 12), dt.date(2026, 8, 23)):
        got, want = H.history_after(stored, run), of_runs(w, last=run)
        assert rows(got.toPandas(), got.columns) == rows(want.toPandas(), got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_log_equals_the_daily_runs(spark, data_root, folder, tmp_path):
    """The log adds up to the stored histories, as any run left them."""
    log = PH.snapshot_run_log(spark, f"{data_root}/{folder}", str(tmp_path)).toPandas()
    assert len(log) == 2 * len(list(_runs()))
    for name in ("customers", "transactions"):
        stored = spark.read.parquet(f"{tmp_path}/snap_{name}")
        mine = log[log["snapshot"] == name].set_index("run_at").sort_index()
        assert (mine["history_rows"] == mine["opened_rows"].cumsum()).all()
        for run in (dt.date(2026, 6, 1), dt.date(2026, 7, 12), dt.date(2026, 8, 23)):
            state = H.history_after(stored, run)
            row = mine.loc[pd.Timestamp(dt.datetime.combine(run, PH.RUN_AT))]
            assert row["history_rows"] == state.count()
            assert row["open_rows"] == state.where("valid_to is null").count() == state.select(
                state.columns[0]).distinct().count()


def _figures(staged, day=None):
    """Count, approved count and approved amount by date and currency, in plain Python."""
    found = {}
    for t in staged["transactions"]:
        at = t["transaction_timestamp"]
        if at is None or (day and at.date() != day):
            continue
        n, ok, amount = found.get((at.date(), t["currency"]), (0, 0, 0))
        good = (t["status"] or "").lower() in ("approved", "completed", "success", "succeeded")
        found[at.date(), t["currency"]] = (n + 1, ok + good, amount + (good and t["amount"] or 0))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_equal_one_build_a_day(spark, data_root, folder):
    staging = PlainStaging(f"{data_root}/{folder}")
    now, then = _figures(staging.tables()), {}
    days = {d for d, _ in now}
    for day in sorted({day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)}):
        build = dt.datetime.combine(day + dt.timedelta(days=1), PH.PUBLISHED_AT, dt.timezone.utc)
        then |= _figures(staging.tables(build), day)
    none = (0, 0, 0)
    want = {(*k, *then.get(k, none), *now.get(k, none)) for k in then.keys() | now.keys()
            if then.get(k, none) != now.get(k, none)}
    got = PH.finance_restatements(spark, f"{data_root}/{folder}").collect()
    assert {(r[0], r[1], r[2], r[4], r[6], r[3], r[5], r[7]) for r in got} == want
    assert want and all(r.amount_change == r[7] - r[6] for r in got)
