"""Retention, batch pruning, resets, the batch gate and the risk summary."""

import pandas as pd
import pytest

from ledgerflow.functions.codes import RETENTION_DAYS
from ledgerflow.operators import marts as M
from ledgerflow.plans import checks, history, maintenance
from ledgerflow.plans.warehouse import AS_OF, Warehouse
from ledgerflow.operators.staging import Staged
from ledgerflow.sources.raw import ENTITIES


def _raw(root, table):
    return pd.read_parquet(f"{root}/{table}.parquet")


def test_keep_only_batch(spark, sf001, tmp_path):
    got = {r.table_name: (r.rows_remaining, r.distinct_batches)
           for r in maintenance.keep_only_batch(spark, sf001, work_dir=str(tmp_path)).collect()}
    b = _raw(sf001, "raw_transactions").batch_id.max()
    for e in ENTITIES:
        n = int((_raw(sf001, e.table).batch_id == b).sum())
        assert got[e.table] == (n, 1 if n else 0)


def test_reset_keeps_columns(spark, sf001, tmp_path):
    got = {r.table_name: r for r in maintenance.reset_tables(spark, sf001, str(tmp_path)).collect()}
    for e in ENTITIES:
        assert got[e.table].rows_remaining == 0
        assert got[e.table].columns == ",".join(_raw(sf001, e.table).columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_retention(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    got = {r.table_name: r for r in maintenance.apply_retention(spark, root, str(tmp_path)).collect()}
    as_of = pd.Timestamp(AS_OF, tz="UTC")
    kept = {}
    for table, days in RETENTION_DAYS:
        df = _raw(root, table)
        cut = as_of - pd.Timedelta(days=days)
        keep = df[~(df.loaded_at < cut)]
        kept[table] = keep
        assert got[table].rows_remaining == len(keep)
        want_min = keep.loaded_at.min()
        if pd.isna(want_min):
            assert got[table].min_loaded_at is None
        else:
            assert pd.Timestamp(got[table].min_loaded_at, tz="UTC") == want_min
    staged = Staged({t: spark.createDataFrame(df) if len(df) else
                     spark.read.parquet(f"{root}/{t}.parquet").limit(0)
                     for t, df in kept.items()})
    assert got["stg_customers"].rows_remaining == staged.customers.count()
    assert got["stg_transactions"].rows_remaining == staged.transactions.count()


def test_batch_gate_reasons(spark, sf001):
    gate = {r.batch_id: (r.passed, r.reason) for r in checks.batch_gate(spark, sf001).collect()}
    raws = Warehouse(spark, sf001).raws
    from ledgerflow.operators import quality as Q
    for b in list(gate)[:8]:
        vals = {r.check_name: r.value for r in Q.batch_integrity(raws, b).collect()}
        order = [("raw_customers", "no_customers", True), ("raw_accounts", "no_accounts", True),
                 ("raw_transactions", "no_transactions", True),
                 ("accounts_without_customer", "accounts_without_customer", False),
                 ("transactions_without_account", "transactions_without_account", False),
                 ("transaction_customer_mismatch", "transaction_customer_mismatch", False)]
        reason = next((label for c, label, is_count in order
                       if (vals[c] <= 0 if is_count else vals[c] > 0)), None)
        assert gate[b] == (reason is None, reason)


def test_risk_summary_from_history(spark, sf001):
    w = Warehouse(spark, sf001)
    hist = history.customer_history(w).toPandas()
    got = {r.customer_id: r for r in M.risk_customer_summary(w.staged.customers,
                                                             history.customer_history(w)).collect()}
    for cid, g in hist.groupby("customer_id"):
        r = got[cid]
        assert r.version_count == len(g)
        assert r.ever_rejected == bool((g.kyc_status == "rejected").any())
        assert r.ever_manual_review == bool((g.kyc_status == "manual_review").any())
        open_row = g[g.valid_to.isna()]
        assert pd.Timestamp(r.current_version_started_at) == pd.Timestamp(open_row.valid_from.iloc[0])


def test_full_refresh_counts_match_queries(spark, sf001, tmp_path):
    from ledgerflow.plans import scheduled, warehouse
    counts = {r.table_name: r.rows for r in scheduled.full_refresh_build(spark, sf001,
                                                                         str(tmp_path)).collect()}
    for name in ("stg_customers", "stg_transactions", "transactions_enriched",
                 "daily_finance_metrics", "customer_activation", "merchant_performance"):
        assert counts[name] == getattr(warehouse, name)(spark, sf001).count()
    assert counts["snapshot_customers"] == history.customer_history(Warehouse(spark, sf001)).count()
    assert "quality_report" not in counts
