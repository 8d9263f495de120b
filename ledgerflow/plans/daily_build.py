"""The daily finance build: raw tables to the KPI table by date and currency.

Stages customers, accounts, merchants and transactions, writes the enriched
transaction fact, computes the daily finance metrics from the stored fact and
writes them as the KPI table. The session time zone is set to UTC first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import marts as M
from ..operators import models as N
from ..session import new_work_dir, use_utc
from ..sources.store import publish
from .warehouse import Warehouse


def build_fin_daily_kpis(warehouse: Warehouse, out_dir: str) -> DataFrame:
    fact = publish(warehouse.enriched_full, f"{out_dir}/transactions_enriched")
    kpis = M.fin_daily_kpis(N.daily_finance_metrics(fact))
    return publish(kpis, f"{out_dir}/fin_daily_kpis")


def fin_daily_kpis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole daily build from raw tables to the finance KPI table (flagship report)."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "daily_build")
    return build_fin_daily_kpis(Warehouse(spark, root), out_dir)
