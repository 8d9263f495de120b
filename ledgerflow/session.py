"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "ledgerflow_work"


def use_utc(spark: SparkSession) -> SparkSession:
    """All timestamps in this library are UTC; dates are cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes between its steps.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``) when it is
    set, else the SparkContext checkpoint folder, else the session's warehouse
    folder, which on a cluster is shared storage as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir") + "/" + WORK_SUBDIR
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
