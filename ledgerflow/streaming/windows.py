"""Tumbling UTC landing slots (20 minutes by default), for batch or streaming frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_batch_window(df: DataFrame, ts: str, width_minutes: int = 20) -> DataFrame:
    """Adds window_start (timestamp floored to the slot), window_end (one second before the
    next slot), dt (UTC date of the slot) and batch_id (``YYYYMMDD_HHMM`` of the slot)."""
    win = F.window(F.col(ts), f"{width_minutes} minutes")
    start: Column = win.start
    return (df.withColumn("window_start", start)
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(width_minutes), F.lit(-1)))
            .withColumn("dt", F.to_date("window_start"))
            .withColumn("batch_id", F.date_format("window_start", "yyyyMMdd_HHmm")))
