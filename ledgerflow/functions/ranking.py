"""Keep-one-version-per-key ranking shared by every staging model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import publish


def load_order() -> list[Column]:
    """Newest load first: loaded_at, dt, batch_id descending (nulls last), then the smaller record hash."""
    return [
        F.col("loaded_at").desc_nulls_last(),
        F.col("dt").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
        F.col("raw_record_hash").asc_nulls_last(),
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key in the given order.

    ``row_number() == 1`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so a key with many repeated versions is cut down map-side and never
    lands whole on one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def numbered(df: DataFrame, order: Sequence[str], folder: str, name: str = "row_number") -> DataFrame:
    """The rows with their place from 0 in an order over the whole table, stored in that order.

    Rows are sorted by ranges. Each stored part's rows are counted, and only the counts are summed
    up, so no task sees more than its part. Reading a stretch of numbers skips the other files.
    """
    place = "_place"
    stored = publish(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(place, F.monotonically_increasing_id()), f"{folder}/sorted")
    part = F.shiftright(place, 33).alias("_part")
    counts = stored.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))  # one row a part
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return publish(
        stored.withColumn("_part", F.shiftright(place, 33)).join(starts, "_part")
        .withColumn(name, F.col("_start") + F.col(place).bitwiseAND(F.lit((1 << 33) - 1)))
        .drop(place, "_part", "_start"), f"{folder}/numbered")
