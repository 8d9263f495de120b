"""Writing and re-reading intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes a table as parquet, replacing what the same path held."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a table and returns a DataFrame over the written files.

    Reading back cuts the lineage: later steps start from the stored table,
    and a lost executor recomputes from it rather than from the raw inputs.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publishes a result as a temp view (``kind='view'``) or a stored table (``kind='table'``)."""
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df = publish(df, path)
    df.createOrReplaceTempView(name)
    return df


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
