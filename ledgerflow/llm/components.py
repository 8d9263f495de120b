"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Ties every node's larger (or its own and smaller) neighbours to its smallest one."""
    if larger:
        links = links.union(links.select("b", "a"))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    near = links.join(least, "a")
    tied = near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if larger \
        else near.select("b", "root").union(least.select("a", "root")).toDF("a", "b")
    return tied.where("a <> b").distinct()


def components(links: DataFrame, most_rounds: int = 40) -> DataFrame:
    """Every linked node with the smallest node of its component, as (node, root).

    ``links`` has two integer columns. Each round ties neighbours to smaller nodes, first from
    the larger side, then from the smaller; rounds grow with the logarithm of a component's
    length. Every round is stored in the shared work folder, so a lost executor repeats one
    round at most.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    links = publish(links.toDF("a", "b").where("a <> b").distinct(), f"{folder}/0")
    seen = None
    for turn in range(1, most_rounds + 1):
        links = publish(_stars(_stars(links, larger=True), larger=False), f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.toDF("node", "root")
        seen = now
    raise RuntimeError(f"components still change after {most_rounds} rounds")
