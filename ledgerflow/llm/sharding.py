"""Sharding: even shards that keep linked documents together.

Balanced label propagation. Documents with equal texts are linked. Groups larger than a shard,
fewer than there are shards, are laid out first, over as few shards as hold them. All others start
in a shard by hash, in proportion to the room left; in every round each group asks to join the shard where most of it lies, and as many
moves are granted as the shards have room for linked documents. At the end full shards pass
rows on, those without links first, until sizes differ by one at most. Documents of one group and start shard
move together, so the work per round depends on the number of groups, not on their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

GROUP = ["hash", "crc"]


def allot(sizes: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """For every group its (shard, rows), on as few shards as have room; takes it from ``room``."""
    out = []
    for n in sizes:
        parts = []
        while n:
            fits = [s for s, free in enumerate(room) if free >= n]
            shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            parts.append((shard, min(n, room[shard])))
            room[shard] -= parts[-1][1]
            n -= parts[-1][1]
        out.append(parts)
    return out


def _laid_out(rows: DataFrame, large: list, room: list[int], parts: int) -> DataFrame:
    """The rows of the ``large`` groups with their shards, by their exact places in the group."""
    part = F.pmod(F.xxhash64("nth"), F.lit(parts))
    mine = rows.join(F.broadcast(_keys(rows, large)), GROUP).withColumn("part", part)
    before = F.sum("n").over(Window.partitionBy(*GROUP).orderBy("part")) - F.col("n")
    sizes = mine.groupBy(*GROUP, "part").agg(F.count("*").alias("n")).withColumn("before", before).drop("n")
    place = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy("nth"))
    shard = F.lit(None).cast("int")
    for group, allotted in zip(large, allot([g.n for g in large], room), strict=True):
        end = group.n
        for s, n in reversed(allotted):  # the first end behind the place decides
            shard = F.when((F.col("hash") == group.hash) & (F.col("crc") == group.crc)
                           & (F.col("place") <= end), F.lit(s)).otherwise(shard)
            end -= n
    return (mine.withColumn("place", place).join(sizes, [*GROUP, "part"])
            .withColumn("place", F.col("place") + F.col("before")).withColumn("shard", shard))


def _keys(rows: DataFrame, large: list) -> DataFrame:
    return rows.sparkSession.createDataFrame([(g.hash, g.crc) for g in large], "hash long, crc long")


def _propagate(cells: DataFrame, quota: float, room: list[int], turn: int) -> DataFrame:
    """One round over the cells (group, start, shard, n, size): granted cells change shards."""
    votes = cells.groupBy(*GROUP, "shard").agg(F.sum("n").alias("votes"))
    wish = votes.groupBy(*GROUP).agg(F.max_by(
        "shard", F.struct("votes", F.xxhash64("hash", "shard"))).alias("wish"))  # ties spread evenly
    asking = cells.join(wish, GROUP)
    moves = asking.where("shard <> wish")
    going = moves.groupBy("shard").agg(F.sum("n").alias("going"))
    coming = moves.groupBy(F.col("wish").alias("shard")).agg(F.sum("n").alias("coming"))
    loads = cells.groupBy("shard").agg(F.sum("n").alias("load"))
    # the share of asked moves that fits: free room plus half of what wants to leave
    grants = (coming.join(loads, "shard", "left").join(going, "shard", "left")
              .select(F.col("shard").alias("wish"),
                      ((_by_shard(room, "shard") - F.coalesce("load", F.lit(0)) + F.coalesce("going", F.lit(0)) / 2)
                       / F.col("coming")).alias("granted")))
    # small groups move whole, larger ones by start shard
    draw = F.pmod(F.xxhash64(*GROUP, F.when(F.col("size") * 8 > quota, F.col("start")), F.lit(turn)),
                  F.lit(1_000_003)) / 1_000_003
    return (asking.join(grants, "wish", "left")
            .withColumn("shard", F.when(draw < F.col("granted"), F.col("wish")).otherwise(F.col("shard")))
            .select(*GROUP, "start", "shard", "n", "size"))


def _by_shard(values: list[int], column: str) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(column) + 1)


def assign(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16,
           rounds: int = 4, rows_per_cell: int = 50_000) -> DataFrame:
    """Every row with its shard and its slot in the shard; row counts differ by one at most.

    Columns: the key, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot``
    (gapless from 0). Null and empty texts are equal. Repeated rows get slots of their own.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shards")
    value = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    rows = publish(docs.select(
        docs[f"`{key}`"].alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("crc"), F.xxhash64(value).alias("hash"),
        F.xxhash64(docs[f"`{key}`"], value, F.lit(1)).alias("draw"),
        F.monotonically_increasing_id().alias("nth")), f"{folder}/rows")
    total = rows.count()
    parts = max(1, total // rows_per_cell)
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    room = list(quotas)
    large = (rows.groupBy(*GROUP).agg(F.count("*").alias("n")).where(F.col("n") > max(quotas))
             .orderBy(F.desc("n"), *GROUP).collect())  # fewer than there are shards
    laid_out = None
    if large:
        laid_out = publish(_laid_out(rows, large, room, 64 * parts), f"{folder}/large")
        rows = rows.join(F.broadcast(_keys(rows, large)), GROUP, "left_anti")
    start, drawn, end = F.lit(0), F.pmod("draw", F.lit(max(1, sum(room)))), sum(room)
    for s in reversed(range(shards)):  # the first end behind the drawn number decides
        start = F.when(drawn < end, F.lit(s)).otherwise(start) if room[s] else start
        end -= room[s]
    rows = rows.withColumn("start", start)
    of_group = F.sum("n").over(Window.partitionBy(*GROUP))
    cells = publish(rows.groupBy(*GROUP, "start").agg(F.count("*").alias("n"))
                    .withColumn("size", of_group).where("size > 1")
                    .withColumn("shard", F.col("start")), f"{folder}/cells-0")
    for turn in range(1, rounds + 1):
        cells = publish(_propagate(cells, total / shards, room, turn), f"{folder}/cells-{turn}")

    # rows of large groups take the first slots and other linked rows the next, so that rows without
    # links are the ones passed on; small groups lie together and are passed on whole
    placed = (
        rows.join(cells.select(*GROUP, "start", "shard", F.col("size").alias("group_size")),
                  [*GROUP, "start"], "left")
        .select("key", "size", "crc", "hash", F.coalesce("shard", "start").alias("shard"),
                F.col("group_size").isNull().cast("int").alias("alone"),
                F.pmod(F.xxhash64("hash", F.when(F.coalesce("group_size", F.lit(total)) * 8 > total / shards,
                                                 F.xxhash64("key"))), F.lit(parts)).alias("part")))
    if laid_out is not None:
        placed = placed.unionByName(laid_out.select("key", "size", "crc", "hash", "shard", F.lit(-1).alias("alone"),
                                                    F.pmod(F.xxhash64("nth"), F.lit(parts)).alias("part")))
    placed = publish(placed, f"{folder}/placed")
    sizes = placed.groupBy("shard", "alone", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("alone", "part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "alone", "part").orderBy("hash", "crc", "key"))
    ranked = (placed.withColumn("place", place)
              .join(sizes.withColumn("before", before).drop("n"), ["shard", "alone", "part"])
              .withColumn("place", F.col("before") + F.col("place") - 1))
    held = dict(placed.groupBy("shard").count().collect())  # one row a shard
    extra, room, passed_before, room_before = 0, 0, [], []
    for s in range(shards):
        passed_before.append(extra)
        room_before.append(room)
        extra += max(0, held.get(s, 0) - quotas[s])
        room += max(0, quotas[s] - held.get(s, 0))
    number = F.col("place") - _by_shard(quotas, "shard") + _by_shard(passed_before, "shard")
    target = F.lit(0)
    for s in range(shards):  # the last shard with room whose room starts at or before the number
        if held.get(s, 0) < quotas[s]:
            target = F.when(F.col("number") >= room_before[s], F.lit(s)).otherwise(target)
    moved = F.col("place") >= _by_shard(quotas, "shard")
    return (ranked.withColumn("number", number).withColumn("target", target.cast("int"))
            .select(F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"),
                    F.when(moved, F.col("target")).otherwise(F.col("shard")).alias("shard"),
                    F.when(moved, F.col("number") - _by_shard(room_before, "target")
                           + _by_shard([held.get(s, 0) for s in range(shards)], "target"))
                    .otherwise(F.col("place")).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in sixteen shards of equal row counts."""
    return assign(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
