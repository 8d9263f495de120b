"""Blocks of documents, and questions that blocks put to one another through hashes.

A block is a group of whole documents of a few megabytes that one task works on in numpy.
What a block needs to know about the rest of the corpus it asks in hashes: each hash once,
however many documents of the block hold it, so one very common passage costs a row a block.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(block, key, text, row): rows dealt to blocks of about ``block_bytes`` by a hash.

    ``row`` holds all other columns, so no column name can clash.
    """
    text_of = docs[f"`{text}`"].cast("string")
    size = docs.agg(F.sum(F.octet_length(text_of))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    others = [docs[f"`{c}`"] for c in docs.columns if c not in (key, text)]
    return docs.select(
        F.pmod(F.xxhash64(docs[f"`{key}`"], text_of), F.lit(blocks)).cast("int").alias("block"),
        docs[f"`{key}`"].alias("key"), text_of.alias("text"),
        F.struct(*others, F.lit(0).alias("_")).alias("row"))


def ordered(block: pa.Table) -> pa.Table:
    """The block's rows in an order that does not depend on how they arrived."""
    order = pc.sort_indices(block, sort_keys=[("key", "ascending"), ("text", "ascending")],
                            null_placement="at_start")
    return block.take(order)


def repeated(asked: DataFrame) -> DataFrame:
    """Of (block, hash, n), the (block, hash) whose hash is held twice or more in all."""
    total = F.sum("n").over(Window.partitionBy("hash"))
    return asked.withColumn("total", total).where("total > 1").select("block", "hash")


def held_earlier(asked: DataFrame) -> DataFrame:
    """Of (block, hash, check, first), the (block, hash, check) that another block holds under a smaller key.

    Equal keys in two blocks rank by block, null keys come first.
    """
    own = F.struct("first", "block")
    least = F.min(own).over(Window.partitionBy("hash", "check"))
    return asked.withColumn("least", least).where("least.block <> block").select("block", "hash", "check")
