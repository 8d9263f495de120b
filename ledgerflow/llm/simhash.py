"""SimHash near-duplicates: fingerprints within a few bits of each other belong together.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts. Tiles
hold fingerprints of one population count; two fingerprints whose counts differ by more than
the radius can't be within it, so only tiles of near counts meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.texts import bytes_and_offsets, in_small_batches
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

TILE_ROWS = 8192
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 with seed 42 of every run of ``words`` words, joined by single spaces."""
    found = text.translate(LOWER).split()  # bytes part at exactly the six ASCII white spaces
    if not found:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(found), xxhash.xxh64_digest
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts, last = (ends - lengths).tolist(), ends[min(words, len(found)) - 1:].tolist()
    return np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)]),
                         ">u8").astype(np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half of the hashes; no hashes give zero."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, bits): the fingerprint of every row's whole text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytes_and_offsets(batch.column(1))
            found = [fingerprint(shingle_hashes(data[a:b].tobytes(), words))
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=[key, "bits"])

    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(
        run, f"`{key}` {docs.schema[key].dataType.simpleString()}, bits long")


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node linked to each of ``n`` nodes, by way of the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(low, root[a]) and np.array_equal(low, root[b]):
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]


def tile_links(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles within the radius, fewer than there are rows.

    Pairs are found in blocks of rows and each block's pairs are folded into a forest at once.
    """
    nodes, rows = np.concatenate([x, y]), max(1, (1 << 21) // max(1, len(y)))
    kept_a, kept_b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(0, len(x), rows):
        a, b = np.nonzero(np.bitwise_count(x[i:i + rows, None] ^ y[None, :]) <= radius)
        a, b = a + i, b + len(x)
        apart = nodes[a] != nodes[b]
        if apart.any():
            root = _forest(len(nodes), np.concatenate([kept_a, a[apart]]),
                           np.concatenate([kept_b, b[apart]]))
            kept_a = np.flatnonzero(root != np.arange(len(nodes)))
            kept_b = root[kept_a]
    return nodes[kept_a], nodes[kept_b]


def near_links(bits: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Each pair of tiles gives a spanning forest of its links, so a group of n near
    fingerprints costs some n links and never n squared.
    """
    spark = bits.sparkSession
    distinct = (bits.select("bits").distinct()
                .withColumn("ones", F.bit_count("bits").cast("int")))
    sizes = distinct.groupBy("ones").count().collect()  # 65 counts at most
    cells = F.create_map(*[F.lit(int(v)) for r in sizes for v in (r[0], -(-r[1] // tile_rows))]) \
        if sizes else F.create_map(F.lit(0), F.lit(1))
    tiles = publish(
        distinct.groupBy("ones", F.pmod(F.xxhash64("bits"), cells[F.col("ones")]).alias("tile"))
        .agg(F.collect_list("bits").alias("bits")), new_work_dir(spark, "tiles"))
    # a tile meets the tiles of its own and of the next higher counts
    left = tiles.select("ones", "tile", F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("more"))
    pairs = (left.alias("l").join(tiles.select("ones", "tile").alias("r"),
                                  F.expr("r.ones = l.ones + l.more"))
             .where("l.ones < r.ones or l.tile <= r.tile")
             .select(F.col("l.ones").alias("ones"), F.col("l.tile").alias("tile"),
                     F.col("r.ones").alias("ones2"), F.col("r.tile").alias("tile2")))
    other = tiles.select(F.col("ones").alias("ones2"), F.col("tile").alias("tile2"),
                         F.col("bits").alias("bits2"))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    facing = (pairs.repartition(spread, "ones", "tile", "ones2", "tile2")
              .join(tiles, ["ones", "tile"]).join(other, ["ones2", "tile2"])
              .select("bits", "bits2"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x, y = (batch.column(c)[row].values.to_numpy().view(np.uint64) for c in (0, 1))
                a, b = tile_links(x, y, radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 names=["a", "b"])

    return facing.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Every row with its fingerprint and the smallest key reachable over near fingerprints.

    Columns: the key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``. Null and
    empty texts have fingerprint zero and link like any other. Null keys are passed over when
    the smallest is sought; a component of null keys alone has a null id. Repeated rows stay.
    """
    spark = docs.sparkSession
    in_small_batches(docs.sparkSession)
    marked = publish(fingerprints(docs, key, text, words), new_work_dir(spark, "fingerprints"))
    classes = components(near_links(marked, radius)).toDF("bits", "root")
    firsts = marked.groupBy("bits").agg(F.min(key).alias("first")).join(classes, "bits", "left")
    root = F.coalesce("root", "bits")
    roots = firsts.groupBy(root.alias("root")).agg(F.min("first").alias("component_id"))
    members = (firsts.select("bits", root.alias("root")).join(roots, "root")
               .select("bits", "component_id"))
    return marked.join(members, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
