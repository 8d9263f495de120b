"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels.

An inverted multi-index finds them. Vectors are cut into halves, each half has a codebook of its
own, and a pair of codes is a cell. For an anchor, a half's centroid and radius bound the half's
score; a cell's bound is the sum of both. Cells are visited from the highest bound down with a heap,
and the search ends when the next bound proves that no later cell can change any result. Codebooks
are fitted on a sample; results are exact whatever they are, as radii come from the rows themselves.

Rows are dealt to shards and anchors to blocks; one task searches one shard for one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import bytes_and_offsets
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SHARD_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 13
VISIT_ROWS = 2048


def _codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centroids of a half-space by Lloyd's algorithm, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        of = _nearest(points, centres)
        n = np.bincount(of, minlength=len(centres))
        sums = np.stack([np.bincount(of, column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _vectors(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    data, _ = bytes_and_offsets(column)
    return data.view(kind).reshape(len(column), -1)


class _MultiIndex:
    """The rows of one shard, ordered by cell."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                 books: list[np.ndarray], exact: np.dtype):
        order = np.lexsort((keys, codes))
        self.keys, self.labels = keys[order], labels[order]
        self.vectors = vectors[order].astype(exact)
        self.books, self.half = books, books[0].shape[1]
        self.wide = len(books[1])
        self.ends = np.searchsorted(codes[order], np.arange(len(books[0]) * self.wide + 1)).tolist()
        self.radii = []
        for book, part, code in ((books[0], self.vectors[:, :self.half], codes[order] // self.wide),
                                 (books[1], self.vectors[:, self.half:], codes[order] % self.wide)):
            radius = np.full(len(book), -np.inf)  # codes without rows bound nothing
            np.maximum.at(radius, code, np.sqrt(((part - book[code])**2).sum(axis=1)))
            self.radii.append(radius)

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Row ranges of some thousand rows each, with a bound on the scores of all rows after them."""
        sides = []
        for book, radius, part in zip(self.books, self.radii, (anchor[:self.half], anchor[self.half:]), strict=True):
            bound = np.full(len(book), -np.inf)
            some = np.isfinite(radius)
            bound[some] = book[some] @ part + np.sqrt((part.astype(float)**2).sum()) * radius[some]
            order = np.argsort(-bound)
            sides.append((bound[order].tolist(), order.tolist()))
        (first, one), (second, two) = sides
        heap, some, n = [(-first[0] - second[0], 0, 0)], [], 0
        while heap and heap[0][0] < np.inf:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = one[i] * self.wide + two[j]
            low, high = self.ends[cell], self.ends[cell + 1]
            if low < high:
                some.append((low, high))
                n += high - low
            if n >= VISIT_ROWS:
                after = -heap[0][0] if heap else -np.inf
                yield after + abs(after) * 1e-9 + 1, some  # a margin for rounding
                some, n = [], 0
        if some:
            yield -np.inf, some

    def search(self, anchor: np.ndarray, key: int, label: int, same: bool,
               windows: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For every score window the best (-score, key) of rows with the same or another label."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        for after, ranges in self.visits(anchor):
            scores = np.concatenate([self.vectors[a:b] @ anchor for a, b in ranges]).astype(np.int64)
            keys, labels = (np.concatenate([x[a:b] for a, b in ranges]) for x in (self.keys, self.labels))
            fits = ((labels == label) == same) & (keys != key)
            scores, keys = scores[fits], keys[fits]
            certain = True
            for at, (low, high) in enumerate(windows):
                best = found[at]
                if len(best) == most:
                    low = max(low, -best[-1][0])
                hits = np.flatnonzero((scores >= low) & (scores <= high))
                if len(hits):
                    hits = hits[np.lexsort((keys[hits], -scores[hits]))[:most]]
                    found[at] = sorted(best + list(zip((-scores[hits]).tolist(), keys[hits].tolist(),
                                                       strict=True)))[:most]
                done = len(found[at]) == most and -found[at][-1][0] > after
                certain &= done or after < low
            if certain:
                break
        return found


def _padded(lists: pa.ChunkedArray | pa.Array, width: int, scale: int, most: int) -> np.ndarray:
    """Scaled and floored components, one row of ``width`` a list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row, column] = np.clip(np.floor(scale * lists.flatten().to_numpy()), -most, most)
    return out


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, codes: int = 8, sample: int = 20_000, shard_rows: int = SHARD_ROWS,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    A component x counts as ``floor(scale * x)``, so scores are exact integers: inner products with
    the anchor. Higher scores come first, ties by the smaller id. An anchor's positives are its best
    ``positives`` other rows of the same label. Of the rows with another label whose score is
    between ``low`` and ``high`` per cent of the positive's, the best ``negatives`` are returned.

    Rows without an id, a label or a vector, or with a missing or non-finite component, take no part.
    Short vectors are continued with zeros. Ids and labels are whole numbers; rows that repeat an id
    can be found each, but are one anchor. Anchors without a positive or a fitting negative, and
    empty tables, give no row. Components are clipped where a score could leave the range of a long.

    Codebooks of ``codes`` centroids a half are fitted on at most ``sample`` rows; all rows are indexed.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "negatives")
    values = rows[f"`{vector}`"].cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = (rows.where(rows[f"`{key}`"].isNotNull() & rows[f"`{label}`"].isNotNull() & sound)
             .select(rows[f"`{key}`"].cast("long").alias("key"), rows[f"`{label}`"].cast("long").alias("label"),
                     values.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    n, n_anchors, width, most = taken.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector")),
                                          F.coalesce(F.max(largest), F.lit(0.0))).first()
    width = max(2, (width or 0) + (width or 0) % 2)
    most = int(min(scale * most + 1, (2**62 // width) ** 0.5))
    kind = np.dtype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.int64)
    exact = np.dtype(float if most**2 * width < 2**53 else np.int64)
    some = (taken.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toArrow())  # bounded by sample
    points, half = _padded(some["vector"], width, scale, most), width // 2
    books = [_codebook(side, codes) if n else np.zeros((1, half)) for side in (points[:, :half], points[:, half:])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _padded(batch.column(2), width, scale, most)
            cell = _nearest(points[:, :half], books[0]) * len(books[1]) + _nearest(points[:, half:], books[1])
            raw = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(width * kind.itemsize), len(points), [None, pa.py_buffer(points.astype(kind).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), raw.cast(pa.binary()), batch.column(3),
                                              pa.array(cell, pa.int64())],
                                             names=["key", "label", "vector", "anchor", "cell"])

    stored = publish(taken.mapInArrow(encode, "key long, label long, vector binary, anchor boolean, cell long"),
                     f"{folder}/encoded")
    blocks = max(1, -(-n_anchors // block_anchors))
    shards = max(-(-n // shard_rows), min(spark.sparkContext.defaultParallelism, -(-n // VISIT_ROWS)), 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    searched = (stored.select("key", "label", "vector", "cell", every(blocks).alias("block"),
                              (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
                .groupBy("block", "shard"))
    anchors = publish(
        stored.where("anchor").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("key", "row.*", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")), f"{folder}/anchors")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        """Best rows of one shard for every anchor; with ``windows``, of other labels and by window."""
        out: list[tuple[int, int, int, int]] = []
        if len(asked) and len(held):
            index = _MultiIndex(held["key"].to_numpy(), held["label"].to_numpy(), _vectors(held["vector"], kind),
                                held["cell"].to_numpy(), books, exact)
            vectors = _vectors(asked["vector"], kind).astype(exact)
            goals = asked["goals"].to_pylist() if "goals" in asked.column_names else [None] * len(asked)
            for anchor, own, at, goal in zip(vectors, asked["label"].to_pylist(), asked["key"].to_pylist(), goals,
                                             strict=True):
                windows = [(-2**63, 2**63 - 1)] if goal is None else [(-(-low * g // 100), high * g // 100) for g in goal]
                best = index.search(anchor, at, own, goal is None, windows, positives if goal is None else negatives)
                out += [(at, number, other, -score) for number, group in enumerate(best) for score, other in group]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "number", "key", "score"])

    def best(asked: DataFrame, count: int) -> DataFrame:
        found = (asked.withColumn("shard", every(shards)).groupBy("block", "shard").cogroup(searched)
                 .applyInArrow(lambda a, b: search(a, b), "anchor long, number long, key long, score long"))
        order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = publish(best(anchors, positives), f"{folder}/positives")
    goals = (near.groupBy(F.col("anchor").alias("key"))
             .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("goals")))
    asked = anchors.join(goals, "key").withColumn("goals", F.col("goals.score"))
    found = best(asked, negatives).withColumnsRenamed({"key": "negative_id", "score": "negative_score"})
    positive = near.select("anchor", (F.col("rank") - 1).alias("number"), F.col("key").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
