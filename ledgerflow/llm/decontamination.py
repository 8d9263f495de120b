"""Benchmark decontamination: find and mark benchmark passages in documents.

Winnowing: of every run of neighbouring k-grams the smallest hash is kept, on both sides. A
shared span of words keeps the same k-gram on both sides, so the fingerprints meet in a join;
each meeting is then extended word by word, and spans that are long enough are hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import (WordStream, bytes_and_offsets, in_small_batches, mix, prefix_sums, slices,
                                  sliding_argmin, window_hashes)
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SLICE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Words are digits, letters a-z and every byte beyond ASCII.
APART = np.ones(256, bool)
APART[0x30:0x3A] = APART[0x61:0x7B] = APART[0x80:] = False
PRINT = "array<struct<span:int,print:long,place:int,near:binary>>"


def _gram(span: int) -> int:
    """Words in a k-gram, so that a span of ``span`` words holds a full run of k-grams."""
    return (span + 1) // 2


def _selected(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are smallest in some window of ``span`` words."""
    k = _gram(span)
    grams = mix(window_hashes(prefix_sums(hashes), k))
    if len(grams) < span - k + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keep = np.zeros(len(grams), bool)
    keep[sliding_argmin(grams, span - k + 1)] = True
    places = np.flatnonzero(keep)
    return places, grams[places]


def _near(hashes: np.ndarray, places: np.ndarray, longest: int) -> np.ndarray:
    """The words around each place: ``longest`` before it and ``longest`` from it on."""
    return hashes[places[:, None] + np.arange(-longest, longest)]


def _streams(column: pa.Array, longest: int, filler: int) -> Iterator[tuple[int, int, WordStream]]:
    data, offsets = bytes_and_offsets(column)
    for first, last in slices(offsets, SLICE_BYTES):
        part = offsets[first:last + 1]
        yield first, last, WordStream(LOWER[data[part[0]:part[-1]]], part - part[0], APART,
                                      2 * longest, filler)


def _fixed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of hashes as binary values."""
    return pa.array([r.tobytes() for r in rows], pa.binary())


def item_prints(items: DataFrame, key: str, text: str, longest: int) -> DataFrame:
    """Fingerprints of the items: (item, span, print, near). ``span`` is the window's length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, stream in _streams(batch.column(1), longest, filler=1):
                for i in np.flatnonzero(stream.counts):
                    span = min(int(stream.counts[i]), longest)
                    at = stream.first[i]
                    places, prints = _selected(stream.hashes[at:at + stream.counts[i]], span)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column(0)[int(first + i)].as_py()] * len(places), pa.string()),
                        pa.array(np.full(len(places), span, np.int32)), pa.array(prints.view(np.int64)),
                        _fixed(_near(stream.hashes, places + at, longest))],
                        names=["item", "span", "print", "near"])

    return (items.select(items[key].cast("string"), items[text].cast("string"))
            .where(items[key].isNotNull())
            .mapInArrow(run, "item string, span int, print long, near binary"))


def _bitmap(prints: DataFrame, bits: int) -> np.ndarray:
    """A map of ``2**bits`` bits with one bit set for every print: its size is fixed."""
    bit = F.expr(f"print & {(1 << bits) - 1}L")
    rows = (prints.select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect())
    out = np.zeros(1 << (bits - 6), np.int64)
    for r in rows:
        out[r.word] = r.bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _marked(docs: DataFrame, key: str, text: str, spans: list[int], longest: int,
            known: np.ndarray) -> DataFrame:
    """Every document with its number of words and those fingerprints that some item may have."""
    mask, known = np.uint64(len(known) - 1), np.packbits(known)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(known).astype(bool)
        for batch in batches:
            for first, last, stream in _streams(batch.column(0 + 1), longest, filler=0):
                found = []
                for span in spans:
                    places, prints = _selected(stream.hashes, span)
                    keep = wanted[(prints & mask).astype(np.int64)]
                    keep &= stream.hashes[places] != 0
                    found.append((np.full(keep.sum(), span, np.int32), prints[keep], places[keep]))
                span, prints, places = (np.concatenate(x) for x in zip(*found, strict=True)) if found \
                    else (np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int64))
                order = np.argsort(places, kind="stable")
                span, prints, places = span[order], prints[order], places[order]
                text_of = np.searchsorted(stream.first, places, side="right") - 1
                ends = np.searchsorted(text_of, np.arange(last - first + 1))
                near = _fixed(_near(stream.hashes, places, longest))
                rows = pa.StructArray.from_arrays(
                    [pa.array(span), pa.array(prints.view(np.int64)),
                     pa.array((places - stream.first[text_of]).astype(np.int32)), near],
                    names=["span", "print", "place", "near"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(stream.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rows)],
                    names=["key", "n_words", "found"])

    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(
        run, f"key {kind}, n_words long, found {PRINT}")


def _extended(meetings: DataFrame, longest: int) -> DataFrame:
    """Grows each meeting of equal fingerprints in both directions; keeps spans long enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            row, item, span, place, near, other = batch.columns
            same = np.array([np.frombuffer(a, np.uint64) == np.frombuffer(b, np.uint64)
                             for a, b in zip(near.to_pylist(), other.to_pylist(), strict=True)])
            before = np.cumprod(same[:, longest - 1::-1], axis=1).sum(axis=1)
            after = np.cumprod(same[:, longest:], axis=1).sum(axis=1)
            keep = pa.array(before + after >= span.to_numpy())
            start = place.to_numpy() - before
            yield pa.RecordBatch.from_arrays(
                [row, item, pa.array(start.astype(np.int32)),
                 pa.array((start + before + after).astype(np.int32))],
                names=["row", "item", "start", "end"]).filter(keep)

    return meetings.select("row", "item", "span", "place", "near", "other").mapInArrow(
        run, "row long, item string, start int, end int")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", longest: int = 10,
                  filter_bits: int = 23) -> DataFrame:
    """Every row of ``docs`` with the words that lie in benchmark windows.

    A window is ``longest`` consecutive words of an item, or all words of a shorter item. The
    result has ``key``, ``n_words``, ``spans`` (maximal hit spans: start and end word) and
    ``items`` (ids of items with a window in the text, as sorted strings). Null and empty texts
    have no words. Items without an id or without words are never found; repeated items count
    once by id. The items' fingerprints reach the scan as a bit map of fixed size, which only
    saves work: the join decides.
    """
    in_small_batches(docs.sparkSession)
    folder = new_work_dir(docs.sparkSession, "decontamination")
    prints = publish(item_prints(items, item_key, item_text, longest), f"{folder}/items")
    spans = sorted(r[0] for r in prints.select("span").distinct().collect())  # 1 to longest
    marked = publish(_marked(docs, key, text, spans, longest, _bitmap(prints, filter_bits))
                     .withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
    asked = marked.select("row", F.explode("found").alias("f")).select("row", "f.*")
    meetings = asked.join(prints.withColumnRenamed("near", "other").distinct(), ["span", "print"])
    hits = _extended(meetings, longest).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"))
    merged = F.expr("""aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
        if(size(done) > 0 and element_at(done, -1).end >= s.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))""")
    return (marked.select("row", "key", "n_words").join(hits.withColumn("spans", merged), "row", "left")
            .select("key", "n_words",
                    F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Counts of hit words and items for each document."""
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return contamination(docs, items).select(
        F.col("key").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    return contamination_report(*(spark.read.parquet(f"{folder}/{t}.parquet")
                                  for t in ("documents", "benchmark")))
