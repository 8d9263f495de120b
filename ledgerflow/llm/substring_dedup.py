"""Substring dedup: remove word windows that occur earlier in the corpus.

Level-wise doubling: a long window can only repeat if the shorter windows in it do. Each long
window names one shorter window of its own (the one with the smallest hash, so equal windows
name equal ones); where that one occurs once in the corpus, the long window is dropped. The
survivors are asked again at twice the length, until the full length is reached. Full windows are
equal only if two independent hashes of their words are, 128 bits in all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import BLOCK_BYTES, held_earlier, in_blocks, ordered, repeated
from ledgerflow.llm.texts import (SPACES, WordStream, bytes_and_offsets, mix, prefix_sums,
                                  sliding_argmin, window_hashes, word_hashes)


def level_lengths(window: int, first: int) -> list[int]:
    """Window lengths from about ``first`` on, each twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * first:
        lengths.insert(0, lengths[0] // 2)
    return lengths


class _Windows:
    """All windows of one length in a block's texts."""

    def __init__(self, text: pa.ChunkedArray, window: int):
        self.window = window
        self.stream = WordStream(*bytes_and_offsets(text), SPACES, window)
        self.sums = prefix_sums(self.stream.hashes)
        inside = np.zeros(len(self.stream.hashes), bool)
        inside[self.stream.places] = True
        self.starts = np.flatnonzero(inside[:len(inside) - window + 1] & inside[window - 1:])

    def named(self, length: int) -> np.ndarray:
        """For every window, the smallest hash of the shorter windows in it."""
        hashes = mix(window_hashes(self.sums, length))
        return hashes[sliding_argmin(hashes, self.window - length + 1)[self.starts]]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both hashes of every distinct window, the first place of each, and which one each place has."""
        stream = self.stream
        other = np.zeros(len(stream.hashes), np.uint64)
        other[stream.places] = word_hashes(stream.data, stream.starts, stream.ends, salt=1)
        pairs = [mix(window_hashes(sums, self.window)[self.starts]) for sums in (self.sums, prefix_sums(other))]
        order = np.lexsort(pairs[::-1])  # stable, so equal windows stay in the order of their places
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or(*(np.diff(p[order]) != 0 for p in pairs))
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        first = order[new]
        return pairs[0][first], pairs[1][first], first, which

    def keep(self, named: np.ndarray, hashes: pa.ChunkedArray) -> None:
        self.starts = self.starts[np.isin(named, hashes.to_numpy().view(np.uint64))]


def _asked(docs: DataFrame, alive: DataFrame | None, window: int, before: int, length: int) -> DataFrame:
    """What the blocks ask at one length, given the answers for the length ``before``."""
    final, kind = length == window, docs.schema["key"].dataType.simpleString()

    def ask(block: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        block = ordered(block)
        windows = _Windows(block["text"], window)
        number = block["block"][0].as_py() if len(block) else 0
        if answers is not None:
            windows.keep(windows.named(before), answers["hash"])
        if not final:
            hashes, n = np.unique(windows.named(length), return_counts=True)
            # neighbours name the same window: twice at one place is no repeat
            columns = [pa.array(_occurrences(windows, length, hashes, n))]
        else:
            hashes, checks, at, _ = windows.distinct()
            text = np.searchsorted(windows.stream.first, windows.starts[at], side="right") - 1
            columns = [block["key"].combine_chunks().take(pa.array(text)), pa.array(checks.view(np.int64))]
        return pa.table([pa.array(np.full(len(hashes), number, np.int32)),
                         pa.array(hashes.view(np.int64)), *columns],
                        names=["block", "hash", *(["first", "check"] if final else ["n"])])

    schema = f"block int, hash long, {f'first {kind}, check long' if final else 'n long'}"
    source = docs.select("block", "key", "text")
    if alive is None:
        return source.groupBy("block").applyInArrow(lambda t: ask(t), schema)
    return source.groupBy("block").cogroup(alive.groupBy("block")).applyInArrow(
        lambda a, b: ask(a, b), schema)


def _occurrences(windows: _Windows, length: int, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """At how many places of the block each named window occurs."""
    places = sliding_argmin(mix(window_hashes(windows.sums, length)),
                            windows.window - length + 1)[windows.starts]
    places = np.unique(places)
    found = mix(window_hashes(windows.sums, length))[places]
    return np.bincount(np.searchsorted(hashes, found), minlength=len(n)).astype(np.int64)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20,
                   first_length: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row without the words that lie in a window which also starts earlier.

    Earlier means under a smaller key, or before it in the same text. Windows are judged on the
    input. Columns: the key, ``n_words``, ``n_removed`` and ``kept`` (the remaining words,
    joined by single spaces). Null and empty texts have no words. Rows with equal keys rank by
    text; of wholly equal rows one counts as the first. Null keys rank first.
    """
    blocks = in_blocks(docs, key, text, block_bytes)
    alive, before = None, 0
    for length in level_lengths(window, first_length):
        asked = _asked(blocks, alive, window, before, length)
        alive, before = (held_earlier if length == window else repeated)(asked), length

    def clean(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block = ordered(block)
        windows = _Windows(block["text"], window)
        hashes, checks, first, which = windows.distinct()
        known, confirmed = (earlier[c].to_numpy().view(np.uint64) for c in ("hash", "check"))
        order, gone = np.argsort(known), np.zeros(len(hashes), bool)
        known, confirmed = known[order], confirmed[order]
        for back in (1, 2) if len(known) else ():  # two windows of a block may share the first hash
            at = np.maximum(np.searchsorted(known, hashes, side="right") - back, 0)
            gone |= (known[at] == hashes) & (confirmed[at] == checks)
        gone = gone[which]
        gone |= first[which] != np.arange(len(which))
        stream = windows.stream
        edges = np.zeros(len(stream.hashes) + 1, np.int32)
        np.add.at(edges, windows.starts[gone], 1)
        np.add.at(edges, windows.starts[gone] + window, -1)
        stays = (np.cumsum(edges) == 0)[stream.places]
        kept, removed = [], np.zeros(len(block), np.int64)
        for i, (at, n) in enumerate(zip(stream.words.tolist(), stream.counts.tolist(), strict=True)):
            words = stream.data[stream.starts[at]:stream.ends[at + n - 1]].tobytes().split() if n else []
            mine = stays[at:at + n]
            if not mine.all():
                removed[i] = n - mine.sum()
                words = [words[j] for j in np.flatnonzero(mine).tolist()]
            kept.append(b" ".join(words))
        return pa.table([block["key"], pa.array(stream.counts), pa.array(removed),
                         pa.array(kept, pa.binary()).cast(pa.string())],
                        names=["key", "n_words", "n_removed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return (blocks.select("block", "key", "text").groupBy("block").cogroup(alive.groupBy("block"))
            .applyInArrow(clean, f"key {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))


def without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, as counts and a digest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
