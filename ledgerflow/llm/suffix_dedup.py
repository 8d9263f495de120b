"""Suffix-array dedup: remove every long string that the corpus holds more than once.

A sparse suffix array: of the suffixes only those at anchors are sorted. An anchor is the place
with the smallest hash in a window, so each copy of a long string holds the same anchor at the
same distance. Suffixes whose first bytes occur once are left out; the others travel as sorted,
front-coded runs to the task of their first bytes, where a loser tree merges the runs and tells
neighbouring suffixes' common prefixes on the way. With the text before each anchor this gives
exactly the bytes that lie in repeated strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.blocks import BLOCK_BYTES, in_blocks, ordered, repeated
from ledgerflow.llm.suffix_merge import repeated_reach, write_run
from ledgerflow.llm.texts import (SPACES, SPREAD, WordStream, bytes_and_offsets, mix, prefix_sums,
                                  run_hashes, slices, sliding_argmin, window_hashes)
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SLICE_BYTES = 1 << 20


def anchor_windows(least: int) -> tuple[int, int, int]:
    """For strings of ``least`` bytes: bytes hashed at a place, places in a window, and the
    bytes that surely follow an anchor in the string."""
    gram = max(1, min(16, least // 2))
    width = (least - gram) // 2 + 1
    return gram, width, least - width + 1


def anchors(data: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Columns: anchor, first and last start of the strings that it stands for, prefix hash."""
    gram, width, follow = anchor_windows(least)
    found = [np.zeros((0, 4), np.int64)]
    for first, last in slices(offsets, SLICE_BYTES):
        part = data[offsets[first]:offsets[last]]
        if len(part) < least:
            continue
        room = np.repeat(offsets[first + 1:last + 1], np.diff(offsets[first:last + 1])) - offsets[first]
        starts = np.flatnonzero(np.arange(len(part)) + least <= room)
        if not len(starts):
            continue
        sums = prefix_sums(part.astype(np.uint64) + np.uint64(1))
        at = sliding_argmin(window_hashes(sums, gram) * SPREAD, width)[starts]
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        at, low, high = at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
        hashes = mix(run_hashes(sums, at, at + follow)).view(np.int64)
        shift = offsets[first]
        found.append(np.stack([at + shift, low + shift, high + shift, hashes], axis=1))
    return np.concatenate(found)


def _number(block: pa.Table) -> int:
    return block["block"][0].as_py() if len(block) else 0


def _ask(least: int):
    def run(block: pa.Table) -> pa.Table:
        hashes, n = np.unique(anchors(*bytes_and_offsets(ordered(block)["text"]), least)[:, 3],
                              return_counts=True)
        return pa.table([pa.array(np.full(len(n), _number(block), np.int32)), pa.array(hashes),
                         pa.array(n)], names=["block", "hash", "n"])
    return run


def _send(least: int, tasks: int):
    """Sorted runs of the repeated suffixes, one for each receiving task, and where they stand."""
    def run(block: pa.Table, alive: pa.Table) -> pa.Table:
        data, offsets = bytes_and_offsets(ordered(block)["text"])
        found = anchors(data, offsets, least)
        found = found[np.isin(found[:, 3], alive["hash"].to_numpy())]
        task, text = found[:, 3] % tasks, data.tobytes()
        names, runs, places = [], [], []
        for to in np.unique(task).tolist():
            mine = found[task == to]
            strings = [(text[a:high + least], text[low:a][::-1])
                       for a, low, high in mine[:, :3].tolist()]
            order = sorted(range(len(strings)), key=strings.__getitem__)
            distinct, at = [], np.zeros(len(strings), np.int64)
            for i in order:
                if distinct and distinct[-1][:2] == strings[i]:
                    distinct[-1] = (*strings[i], True)
                else:
                    distinct.append((*strings[i], False))
                at[i] = len(distinct) - 1
            names.append(to)
            runs.append(write_run(distinct))
            places.append(np.stack([mine[:, 0], at]).astype(np.int32).tobytes())
        return pa.table([pa.array([_number(block)] * len(names), pa.int32()), pa.array(names, pa.int32()),
                         pa.array(runs, pa.binary()), pa.array(places, pa.binary())],
                        names=["block", "task", "run", "places"])
    return run


def _merge(least: int):
    def run(task: pa.Table) -> pa.Table:
        reach = repeated_reach(task["run"].to_pylist(), least, anchor_windows(least)[2])
        return pa.table([task["block"], task["task"], pa.array([r.tobytes() for r in reach], pa.binary())],
                        names=["block", "task", "reach"])
    return run


def _repeated_bytes(block: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An ordered block's bytes, where its texts start, and which bytes lie in a repeated string."""
    data, offsets = bytes_and_offsets(block["text"])
    edges = np.zeros(len(data) + 1, np.int32)
    for places, reach in zip(answers["places"].to_pylist(), answers["reach"].to_pylist(), strict=True):
        anchor, at = np.frombuffer(places, np.int32).reshape(2, -1)
        before, after = np.frombuffer(reach, np.int32).reshape(-1, 2)[at].T
        np.add.at(edges, (anchor - before)[after > 0], 1)
        np.add.at(edges, (anchor + after)[after > 0], -1)
    return data, offsets, np.cumsum(edges[:-1]) > 0


def _runs(offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes, parted where texts meet."""
    new = np.append(gone[:1], gone[1:] & ~gone[:-1])
    inner = offsets[:-1][np.diff(offsets) > 0]
    new[inner] = gone[inner]
    end = np.append(gone[:-1] & ~gone[1:], gone[-1:])
    end[inner[1:] - 1] = gone[inner[1:] - 1]
    return np.flatnonzero(new), np.flatnonzero(end) + 1


def _clean(block: pa.Table, answers: pa.Table) -> pa.Table:
    block = ordered(block)
    data, offsets, gone = _repeated_bytes(block, answers)
    starts, ends = _runs(offsets, gone)
    text = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - offsets[text]), pa.array(ends - offsets[text])], names=["start", "end"])
    stays = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(block), [None, pa.py_buffer(stays.astype(np.int64)),
                                        pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())
    return pa.table([block["key"], block["row"], pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(
                         pa.array(np.searchsorted(starts, offsets).astype(np.int32)), spans), kept],
                    names=["key", "row", "n_bytes", "spans", "kept"])


def _describe(words: int, run_words: int = 4):
    """The repeated runs that hold more than some words, each with its smallest hash of words in a row."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = ordered(block)
        data, offsets, gone = _repeated_bytes(block, answers)
        starts, ends = _runs(offsets, gone)
        marks, long = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
        passages, bounds = data[gone], np.concatenate([[0], np.cumsum(ends - starts)])
        for first, last in slices(bounds, SLICE_BYTES):
            part = bounds[first:last + 1]
            stream = WordStream(passages[part[0]:part[-1]], part - part[0], SPACES, run_words)
            hashes = mix(window_hashes(prefix_sums(stream.hashes), run_words)).view(np.int64)
            for i in np.flatnonzero(stream.counts > max(words, run_words + 2)).tolist():
                low = stream.first[i] + 1  # the outer words may be cut
                marks[first + i] = hashes[low:low + stream.counts[i] - 1 - run_words].min()
                long[first + i] = True
        starts, ends = starts[long], ends[long]
        text = np.searchsorted(offsets, starts, side="right") - 1
        for i, (a, b) in enumerate(zip(offsets[text].tolist(), offsets[text + 1].tolist(), strict=True)):
            # words that only begin or end alike stay whole
            if starts[i] > a and not SPACES[data[starts[i] - 1]]:
                starts[i] += SPACES[data[starts[i]:ends[i]]].argmax() + 1
            if ends[i] < b and not SPACES[data[ends[i]]]:
                ends[i] -= SPACES[data[starts[i]:ends[i]]][::-1].argmax() + 1
        return pa.table([block["key"].combine_chunks().take(pa.array(text)), pa.array(starts - offsets[text]),
                         pa.array(ends - offsets[text]), pa.array(marks[long])],
                        names=["key", "start", "end", "mark"])
    return run


def _sought(docs: DataFrame, key: str, text: str, least: int, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The documents in blocks, and for each block how far the repeats around its anchors reach."""
    blocks = in_blocks(docs, key, text, block_bytes)
    source = blocks.select("block", "key", "text")
    alive = repeated(source.groupBy("block").applyInArrow(_ask(least), "block int, hash long, n long"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = publish(source.groupBy("block").cogroup(alive.groupBy("block"))
                   .applyInArrow(_send(least, tasks), "block int, task int, run binary, places binary"),
                   new_work_dir(docs.sparkSession, "suffix-runs"))
    reach = runs.select("block", "task", "run").groupBy("task").applyInArrow(
        _merge(least), "block int, task int, reach binary")
    answers = runs.select("block", "task", "places").join(reach, ["block", "task"])
    return blocks, answers


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            least: int = 400, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row without the bytes that lie in a string of ``least`` bytes held twice or more.

    Strings are UTF-8 bytes of one text each and are judged on the input; overlapping and
    repeated ones within a text count, and all their copies go. Columns: ``key``, ``row`` (a
    struct of the other columns), ``n_bytes``, ``spans`` (start and end of each removed run)
    and ``kept`` (the remaining bytes). Null and empty texts have no bytes. Rows with equal
    keys or equal content are texts of their own.
    """
    blocks, answers = _sought(docs, key, text, least, block_bytes)
    spans = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
    schema = (T.StructType(blocks.select("key", "row").schema.fields)
              .add("n_bytes", "long").add("spans", spans).add("kept", "binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_clean, schema)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 250,
                      more_than_words: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(key, start, end, mark): the byte runs that :func:`remove_repeated_strings` would remove.

    Only runs of more than ``more_than_words`` words are returned. Copies of a passage have the
    same ``mark``, the smallest hash of four words in a row, even if they reach a little further
    in one text than in another. Runs begin and end with whole words. Null and empty texts and empty tables have no passages.
    """
    blocks, answers = _sought(docs.select(key, text), key, text, least, block_bytes)
    kind = docs.schema[key].dataType.simpleString()
    return (blocks.select("block", "key", "text").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_describe(more_than_words), f"key {kind}, start long, end long, mark long"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, as counts and a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        F.col("key").alias("doc_id"), "n_bytes",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
