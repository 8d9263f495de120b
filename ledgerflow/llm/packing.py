"""Packing: documents as token sequences of bounded length with little padding.

Documents keep their order. Every document becomes its token ids and an end id; the ids form
one stream, which is cut into sequences. Dynamic programming picks the cuts among document
ends and sentence ends so that padding plus a charge for each cut document is smallest. The
transition takes the best earlier cut within reach from a monotone queue, so the work is
linear in the number of sentences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.texts import bytes_and_offsets, in_small_batches, slices

VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 4 << 20


def _take(flat: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array, as flat values and lengths."""
    starts, taken = (np.cumsum(lengths) - lengths)[rows], lengths[rows]
    ends = np.cumsum(taken)
    shift = np.repeat(starts - ends + taken, taken)
    return flat[shift + np.arange(len(shift))], taken


class WordEncoder:
    """Encodes texts by way of their distinct words.

    The vocabulary drops white space, lower-cases, parts letters from punctuation and marks
    the last token of each part. So a text's ids are those of its parts in turn, and every
    distinct part needs encoding only once. Up to ``CACHED`` parts are remembered.
    """

    CACHED = 2_000_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.flat, self.lengths = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, parts: pa.Array) -> None:
        """Encodes new parts: plain words together, all others one by one."""
        plain = pc.match_substring_regex(parts, r"^\pL+$")
        groups = [(parts.filter(plain), True), (parts.filter(pc.invert(plain)), False)]
        for group, together in groups:
            texts = group.to_pylist()
            if not texts:
                continue
            if together:
                ids = np.array(self.tokenizer.encode_batch_fast(
                    [" ".join(texts)], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self.closing[ids]) + 1
                lengths = np.diff(ends, prepend=0)
            if not together or len(ends) != len(texts):
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                ids = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))
            self.known = pa.concat_arrays([self.known, group])
            self.flat = np.concatenate([self.flat, ids])
            self.lengths = np.concatenate([self.lengths, lengths])

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.CACHED:
            self._forget()
        at = pc.index_in(parts, value_set=self.known)
        if at.null_count:
            self._learn(parts.filter(pc.is_null(at)))
            at = pc.index_in(parts, value_set=self.known)
        return _take(self.flat, self.lengths, at.to_numpy())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in one array, the offsets of the texts, and the ends of sentences."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        per_text = words.value_lengths().to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        parted = pc.ascii_split_whitespace(pc.ascii_lower(
            pc.replace_substring_regex(distinct, r"(\pL)([.,])", r"\1 \2")))
        parts = parted.flatten().dictionary_encode()
        flat, lengths = self._encode_parts(parts.dictionary)
        flat, lengths = _take(flat, lengths, parts.indices.to_numpy())
        # ids of a word: those of all its parts
        sums = np.concatenate([[0], np.cumsum(lengths)])
        per_word = np.diff(sums[np.concatenate([[0], np.cumsum(parted.value_lengths().to_numpy())])])
        closes = pc.match_substring_regex(distinct, r"[.!?][\"')\]]*$").to_numpy(zero_copy_only=False)
        at = coded.indices.to_numpy()
        ids, lengths = _take(flat, per_word, at)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, bounds, ends[1:][closes[at].astype(bool)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    return WordEncoder(path)


def choose_cuts(places: np.ndarray, charges: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest ascending choice of cut places from the first place to the last.

    A sequence between two cuts holds at most ``capacity`` ids. It costs the ids it lacks to
    ``capacity``, and each cut costs its charge. Neighbouring places must lie within reach.
    """
    places, charges = places.tolist(), (charges + capacity).tolist()
    before = [0] * len(places)
    # the queue: earlier places by ascending cost plus place; its head is the first in reach
    costs, queue, head = [places[0]], [0], 0
    for j in range(1, len(places)):
        reach = places[j] - capacity
        while places[queue[head]] < reach:
            head += 1
        before[j] = queue[head]
        total = costs[head] + charges[j]
        while len(costs) > head and costs[-1] >= total:
            costs.pop()
            queue.pop()
        costs.append(total)
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return np.array([places[0], *reversed(cuts)], np.int64)


def _places(bounds: np.ndarray, sentences: np.ndarray, capacity: int,
            charge: int) -> tuple[np.ndarray, np.ndarray]:
    """Document ends free of charge, sentence ends at a charge, and forced cuts in long runs."""
    kind = np.zeros(int(bounds[-1]) + 1, np.int8)  # 1 sentence end, 2 document end, 3 forced
    kind[sentences] = 1
    kind[bounds] = 2
    known = np.flatnonzero(kind)
    for g in np.flatnonzero(np.diff(known) > capacity):
        kind[known[g] + capacity:known[g + 1]:capacity] = 3
    places = np.flatnonzero(kind)
    return places, np.array([0, charge, 0, 2 * charge])[kind[places]]


def pack_ids(ids: np.ndarray, bounds: np.ndarray, sentences: np.ndarray, capacity: int,
             charge: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the stream; returns all piece edges and the edges where sequences begin.

    What the last sequence holds is cut at powers of two, which need no padding.
    """
    cuts = choose_cuts(*_places(bounds, sentences, capacity, charge), capacity)
    start, left = int(cuts[-2]), int(cuts[-1] - cuts[-2])
    tail = []
    while left and left < capacity:
        size = 1 << (left.bit_length() - 1)
        start, left = start + size, left - size
        tail.append(start)
    cuts = np.unique(np.append(cuts, np.array(tail, np.int64)))
    edges = np.zeros(int(bounds[-1]) + 1, bool)
    edges[bounds] = edges[cuts] = True
    return np.flatnonzero(edges), cuts


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         capacity: int = 4096, end_id: int = 2, charge: int = 8) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: the key, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is the end id alone. Rows with equal keys are packed one by
    one. An empty table gives no rows. Other columns are not read.
    """
    in_small_batches(docs.sparkSession)
    kind = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = word_encoder(tokenizer), TaskContext.get().partitionId() << 36
        for batch in batches:
            offsets = bytes_and_offsets(batch.column(1))[1]
            for first, last in slices(offsets, SLICE_BYTES):
                ids, bounds, sentences = encoder.encode(batch.column(1).slice(first, last - first))
                # the end id follows each document's own ids
                ids = np.insert(ids, bounds[1:], end_id)
                inner = np.searchsorted(bounds[1:], sentences, side="left")
                sentences, bounds = sentences + inner, bounds + np.arange(len(bounds))
                edges, cuts = pack_ids(ids, bounds, sentences, capacity, charge)
                starts = edges[:-1]
                doc = np.searchsorted(bounds, starts, side="right") - 1
                sequence = np.searchsorted(cuts, starts, side="right") - 1
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first).take(pa.array(doc)),
                    pa.array(starts - bounds[doc]), pa.array(np.diff(edges)),
                    pa.Array.from_buffers(pa.binary(), len(starts),
                                          [None, pa.py_buffer((edges * 4).astype(np.int32)), data]),
                    pa.array(np.diff(bounds)[doc]), pa.array(sequence + made),
                    pa.array(starts - cuts[sequence])],
                    names=schema.names)
                made += len(cuts) - 1

    schema = T.StructType([
        T.StructField(key, kind), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(run, schema)


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents packed into sequences of 4,096 ids, each piece with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the ``documents`` table into training sequences."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
