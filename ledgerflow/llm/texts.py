"""Words, rolling hashes and row packing shared by the text operators.

Texts are handled as UTF-8 bytes in numpy arrays. A rolling hash is the polynomial
``sum(x[i] * BASE**i)`` modulo 2**64, so the hash of any run comes from two prefix sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPREAD = np.uint64(0xD6E8FEB86659FD93)

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that are hashed at once.
HASHED_BYTES = 1 << 20

#: What a byte counts in a word's hash, by salt: its value and one, or a number without a pattern.
VALUES = np.stack([np.arange(1, 257, dtype=np.uint64),
                   np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)])


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers(1 << max(10, (n - 1).bit_length()), int(base))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(29))) * SPREAD
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`run_hashes` takes the hash of any run."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(len(values)), out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``[start, end)``; equal runs have equal hashes wherever they start."""
    return (sums[ends] - sums[starts]) * powers(len(sums), INVERSE)[starts]


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of one length, by start."""
    n = max(0, len(sums) - length)
    return (sums[length:length + n] - sums[:n]) * powers(len(sums), INVERSE)[:n]


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` keys, the position of its smallest (leftmost among equals).

    The upper 40 bits of a key decide; the lower 24 bits make room for the position, so
    inputs longer than 2**24 keys are cut into overlapping parts.
    """
    part = 1 << 24
    if len(keys) > part:
        step = part - width + 1
        return np.concatenate([sliding_argmin(keys[i:i + part], width) + i
                               for i in range(0, len(keys) - width + 1, step)])
    low = np.uint64(part - 1)
    best = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if rest := width - span:
        best = np.minimum(best[:-rest], best[rest:])
    return (best & low).astype(np.int64)


def word_bounds(data: np.ndarray, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a byte array; ``apart`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~apart[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of every word; other salts give independent hashes.

    Words are hashed a megabyte at a time, so memory does not grow with the data; a longer word is
    put together from the hashes of its parts.
    """
    out, first = np.zeros(len(starts), np.uint64), 0
    values = VALUES[salt]
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(ends, low + HASHED_BYTES, side="right"))
        if last > first:
            sums = prefix_sums(values[data[low:int(ends[last - 1])]])
            out[first:last] = run_hashes(sums, starts[first:last] - low, ends[first:last] - low)
        else:
            last, total = first + 1, 0
            for i in reversed(range(low, int(ends[first]), HASHED_BYTES)):
                part = prefix_sums(values[data[i:min(i + HASHED_BYTES, int(ends[first]))]])[-1]
                total = total * pow(int(BASE), HASHED_BYTES, 2**64) + int(part)
            out[first] = total % 2**64
        first = last
    return mix(out)


def bytes_and_offsets(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column as one byte array and the offsets of its texts; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks]) \
            if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordStream:
    """The words of several texts as one array of hashes, with ``gap`` fillers around each text.

    ``hashes`` is the stream; the words of text ``i`` lie at ``first[i]`` and after, ``counts[i]``
    in number. ``data``, ``starts`` and ``ends`` give the words' bytes. With gaps no shorter
    than a window, windows over different texts hold fillers and match nothing.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, apart: np.ndarray, gap: int,
                 filler: int = 0):
        self.data = np.insert(data, offsets[1:], 0x20)  # ends the last word of every text
        bounds = offsets + np.arange(len(offsets))
        self.starts, self.ends = word_bounds(self.data, apart)
        words = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(words)
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.words, self.first = words[:-1], words[:-1] + gap * np.arange(1, len(words))
        self.places = np.arange(len(self.starts)) + gap * (text + 1)
        self.hashes = np.full(len(self.starts) + gap * len(words), filler, np.uint64)
        self.hashes[self.places] = word_hashes(self.data, self.starts, self.ends)


def slices(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of whole texts that hold about ``most`` bytes each; a longer text stands alone."""
    out, first = [], 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        out.append((first, last))
        first = last
    return out


def in_small_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Texts reach Python in batches of some megabytes instead of a fixed number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
