"""Sorted runs of suffixes: front coding, and merging that never compares a known prefix again.

A run stores each string as the length of the prefix it shares with the string before it and
the rest. The loser tree keeps, for every waiting string, the prefix it shares with the string
that last beat it: the string that shares more with the last winner is the smaller one, and
only strings that share equally much are compared, from there on.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while end - known > 1:
        middle = (known + end) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            end = middle
    return known


def write_run(suffixes: list[tuple[bytes, bytes, bool]]) -> bytes:
    """Front-codes sorted (suffix, text before it reversed, held twice) as one value."""
    shared, rests, before, last = [], [], [], b""
    for suffix, _, _ in suffixes:
        same = common_prefix(last, suffix)
        shared.append(same)
        rests.append(suffix[same:])
        last = suffix
    before = [b for _, b, _ in suffixes]
    head = np.array([len(suffixes), *shared, *map(len, rests), *map(len, before),
                     *(int(t) for _, _, t in suffixes)], np.int32)
    return b"".join([head.tobytes(), *rests, *before])


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, bool]]:
    """(prefix shared with the string before, suffix, text before it reversed, held twice)."""
    n = int(np.frombuffer(run, np.int32, 1)[0])
    shared, rests, before, twice = np.frombuffer(run, np.int32, 4 * n, 4).reshape(4, n).tolist()
    at = 4 + 16 * n
    behind, last = at + sum(rests), b""
    for same, rest, left, double in zip(shared, rests, before, twice, strict=True):
        last = last[:same] + run[at:at + rest]
        yield same, last, run[behind:behind + left], bool(double)
        at, behind = at + rest, behind + left


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, int, int, bytes, bytes, bool]]:
    """All strings in order: (prefix shared with the one before, run, place in run, ...)."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    streams = [read_run(r) for r in runs] + [iter(())] * (size - len(runs))
    heads: list[tuple | None] = [next(s, None) for s in streams]
    shared = [-1 if h is None else 0 for h in heads]  # with the string that beat this one last
    places = [0] * size

    def beats(a: int, b: int) -> bool:
        """Whether stream a's head comes before stream b's; the loser's prefix is kept."""
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        if shared[a] < 0:
            return True
        x, y = heads[a][1], heads[b][1]
        same = common_prefix(x, y, shared[a])
        first = same == len(x) or (same < len(y) and x[same] < y[same])
        shared[b if first else a] = same
        return first

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        _, suffix, before, twice = heads[best]
        yield shared[best], best, places[best], suffix, before, twice
        places[best] += 1
        heads[best] = next(streams[best], None)
        shared[best] = -1 if heads[best] is None else heads[best][0]
        node = (best + size) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


class _Group:
    """Suffixes that share a prefix, sorted by the text before them."""

    def __init__(self, before: bytes, member: int):
        self.order = [(before, member)]

    def absorb(self, other: _Group, shared: int, least: int, reach: list[list[int]]) -> _Group:
        """Joins two groups whose suffixes share ``shared`` bytes across; returns the union.

        Going by the smaller group, each newcomer meets its two neighbours, which share most
        of the text before. A meeting of ``least`` bytes or more extends both members' reach.
        """
        small, large = sorted((self.order, other.order), key=len)
        for entry in small:
            at = bisect_left(large, entry)
            for near in large[max(0, at - 1):at + 1]:
                back = common_prefix(entry[0], near[0])
                if back + shared >= least:
                    for member in (entry[1], near[1]):
                        mine = reach[member]
                        mine[0], mine[1] = max(mine[0], back), max(mine[1], shared)
            large.insert(at, entry)
        self.order = large
        return self


def repeated_reach(runs: list[bytes], least: int, follow: int) -> list[np.ndarray]:
    """How far the repeats around each suffix reach: bytes before it and from it on.

    For every string of ``least`` bytes or more that holds the suffix's start and also stands
    around another suffix, the reach covers it. Suffixes that share fewer than ``follow`` bytes
    have no such string in common. One array of (before, after) rows a run; zeros where
    nothing repeats.
    """
    out = [np.zeros((int(np.frombuffer(r, np.int32, 1)[0]), 2), np.int32) for r in runs]
    owners: list[tuple[int, int]] = []
    reach: list[list[int]] = []
    stack: list[tuple[int, _Group]] = []

    def close(down_to: int) -> None:
        while len(stack) > 1 and stack[-1][0] > down_to:
            shared, group = stack.pop()
            stack[-1] = (stack[-1][0], stack[-1][1].absorb(group, shared, least, reach))

    def settle() -> None:
        close(0)
        for (run, place), found in zip(owners, reach, strict=True):
            if found[1]:
                out[run][place] = found
        owners.clear(), reach.clear(), stack.clear()

    for shared, run, place, suffix, before, twice in merge_runs(runs):
        if shared < follow:
            settle()
        close(shared)
        owners.append((run, place))
        reach.append([len(before), len(suffix)] if twice else [0, 0])
        stack.append((shared, _Group(before, len(reach) - 1)))
    settle()
    return out
