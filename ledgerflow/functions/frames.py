"""Combining many frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name of many frames, paired up level by level.

    A balanced tree keeps each union's analysis small; chaining unions one
    after another re-analyses an ever larger plan.
    """
    level = list(frames)
    if not level:
        raise ValueError("nothing to union")
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]
