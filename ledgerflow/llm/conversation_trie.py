"""A prefix trie over conversations: which openings they share, and what storing them once saves.

Conversations are dealt to shards of a few thousand in the order of their ids. Each shard keeps
vertical bitmaps: for every (position, turn) the set of its conversations as bits of an integer.
A depth-first walk intersects a node's set with the postings of the next position; every non-empty
intersection is a child, and counts are population counts. Nodes of different shards are the same
node if their turns are, which a 128-bit digest of the path tells.

A very long conversation is walked in bands of positions, so no task holds more than one band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SHARD_CONVERSATIONS = 4096
BAND_TURNS = 4096


def _bits(numbers: np.ndarray) -> int:
    """A set of small numbers as the bits of one integer."""
    flags = np.zeros(int(numbers.max()) + 1 if len(numbers) else 0, np.uint8)
    flags[numbers] = 1
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _numbers(bits: int) -> np.ndarray:
    """The positions of an integer's one bits, in ascending order."""
    raw = np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def _sets(labels: np.ndarray, members: np.ndarray) -> list[int]:
    """For the labels 0, 1, ... the members that carry each, as bits."""
    order = np.argsort(labels, kind="stable")
    parts = np.split(members[order], np.cumsum(np.bincount(labels))[:-1]) if len(labels) else []
    return [_bits(p) if len(p) > 1 else 1 << int(p[0]) for p in parts]


def _walk(rows: pa.Table) -> pa.Table:
    """All trie nodes of one shard and band, each with its members as a bitmap.

    Rows above the band's first turn hold, for one conversation each, the path so far.
    """
    rows = rows.sort_by([("slot", "ascending"), ("depth", "ascending")])
    slot, depth, a, b, size = (rows[c].to_numpy() for c in ("slot", "depth", "a", "b", "size"))
    top = int(depth.min())
    heads = np.flatnonzero(depth == top)
    head_of = dict(zip(slot[heads].tolist(), heads.tolist(), strict=True))
    ids = dict(zip(slot[heads].tolist(), rows["conv"].take(pa.array(heads)).to_pylist(), strict=True))
    lengths, ends = np.unique(rows["length"].to_numpy()[heads], return_inverse=True)
    ending = dict(zip(lengths.tolist(), _sets(ends, slot[heads]), strict=True))

    order = np.lexsort((b, a, depth))
    new = np.zeros(len(order), bool)
    for column in (depth, a, b):
        new[1:] |= np.diff(column[order]) != 0
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new)
    postings, which = _sets(which, slot), which.tolist()
    depths, level = np.unique(depth, return_inverse=True)
    levels = dict(zip(depths.tolist(), _sets(level, slot), strict=True))
    a, b, size = a.tolist(), b.tolist(), size.tolist()

    out: list[tuple] = []
    stack = [(postings[w], top, a[i], b[i], size[i], 0, -1)
             for w, i in {which[h]: h for h in heads.tolist()}.items()]
    while stack:
        members, at, x, y, path, own, up = stack.pop()
        ended = members & ending.get(at, 0)
        ghost = at == top and top > 0  # counted in the band above, here only for its children
        first = ids[(members & -members).bit_length() - 1]
        out.append((x, y, at, len(out), up, None if ghost else first, 0 if ghost else members.bit_count(),
                    [] if ghost or not ended else [ids[c] for c in _numbers(ended).tolist()],
                    own, path, members.to_bytes(-(-members.bit_length() // 8), "little")))
        number, left = len(out) - 1, members & levels.get(at + 1, 0)
        while left:
            turn = head_of[(left & -left).bit_length() - 1] + at + 1 - top
            child = left & postings[which[turn]]
            left ^= child
            stack.append((child, at + 1, x ^ a[turn], y ^ b[turn], path + size[turn], size[turn], number))
    columns = list(zip(*out, strict=True))
    kinds = [pa.int64()] * 5 + [rows.schema.field("conv").type, pa.int64(),
                                pa.list_(rows.schema.field("conv").type), pa.int64(), pa.int64(), pa.binary()]
    names = ["a", "b", "depth", "number", "up", "first", "n", "ended", "size", "path", "members"]
    place = [pa.array(np.full(len(out), rows[c][0].as_py())) for c in ("shard", "band")]
    return pa.table(place + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["shard", "band", *names])


def _sum_up(nodes: pa.Table, convs: pa.Table) -> pa.Table:
    """What one shard adds to its nodes: children, leaves below, and the bytes saved below.

    A conversation owns the nodes whose smallest member it is, from some depth on. Its turns above
    that depth are stored already, so they are what it saves.
    """
    nodes = nodes.sort_by("number")
    slot = convs["slot"].to_numpy()
    saves = np.zeros(int(slot.max()) + 1 if len(slot) else 1, np.int64)
    saves[slot] = convs["saves"].to_numpy()
    leaves = _bits(slot[convs["leaf"].to_numpy(zero_copy_only=False)])
    owner, up, own = nodes["conv"].to_pylist(), nodes["up"].to_numpy(), nodes["own"].to_numpy(zero_copy_only=False)
    children = np.bincount(up[own & (up >= 0)], minlength=len(nodes))
    before = (nodes["path"].to_numpy() - nodes["size"].to_numpy()).tolist()
    below, saved = np.zeros((2, len(nodes)), np.int64)
    counted = nodes["n"].to_pylist()
    for i, raw in enumerate(nodes["members"].to_pylist()):
        if not counted[i]:
            continue
        members = int.from_bytes(raw, "little")
        below[i] = (members & leaves).bit_count()
        if counted[i] == 1:
            saved[i] = max(0, int(saves[members.bit_length() - 1]) - before[i])
        else:
            saved[i] = np.maximum(saves[_numbers(members)] - before[i], 0).sum()
    parents = pa.array([owner[u] if u >= 0 else None for u in up.tolist()], nodes.schema.field("conv").type)
    return pa.table([nodes["a"], nodes["b"], nodes["conv"], nodes["depth"], parents, nodes["n_convs"],
                     pa.array(children), pa.array(below), pa.array(saved)],
                    names=["a", "b", "conv", "depth", "parent", "n_convs", "children", "leaves", "saved"])


def _ordered_turns(turns: DataFrame, key: str, turn: str, role: str, text: str, folder: str) -> DataFrame:
    """Digests and sizes of all turns, stored in the order of conversation and turn.

    The sort is by ranges, so a conversation of any length is spread over tasks. ``place`` grows
    with the order; its upper bits are the number of the stored part.
    """
    role, text = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")) for c in (role, text))
    order = ["conv", "turn", "role", "text"]
    return publish(
        turns.select(turns[f"`{key}`"].alias("conv"), turns[f"`{turn}`"].alias("turn"),
                     role.alias("role"), text.alias("text")).where("conv is not null")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                F.octet_length("text").cast("long").alias("size"),
                F.monotonically_increasing_id().alias("place")), folder)


def conversation_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text", conversations: DataFrame | None = None,
                      shard: int = SHARD_CONVERSATIONS, band: int = BAND_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each node.

    Nodes: ``node`` (a struct that names it), ``conv`` (its smallest member), ``depth``, ``parent``
    (the parent's smallest member; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved`` (UTF-8 bytes of text that its subtree holds more than once). Ends: ``node``, ``part``
    and ``ended``, ascending ids; so are the parts of one node.

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts are
    empty ones; repeated rows are turns of their own. Rows without an id belong to no conversation.
    ``conversations`` may name further ids, which have no turns and end at the root. Without any id
    there is no node.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "trie")
    stored = _ordered_turns(turns, key, turn, role, text, f"{folder}/turns")
    part = F.shiftright("place", 33).alias("part")
    runs = stored.groupBy("conv", part).agg(F.min("place").alias("start"), F.count("*").alias("n"),
                                            F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = publish(runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), f"{folder}/runs")

    ids = runs.select("conv", "n", "size")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(key).alias("conv"), F.lit(0).alias("n"), F.lit(0).alias("size"))
                              .where("conv is not null"))
    convs = publish(ids.groupBy("conv").agg(F.sum("n").alias("length"), F.sum("size").alias("total"))
                    .repartitionByRange("conv").sortWithinPartitions("conv")
                    .withColumn("place", F.monotonically_increasing_id()), f"{folder}/conversations")
    convs = convs.select("conv", "length", "total", F.expr(f"place div {shard}").alias("shard"),
                         (F.col("place") % shard).alias("slot"))

    slots = runs.select("conv", "part", "start", "before").join(convs.drop("total"), "conv")
    placed = (stored.select("conv", "a", "b", "size", "place", part).join(slots, ["conv", "part"])
              .withColumn("depth", F.expr("place - start + before + 1"))
              .select("shard", F.expr(f"(depth - 1) div {band}").alias("band"), "slot", "conv", "length", "depth",
                      F.xxhash64("a", "b", "depth").alias("a"), F.xxhash64("b", "depth", "a").alias("b"), "size"))
    tops = convs.selectExpr("shard", "0L band", "slot", "conv", "length", "0L depth", "0L a", "0L b", "0L size")
    above = Window.partitionBy("shard", "slot").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    lower = (placed.where(F.col("length") > band).groupBy("shard", "band", "slot", "conv", "length")
             .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size"))
             .select("shard", "band", "slot", "conv", "length", (F.col("band") * band).alias("depth"),
                     *[f(c).over(above).alias(c) for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "size"))])
             .where("band > 0"))
    kind = convs.schema["conv"].dataType.simpleString()
    local = publish(
        placed.unionByName(tops).unionByName(lower).groupBy("shard", "band").applyInArrow(
            _walk, f"shard long, band long, a long, b long, depth long, number long, up long, first {kind}, "
                   f"n long, ended array<{kind}>, size long, path long, members binary"), f"{folder}/walked")

    merged = publish(local.where("n > 0").groupBy("a", "b").agg(
        F.min("first").alias("conv"), F.sum("n").alias("n_convs"), F.sum(F.size("ended")).alias("ends"),
        F.min(F.expr("path - size")).alias("before")), f"{folder}/nodes")
    owned = merged.groupBy("conv").agg(F.min("before").alias("saves"), F.max(F.expr("n_convs = ends")).alias("leaf"))
    bands = convs.join(owned, "conv", "left").select(
        "shard", "slot", F.coalesce("saves", "total").alias("saves"), F.coalesce("leaf", F.lit(False)).alias("leaf"),
        F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0) div {band})")).alias("band"))
    sums = (local.drop("ended").join(merged.select("a", "b", "conv", "n_convs"), ["a", "b"])
            .withColumn("own", F.expr("first <=> conv"))
            .groupBy("shard", "band").cogroup(bands.groupBy("shard", "band"))
            .applyInArrow(_sum_up, f"a long, b long, conv {kind}, depth long, parent {kind}, n_convs long, "
                                   "children long, leaves long, saved long"))
    nodes = sums.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    node = F.struct("a", "b").alias("node")
    return (nodes.select(node, *nodes.columns[2:]),
            local.where(F.size("ended") > 0).select(node, F.col("shard").alias("part"), "ended"))


def joined_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of all ids that end at a node, ascending and joined by commas.

    A node's ids pass through its digest part by part and are never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ended in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ended.encode())
            yield _digest_batch(done)
        if node:
            yield _digest_batch([(*node, digest.hexdigest())])

    ids = F.array_join(F.col("ended").cast("array<string>"), ",")
    return (ends.select("node.a", "node.b", ids.alias("ended"), "part").repartition("a", "b")
            .sortWithinPartitions("a", "b", "part").select("a", "b", "ended")
            .mapInArrow(run, "a long, b long, digest string")
            .select(F.struct("a", "b").alias("node"), "digest"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                      names=["a", "b", "digest"])
