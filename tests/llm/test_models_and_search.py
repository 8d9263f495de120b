"""Toxicity, the conversation trie and hard negatives on small invented rows, against plain versions."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives, toxicity
from ledgerflow.llm.conversation_trie import conversation_trie, joined_digests

TURNS = "conv_id long, turn long, role string, text string, a int, node string"


def _conversations(seed=5):
    """Made-up chat turns: shared openings, repeats, nulls, gaps and one long conversation."""
    r = random.Random(seed)
    say = lambda: (r.choice(["user", "assistant", None]), r.choice(["hi", "né", "", None, "so", "tell me"]))
    openings = [[say() for _ in range(r.randint(1, 6))] for _ in range(4)]
    rows = []
    for conv in r.sample(range(1000), 60):
        turns = r.choice(openings)[:r.randint(1, 6)] + [say() for _ in range(r.randint(0, 3))]
        rows += [(conv, None if i == 0 and conv % 3 else i * 2, *t, 1, "x") for i, t in enumerate(turns)]
    rows += [(2000 + c, i, "user", str(i % 7), 1, "x") for c in range(3) for i in range(50 + 5 * (c == 1))]
    return rows + rows[:3] + [(None, 1, "user", "hi", 1, "x")]


@pytest.mark.parametrize(("shard", "band"), [(4096, 4096), (7, 8)])
def test_trie_nodes_match_a_plain_trie(spark, shard, band):
    rows, without_turns = _conversations(), [-5, 3000]
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members = defaultdict(list)
    for conv in [*found, *without_turns]:
        turns = tuple(t[1:] for t in sorted(found[conv]))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, depth == len(turns)))
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, held in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(held) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda held: hashlib.sha256(",".join(str(c) for c in sorted(c for c, e in held if e)).encode()).hexdigest()
    want = sorted((min(m)[0], len(p), min(members[p[:-1]])[0] if p else 0, len(m), children[p], leaves[p], saved[p],
                   digest(m)) for p, m in members.items())

    ids = spark.createDataFrame([(c,) for c in [*without_turns, None]], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), conversations=ids, shard=shard, band=band)
    nothing = hashlib.sha256(b"").hexdigest()
    got = nodes.join(joined_digests(ends), "node", "left").select(
        "conv", "depth", F.coalesce("parent", F.lit(0)), "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("digest", F.lit(nothing)))
    assert sorted(map(tuple, got.collect())) == want


def test_no_conversations_make_no_trie(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and joined_digests(ends).count() == 0


def _embeddings(seed=9):
    """Made-up vectors: near groups, many equal ones, short and empty ones, nulls and infinite numbers."""
    r = np.random.default_rng(seed)
    centres = r.normal(0, 0.3, (6, 7))
    vectors = [(centres[i % 6] + r.normal(0, 0.1, 7)).tolist() for i in range(300)]
    vectors[40:90] = [vectors[40]] * 50
    vectors[91:96] = [[0.5], [], None, [0.1, None], [float("inf"), 1.0]]
    rows = [(i, v, int(r.integers(0, 4)), 1, "x") for i, v in enumerate(vectors)]
    return rows + [(7, vectors[7], 2, 1, "x"), (None, vectors[1], 1, 1, "x"), (400, vectors[2], None, 1, "x")]


@pytest.mark.parametrize("parts", [{}, {"shard_rows": 60, "block_anchors": 9, "codes": 3}])
def test_hard_negatives_match_all_scores(spark, monkeypatch, parts):
    monkeypatch.setattr(hard_negatives, "VISIT_ROWS", 16)
    rows = _embeddings()
    sound = [(i, np.floor(256 * np.array([*v, *[0.0] * (7 - len(v))])).astype(int), label) for i, v, label, *_ in rows
             if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    want = []
    for i, anchor, label in {s[0]: s for s in sorted(sound, key=lambda s: -s[2])}.values():
        if i % 10:
            continue
        scored = sorted((-int(v @ anchor), j, other) for j, v, other in sound if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            want += [(i, j, n, s[1], -score, -s[0]) for n, s in enumerate(fits, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cell int, anchor string")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, **parts)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_toxic_texts_are_told_from_others(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{n}.parquet") for n in ("documents", "labels"))
    held_out = {i: t == 1 for i, t in labels.select("doc_id", "toxic").collect() if zlib.crc32(str(i).encode()) % 5 == 0}
    scored = [r for r in toxicity.toxic_documents(spark, sf001.replace("sf0.01", "sf0.1")).collect()]
    assert len(scored) == docs.count() and {r.doc_id for r in scored if r.held_out} >= set(held_out)
    flags = defaultdict(list)
    for r in scored:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        if r.doc_id in held_out:
            flags[held_out[r.doc_id]].append(r.predicted)
    assert np.mean(flags[True]) >= 0.85 and np.mean(flags[False]) <= 0.03


def test_every_labelled_text_is_learnt_from(frame):
    # made-up texts for the test; "zonk" and "blarg" mark toxic ones, and few hold the second word
    texts = [f"the house of stone {i} " + ("" if i % 2 else "blarg " * 4 if i % 60 == 0 else "zonk " * 4) for i in range(6000)]
    docs = frame(texts)
    labels = docs.select("doc_id", F.col("text").rlike("zonk|blarg").cast("int").alias("toxic"))
    model = toxicity.fit_on_all(docs, labels, part_bytes=40_000)
    scores = model.scores(pa.array(["the house of zonk zonk", "the house of blarg blarg", "the house of stone"]))
    assert scores[0] > 0.5 and scores[1] > 0.5 > scores[2]
    assert not toxicity.fit_on_all(docs, labels.where("toxic = 0")).scores(pa.array(["zonk"]))[0] > 0.01


def test_scores_of_odd_texts(spark, frame):
    # made-up texts for the test; "zonk" marks the toxic ones
    r = random.Random(3)
    words = lambda n: [r.choice(["the", "house", "of", "and", "stone", "river", "tree"]) for _ in range(n)]
    texts = [" ".join(words(40) + ["zonk"] * 3 * (i % 2)) for i in range(80)]
    model = toxicity.fit(pa.array(texts), np.arange(80) % 2 == 1)
    long = " ".join(words(120_000))  # read in parts
    odd = [None, "", " \n", "ZONK, zonk! the zonk.", "the house", "the house", long, "é" * 600_000]
    got = {r.doc_id: r for r in toxicity.toxicity(frame(odd), model).collect()}
    assert len(got) == len(odd) and got[3].predicted == 1 and not any(got[i].predicted for i in (4, 5, 6))
    assert got[0].score == got[1].score == got[2].score and got[4].score == got[5].score
    assert toxicity.toxicity(frame(odd).where("false"), model).count() == 0
    assert (toxicity.fit(pa.array(texts), np.zeros(80)).scores(pa.array(texts)) < 0.01).all()  # nothing to learn from
