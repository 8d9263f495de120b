"""Operators on texts against brute force, on small invented rows with nulls, ties and repeats."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash

import corpus_pipeline
from ledgerflow.llm import (decontamination, html_text, packing, quality_classifier, quality_rules,
                            sharding, simhash, substring_dedup, suffix_dedup, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed=3):
    """Made-up texts: random words, copies, near copies, shared passages and odd ones."""
    r = random.Random(seed)
    vocabulary = ["le", "mot", "Ein", "wort", "the", "word", "ñu", "été", "a", "b."]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice("abcdé") for _ in range(n))
    passage = text(60)
    out = [text(r.randint(1, 120)) for _ in range(12)]
    out += [out[0], out[1] + " end", passage, text(9) + "\n" + passage + "\t" + text(5), passage + passage]
    return [*out, None, "", "  \n", "one", "same " * 90, "é" * 300, text(3000)]


TEXTS = _texts()


def test_repeated_strings_are_removed_exactly(frame):
    least = 40
    got = {r.key: r for r in suffix_dedup.remove_repeated_strings(frame(TEXTS), least=least, block_bytes=4096).collect()}
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - least + 1):
            if seen[d[s:s + least]] > 1:
                gone[s:s + least] = True
        assert bytes(got[i].kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in got[i].spans) == gone.sum()
        assert len(got[i].spans) == int((np.diff(np.append(0, gone.astype(int))) == 1).sum())


@pytest.mark.parametrize("window", [5, 20])
def test_later_windows_are_removed(frame, window):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(
        frame(TEXTS), window=window, first_length=3, block_bytes=4096).collect()}
    seen = set()
    for i, t in enumerate(TEXTS):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            run = tuple(words[s:s + window])
            if run in seen:
                gone[s:s + window] = [True] * window
            seen.add(run)
        assert got[i].kept == " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))


def test_benchmark_windows_are_hit(spark, frame):
    items = [("i1", " ".join(TEXTS[14].split()[5:30]).upper()), ("i2", "one"), ("i3", None), (None, "the wordA"),
             ("i4", "..."), ("i4", TEXTS[3]), ("i5", "Same same, SAME same")]
    report = decontamination.contamination_report(frame(TEXTS), spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: r for r in report.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(10, len(words))
        for s in range(len(words) - n + 1 if n and item else 0):
            windows.setdefault(tuple(words[s:s + n]), set()).add(item)
    for i, t in enumerate(TEXTS):
        words, hit, found = words_of(t), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[s:s + n])):
                    hit |= set(range(s, s + n))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(found))
        assert got[i].contaminated == bool(hit)


def test_simhash_groups_match_all_pairs(frame):
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

    def bits(text):
        words = (text or "").encode().translate(lower).split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = [*TEXTS, *(TEXTS[-1].replace("worda", "wordb", n) for n in range(1, 12))]
    marks = [bits(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            root[i] = min(root[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4)
    for r in simhash.near_duplicates(frame(texts)).collect():
        assert (int(r.fingerprint, 16), r.component_id) == (marks[r.doc_id], root[r.doc_id])


def test_tiles_link_a_dense_group_with_few_links():
    near = np.array([1 << i for i in range(60)] * 3, np.uint64)
    a, b = simhash.tile_links(near, near, 4)
    assert len(a) <= 2 * len(near)
    group = {int(near[0])}
    for _ in range(len(near)):
        group |= {int(y) for x, y in zip(a, b, strict=True) if int(x) in group}
        group |= {int(x) for x, y in zip(a, b, strict=True) if int(y) in group}
    assert group == {1 << i for i in range(60)}


def test_packing_is_a_round_trip(frame):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(frame(TEXTS), path, capacity=256).collect()
    for i, t in enumerate(TEXTS):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert {p.doc_tokens for p in mine} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        length = sum(n for _, n in parts)
        assert length <= 256
        padding += 0 if length.bit_count() == 1 else 256 - length
    assert padding < 0.1 * sum(p.length for p in pieces)


def test_cuts_cost_least():
    r = random.Random(5)
    for _ in range(50):
        places = np.cumsum([0, *(r.randint(1, 9) for _ in range(9))])
        charges = np.array([0, *(r.randint(0, 5) for _ in range(9))])
        best = {0: 0}
        for j in range(1, 10):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + charges[j]
                          for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.choose_cuts(places, charges, 10)
        at = np.searchsorted(places, cuts)
        assert (10 - np.diff(cuts)).sum() + charges[at[1:]].sum() == best[9]


def test_plain_counts(spark, frame):
    texts = [*TEXTS, "a b c a b c a b", "x\ny z\nx\n\n \nx", "#1 & 2 <b>"]
    trusted = spark.createDataFrame([(0,), (2,)], "doc_id long")
    for r in quality_rules.judge(frame(texts), trusted).collect():
        t = texts[r.doc_id] or ""
        words = WORD.findall(t)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert r[1:6] == (len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"),
                          len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("judge", [quality_rules.judged_documents, quality_classifier.resampled_documents])
def test_labelled_documents_are_told_apart(spark, sf001, judge):
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = Counter((labels[r.doc_id], r.kept) for r in judge(spark, sf001).collect()
                   if r.doc_id in labels and not r.asDict().get("base_failed"))
    assert kept[(1, 0), True] >= 0.97 * (kept[(1, 0), True] + kept[(1, 0), False])
    assert kept[(0, 0), False] >= 0.8 * (kept[(0, 0), True] + kept[(0, 0), False])
    assert kept[(1, 1), False] >= 0.7 * (kept[(1, 1), True] + kept[(1, 1), False])


@pytest.mark.parametrize("operator", ["rules", "classifier"])
def test_documents_outside_the_fit_are_told_apart(spark, data_root, operator):
    """The examples are one half of the labels, by hash; only the other half is counted."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    half = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2)) == 0
    fitted, other = labels.where(half), {r.doc_id: (r.quality, r.toxic) for r in labels.where(~half).collect()}
    good, toxic = quality_rules.trusted_sample(fitted), quality_rules.toxic_sample(fitted)
    if operator == "rules":
        judged = quality_rules.judge(docs, good, toxic=toxic).where("not base_failed").select("doc_id", "kept")
    else:
        judged = quality_classifier.resample(docs, good, carried=["doc_id"], toxic=toxic).select("row.doc_id", "kept")
    kept = Counter((other[r.doc_id], r.kept) for r in judged.collect() if r.doc_id in other)
    share = lambda label: kept[label, True] / (kept[label, True] + kept[label, False])
    assert share((1, 0)) >= 0.97 and share((0, 0)) <= 0.2 and share((1, 1)) <= 0.3


def test_cells_grow_with_the_corpus(frame):
    small, large = frame(["x" * 100]), frame(["x" * 100] * 400 + [None])
    assert quality_rules.cell_count(small) == quality_rules.LEAST_CELLS + 10
    assert quality_rules.cell_count(large) == quality_rules.LEAST_CELLS + 200


def test_the_kth_largest_is_exact(spark):
    values = [float(v % 17) for v in range(100)] + [1e9, -3.5, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 3, 50, 102, 103):
        assert quality_classifier.kth_largest(df, k) == sorted(values, reverse=True)[k - 1]


def test_shards_are_even_and_keep_groups(frame):
    texts = [*TEXTS, *(["copy"] * 200), *(f"text {i // 3}" for i in range(300))]
    rows = sharding.assign(frame(texts), rows_per_cell=50).collect()
    shards, groups = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
        groups.setdefault(texts[r.doc_id], set()).add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert len(rows) == len(texts) and len(shards) == 16
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sum(len(groups[f"text {i}"]) == 1 for i in range(100)) >= 70
    assert len(groups["copy"]) == -(-200 * 16 // len(texts))  # as few shards as hold it


@pytest.mark.parametrize("copies", [10, 60, 99])
def test_groups_smaller_than_a_shard_stay_together(frame, copies):
    """From a tenth of a shard to nearly a whole one."""
    texts = ["copy"] * copies + [f"text {i}" for i in range(1600 - copies)]
    rows = sharding.assign(frame(texts), rows_per_cell=50).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1600 and set(sizes.values()) == {100}
    assert len({r.shard for r in rows if r.doc_id < copies}) <= 2


def test_urls_are_judged_by_the_longest_rule(spark):
    cases = {"http://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
             "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
             "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
             "ftp://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "http://x.com": ("x.com", "", None, "allow"),
             "http://notexample.org?a/es/": ("notexample.org", "", None, "allow"),
             "no scheme/es/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([(u,) for u in [*cases, None, "http://x.com"]], "url string")
    rows = url_filter.judge(urls, rules).collect()
    assert len(rows) == len(cases)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]


def test_main_text_of_pages(spark):
    shared = "this line stands on every page of the host with many words"
    pages = [
        (1, "http://h/1", "<html><head><title>T</title></head><body class='has-menu'><nav>menu</nav><article><h1>A &amp; B</h1>"
                          "<p><b>x<br>y<p>z <i>i</i>j<script>'</p>'</script><!-- c --><div class=\"ad\">buy</div>"
                          "<div class='comments'><article>me too</article></div></article><footer>f</footer>"),
        (2, "http://h/2", f"<body><div>{shared}</div><p>first page</p></body>"),
        (3, "http://h/3", f"<body><div>{shared}</div><p>second &lt;page&gt;</p><form>f</form></body>"),
        (4, "http://other/", f"<p>{shared}"), (5, None, None), (6, "http://h/6", ""), (7, "http://h/7", "a < b <unclosed"),
    ]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B x y z ij", 2: "first page", 3: "second <page>", 4: shared, 5: "", 6: "",
                   7: "a < b <unclosed"}


def test_pages_with_articles_tell_what_their_host_repeats(spark):
    menu = "start news sports weather culture travel money shop contact"
    story = "one long sentence that two pages of the host print in full"
    pages = [(1, "http://h/1", f"<nav>{menu}</nav><article>{story}</article>"),
             (2, "http://h/2", f"<div>{menu}</div><p>{story}</p>"),
             (3, "http://other/3", f"<div>{menu}</div><p>{story}</p>")]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: story, 2: story, 3: f"{menu} {story}"}


@pytest.mark.parametrize("markup", [
    "<article class='post with-sidebar'><p>the text</p></article>",
    "<div class='layout has-sidebar'><article>the text</article><div class='sidebar-left'>more</div></div>",
    "<article><div class='article-header'>the</div><p>text</p><div id='reader-comments'>me too</div></article>",
    "<article><p>the <span class='notice'>text</span></p><section class='comment-list'><p>hi</p></section></article>",
    "<div class='site-header'>h</div><main><div class='header'>the</div>text</main><div class='cookie_notice'>ok</div>",
])
def test_class_names_count_as_a_whole(markup):
    assert " ".join(html_text.page_texts(markup)[0]) == "the text"


def test_empty_tables(spark, frame):
    none = frame(["x"]).where("false")
    items = spark.createDataFrame([("i", "x")], "item_id string, text string")
    ids = none.select("doc_id")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    for result in (suffix_dedup.remove_repeated_strings(none), substring_dedup.remove_repeats(none),
                   decontamination.contamination(none, items), simhash.near_duplicates(none),
                   packing.pack(none, path), quality_rules.judge(none, ids), quality_classifier.resample(none, ids),
                   sharding.assign(none)):
        assert result.count() == 0
    assert decontamination.contamination_report(frame(["x"]), items.where("false")).first().n_hit == 0


def test_null_and_repeated_keys(spark):
    rows = [(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for result in (suffix_dedup.remove_repeated_strings(docs), substring_dedup.remove_repeats(docs),
                   simhash.near_duplicates(docs), quality_classifier.resample(docs, docs.select("doc_id")),
                   quality_rules.judge(docs, docs.where("doc_id = 1").select("doc_id")), sharding.assign(docs)):
        assert result.count() == len(rows)


def test_stages_tell_rows_apart_without_ids(spark, tmp_path):
    a, b, c = TEXTS[3], TEXTS[4], TEXTS[5]
    rows = [(None, a), (7, a), (7, a), (7, b), (None, c), (None, c), (9, b), (8, "x " + TEXTS[-1]), (6, TEXTS[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(7, a), (7, b), (None, c), (6, TEXTS[-1])])
    spark.createDataFrame([("i", c)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs.union(spark.createDataFrame([(7, c)], docs.schema)), str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in rows if r[1] != c)
