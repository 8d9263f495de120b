"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(passage):
    r = random.Random(4)
    word = lambda: "".join(r.choice("aeiou") + r.choice("lmnrst") for _ in range(r.randint(1, 4)))
    vocabulary = [word() for _ in range(400)]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    texts = [text(150) for _ in range(60)]
    texts += [f"{text(90)} {passage} {text(90)}" for _ in range(5)] + [texts[0], texts[1] + "�", None, ""]
    return [(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)]


def test_one_copy_of_a_repeated_passage_stays(spark):
    passage = " ".join(f"w{i % 10}{'abcde'[i % 5]}{i}" for i in range(55))  # 55 words in fewer than 400 bytes
    assert 250 < len(passage) < 400
    docs = spark.createDataFrame([*_documents(passage), (None, None, None, None, None)], COLUMNS)
    got = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    found = {r.doc_id: r for r in got.collect()}
    inner = passage[10:-10]
    assert sum(inner in (r.text or "") for r in found.values()) == 1
    for i, text, *_ in docs.collect():
        if i is None or passage not in (text or ""):
            assert i in (0, 60 + 5, 1, 60 + 6) or found[i].text == text
        else:
            start, end = text.split(passage)
            assert found[i].text.startswith(start.strip()) and found[i].text.endswith(end.strip())
        assert found[i].text is None or found[i].n_chars == len(found[i].text)


def test_all_stages_run_one_after_another(spark, tmp_path):
    docs = _documents("a passage")
    leak = docs[7][1]
    tables = {"documents": (docs, COLUMNS), "benchmark": ([("b", leak), (None, None)], "item_id string, text string"),
              "labels": ([(d[0], 1, 0) for d in docs[:40]] + [(None, None, None)], "doc_id long, quality int, toxic int")}
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {p.doc_id for p in pieces}
    assert len(packed) >= 55 and docs[7][0] not in packed
    assert len(packed & {0, 65}) == 1  # exact copies
