"""Batches load as a whole or not at all."""

import datetime as dt
import json

import pytest
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.plans.whole_batches import REQUIRED_FILES, load_batches, load_whole_batches
from ledgerflow.sources.raw import ENTITIES
from ledgerflow.sources.wholeloads import WholeLoads

ID_FIELDS = {e.name: e.id_field for e in ENTITIES}


def _key(entity, batch):
    return f"{entity}/dt=2026-09-01/batch_id={batch}/{entity}.jsonl"


def _landing(spark, files):
    """Made-up landing files: {(entity, batch): lines}."""
    lines = [(_key(*f), n, line) for f, held in files.items() for n, line in enumerate(held, 1)]
    return (spark.createDataFrame(lines, "object_key string, line_number int, line string"),
            spark.createDataFrame([(_key(*f),) for f in files], "object_key string"))


def _batch(batch):
    return {(e, batch): [json.dumps({ID_FIELDS[e]: f"{e}-{batch}"})] for e in REQUIRED_FILES}


def _rows(store):
    return {t: df.count() for t, df in store.tables().items()}


def test_a_refused_batch_adds_nothing_until_it_is_mended(spark, sf001, tmp_path):
    store = WholeLoads(spark, str(tmp_path), {t: df.limit(0) for t, df in Warehouse(spark, sf001).raws.items()})
    good, bad, short = _batch("20260901_0000"), _batch("20260901_0020"), _batch("20260901_0040")
    bad["accounts", "20260901_0020"].append('{"account_id": "cut o')  # deliberately broken
    del short["customers", "20260901_0040"]
    lines, objects = _landing(spark, good | bad | short)
    got = {r.batch_id: r[2:] for r in load_batches(store, lines, objects, f"{tmp_path}/run1").collect()}
    assert got == {"20260901_0000": (0, 0, "loaded", 5), "20260901_0020": (0, 1, "refused", 0),
                   "20260901_0040": (1, 0, "refused", 0)}
    assert sum(_rows(store).values()) == 5
    faults = {tuple(r)[2:] for r in spark.read.parquet(f"{tmp_path}/run1/faults").collect()}
    assert faults == {(_key("accounts", "20260901_0020"), 2, "invalid_json"),
                      (_key("customers", "20260901_0040"), None, "missing_file")}
    checked = spark.read.parquet(f"{tmp_path}/run1/checks").select("batch_id").distinct().collect()
    assert [r[0] for r in checked] == ["20260901_0000"]

    bad["accounts", "20260901_0020"].pop()
    lines, objects = _landing(spark, good | bad | short)
    again = {r.batch_id: r[2:] for r in load_batches(store, lines, objects, f"{tmp_path}/run2").collect()}
    assert again["20260901_0000"] == (0, 0, "loaded", 0)
    assert again["20260901_0020"] == (0, 0, "loaded", 5)


def test_a_load_that_broke_off_is_not_readable(spark, sf001, tmp_path):
    base = {t: df.limit(0) for t, df in Warehouse(spark, sf001).raws.items()}
    store = WholeLoads(spark, str(tmp_path), base)
    lines, objects = _landing(spark, _batch("20260901_0000"))
    load_batches(store, lines, objects, f"{tmp_path}/run1")
    mark, = tmp_path.glob("loads/*/_SUCCESS")
    mark.rename(mark.with_name("_unfinished"))
    assert sum(_rows(WholeLoads(spark, str(tmp_path), base)).values()) == 0
