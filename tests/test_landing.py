"""Landing ingest: validation, idempotent load and JSON-lines round trip."""

import datetime as dt
import hashlib
import json
import os
import re
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import landing as L
from ledgerflow.sources.raw import ENTITIES, BY_NAME

from .compare import rows

LAYOUT = re.compile(r"^(customers|accounts|merchants|transactions|product_events|kyc_applications)"
                    r"/dt=(\d{4}-\d{2}-\d{2})/batch_id=(\d{8}_\d{4})/\1\.jsonl\Z")


def _canon(obj):
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return json.dumps(norm(obj), sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def _brute_load(root):
    """Plain-Python statement of the loading rules, over the same parquet tables."""
    lines = pd.read_parquet(f"{root}/landing_lines.parquet")
    out = []
    for e in ENTITIES:
        raw = pd.read_parquet(f"{root}/{e.table}.parquet")
        seen = set()
        for key, payload in zip(raw["source_object_key"], raw["payload"]):
            try:
                seen.add((key, _canon(json.loads(payload))))
            except Exception:
                pass
        ids = set(raw[e.raw_id]) if e.name in ("product_events", "kyc_applications") else set()
        cand = []
        for r in lines.sort_values(["object_key", "line_number"]).itertuples():
            m = LAYOUT.match(r.object_key)
            if not m or m.group(1) != e.name or r.line.strip() == "":
                continue
            try:
                doc = json.loads(r.line)
            except Exception:
                continue
            if not isinstance(doc, dict):
                continue
            bid = doc.get(e.id_field)
            if not isinstance(bid, str) or bid == "":
                continue
            pb = doc.get("batch_id")
            batch = pb if isinstance(pb, str) and pb != "" else m.group(3)
            pd_ = doc.get("dt")
            dt = pd_ if isinstance(pd_, str) and pd_ != "" else m.group(2)
            raw_id = e.id_prefix + hashlib.sha256(f"{e.name}|{batch}|{bid}".encode()).hexdigest()[:32]
            cand.append((r.object_key, r.line_number, _canon(doc), raw_id, bid, dt, batch))
        kept, collapsed = [], set()
        for c in cand:
            k = (c[0], c[2])
            if k in seen or k in collapsed:
                continue
            collapsed.add(k)
            kept.append(c)
        if e.name in ("product_events", "kyc_applications"):
            final, used = [], set(ids)
            for c in kept:
                if c[3] in used:
                    continue
                used.add(c[3])
                final.append(c)
            kept = final
        for c in kept:
            out.append((e.name, c[3], c[4], c[0], pd.Timestamp(c[5]), c[6]))
    return pd.DataFrame(out, columns=list(L.LANDED_COLUMNS))


def test_repeated_keys_and_load_times(spark):
    # made-up landing line for the test: one key stands twice
    key = "customers/dt=2026-08-01/batch_id=20260801_0000/customers.jsonl"
    lines = spark.createDataFrame([(key, 1, '{"customer_id": "C1", "city": "a", "city": "b"}')],
                                  "object_key string, line_number int, line string")
    valid = L.validate_lines(lines)
    assert valid.first().reason is None
    zone = os.environ.get("TZ")
    try:
        for name in ("America/New_York", "Asia/Tokyo"):
            os.environ["TZ"] = name
            time.tzset()
            made = L.envelopes(valid, dt.datetime(2026, 8, 2, 12))
            assert made.select(F.col("loaded_at").cast("string")).first()[0] == "2026-08-02 12:00:00"
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_validation_reasons(spark):
    # made-up landing lines for the test: blank, truncated, array, numeric ID, good
    key = "customers/dt=2026-08-01/batch_id=20260801_0000/customers.jsonl"
    data = [
        (key, 1, "   "), (key, 2, '{"customer_id": "C00001", "x": '), (key, 3, "[1, 2]"),
        (key, 4, '{"customer_id": 5}'), (key, 5, '{"customer_id": ""}'),
        (key, 6, '{"first_name": "Ana"}'), (key, 7, '{"customer_id": "C00002"}'),
        ("_staging/20260801_0000/customers.jsonl.tmp", 1, '{"customer_id": "C00003"}'),
    ]
    lines = spark.createDataFrame(data, "object_key string, line_number int, line string")
    got = {r.line_number: r.reason for r in L.validate_landing_lines(lines).collect()}
    assert got == {2: "invalid_json", 3: "invalid_json", 4: "missing_id", 5: "missing_id",
                   6: "missing_id", 7: None}


def test_record_hash_ignores_key_order_and_spacing(spark):
    df = spark.createDataFrame([('{"b": 1, "a": "\\u00e9"}',), ('{"a":"é","b":1}',)], "p string")
    hashes = {r[0] for r in df.select(L.payload_hash(F.col("p"))).collect()}
    assert len(hashes) == 1


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 40) for i in range(3000)]
    lines[7] = lines[-2] = ""  # empty lines count
    for batch in ("20260801_0000", "20260801_0020"):
        folder = tmp_path / f"customers/dt=2026-08-01/batch_id={batch}"
        folder.mkdir(parents=True)
        (folder / "customers.jsonl").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = L.scan_landing(spark, str(tmp_path))
        assert back.select(F.spark_partition_id()).distinct().count() > 2
        rows = back.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.object_key for r in rows}) == 2
    for key in {r.object_key for r in rows}:
        assert sorted((r.line_number, r.line) for r in rows if r.object_key == key) == list(enumerate(lines, 1))


def test_latest_landing_object_ignores_off_layout_keys(spark):
    def t(text):
        return pd.Timestamp(text).to_pydatetime()
    data = [
        ("customers/dt=2026-08-01/batch_id=20260801_0000/customers.jsonl", 10, t("2026-08-01 01:00")),
        ("customers/dt=2026-08-02/batch_id=20260802_0000/customers.jsonl", 0, t("2026-08-02 01:00")),
        ("customers/dt=2026-08-03/batch_id=20260803_0000/customers.jsonl.tmp", 5, t("2026-08-09")),
        ("_staging/20260801_0000/customers.jsonl.tmp", 5, t("2026-08-09")),
    ]
    objects = spark.createDataFrame(data, "object_key string, size_bytes long, last_modified timestamp")
    got = L.latest_landing_object(objects).collect()
    assert [(r.entity, r.batch_id, r.size_bytes) for r in got] == [
        ("customers", "20260802_0000", 0)]


def test_entities_have_distinct_prefixes():
    assert len({e.id_prefix for e in ENTITIES}) == 6
    assert BY_NAME["kyc_applications"].raw_id == "raw_kyc_application_id"


def _objects(root):
    return pd.read_parquet(f"{root}/landing_objects.parquet")


def test_strict_validation_raises(spark):
    # made-up landing lines for the test
    key = "accounts/dt=2026-08-01/batch_id=20260801_0000/accounts.jsonl"
    lines = spark.createDataFrame([(key, 1, '{"account_id": "A100001"}'), (key, 2, "{oops")],
                                  "object_key string, line_number int, line string")
    v = L.validate_lines(lines)
    with pytest.raises(L.RejectedLines):
        L.check_strict(v)
    good = L.validate_lines(lines.where("line_number = 1"))
    L.check_strict(good, ["accounts"])
    with pytest.raises(L.RejectedLines):
        L.check_strict(good, ["accounts", "customers"])


def test_conform_fills_from_payload_then_metadata(spark):
    from pyspark.sql.types import StructType, StructField, StringType, TimestampType
    # made-up payloads for the test
    df = spark.createDataFrame(
        [('{"customer_id": "C00001", "batch_id": "20260801_0020", "created_at": "2026-08-01T00:05:00+00:00"}',
          "20260801_0000", "2026-08-01 01:00:00"),
         ('{"customer_id": "C00002"}', "20260801_0000", "2026-08-01 01:00:00")],
        "line string, batch_id string, loaded_at string"
    ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp")).withColumn(
        "doc", F.parse_json("line"))
    target = StructType([StructField("customer_id", StringType()),
                         StructField("batch_id", StringType()),
                         StructField("created_at", TimestampType()),
                         StructField("updated_at", TimestampType())])
    got = sorted(L.conform_to_schema(df, target).collect())
    assert [r.batch_id for r in got] == ["20260801_0020", "20260801_0000"]
    assert L.conform_to_schema(df, target, generated=["batch_id"]).select("batch_id").distinct().count() == 1
    assert str(got[0].created_at) == "2026-08-01 00:05:00"
    assert str(got[1].created_at) == "2026-08-01 01:00:00" == str(got[1].updated_at)
    with pytest.raises(Exception):
        L.conform_to_schema(df.drop("batch_id").withColumn("batch_id", F.lit(None).cast("string")),
                            target, required=["batch_id"]).collect()


@pytest.mark.parametrize("stored_date", [None, dt.date(2020, 1, 1)])
def test_equal_payload_under_another_date_is_not_appended_again(spark, sf001, stored_date):
    existing = {e.table: spark.read.parquet(f"{sf001}/{e.table}.parquet").limit(0) for e in ENTITIES}
    key = "customers/dt=2026-08-01/batch_id=20260801_0000/customers.jsonl"
    # made-up customer record for the test, stored with no or another date
    stored = spark.createDataFrame(
        [("C00001", "C00001", '{"customer_id":"C00001","first_name":"Ana"}', "local_file", "local",
          key, key, stored_date, None, "h", None)],
        existing["raw_customers"].schema)
    existing["raw_customers"] = stored
    lines = spark.createDataFrame(
        [(key, 1, '{"first_name": "Ana", "customer_id": "C00001"}'),
         (key, 2, '{"first_name": "Bo", "customer_id": "C00002"}')],
        "object_key string, line_number int, line string")
    valid = L.validate_lines(lines).where(F.col("reason").isNull())
    new = L.new_records(L.envelopes(valid, dt.datetime(2026, 8, 2)), existing)
    assert [r.business_id for r in new.collect()] == ["C00002"]


def test_a_line_holds_exactly_one_object(spark):
    # made-up lines for the test
    key = "customers/dt=2026-06-01/batch_id=20260601_0000/customers.jsonl"
    record = '{"customer_id": "C00001"}'
    cases = {record: None, f"  {record}\t": None, f"{record} trailing": "invalid_json",
             record + record: "invalid_json", f"{record} {record}": "invalid_json", f"{record}, {record}": "invalid_json",
             f"[{record}]": "invalid_json", f"{record}]": "invalid_json", '"text"': "invalid_json", "{}": "missing_id"}
    lines = spark.createDataFrame([(key, i, line) for i, line in enumerate(cases)],
                                  "object_key string, line_number int, line string")
    got = {r.line_number: r.reason for r in L.validate_landing_lines(lines).collect()}
    assert got == dict(enumerate(cases.values()))
