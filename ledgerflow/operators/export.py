"""Event export: analytics events from product events and KYC lifecycle, the delivery ledger,
pending selection, request shaping, delivery and ledger upserts."""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, StringType, StructField, StructType, TimestampType)

from ..functions.codes import (EXPORT_BATCH_LIMIT, EXPORT_EVENT_NAMES, PIPELINE_SOURCE,
                               RESPONSE_BODY_LIMIT, TRUNCATION_SUFFIX)
from ..functions.times import ts_lit

EXPORT_COLUMNS = ("source_event_id", "event_name", "distinct_id", "event_time", "insert_id",
                  "event_source")
LEDGER_COLUMNS = ("insert_id", "event_name", "distinct_id", "source_event_id", "event_time",
                  "export_table", "sync_status", "response_code", "response_body", "synced_at")
EXPORT_TABLE = "events_export"
PRODUCT_SOURCE = "stg_product_events"
KYC_SOURCE = "stg_kyc_applications"


def insert_time_text(ts: Column) -> Column:
    """UTC time as 'YYYY-MM-DD HH:MM:SS[.fraction]+00' (fraction without trailing zeros)."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(micros > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                    F.lit("+00"))


def insert_id(source_event_id: Column, event_name: Column, distinct_id: Column, event_time: Column,
              event_source: Column) -> Column:
    """Stable delivery key: md5 of the event's identity fields joined with the text ``||``."""
    return F.md5(F.concat_ws("||", source_event_id, event_name, distinct_id,
                             insert_time_text(event_time), event_source))


def _props(pairs: list[tuple[str, Column]]) -> Column:
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v.cast("string"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def _mapped_name(name: Column) -> Column:
    expr = None
    for src, dst in EXPORT_EVENT_NAMES:
        expr = F.when(name == src, F.lit(dst)) if expr is None else expr.when(name == src, F.lit(dst))
    return expr


def product_export_events(events: DataFrame) -> DataFrame:
    """Mapped product events with their allow-listed, null-free properties."""
    doc = F.try_parse_json(F.col("event_properties"))

    def prop(k):
        return F.try_variant_get(doc, f"$.{k}", "string")

    df = events.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    df = df.withColumn("_name", _mapped_name(F.col("event_name"))).where(F.col("_name").isNotNull())
    return df.select(
        F.col("event_id").alias("source_event_id"), F.col("_name").alias("event_name"),
        F.col("customer_id").alias("distinct_id"), F.col("event_timestamp").alias("event_time"),
        F.lit(PRODUCT_SOURCE).alias("event_source"),
        _props([("platform", F.col("platform")), ("feature_name", F.col("feature_name")),
                ("channel", prop("channel")), ("account_type", prop("account_type")),
                ("product_area", prop("product_area")), ("country", prop("country")),
                ("raw_event_name", F.col("event_name")),
                ("event_source", F.lit(PRODUCT_SOURCE)), ("session_id", F.col("session_id")),
                ("account_id", F.col("account_id"))]).alias("event_properties"),
    )


normalize_product_events = product_export_events


def kyc_lifecycle_events(kyc: DataFrame) -> DataFrame:
    """Up to two events per application: submitted, then approved or rejected at review."""
    submitted = F.struct(F.lit("KYC Submitted").alias("name"), F.col("submitted_at").alias("t"))
    reviewed = F.struct(
        F.when(F.col("kyc_status") == "approved", F.lit("KYC Approved"))
        .when(F.col("kyc_status") == "rejected", F.lit("KYC Rejected")).alias("name"),
        F.col("reviewed_at").alias("t"))
    df = kyc.withColumn("_e", F.explode(F.array(submitted, reviewed)))
    df = df.where(F.col("_e.name").isNotNull() & F.col("_e.t").isNotNull())
    return df.select(
        F.col("raw_kyc_application_id").alias("source_event_id"),
        F.col("_e.name").alias("event_name"), F.col("customer_id").alias("distinct_id"),
        F.col("_e.t").alias("event_time"), F.lit(KYC_SOURCE).alias("event_source"),
        _props([("kyc_status", F.col("kyc_status")), ("kyc_level", F.col("kyc_level")),
                ("country", F.col("country")), ("channel", F.col("review_channel")),
                ("product_area", F.lit("kyc")),
                ("event_source", F.lit(KYC_SOURCE))]).alias("event_properties"),
    )


def events_export(events: DataFrame, kyc: DataFrame, with_properties: bool = False) -> DataFrame:
    """Export-ready events with a stable insert_id (``with_properties`` keeps the property map)."""
    df = product_export_events(events).unionByName(kyc_lifecycle_events(kyc))
    df = df.withColumn("insert_id", insert_id(F.col("source_event_id"), F.col("event_name"),
                                              F.col("distinct_id"), F.col("event_time"),
                                              F.col("event_source")))
    cols = list(EXPORT_COLUMNS) + (["event_properties"] if with_properties else [])
    return df.select(*cols)


def export_profile(export: DataFrame) -> DataFrame:
    return export.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def read_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with its times as UTC timestamps (stored as UTC wall clock)."""
    return ledger.select(*[
        F.col(c).cast("timestamp").alias(c) if c in ("event_time", "synced_at")
        else F.col(c).cast("int").alias(c) if c == "response_code" else F.col(c)
        for c in LEDGER_COLUMNS])


def due_events(export: DataFrame, start_at: str | _dt.datetime) -> DataFrame:
    """Complete events at or after ``start_at``, in the columns that a delivery needs."""
    extra = ["event_properties"] if "event_properties" in export.columns else []
    return export.where(
        F.col("event_name").isNotNull() & F.col("distinct_id").isNotNull()
        & F.col("event_time").isNotNull() & F.col("insert_id").isNotNull()
        & (F.col("event_time") >= ts_lit(start_at))
    ).select("insert_id", "source_event_id", "event_name", "distinct_id", "event_time", "event_source", *extra)


def undelivered(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events without a successful delivery; failed ones are to be sent again.

    Delivered ids grow with every delivery, so they are joined by a merge and never broadcast.
    """
    done = ledger.where(F.col("sync_status") == "success").select("insert_id").distinct()
    return events.join(done.hint("merge"), "insert_id", "left_anti")


def pending_events(export: DataFrame, ledger: DataFrame, start_at: str | _dt.datetime,
                   limit: int | None = EXPORT_BATCH_LIMIT) -> DataFrame:
    """Oldest complete events at or after ``start_at`` without a successful delivery.

    Failed deliveries do not block a retry. ``limit`` is one request's worth
    (a bounded top-k); ``None`` returns every pending event for a backfill.
    """
    ordered = undelivered(due_events(export, start_at), ledger).orderBy("event_time", "insert_id")
    return ordered if limit is None else ordered.limit(limit)


OVERRIDE_KEYS = ("time", "distinct_id", "$insert_id", "source_event_id", "event_source",
                 "pipeline_source")


def payload_column() -> Column:
    """Request body of a pending event: {"event": name, "properties": props + time, ids, sources}.

    The fixed keys override same-named properties; ``time`` is whole epoch seconds.
    Reads event_name, event_time, distinct_id, insert_id, source_event_id,
    event_source and event_properties.
    """
    props = F.map_filter(F.col("event_properties"), lambda k, v: ~k.isin(*OVERRIDE_KEYS))
    fixed = F.to_json(F.struct(
        F.unix_seconds(F.col("event_time")).alias("time"),
        F.col("distinct_id").alias("distinct_id"),
        F.col("insert_id").alias("$insert_id"),
        F.col("source_event_id").alias("source_event_id"),
        F.col("event_source").alias("event_source"),
        F.lit(PIPELINE_SOURCE).alias("pipeline_source")))
    base = F.to_json(props)
    merged = F.when(base == "{}", fixed).otherwise(
        F.concat(F.substr(base, F.lit(1), F.length(base) - 1), F.lit(","),
                 F.substr(fixed, F.lit(2))))
    return F.to_json(F.struct(F.col("event_name").alias("event"),
                              F.parse_json(merged).alias("properties")))


def import_payloads(pending: DataFrame) -> DataFrame:
    """One request body per pending event (see ``payload_column``)."""
    return pending.select("insert_id", payload_column().alias("payload"))


# ---------------------------------------------------------------- delivery

RECEIPT_SCHEMA = StructType([
    StructField("insert_id", StringType()), StructField("event_name", StringType()),
    StructField("distinct_id", StringType()), StructField("source_event_id", StringType()),
    StructField("event_time", TimestampType()), StructField("export_table", StringType()),
    StructField("sync_status", StringType()), StructField("response_code", IntegerType()),
    StructField("response_body", StringType()), StructField("synced_at", TimestampType()),
])

Transport = Callable[[list], tuple]
"""Sends one request (a list of event bodies) and returns (status_code or None, body text)."""


class Sender:
    """Executor-side delivery: groups request bodies into batches of at most ``batch_size``.

    Each batch is sent once; status 200 marks every event of it ``success``,
    anything else (or an exception, with a null code) ``failed``. A dry run
    sends nothing and returns no receipts.
    """

    def __init__(self, transport: Transport, batch_size: int = EXPORT_BATCH_LIMIT,
                 dry_run: bool = False, clock: Callable[[], _dt.datetime] | None = None):
        self.transport = transport
        self.batch_size = batch_size
        self.dry_run = dry_run
        self.clock = clock

    def _now(self):
        if self.clock is not None:
            return self.clock()
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    def _send(self, chunk: pd.DataFrame) -> pd.DataFrame:
        bodies = [json.loads(p) for p in chunk["payload"]]
        try:
            code, body = self.transport(bodies)
        except Exception as exc:  # a failed connection is recorded, then retried next run
            code, body = None, f"{type(exc).__name__}: {exc}"
        status = "success" if code == 200 else "failed"
        return pd.DataFrame({
            "insert_id": chunk["insert_id"].values,
            "event_name": chunk["event_name"].values,
            "distinct_id": chunk["distinct_id"].values,
            "source_event_id": chunk["source_event_id"].values,
            "event_time": chunk["event_time"].values,
            "export_table": EXPORT_TABLE,
            "sync_status": status,
            "response_code": pd.array([code] * len(chunk), dtype="Int32"),
            "response_body": body,
            "synced_at": pd.Timestamp(self._now()),
        })

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if self.dry_run:
            return
        buf = []
        size = 0
        for pdf in batches:
            start = 0
            while start < len(pdf):
                take = min(self.batch_size - size, len(pdf) - start)
                buf.append(pdf.iloc[start:start + take])
                size += take
                start += take
                if size == self.batch_size:
                    yield self._send(pd.concat(buf, ignore_index=True))
                    buf, size = [], 0
        if size:
            yield self._send(pd.concat(buf, ignore_index=True))


def deliver_events(pending: DataFrame, transport: Transport, dry_run: bool = False,
                   batch_size: int = EXPORT_BATCH_LIMIT,
                   clock: Callable[[], _dt.datetime] | None = None) -> DataFrame:
    """Sends the request bodies of pending events and returns one receipt per event.

    Runs on executors with ``mapInPandas``: each task groups its events into
    requests of at most ``batch_size``. The transport is injected so the job
    holds no client code or credentials. Receipts should be written once before
    anything reads them, since a rerun of the task sends again.
    """
    rows = pending.select("insert_id", "event_name", "distinct_id", "source_event_id",
                          "event_time", payload_column().alias("payload"))
    return rows.mapInPandas(Sender(transport, batch_size, dry_run, clock), RECEIPT_SCHEMA)


def cut_body(body: Column, limit: int = RESPONSE_BODY_LIMIT) -> Column:
    """Bodies longer than ``limit`` keep their first ``limit`` characters plus a marker."""
    return F.when(F.length(body) > limit,
                  F.concat(F.substring(body, 1, limit), F.lit(TRUNCATION_SUFFIX))).otherwise(body)


def ledger_rows(receipts: DataFrame) -> DataFrame:
    """Receipts as the ledger keeps them: bodies cut to the limit, event times to whole seconds."""
    return receipts.select(
        "insert_id", "event_name", "distinct_id", "source_event_id",
        F.date_trunc("second", F.col("event_time")).alias("event_time"),
        "export_table", "sync_status", F.col("response_code").cast("int").alias("response_code"),
        cut_body(F.col("response_body")).alias("response_body"),
        F.col("synced_at").cast("timestamp").alias("synced_at"))


def sync_status_report(ledger: DataFrame, since: str | _dt.datetime) -> DataFrame:
    """Rows by status and by (status, event name) since a time, with first and last event time."""
    df = read_ledger(ledger).where(F.col("synced_at") >= ts_lit(since))
    agg = df.rollup("sync_status", "event_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.grouping("sync_status").alias("_gs"))
    return agg.where(F.col("_gs") == 0).select(
        "sync_status", "event_name", "rows", "first_event_time", "last_event_time")


def latest_synced_events(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently synced successful deliveries, rank 1 the latest (a bounded top-k)."""
    df = read_ledger(ledger).where(F.col("sync_status") == "success")
    top = df.orderBy(F.col("synced_at").desc_nulls_last(), F.col("event_time").desc_nulls_last(),
                     F.col("insert_id").asc()).limit(n)
    w = Window.orderBy(F.col("synced_at").desc_nulls_last(), F.col("event_time").desc_nulls_last(),
                       F.col("insert_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "insert_id", "event_name",
                      "distinct_id", "event_time", "synced_at")


def ordered_funnel(export: DataFrame, funnel: str, steps: tuple[str, ...]) -> DataFrame:
    """Users reaching each step, each step at or after the time the previous one was reached.

    One aggregation per step: the earliest step-n event at or after the user's
    step n-1 time. Each step joins one row per user, so a busy user is never
    gathered whole into one group.
    """
    ev = export.select("distinct_id", "event_name", "event_time").where(
        F.col("distinct_id").isNotNull() & F.col("event_time").isNotNull())
    reached = (ev.where(F.col("event_name") == steps[0]).groupBy("distinct_id")
               .agg(F.min("event_time").alias("t")))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).select(
        F.lit(1).alias("step"), F.lit(steps[0]).alias("event_name"), "users")]
    for i, name in enumerate(steps[1:], start=2):
        reached = (ev.where(F.col("event_name") == name).join(reached, "distinct_id")
                   .where(F.col("event_time") >= F.col("t"))
                   .groupBy("distinct_id").agg(F.min("event_time").alias("t")))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).select(
            F.lit(i).alias("step"), F.lit(name).alias("event_name"), "users"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.lit(funnel).alias("funnel"), F.col("step").cast("int").alias("step"),
                      "event_name", F.col("users").cast("bigint").alias("users"))
