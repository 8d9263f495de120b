"""Landing area: JSON-lines micro-batch files laid out as
``<entity>/dt=YYYY-MM-DD/batch_id=YYYYMMDD_HHMM/<entity>.jsonl``.

Lines are validated, wrapped in raw envelopes and appended idempotently to
the raw tables. Everything runs on executors: lines are parsed with Spark's
JSON variant parser, and the "already loaded?" test is an anti join on
(object key, payload hash) restricted to the object keys being loaded.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.types import StringType, StructType
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from .raw import BY_NAME, ENTITIES, Entity, raw_columns

ENTITY_NAMES = tuple(e.name for e in ENTITIES)
_ENTITY_ALT = "|".join(ENTITY_NAMES)
# The exact layout; the file is named after its entity folder.
LAYOUT = (r"^(" + _ENTITY_ALT + r")/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
          r"/batch_id=([0-9]{8}_[0-9]{4})/\1\.jsonl\z")
# Folders only, any file name (Spark writes part-* files).
FOLDER_LAYOUT = (r"^(" + _ENTITY_ALT + r")/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
                 r"/batch_id=([0-9]{8}_[0-9]{4})/[^/]+\z")

LANDED_COLUMNS = ("entity", "raw_id", "business_id", "source_object_key", "dt", "batch_id")

INVALID_JSON = "invalid_json"
MISSING_ID = "missing_id"


def key_parts(key: Column, pattern: str = LAYOUT) -> tuple[Column, Column, Column]:
    """(entity, dt, batch_id) parsed from an object key; nulls when the key is off-layout."""
    fits = key.rlike(pattern)
    entity = F.when(fits, F.regexp_extract(key, pattern, 1))
    dt = F.when(fits, F.regexp_extract(key, pattern, 2)).try_cast("date")
    batch = F.when(fits, F.regexp_extract(key, pattern, 3))
    return entity, dt, batch


#: A character that no landed record holds.
END_MARK = "\u2404"


def _blank(line: Column) -> Column:
    return line.rlike(r"^(?U)\s*\z")


def parse_line(line: Column) -> Column:
    """A line's JSON value; null unless the line holds exactly one.

    The parser stops after the first value, so the line is put into a list before an end mark.
    """
    values = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END_MARK}"]')))
    whole = F.try_variant_get(values, "$[1]", "string") == END_MARK
    return F.when(whole, F.try_variant_get(values, "$[0]", "variant"))


def validate_lines(lines: DataFrame, pattern: str = LAYOUT) -> DataFrame:
    """Tags each non-blank line of an on-layout key with a rejection reason (null when valid).

    Input columns: object_key, line_number, line. Adds entity, path_dt,
    path_batch_id, doc (parsed JSON variant), business_id and reason.
    ``invalid_json``: not exactly one JSON object. ``missing_id``: the entity's ID
    field is absent, null, empty or not a string. Of a repeated key the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    entity, dt, batch = key_parts(F.col("object_key"), pattern)
    df = (lines.withColumn("entity", entity).withColumn("path_dt", dt)
          .withColumn("path_batch_id", batch)
          .where(F.col("entity").isNotNull() & ~_blank(F.col("line"))))
    df = df.withColumn("doc", parse_line(F.col("line")))
    is_object = F.coalesce(F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit(False))
    # variant paths must be literals, so branch per entity
    id_variant = None
    for e in ENTITIES:
        got = F.try_variant_get(F.col("doc"), f"$.{e.id_field}", "variant")
        id_variant = (F.when(F.col("entity") == e.name, got) if id_variant is None
                      else id_variant.when(F.col("entity") == e.name, got))
    id_type = F.schema_of_variant(id_variant)
    id_text = F.try_variant_get(id_variant, "$", "string")
    good_id = (id_type == "STRING") & (id_text != "")
    df = df.withColumn("business_id", F.when(is_object & good_id, id_text))
    reason = (F.when(~is_object, F.lit(INVALID_JSON))
              .when(~F.coalesce(good_id, F.lit(False)), F.lit(MISSING_ID)))
    return df.withColumn("reason", reason)


class RejectedLines(ValueError):
    """Raised by strict validation when lines are rejected or an expected file has no rows."""


def check_strict(validated: DataFrame, expected_entities=None) -> None:
    """Strict mode: fails when any line was rejected or an expected entity has no valid line.

    Only two small aggregates reach the driver: the rejection count and the
    entities with valid lines.
    """
    rejected = validated.where(F.col("reason").isNotNull()).limit(1).count()
    if rejected:
        raise RejectedLines("landing lines were rejected; see the quarantine")
    if expected_entities:
        present = {r[0] for r in validated.where(F.col("reason").isNull())
                   .select("entity").distinct().collect()}
        missing = sorted(set(expected_entities) - present)
        if missing:
            raise RejectedLines(f"no rows for expected entities: {', '.join(missing)}")


def validate_landing_lines(lines: DataFrame) -> DataFrame:
    """entity, object_key, line_number, reason for every non-blank on-layout line."""
    return validate_lines(lines).select("entity", "object_key", "line_number", "reason")


def record_hash(doc: Column) -> Column:
    """SHA-256 of the compact, key-sorted JSON form, so key order, spacing and escapes do not matter."""
    return F.sha2(F.to_json(doc), 256)


def payload_hash(payload: Column) -> Column:
    return record_hash(F.try_parse_json(payload))


def envelopes(valid: DataFrame, loaded_at: _dt.datetime | str, source_system: str = "object_storage",
              source_bucket: str = "landing", path_prefix: str | None = None) -> DataFrame:
    """Raw envelope rows for valid lines (all entities in one frame, column ``entity`` kept).

    batch_id and dt are the payload's non-empty values, else the path's. The
    load ID is the entity prefix plus the first 32 hex digits of
    sha256(entity|batch_id|business_id). A load time without a zone is UTC.
    """
    prefix = path_prefix if path_prefix is not None else f"s3://{source_bucket}/"
    p_batch = blank_to_null(F.try_variant_get(F.col("doc"), "$.batch_id", "string"))
    p_dt = blank_to_null(F.try_variant_get(F.col("doc"), "$.dt", "string")).try_cast("date")
    batch = F.coalesce(p_batch, F.col("path_batch_id"))
    dt = F.coalesce(p_dt, F.col("path_dt"))
    id_prefix = None
    for e in ENTITIES:
        id_prefix = (F.when(F.col("entity") == e.name, F.lit(e.id_prefix)) if id_prefix is None
                     else id_prefix.when(F.col("entity") == e.name, F.lit(e.id_prefix)))
    if isinstance(loaded_at, _dt.datetime) and loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=_dt.timezone.utc)
    loaded = F.lit(loaded_at)
    return valid.select(
        "entity", "object_key", "line_number", "business_id",
        F.to_json(F.col("doc")).alias("payload"),
        F.lit(source_system).alias("source_system"),
        F.lit(source_bucket).alias("source_bucket"),
        F.col("object_key").alias("source_object_key"),
        F.concat(F.lit(prefix), F.col("object_key")).alias("source_file_path"),
        dt.alias("dt"),
        batch.alias("batch_id"),
        record_hash(F.col("doc")).alias("raw_record_hash"),
        loaded.cast("timestamp").alias("loaded_at"),
    ).withColumn(
        "raw_id",
        F.concat(id_prefix, F.substring(
            F.sha2(F.concat_ws("|", F.col("entity"), F.col("batch_id"), F.col("business_id")), 256),
            1, 32)))


def new_records(incoming: DataFrame, existing: dict[str, DataFrame]) -> DataFrame:
    """Envelope rows not yet in their raw table (idempotent append).

    A row is new unless its table holds a row with the same object key and an
    equal payload (as JSON value); equal rows within one load collapse to the
    first by (key, line). Event and KYC load IDs must also be unique: a row
    whose load ID is in the table, or earlier in this load, is skipped.
    ``existing`` maps raw table name to the current raw table.

    Stored rows are found by their object key alone: neither their date nor
    the size of the load matters. Only the payloads of rows found so are hashed.
    """
    keys = incoming.select("source_object_key").distinct()
    seen = []
    ids = []
    for e in ENTITIES:
        table = existing[e.table]
        seen.append(
            table.join(keys, "source_object_key", "left_semi")
            .select(F.lit(e.name).alias("entity"), "source_object_key",
                    # never null, so no null check hashes every stored payload before the join
                    F.coalesce(payload_hash(F.col("payload")), F.lit("")).alias("raw_record_hash")))
        if e.name in ("product_events", "kyc_applications"):
            # only stored IDs that this load brings again are looked at further
            mine = incoming.where(F.col("entity") == e.name).select(F.col("raw_id").alias(e.raw_id)).distinct()
            ids.append(table.select(e.raw_id).join(mine, e.raw_id, "left_semi")
                       .select(F.lit(e.name).alias("entity"), F.col(e.raw_id).alias("raw_id")))
    seen_df = seen[0]
    for s in seen[1:]:
        seen_df = seen_df.unionByName(s)
    ids_df = ids[0].unionByName(ids[1])
    first_line = Window.partitionBy("entity", "source_object_key", "raw_record_hash").orderBy(
        "object_key", "line_number")
    df = (incoming.join(seen_df.distinct(), ["entity", "source_object_key", "raw_record_hash"],
                        "left_anti")
          .withColumn("_rn", F.row_number().over(first_line)).where("_rn = 1").drop("_rn"))
    # one pass for the load-ID rule: known IDs are flagged by a join, then the first
    # line per (entity, load ID) is kept for the two entities whose load IDs are unique
    unique_id = F.col("entity").isin("product_events", "kyc_applications")
    known = ids_df.distinct().withColumn("_known", F.lit(True))
    by_id = Window.partitionBy("entity", "raw_id").orderBy("object_key", "line_number")
    flagged = (df.join(known, ["entity", "raw_id"], "left")
               .where(~(unique_id & F.col("_known").isNotNull()))
               .withColumn("_rn", F.row_number().over(by_id)))
    return flagged.where(~unique_id | (F.col("_rn") == 1)).drop("_rn", "_known")


def conform_to_schema(records: DataFrame, target: StructType, required=(), generated=()) -> DataFrame:
    """Fills each target column by its name and casts it to the target type.

    The value is the payload's non-null field of that name, else the row's own column, else the
    load time for ``created_at`` / ``updated_at``. An empty or unfit value of a date, time, number
    or ``batch_id`` counts as null. For ``generated`` columns (load IDs) the row's
    own column comes first. ``records`` carries ``doc`` (parsed payload) and ``loaded_at``. A
    ``required`` column that ends up null fails the job rather than loading a broken row.
    """
    cols = []
    have = set(records.columns) - {"doc"}
    for f in target.fields:
        given = F.try_variant_get(F.col("doc"), f"$.{f.name}", "string")
        if f.name == "batch_id" or f.dataType != StringType():
            given = blank_to_null(given)
        candidates = [given.try_cast(f.dataType)]
        if f.name in ("created_at", "updated_at"):
            candidates.append(F.col("loaded_at").try_cast(f.dataType))
        elif f.name in have:
            candidates.insert(0 if f.name in generated else 1, F.col(f.name).try_cast(f.dataType))
        cols.append(F.coalesce(*candidates).alias(f.name))
    out = records.select(*cols)
    for name in required:
        out = out.withColumn(name, F.when(
            F.assert_true(F.col(name).isNotNull(), f"required column {name} has no value").isNull(),
            F.col(name)))
    return out


def replace_batch(raw: DataFrame, incoming: DataFrame, batch_id: str) -> DataFrame:
    """Next state of a raw table: its rows of ``batch_id`` dropped, the incoming rows (already
    in the table's columns) added as they are, repeats included."""
    kept = raw.where(~F.coalesce(F.col("batch_id") == F.lit(batch_id), F.lit(False)))
    return kept.unionByName(incoming.select(*raw.columns))


def to_raw_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """One entity's envelope rows in its raw table's columns."""
    df = records.where(F.col("entity") == entity.name).withColumn(entity.raw_id, F.col("raw_id"))
    if entity.envelope_id:
        df = df.withColumn(entity.envelope_id, F.col("business_id"))
    return df.select(*raw_columns(entity))


def landed(records: DataFrame) -> DataFrame:
    return records.select(*LANDED_COLUMNS)


def ingestion_log(lines: DataFrame, objects: DataFrame, validated: DataFrame,
                  appended: DataFrame) -> DataFrame:
    """Per on-layout landing object (empty ones included): lines read, rejected, inserted, skipped.

    status is 'failed' when a line was rejected or the file has no non-blank line.
    """
    entity, dt, batch = key_parts(F.col("object_key"))
    objs = (objects.select("object_key").distinct()
            .unionByName(lines.select("object_key").distinct()).distinct()
            .select("object_key", entity.alias("entity"), dt.alias("dt"), batch.alias("batch_id"))
            .where(F.col("entity").isNotNull()))
    counts = validated.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
    inserted = appended.groupBy(F.col("source_object_key").alias("object_key")).agg(
        F.count(F.lit(1)).alias("rows_inserted"))
    df = objs.join(counts, "object_key", "left").join(inserted, "object_key", "left")
    read = F.coalesce("rows_read", F.lit(0)).cast("bigint")
    rej = F.coalesce("rows_rejected", F.lit(0)).cast("bigint")
    ins = F.coalesce("rows_inserted", F.lit(0)).cast("bigint")
    return df.select(
        "entity", "object_key", "dt", "batch_id", read.alias("rows_read"),
        rej.alias("rows_rejected"), ins.alias("rows_inserted"),
        (read - rej - ins).alias("rows_skipped"),
        F.when((rej > 0) | (read == 0), F.lit("failed")).otherwise(F.lit("success")).alias("status"))


# ---------------------------------------------------------------- files

def placed_lines(files: DataFrame) -> DataFrame:
    """Lines read with Spark's text source, with what ``numbered_lines`` needs: (path, block, row, line).

    ``row`` grows from line to line within each stretch (``block``) of a file that a task reads.
    """
    return files.select("path", "block", F.monotonically_increasing_id().alias("row"), "line")


def numbered_lines(placed: DataFrame) -> DataFrame:
    """(path, line_number, line): the lines of every file numbered from 1.

    Large files are read by several tasks. Only the line counts of their stretches are summed up.
    """
    blocks = placed.groupBy("path", "block").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                           .alias("_shift"))
    return (placed.join(F.broadcast(starts), ["path", "block"])  # one row a stretch
            .select("path", (F.col("row") + F.col("_shift")).cast("int").alias("line_number"), "line"))


def scan_landing(spark: SparkSession, root: str, entity: str | None = None,
                 dt: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Reads landing files under ``root`` as (object_key, line_number, line).

    Large files are split among tasks. ``entity``, ``dt`` and ``batch_id`` narrow the folders read.
    """
    root = root.rstrip("/")
    glob = f"{root}/{entity or '*'}/dt={dt or '*'}/batch_id={batch_id or '*'}/*"
    files = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))
    key = F.regexp_extract(F.col("path"), r"((?:" + _ENTITY_ALT + r")/dt=[^/]+/batch_id=[^/]+/[^/]+)\z", 1)
    return numbered_lines(placed_lines(files)).select(
        key.alias("object_key"), "line_number", F.regexp_replace(F.col("line"), r"\r\z", "").alias("line"))


def write_landing(raw_rows: DataFrame, root: str, entity: str) -> None:
    """Writes payloads as JSON lines under ``<root>/<entity>/dt=D/batch_id=B/``, one file a batch."""
    (raw_rows.select(F.col("payload").alias("value"), "dt", "batch_id")
     .repartition("dt", "batch_id")
     .write.mode("append").option("maxRecordsPerFile", 0)
     .partitionBy("dt", "batch_id").text(f"{root.rstrip('/')}/{entity}"))


def landing_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """One row per file whose key starts with ``prefix``: key, size_bytes, last_modified.

    Empty files count, which Spark's own file sources leave out, so executors list the folders:
    the first two levels are named to them and each task lists what lies below its share. Names
    that start with ``_`` or ``.`` are marks of a writer, not landed files.
    """
    root = root.rstrip("/")
    top, below = (spark._jvm.org.apache.hadoop.fs.Path(root + p) for p in ("/*", "/*/*"))
    storage = top.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f for f in storage.globStatus(top) or [] if f.isFile()] + list(storage.globStatus(below) or [])
    folders = [(f.getPath().toUri().getPath(),) for f in found]

    def listed(batches):
        files, base = FileSystem.from_uri(root if "://" in root else "file://" + root.removeprefix("file:"))
        for batch in batches:
            named = files.get_file_info(list(batch["path"]))
            inside = [f for d in named if not d.is_file
                      for f in files.get_file_info(FileSelector(d.path, recursive=True))]
            rows = [f for f in named + inside if f.is_file and f.base_name[0] not in "_."]
            yield pd.DataFrame({"object_key": [f.path[len(base) + 1:] for f in rows],
                                "size_bytes": [f.size for f in rows],
                                "last_modified": pd.to_datetime([f.mtime for f in rows], utc=True)})

    keys = spark.createDataFrame(folders, "path string").repartition(max(1, len(folders) // 100))
    return (keys.mapInPandas(listed, "object_key string, size_bytes long, last_modified timestamp")
            .where(F.col("object_key").startswith(prefix)))


def latest_landing_object(objects: DataFrame) -> DataFrame:
    """Per entity, the most recently modified on-layout object (ties: greater key), with its dt and batch."""
    entity, dt, batch = key_parts(F.col("object_key"))
    df = objects.select("object_key", "size_bytes", "last_modified", entity.alias("entity"),
                        dt.alias("dt"), batch.alias("batch_id")).where(F.col("entity").isNotNull())
    w = Window.partitionBy("entity").orderBy(F.col("last_modified").desc_nulls_last(),
                                             F.col("object_key").desc())
    return (df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("entity", "object_key", "dt", "batch_id", "last_modified", "size_bytes"))


def table_footprint(objects: DataFrame) -> DataFrame:
    """Bytes per table folder and in total, from a manifest (same shape as the landing footprint)."""
    return landing_footprint(objects)


def landing_footprint(objects: DataFrame) -> DataFrame:
    """Objects, empty objects and bytes per entity (first path segment) and in total."""
    df = objects.select(F.split(F.col("object_key"), "/").getItem(0).alias("entity"), "size_bytes")
    agg = df.rollup("entity").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.grouping("entity").alias("_total"))
    return agg.select(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("entity"))
                      .alias("entity"), "objects", "empty_objects", "bytes")


def entity_of(name: str) -> Entity:
    return BY_NAME[name]
