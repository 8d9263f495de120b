"""Loading landed batches as a whole or not at all."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..session import new_work_dir
from ..sources import landing as L
from ..sources.store import publish
from ..sources.wholeloads import WholeLoads
from .warehouse import Warehouse

# Every batch brings these files; the merchants file comes only when there are new merchants.
REQUIRED_FILES = tuple(e for e in L.ENTITY_NAMES if e != "merchants")
MISSING_FILE = "missing_file"


def judge_batches(objects: DataFrame, validated: DataFrame) -> DataFrame:
    """Per landed batch: the entities whose file is missing, and how many lines are rejected."""
    entity, dt, batch = L.key_parts(F.col("object_key"))
    files = objects.select(entity.alias("entity"), dt.alias("dt"), batch.alias("batch_id")).where(
        F.col("entity").isNotNull())
    required = F.array(*[F.lit(e) for e in REQUIRED_FILES])
    landed = files.groupBy("dt", "batch_id").agg(
        F.array_except(required, F.collect_set("entity")).alias("missing"))  # six names at most
    rejected = validated.where(F.col("reason").isNotNull()).groupBy("path_dt", "path_batch_id").agg(
        F.count(F.lit(1)).alias("_rejected"))
    return (landed.join(rejected, _same_batch("dt", "batch_id"), "left")
            .select("dt", "batch_id", "missing", F.coalesce("_rejected", F.lit(0)).alias("rejected_lines"))
            .withColumn("status", F.when((F.size("missing") > 0) | (F.col("rejected_lines") > 0), "refused")
                        .otherwise("loaded")))


def _same_batch(dt: str, batch: str):
    """A date that is none, such as 2026-02-30, is null on both sides."""
    return F.col("path_dt").eqNullSafe(F.col(dt)) & (F.col("path_batch_id") == F.col(batch))


def load_batches(store: WholeLoads, lines: DataFrame, objects: DataFrame, out_dir: str,
                 loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Loads every batch that has all its files and no rejected line; returns a row for each batch.

    Lines whose file is not among ``objects`` are left out. ``out_dir`` gets the outcome (``batches``),
    the missing files and rejected lines of refused batches (``faults``) and the integrity checks of
    the loaded ones (``checks``). Rows that the store already has are not added again, so a refused
    batch can be mended and loaded later.
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    landed = lines.join(objects.select("object_key").distinct(), "object_key", "left_semi")
    validated = publish(L.validate_lines(landed).drop("doc"), f"{out_dir}/validated")
    judged = publish(judge_batches(objects, validated), f"{out_dir}/judged")

    sound = judged.where("status = 'loaded'").select("dt", "batch_id")
    accepted = validated.join(sound, _same_batch("dt", "batch_id"), "left_semi").withColumn(
        "doc", F.try_parse_json("line"))
    added = store.append(L.new_records(L.envelopes(accepted, loaded_at), store.tables()))

    _, path_dt, path_batch = L.key_parts(F.col("source_object_key"))
    counts = added.groupBy(path_dt.alias("path_dt"), path_batch.alias("path_batch_id")).agg(
        F.count(F.lit(1)).alias("_added"))
    outcome = publish(
        judged.join(counts, _same_batch("dt", "batch_id"), "left").select(
            "dt", "batch_id", F.size("missing").cast("bigint").alias("missing_files"), "rejected_lines",
            "status", F.coalesce("_added", F.lit(0)).alias("appended_rows")), f"{out_dir}/batches")

    name = F.explode("missing").alias("entity")
    missing = judged.select("dt", "batch_id", name).select(
        "dt", "batch_id", F.concat_ws("", "entity", F.lit("/dt="), "dt", F.lit("/batch_id="), "batch_id",
                                      F.lit("/"), "entity", F.lit(".jsonl")).alias("object_key"),
        F.lit(None).cast("int").alias("line_number"), F.lit(MISSING_FILE).alias("reason"))
    rejected = validated.where(F.col("reason").isNotNull()).select(
        F.col("path_dt").alias("dt"), F.col("path_batch_id").alias("batch_id"), "object_key", "line_number",
        "reason")
    publish(missing.unionByName(rejected), f"{out_dir}/faults")
    publish(Q.batch_integrity_all(store.tables()).join(sound.select("batch_id").distinct(), "batch_id",
                                                       "left_semi"), f"{out_dir}/checks")
    return outcome


def load_whole_batches(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Loads the landed batches of a folder on top of its raw tables, each as a whole or not at all.

    A run on the ``work_dir`` of an earlier one goes on from what that one loaded.
    """
    w = Warehouse(spark, root)
    work_dir = work_dir or new_work_dir(spark, "load_whole_batches")
    return load_batches(WholeLoads(spark, work_dir, dict(w.raws)), w.tables.read("landing_lines"),
                        w.tables.read("landing_objects"), new_work_dir(spark, "whole_batches_run"))
