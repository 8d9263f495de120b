"""Quality classifier by importance resampling.

Two generative models over hashed words and word pairs are counted: one from trusted target
documents, one from the raw corpus. A document's importance weight is the ratio of the two,
taken per n-gram and scaled to a fixed number of n-grams, so that long texts don't outweigh
short ones. Words that tell toxic documents from target ones lower the weight by themselves, as
they are too rare to move the mean. Adding Gumbel noise to the log weights and keeping the k largest draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.quality_rules import SEVERITY, cell_count, toxic_sample, toxic_words
from ledgerflow.llm.texts import SPACES, WordStream, bytes_and_offsets, in_small_batches, mix, slices
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SLICE_BYTES = 1 << 20


def _cells(column: pa.Array, n_cells: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of texts: first and last text, the cells of all n-grams, their texts, and the
    hashes of the single words, which are the first n-grams."""
    data, offsets = bytes_and_offsets(column)
    for first, last in slices(offsets, SLICE_BYTES):
        part = offsets[first:last + 1]
        stream = WordStream(data[part[0]:part[-1]], part - part[0], SPACES, 1)
        words, after = stream.hashes[stream.places], stream.hashes[stream.places + 1]
        text = np.repeat(np.arange(last - first), stream.counts)
        grams = np.concatenate([mix(words + np.uint64(1)), mix(words * np.uint64(3) + after)])
        yield first, last, (grams % np.uint64(n_cells)).astype(np.int64), np.concatenate([text, text]), words


def cell_weights(docs: DataFrame, key: str, text: str, trusted: DataFrame, prior: float) -> np.ndarray:
    """For every cell the log ratio of its share in trusted documents to its share in all.

    The number of cells follows the size of the corpus.
    """
    n_cells = cell_count(docs, text)
    known = np.array([r[0] for r in trusted.collect()], dtype=object)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, good = np.zeros((2, n_cells), np.int64), set(known.tolist())
        for batch in batches:
            mine = np.fromiter((k in good for k in batch.column(0).to_pylist()), bool, len(batch))
            for first, last, cells, of, _ in _cells(batch.column(1), n_cells):
                counts[0] += np.bincount(cells, minlength=n_cells)
                counts[1] += np.bincount(cells[mine[first:last][of]], minlength=n_cells)
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])],
                                         names=["cell", "raw", "good"])

    found = (docs.select(docs[f"`{key}`"], docs[f"`{text}`"].cast("string"))
             .mapInArrow(run, "cell long, raw long, good long")
             .groupBy("cell").agg(F.sum("raw"), F.sum("good")).toArrow())  # one row a cell at most
    raw, good = np.zeros((2, n_cells))
    cells = found.column(0).to_numpy()
    raw[cells], good[cells] = found.column(1).to_numpy(), found.column(2).to_numpy()
    return np.log((good + prior) / (raw * (good.sum() / max(raw.sum(), 1)) + prior))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest value of a numeric column, by counts over ever finer intervals."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        step = (high - low) / 1024
        slot = F.least(F.floor((F.col(name) - low) / step), F.lit(1023)) if step > 0 else F.lit(0)
        rows = (values.where(F.col(name).between(low, high)).groupBy(slot.alias("slot"))
                .agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
                .orderBy(F.desc("slot")).collect())
        for row in rows:
            if above + row.n >= k:
                break
            above += row.n
        low, high = row.low, row.high
        if above + 1 == k:
            return high
    return low


def resample(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
             carried: list[str] | None = None, cut: float = -0.1, scale: float = 100.0,
             prior: float = 10.0, seed: int = 7, toxic: DataFrame | None = None) -> DataFrame:
    """Every row with its log importance weight, its noisy key and whether it is drawn.

    ``trusted`` holds a bounded number of target keys, ``toxic`` one of toxic examples. As many rows are drawn as have a mean
    log ratio per n-gram of ``cut`` or more; rows that tie with the last one are drawn too.
    Noise depends on key and text alone, so a repeated run draws the same rows. Columns: ``row``
    (a struct of the ``carried`` columns, all by default), ``log_weight``, ``noisy``, ``kept``.
    Null and empty texts weigh 0, as raw as target. An empty table gives no rows.
    """
    in_small_batches(docs.sparkSession)
    weights = cell_weights(docs, key, text, trusted.select(key), prior)
    telling, severity = np.zeros(1, np.uint64), np.zeros(1)
    if toxic is not None:
        texts = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].cast("string").alias("text"))
        as_key = lambda keys: keys.select(F.col(key).alias("key"))
        rows = toxic_words(texts, as_key(trusted), as_key(toxic)).collect()  # bounded by the samples
        hashes = WordStream(*bytes_and_offsets(pa.array([r.word for r in rows], pa.string())), SPACES, 0).hashes
        order = np.argsort(hashes)
        telling = np.append(telling, hashes[order])
        severity = np.append(severity, np.array([r.weight for r in rows])[order])
    carried = docs.columns if carried is None else carried
    inside = text in carried and docs.schema[text].dataType == T.StringType()
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in carried]).alias("row"),
                         F.lit(None).cast("string").alias("text") if inside  # it travels once
                         else docs[f"`{text}`"].cast("string").alias("text"),
                         F.xxhash64(docs[f"`{key}`"], docs[f"`{text}`"], F.lit(seed)).alias("noise"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = np.zeros(len(batch))
            texts = batch.column(0).field(carried.index(text)) if inside else batch.column(1)
            for first, last, cells, of, words in _cells(texts, len(weights)):
                total = np.bincount(of, weights[cells], minlength=last - first)
                # twenty neutral n-grams keep a few rare words from deciding a short text
                means[first:last] = total / (np.bincount(of, minlength=last - first) + 20)
                at = np.searchsorted(telling, words, side="right") - 1
                hit = np.flatnonzero(telling[at] == words)
                insults = np.bincount(of[hit], severity[at[hit]], minlength=last - first)
                counts = np.bincount(of[:len(words)], minlength=last - first)
                means[first:last] -= SEVERITY * insults / (counts + 20)
            even = (mix(batch.column(2).to_numpy().view(np.uint64)) >> np.uint64(11)).astype(float)
            noise = -np.log(-np.log((even + 0.5) / 2.0**53))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scale * means), pa.array(scale * means + noise)],
                names=["row", "log_weight", "noisy"])

    schema = T.StructType([source.schema["row"]]).add("log_weight", "double").add("noisy", "double")
    scored = publish(source.mapInArrow(run, schema), new_work_dir(docs.sparkSession, "importance"))
    k = scored.where(F.col("log_weight") >= scale * cut).count()
    least = kth_largest(scored.select("noisy"), k) if k else float("inf")
    return scored.withColumn("kept", F.col("noisy") >= least)


def target_sample(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Keys of documents labelled good and not toxic: at most ``most``, chosen by hash."""
    return (labels.where("quality = 1 and toxic = 0").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights and the drawn sample of the ``documents`` table."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    drawn = resample(spark.read.parquet(f"{folder}/documents.parquet"), target_sample(labels),
                     carried=["doc_id"], toxic=toxic_sample(labels))
    return drawn.select("row.doc_id", "log_weight", F.col("noisy").alias("gumbel_key"), "kept")
