"""Toxicity: a convolutional text classifier in numpy.

A word's vector is the sum of hashed embeddings of the word and of its beginnings, so words that were
never seen still say something. Filters of several widths slide over the words; each one's largest
response is taken in every region of some words. Their mean over the text and their overall maximum
decide. So one rare word in a long text weighs less than many in a short one, and texts of any length
are read whole. Each language has a threshold of its own; scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import (bytes_and_offsets, in_small_batches, mix, prefix_sums, run_hashes, slices,
                                  word_bounds)

SLICE_BYTES = 1 << 19
CELLS = 1 << 17
REGION_WORDS = 50
BEGINNINGS = (4, 5, 6, 7)
WIDTHS = (1, 2, 3)
#: Weights are summed up as whole numbers of this size, so the order of the sum doesn't show.
UNIT = 1e-5

#: Everything but letters parts words; bytes of other scripts and accented letters belong to them.
APART = np.ones(256, bool)
APART[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Frequent short words that tell the language of a text.
FUNCTION_WORDS = {
    "en": "the of and to is in that it was for with as on are this be at by",
    "de": "der die das und ist nicht mit ein den von zu sich auf für dem des eine",
    "fr": "le les des et est une que dans qui pour pas sur du au avec il ce",
    "es": "el los las y es una que por con para del se no su al lo como",
}


def _piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word and for each of its beginnings, as rows."""
    sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
    stops = [ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS)]
    return np.stack([mix(run_hashes(sums, starts, stop) + np.uint64(i)) for i, stop in enumerate(stops)])


def _language_words() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the function words in ascending order, and the number of each one's language."""
    words = [(w, i) for i, line in enumerate(FUNCTION_WORDS.values()) for w in line.split()]
    data, offsets = bytes_and_offsets(pa.array([w for w, _ in words]))
    hashes = _piece_hashes(data, offsets[:-1], offsets[1:])[0]
    order = np.argsort(hashes)
    return hashes[order], np.array([i for _, i in words])[order]


@dataclass
class _Words:
    """Some words in a row: their cells in the embedding table, their texts, and their regions."""
    pieces: np.ndarray    # one row for the words, one for each beginning
    text: np.ndarray      # text of every word
    starts: np.ndarray    # first word of every region; a region lies in one text
    language: np.ndarray  # language that a word tells, -1 if none


def _words(column: pa.Array | pa.ChunkedArray) -> Iterator[_Words]:
    """All words of a text column, some hundred kilobytes at a time; a longer text comes in parts."""
    data, offsets = bytes_and_offsets(pc.utf8_lower(column.cast(pa.string())))
    inner = [np.arange(a, b, SLICE_BYTES)[1:] for a, b in zip(offsets[:-1], offsets[1:], strict=True)
             if b - a > SLICE_BYTES]
    bounds = np.sort(np.concatenate([offsets, *inner]))
    text_of = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    known, tongue = _language_words()
    for first, last in slices(bounds, SLICE_BYTES):
        edges = bounds[first:last + 1] - bounds[first]
        # a space ends the last word of every part
        part = np.insert(data[bounds[first]:bounds[last]], edges[1:], 0x20)
        starts, ends = word_bounds(part, APART)
        if not len(starts):
            continue
        at = np.searchsorted(edges + np.arange(len(edges)), starts, side="right") - 1
        new = np.flatnonzero(np.diff(at, prepend=-1))
        place = np.arange(len(at)) - np.repeat(new, np.diff(new, append=len(at)))
        hashes = _piece_hashes(part, starts, ends)
        near = np.minimum(np.searchsorted(known, hashes[0]), len(known) - 1)
        yield _Words((hashes % np.uint64(CELLS)).astype(np.int32), text_of[first:last][at],
                     np.flatnonzero(place % REGION_WORDS == 0), np.where(known[near] == hashes[0], tongue[near], -1))


@dataclass
class Classifier:
    """Weights of the network. ``filters[w]`` has one matrix for each of w words in a row."""
    table: np.ndarray
    filters: dict[int, np.ndarray]
    mean: np.ndarray
    most: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """The words' vectors, and every filter's response where its window starts."""
        vectors = self.table[words.pieces].sum(axis=0)
        columns = []
        for width, weights in self.filters.items():
            total = vectors @ weights[0]
            for j in range(1, width):
                same = words.text[j:] == words.text[:-j]
                total[:-j] += np.where(same[:, None], vectors[j:] @ weights[j], 0)
            columns.append(total)
        return vectors, np.maximum(np.concatenate(columns, axis=1), 0)

    def logits(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The uncalibrated log odds of every text and the number of its language, the last if unknown."""
        size, tongues = len(self.mean), len(FUNCTION_WORDS)
        total, most = np.zeros((2, len(column), size))
        regions, told = np.zeros(len(column)), np.zeros((len(column), tongues + 1))
        told[:, tongues] = 0.5
        for words in _words(column):
            peaks = np.maximum.reduceat(self.responses(words)[1], words.starts)
            owner = words.text[words.starts]
            np.add.at(total, owner, peaks)
            np.maximum.at(most, owner, peaks)
            np.add.at(regions, owner, 1)
            telling = words.language >= 0
            np.add.at(told, (words.text[telling], words.language[telling]), 1)
        means = total / np.maximum(regions, 1)[:, None]
        return means @ self.mean + most @ self.most + self.bias, told.argmax(axis=1)

    def scores(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scores from 0 to 1; each language's threshold lies at 0.5."""
        logits, language = self.logits(column)
        return 1 / (1 + np.exp(np.clip(self.thresholds[language] - logits, -30, 30)))


class _Steps:
    """Adagrad: the more a weight has moved, the smaller its steps."""

    def __init__(self, rate: float):
        self.rate, self.moved = rate, {}

    def take(self, name: str, weights: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        if name not in self.moved:
            self.moved[name] = np.full_like(weights, 1e-6)
        moved = self.moved[name]
        moved[rows] += slope**2
        weights[rows] -= self.rate * slope / np.sqrt(moved[rows])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, end), one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _first_table(pieces: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """Small random embeddings; the first number tells how much more often toxic texts hold the cell."""
    table = chance.normal(0, 0.05, (CELLS, size)).astype(np.float32)
    bad, good = np.zeros((2, CELLS), np.int64)
    for row in pieces:
        held = np.unique(text * CELLS + row)  # each text counts a cell once
        for counts, mine in ((bad, toxic[held // CELLS]), (good, ~toxic[held // CELLS])):
            counts += np.bincount(held[mine] % CELLS, minlength=CELLS)
    odds = np.log((bad + 0.2) / (toxic.sum() + 1)) - np.log((good + 0.2) / ((~toxic).sum() + 1))
    table[:, 0] = 0.3 * odds * (bad + good) / (bad + good + 5)  # rare cells say little
    return table


def fit(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray, size: int = 8, filters: int = 8, rounds: int = 4,
        rate: float = 0.03, decay: float = 1e-4, batch: int = 32, seed: int = 7) -> Classifier:
    """A classifier fitted on whole texts; a quarter of them only sets the thresholds.

    Without both toxic and other texts every score is 0.
    """
    chance = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    n_filters = filters * len(WIDTHS)
    model = Classifier(np.zeros((CELLS, size), np.float32),
                       {w: chance.normal(0, 0.3, (w, size, filters)).astype(np.float32) for w in WIDTHS},
                       np.zeros(n_filters), np.zeros(n_filters), np.array([-30.0]))
    parts = list(_words(texts))
    if toxic.all() or not toxic.any() or not parts:
        return model
    pieces = np.concatenate([p.pieces for p in parts], axis=1)
    text = np.concatenate([p.text for p in parts])
    bounds = np.searchsorted(text, np.arange(len(toxic) + 1))
    fitted = chance.permutation(len(toxic)) % 4 > 0
    use = fitted[text]
    model.table = _first_table(pieces[:, use], text[use], toxic, size, chance)
    model.filters[1][0, :, 0] = np.eye(size)[0]
    model.mean[0], model.bias[0] = 1.0, -2.0
    steps = _Steps(rate)
    weigh = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for _ in range(rounds):
        order = chance.permutation(np.flatnonzero(fitted & (np.diff(bounds) > 0)))
        for some in (order[i:i + batch] for i in range(0, len(order), batch)):
            sizes = bounds[some + 1] - bounds[some]
            at = _ranges(bounds[some], bounds[some + 1])
            of = np.repeat(np.arange(len(some)), sizes)
            place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            words = _Words(pieces[:, at], of, np.flatnonzero(place % REGION_WORDS == 0), of)
            _learn(model, words, toxic[some], weigh[some], decay, steps)
    model.thresholds = _thresholds(model, texts, toxic, fitted)
    return model


def _learn(model: Classifier, words: _Words, toxic: np.ndarray, weigh: np.ndarray, decay: float, steps: _Steps) -> None:
    """One step down the weighted log loss of one batch of texts."""
    vectors, out = model.responses(words)
    peaks = np.maximum.reduceat(out, words.starts)
    owner = words.text[words.starts]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    regions = np.diff(first, append=len(owner))[:, None]
    means, most = np.add.reduceat(peaks, first) / regions, np.maximum.reduceat(peaks, first)
    guess = 1 / (1 + np.exp(-np.clip(means @ model.mean + most @ model.most + model.bias, -30, 30)))
    error = (guess - toxic) * weigh / len(toxic)
    # the slope of every region's peak, passed back to where the peak was reached
    slope = (error[:, None] * model.mean / regions)[owner] \
        + np.where(peaks == most[owner], error[owner][:, None] * model.most, 0)
    region_of = np.repeat(np.arange(len(owner)), np.diff(words.starts, append=len(out)))
    at, filter_of = np.nonzero((out == peaks[region_of]) & (out > 0))
    back = np.zeros_like(out)
    back[at, filter_of] = slope[region_of[at], filter_of]
    inward, column = np.zeros_like(vectors), 0
    for width, weights in model.filters.items():
        mine, slopes = back[:, column:column + weights.shape[2]], decay * weights
        column += weights.shape[2]
        for j in range(width):
            near = mine[:len(mine) - j] * (words.text[j:] == words.text[:len(mine) - j])[:, None]
            slopes[j] += vectors[j:].T @ near
            inward[j:] += near @ weights[j].T
        steps.take(str(width), weights, slopes)
    hit = np.flatnonzero(inward.any(axis=1))
    cells, which = np.unique(words.pieces[:, hit], return_inverse=True)
    slopes = np.stack([np.bincount(which.ravel(), np.tile(column, len(words.pieces)), len(cells))
                       for column in inward[hit].T], axis=1)
    steps.take("table", model.table, slopes, cells)
    steps.take("mean", model.mean, means.T @ error + decay * model.mean)
    steps.take("most", model.most, most.T @ error + decay * model.most)
    steps.take("bias", model.bias, error.sum(keepdims=True))


def _thresholds(model: Classifier, texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray, fitted: np.ndarray,
                prior: float = 4.0) -> np.ndarray:
    """For every language the cut with the fewest errors on texts outside the fit.

    All languages together count as ``prior`` further texts of each, so a language with few
    examples stays near the common threshold.
    """
    logits, language = model.logits(texts)
    logits, language, toxic = logits[~fitted], language[~fitted], toxic[~fitted]
    order = np.sort(logits)
    cuts = np.concatenate([order[:1] - 1, (order[1:] + order[:-1]) / 2, order[-1:] + 1])
    wrong = (logits[:, None] >= cuts) != toxic[:, None]
    shared = wrong.mean(axis=0) * prior
    costs = [wrong[language == i].sum(axis=0) + shared for i in range(len(FUNCTION_WORDS) + 1)]
    # of equally good cuts the middle one
    return np.array([np.median(cuts[np.isclose(c, c.min())]) for c in costs])


def _weights(model: Classifier) -> list[np.ndarray]:
    """All weights but the embedding table."""
    return [*model.filters.values(), model.mean, model.most, model.bias, model.thresholds]


def _from_part(rows: pa.Table) -> pa.Table:
    """Weights learnt from one part of the texts: the embeddings of its cells, and the others in rows of that size.

    A part without both toxic and other texts has nothing to tell.
    """
    rows = rows.sort_by([("order", "ascending"), ("text", "ascending"), ("label", "ascending")])
    toxic = rows["label"].to_numpy() == 1
    held = [np.unique(w.pieces) for w in _words(rows["text"])]
    if toxic.all() or not toxic.any() or not held:
        return pa.table({"place": pa.array([], pa.int32()), "weights": pa.array([], pa.list_(pa.int64()))})
    model = fit(rows["text"], toxic)
    cells, size = np.unique(np.concatenate(held)), model.table.shape[1]
    rest = np.concatenate([w.ravel() for w in _weights(model)])
    rest = np.pad(rest, (0, -len(rest) % size)).reshape(-1, size)
    values = np.rint(np.concatenate([model.table[cells], rest]) / UNIT).astype(np.int64)
    return pa.table({"place": np.concatenate([cells, CELLS + np.arange(len(rest))]).astype(np.int32),
                     "weights": pa.ListArray.from_arrays(np.arange(0, values.size + 1, size, np.int32), values.ravel())})


def fit_on_all(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
               part_bytes: int = 12 << 20) -> Classifier:
    """A classifier fitted on every labelled text, whole.

    The texts are dealt into parts of about ``part_bytes`` by a hash of their ids. Each part is
    fitted by a task, from the same start, and the weights are averaged; a word's embedding is
    averaged over the parts that hold it. So what reaches the driver has the size of one
    classifier. Null labels, ids and texts are left out.
    """
    known = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .where("key is not null and label in (0, 1)").distinct())
    texts = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].cast("string").alias("text")).where(
        "text is not null")
    size = (texts.select("key", F.octet_length("text").alias("size")).join(known, "key")
            .agg(F.sum("size")).first()[0] or 0)
    order = F.xxhash64("key")
    learnt = (texts.join(known.hint("merge"), "key")  # labels grow with the texts
              .select("text", "label", order.alias("order"), F.pmod(order, F.lit(size // part_bytes + 1)).alias("part"))
              .groupBy("part").applyInArrow(_from_part, "place int, weights array<long>"))
    model = fit(pa.array([], pa.string()), np.zeros(0, bool))  # for its shapes
    width = model.table.shape[1]
    sums = learnt.groupBy("place").agg(F.count(F.lit(1)).alias("parts"), *[
        F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(width)])
    found = sums.orderBy("place").toArrow()
    if not len(found):
        return model
    place = found["place"].to_numpy()
    values = np.stack([found[f"w{i}"].to_numpy() for i in range(width)], axis=1)
    values = values * UNIT / found["parts"].to_numpy()[:, None]
    model.table[place[place < CELLS]] = values[place < CELLS]
    rest, at = values[place >= CELLS].ravel(), 0
    for weights in _weights(model):
        weights[...] = rest[at:at + weights.size].reshape(weights.shape)
        at += weights.size
    return model


def toxicity(docs: DataFrame, classifier: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key, ``score`` from 0 to 1, and ``predicted``: 1 where the score is 0.5 or more.

    Null and empty texts have no words and get the score of a text without any response. Repeated
    rows are scored alike.
    """
    in_small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = classifier.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[key, "score", "predicted"])

    return docs.select(docs[f"`{key}`"], docs[f"`{text}`"].cast("string")).mapInArrow(
        run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, predicted int")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table, learnt from four fifths of ``labels``; the rest are held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = toxicity(docs, fit_on_all(docs, labels.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
