"""Quality rules: plain text counts, then a likelihood ratio against trusted text.

Words and word pairs are hashed to cells, whose number grows with the corpus. Two multinomials over the cells are
counted: one from trusted documents, one from the whole corpus. A document's score is the mean
log ratio of its n-grams under the two, so length does not matter, and one threshold decides
every document in the same way. Insults are too rare to move that mean: words that tell toxic
documents from trusted ones are counted by themselves and weigh more. All of it is DataFrame work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish

SYMBOLS = "[#*$%&|<>]"
#: Cells that even the smallest corpus gets.
LEAST_CELLS = 1 << 16
#: How much more the telling words of toxic documents weigh than other n-grams.
SEVERITY = 5.0


def cell_count(texts: DataFrame, text: str = "text") -> int:
    """How many cells the n-grams of a corpus share: its bytes' square root more than the least.

    A new n-gram gets ever rarer as a corpus grows, so the square root keeps up with them, and the
    array of all weights still fits every task: ten million cells for 100 TB.
    """
    size = texts.agg(F.sum(F.octet_length(texts[f"`{text}`"].cast("string")).cast("long"))).first()[0]
    return LEAST_CELLS + math.isqrt(size or 0)


def words_of(text: Column) -> Column:
    """Words parted by ASCII white space, unchanged."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def with_counts(texts: DataFrame) -> DataFrame:
    """Adds the plain counts to rows with the columns ``text`` (not null) and ``words``."""
    bits = F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int")  # a place in the text takes so many
    hash_of = lambda x: F.call_function("shiftright", x, F.col("bits"))
    # the windows of three words as hash and place in one number: sorted, equal ones are neighbours
    windows = F.sort_array(F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
                                     F.col("bits")).bitwiseOR(i)))
    alike = F.filter("windows", lambda w, k: (hash_of(w) == hash_of(F.get("windows", k + 1)))
                     | (hash_of(w) == hash_of(F.get("windows", k - 1))))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    # in long texts other windows may share what is left of a hash, so the words themselves decide
    at = lambda w, i: F.get("words", (w.bitwiseAND(place) + i).cast("int"))
    spelled = F.sort_array(F.transform(alike, lambda w: F.struct(
        F.concat_ws(" ", at(w, 0), at(w, 1), at(w, 2)).alias("words"), w.bitwiseAND(place).alias("place"))))
    same = lambda x, k: F.coalesce(x["words"] == F.get("spelled", k)["words"], F.lit(False))
    repeated = F.filter("spelled", lambda x, k: same(x, k + 1) | same(x, k - 1))
    # words covered: each window adds what lies before the next one, three at most
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(
        F.lit(3).cast("long"), F.get("places", k + 1) - p)), F.lit(0).cast("long"), lambda n, x: n + x)
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (texts.withColumns({
        "bits": bits, "n_words": F.size("words").cast("long"),
        "word_chars": F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"), "lines": lines})
        .withColumn("windows", windows)
        .withColumn("spelled", spelled)
        .withColumns({"n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                      "places": F.sort_array(F.transform(repeated, lambda x: x["place"]))})
        .withColumn("n_repeat_words", covered)
        .drop("bits", "lines", "windows", "spelled", "places"))


def cells_of(words: str, n_cells: int) -> Column:
    """The cells of all words and of all pairs of neighbours; the last word pairs with the end."""
    cell = lambda *x: F.pmod(F.xxhash64(*x), F.lit(n_cells)).cast("int")
    return F.concat(F.transform(words, lambda w: cell(w)),
                    F.transform(words, lambda w, i: cell(w, F.coalesce(F.get(words, i + 1), F.lit("")))))


def cell_weights(texts: DataFrame, trusted: DataFrame, prior: float, n_cells: int) -> DataFrame:
    """One row with an array: the log ratio of trusted to raw frequency for every cell.

    ``texts`` has key and words; ``trusted`` holds keys, few enough to send to every task.
    """
    marked = texts.join(F.broadcast(trusted.select("key").distinct().withColumn("good", F.lit(1))),
                        "key", "left")
    counts = publish(marked.select("good", F.explode(cells_of("words", n_cells)).alias("cell"))
                     .groupBy("cell").agg(F.count("*").alias("raw"), F.count("good").alias("good")),
                     new_work_dir(texts.sparkSession, "cell-counts"))
    total = counts.agg(F.sum("raw").alias("raws"), F.sum("good").alias("goods"))
    share = F.coalesce(total.select(F.col("goods") / F.col("raws")).scalar(), F.lit(0.0))
    weight = F.log((F.col("good") + prior) / (F.col("raw") * share + prior))
    cells = texts.sparkSession.range(n_cells).select(F.col("id").cast("int").alias("cell"))
    return (cells.join(counts, "cell", "left")
            .select("cell", F.coalesce(weight, F.lit(0.0)).cast("float").alias("weight"))
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("cell", "weight"))),
                             lambda x: x["weight"]).alias("weights")))


def toxic_words(texts: DataFrame, trusted: DataFrame, toxic: DataFrame, least: float = 2.5,
                prior: float = 2.0) -> DataFrame:
    """Words (``word``, ``weight``) that stand in far more toxic documents than in trusted ones.

    The weight is the log ratio of the two shares of documents, ``least`` or more. ``texts`` has
    key and text; the other two hold keys, few enough to send to every task. Equal texts count once.
    """
    known = (trusted.select("key", F.lit(0).alias("toxic"))
             .unionByName(toxic.select("key", F.lit(1).alias("toxic"))).distinct())
    found = publish(texts.join(F.broadcast(known), "key").select("toxic", "text").distinct(),
                    new_work_dir(texts.sparkSession, "labelled-texts"))
    total = found.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = (total.select(F.col(c).cast("double")).scalar() for c in ("bad", "good"))
    share = lambda n, of: F.try_divide(n, of) + prior / (bad + good)
    return (found.select("toxic", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
            .groupBy("word").agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_good"))
            .select("word", F.log(share(F.col("in_bad"), bad) / share(F.col("in_good"), good)).alias("weight"))
            .where(F.col("weight") >= least))


def _by_cell(words: DataFrame, n_cells: int) -> DataFrame:
    """One row with an array that holds for every cell its words with their weights, or null."""
    cell = F.pmod(F.xxhash64("word"), F.lit(n_cells)).cast("int")
    lists = words.groupBy(cell.alias("cell")).agg(F.collect_list(F.struct("word", "weight")).alias("words"))
    return (words.sparkSession.range(n_cells).select(F.col("id").cast("int").alias("cell"))
            .join(lists, "cell", "left")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("cell", "words"))),
                             lambda x: F.map_from_entries(x["words"])).alias("words")))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
          threshold: float = -0.12, prior: float = 10.0, least_words: int = 50,
          most_repeated: int = 50, toxic: DataFrame | None = None) -> DataFrame:
    """Every row with its counts, its score and whether it is kept.

    A row fails the base rules with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated windows of three. Of the others those are
    kept whose score is ``threshold`` or more. ``trusted`` has a column named like ``key``; its
    bounded number of keys is sent to every task, and so are those of ``toxic``, examples whose
    telling words lower the score. Null and empty texts have no words and fail.
    Without trusted documents every score is 0. Repeated rows are judged alike.
    """
    texts = docs.select(docs[f"`{key}`"].alias("key"),
                        F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("words", words_of(F.col("text")))
    n_cells = cell_count(docs, text)
    weights = cell_weights(texts.select("key", "words"), trusted.select(F.col(key).alias("key")), prior, n_cells)
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    score = F.aggregate("cells", F.lit(0.0), lambda s, c: s + F.get("weights", c)) \
        / F.greatest(F.size("cells"), F.lit(1))
    known = {"cells": cells_of("words", n_cells), "weights": weights.scalar()}
    if toxic is not None:
        telling = toxic_words(texts, trusted.select(F.col(key).alias("key")), toxic.select(F.col(key).alias("key")))
        known["toxic"] = _by_cell(publish(telling, new_work_dir(docs.sparkSession, "toxic-words")), n_cells).scalar()
        # the first cells are those of the single words
        found = F.transform("words", lambda w, i: F.element_at(F.get("toxic", F.get("cells", i)), w))
        score -= SEVERITY * F.aggregate(found, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))) \
            / (F.size("words") + 20)
    judged = (with_counts(texts).withColumns(known)
              .withColumns({"score": score, "base_failed": failed})
              .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept"), "score"))
    # stored, as a later filter on a verdict would otherwise be pushed into the counts and repeat them
    return publish(judged, new_work_dir(docs.sparkSession, "judged"))


def trusted_sample(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Keys of documents labelled good and not toxic: at most ``most``, chosen by hash."""
    return (labels.where("quality = 1 and toxic = 0").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def toxic_sample(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Keys of documents labelled toxic: at most ``most``, chosen by hash."""
    return (labels.where("toxic = 1").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table, with ``labels`` as trusted and toxic examples."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), trusted_sample(labels),
                 toxic=toxic_sample(labels))
