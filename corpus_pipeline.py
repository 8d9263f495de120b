"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept. All but the last return documents
with their usual columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, packing, quality_classifier, simhash, suffix_dedup
from ledgerflow.session import new_work_dir
from ledgerflow.sources.store import publish


#: Columns that a stage adds for its own use; documents can't have columns of these names.
ROW, CUTS = "document_row", "document_cuts"

#: Repeated passages of more words than this are cut; the bytes are fewer than such a passage has.
MORE_THAN_WORDS, LEAST_BYTES = 50, 250


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a name for every row, as ids may be missing or repeated.

    It is the row's place in the stored files; documents that aren't a stored table become one.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = publish(docs, new_work_dir(docs.sparkSession, "numbered"))
    file = F.hex(F.xxhash64("_metadata.file_path"))
    return docs.withColumn(ROW, F.concat_ws(":", file, F.col("_metadata.row_index")))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by their importance for the trusted target, toxic ones weighed down."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    drawn = quality_classifier.resample(docs, quality_classifier.target_sample(labels),
                                        toxic=quality_classifier.toxic_sample(labels))
    return drawn.where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, missing ids last."""
    rows = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW).alias("order")
    firsts = simhash.near_duplicates(rows.select(order, "text"), key="order").where("order = component_id")
    return rows.join(firsts.select(f"order.{ROW}"), ROW, "left_semi").select(docs.columns)


def _without(text: Column, cuts: Column) -> Column:
    """The text without some byte ranges; a character that a range ends in goes whole."""
    data = text.cast("binary")
    edge = lambda i, name, other: F.coalesce(F.get(cuts, i)[name].cast("int"), other)
    pieces = F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda i: F.substring(
        data, edge(i - 1, "end", F.lit(0)) + 1, edge(i, "start", F.octet_length(data)) - edge(i - 1, "end", F.lit(0))))
    whole = F.aggregate(pieces, F.lit(b""), lambda all_, piece: F.concat(all_, piece))
    return F.translate(F.make_valid_utf8(whole.cast("string")), "\ufffd", "")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; of passages of over 50 words that stand more than once, one copy stays.

    Repeated strings of ``LEAST_BYTES`` and more are sought, as 50 words may be that short. A
    document without any text left stays as an empty one; null texts stay null.
    """
    rows = _numbered(docs)
    work = new_work_dir(spark, "passages")
    passages = publish(
        suffix_dedup.repeated_passages(rows, key=ROW, least=LEAST_BYTES, more_than_words=MORE_THAN_WORDS)
        .withColumnRenamed("key", ROW), f"{work}/passages")
    firsts = passages.groupBy("mark").agg(F.min(F.struct(ROW, "start")).alias("first")).select("first.*")
    cuts = publish(passages.join(firsts, [ROW, "start"], "left_anti").groupBy(ROW)
                   .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(CUTS)), f"{work}/cuts")
    text = F.when(F.col(CUTS).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(CUTS)))
    return (rows.join(cuts, ROW, "left").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs)
    found = decontamination.contamination(rows, items, key=ROW).where(F.size("spans") > 0)
    return rows.join(found.select(F.col("key").alias(ROW)), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences that hold all remaining documents."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each from its stored predecessor."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = publish(stage(spark, docs, folder), f"{work}/{number}")
    return docs
