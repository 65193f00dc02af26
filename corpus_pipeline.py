"""From raw documents to packed training sequences, in four stages.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

The folder holds ``documents``, ``labels`` and ``benchmark``. Each stage's
result is written to the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmap.llm import contamination, near_copies, packing, toxicity
from cohortmap.llm.common import saved
from cohortmap.llm.queries import TOXIC_FROM, is_held_out, table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` saved with a ``row_number`` of their own, since a doc_id can be NULL or stand on several rows."""
    return saved(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")


def drop_rows(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows in ``numbers``, which are saved first so that Spark knows their size."""
    dropped = saved(numbers.toDF("dropped").distinct(), "dropped-documents")
    return docs.join(dropped, docs["row_number"] == dropped["dropped"], "left_anti").drop("row_number")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~is_held_out(labels["doc_id"])))
    return toxicity.drop_toxic(docs, model, threshold=TOXIC_FROM)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each class of near copies.

    Rows with the same doc_id and text are one document, also where the text
    has no words. A document without doc_id is known by its text alone and
    gives way to copies that have one.
    """
    docs = numbered(docs.withColumn("text_hash", F.md5("text")))
    classes = near_copies.find_near_copies(docs, doc_id="row_number").withColumnRenamed("doc_id", "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")).alias("first")
    kept = (docs.select("row_number", "doc_id", "text_hash").join(classes, "row_number")
            .groupBy("doc_id", "text_hash").agg(F.min("row_number").alias("row_number"), F.min("class_id").alias("class_id"))
            .groupBy("class_id").agg(first).select("first.row_number"))
    return drop_rows(docs.drop("text_hash"), docs.select("row_number").join(kept, "row_number", "left_anti"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, apart from items too short to tell a benchmark passage from other text."""
    docs = numbered(docs)
    found = contamination.find_contamination(docs, table(spark, folder, "benchmark"), doc_id="row_number")
    return drop_rows(docs, found.where("NOT short").select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token sequences of nearly full length."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
