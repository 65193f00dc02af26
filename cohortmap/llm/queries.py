"""The corpus operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmap.llm import (contamination, license_scan, main_text, near_copies, nearest, packing, sharding, token_count,
                           toxicity, url_filter, whitening)
from cohortmap.llm.common import saved

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of their number, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies.find_near_copies(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.filter_urls(table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_count.count_tokens(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, unchanged or with few edits."""
    return contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.search_nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 8 shards of nearly equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """First whitened components of every vector, in steps of 1/256; repeated vectors count once when they are learned.

    ``deviation`` is the squared distance from the mean, times the squared number of learned vectors, exactly.
    Vectors that are NULL, hold NULL or non-finite entries, or are of another length than most take no part.
    """
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = saved(table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector")), "whitening-vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (length["size"] if length else 0))
    fit = saved(rows.select("vector").distinct(), "whitening-fit")
    model = whitening.learn_whitening(fit, components=components)
    error = whitening.identity_error(fit, model)
    offsets = F.zip_with("vector", F.lit(model.sums).cast("array<bigint>"), lambda x, s: x * F.lit(model.n).cast("long") - s)
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda total, d: total + d * d)
    shares = F.lit([float(v) / model.total for v in model.variances]).cast("array<double>")
    return (whitening.whiten(rows.withColumn("deviation", deviation), model)
            .select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
