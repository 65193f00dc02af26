"""Tables that only grow, bucketed by a key.

Rows are shuffled once, when they are added. Grouping the whole table by its
key then needs no shuffle, however much it holds.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.sources.sinks import hadoop_fs, path_exists

# Buckets of a new table: at least so many, and more where its first rows would make larger ones.
BUCKETS, BUCKET_ROWS = 32, 100_000


def bucket_count(spark: SparkSession, root: str) -> int | None:
    """Into how many buckets the table under ``root`` is cut, which its folder's name tells, or None if there is none."""
    if not path_exists(spark, root):
        return None
    fs, path, _ = hadoop_fs(spark, root)
    return next((int(status.getPath().getName().split("-")[1]) for status in fs.listStatus(path)), None)


def bucketed_table(spark: SparkSession, root: str, schema: T.StructType, key: str, count: int) -> str:
    """Name by which the session's catalog knows the table under ``root``. Its files stay there if the catalog forgets it."""
    folder = os.path.join(root, f"buckets-{count}")
    name = f"bucketed_{hashlib.md5(folder.encode()).hexdigest()}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet OPTIONS (compression 'zstd') "
              f"CLUSTERED BY ({key}) INTO {count} BUCKETS LOCATION '{folder}'")
    return name


def read_bucketed(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """All rows of the table under ``root``; none before the first are added."""
    count = bucket_count(spark, root)
    return spark.createDataFrame([], schema) if count is None else spark.table(bucketed_table(spark, root, schema, key, count))


def add_per_key(rows: DataFrame, root: str, schema: T.StructType, key: str, aggregates: list[Column]) -> None:
    """Add one row per ``key`` of ``rows``, made by ``aggregates``, to the table under ``root``. Everything is shuffled once."""
    spark = rows.sparkSession
    count = bucket_count(spark, root) or max(BUCKETS, -(-rows.count() // BUCKET_ROWS))
    # Spark's own bucket of each key, so that one task writes all of a bucket into one file.
    cut = rows.withColumn("bucket", F.pmod(F.hash(key), F.lit(count))).repartitionById(count, "bucket")
    new = cut.groupBy("bucket", key).agg(*aggregates).select(*schema.fieldNames())
    new.write.insertInto(bucketed_table(spark, root, schema, key, count))
