"""Rows next to each other in a long ordered history, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_value(df: DataFrame, key: str, chunk: str, order: str, value: Column, name: str,
                    after: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row by ``order`` (the next one with ``after``).

    ``chunk`` cuts a key's history into ranges of ``order``. Only ranges are
    windowed whole; across their borders the value comes from one summary row
    per range, so a key that owns a large share of all rows is spread over many
    tasks. ``value`` must not be NULL and ``order`` must be unique within a key;
    the first (last) row of a key gets NULL.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    held = df.withColumn("_value", value)
    edges = held.groupBy(key, chunk).agg(edge("_value", order).alias("_edge"))
    beyond = edges.select(key, chunk, step("_edge").over(Window.partitionBy(key).orderBy(chunk)).alias("_edge"))
    near = step("_value").over(Window.partitionBy(key, chunk).orderBy(order))
    return held.join(beyond, [key, chunk]).select(*df.columns, F.coalesce(near, F.col("_edge")).alias(name))


def latest_before(df: DataFrame, events: DataFrame, key: str, chunk: Column, order: str, name: str) -> DataFrame:
    """As-of join: add to each row of ``df`` the struct ``name`` of the key's last event not after its ``order``.

    ``events`` has ``key``, ``order`` and ``name``, at most one per key and
    ``order``. Both sides pass once, sorted together. ``chunk`` cuts histories into
    ranges of ``order``, each a task's work of its own; what was last known before
    a range comes from one row per range. Rows without ``order`` get NULL.
    """
    columns = df.columns
    rows = df.where(F.col(order).isNotNull()).select(key, order, F.lit(1).alias("_side"), F.struct(*columns).alias("_row"))
    both = rows.unionByName(events.select(key, order, F.lit(0).alias("_side"), name), allowMissingColumns=True).withColumn("_chunk", chunk)
    edges = both.groupBy(key, "_chunk").agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias("_edge"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    beyond = edges.select(key, "_chunk", F.last("_edge", ignorenulls=True).over(earlier).alias("_edge"))
    so_far = Window.partitionBy(key, "_chunk").orderBy(order, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("_side = 1").join(beyond, [key, "_chunk"])
    untimed = df.where(F.col(order).isNull()).withColumn(name, F.lit(None).cast(events.schema[name].dataType))
    return found.select("_row.*", F.coalesce(name, "_edge").alias(name)).unionByName(untimed)
