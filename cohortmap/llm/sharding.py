"""Shards of near-equal size from a consistent-hash ring with bounded loads.

Each shard stands on the ring at many virtual nodes. Rows hash to a fixed
number of arcs of the ring; an arc belongs to the next virtual node clockwise,
and where that shard is full it continues to the next shard that has room. No
shard exceeds its bound, and when sizes or the number of shards change, only
what overflows or meets a new node moves. Only SQL functions are used: what
is decided about arcs is one expression over a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmap.llm.common import saved


def ring(shards: int, virtual_nodes: int, arcs: int) -> Column:
    """All virtual nodes as an array of (arc, shard), in ring order."""
    node = lambda shard, copy: F.struct(F.pmod(F.xxhash64(F.lit("node"), shard, copy), F.lit(arcs)).alias("arc"),
                                        shard.alias("shard"))
    of_shard = lambda shard: F.transform(F.sequence(F.lit(1), F.lit(virtual_nodes)), lambda copy: node(shard, copy))
    return F.array_sort(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), of_shard)))


def clockwise(nodes: Column, arc: Column) -> Column:
    """The shards in the order in which a walk from ``arc`` meets them."""
    ahead, behind = F.filter(nodes, lambda n: n["arc"] >= arc), F.filter(nodes, lambda n: n["arc"] < arc)
    return F.array_distinct(F.transform(F.concat(ahead, behind), lambda n: n["shard"]))


def place_arcs(loads: DataFrame, shards: int, virtual_nodes: int, arcs: int, slack: float) -> DataFrame:
    """Shard of every arc of ``loads`` (``arc``, ``size``, ``n``), the heaviest arcs first.

    A shard takes an arc while it stays within ``1 + slack`` times the mean
    load; an arc that no shard has room for goes to the least loaded one.
    """
    one = (loads.join(F.broadcast(loads.sparkSession.range(1).select(ring(shards, virtual_nodes, arcs).alias("nodes"))))
           .select("arc", "size", "n", clockwise(F.col("nodes"), F.col("arc")).alias("route"))
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("minus"), "arc", "size", "n", "route")))
                .alias("arcs"), F.sum("size").alias("total")))
    bound = F.ceil(F.col("total") * (1 + slack) / shards)

    def chosen(state: Column, arc: Column) -> Column:
        fits = F.filter(arc["route"], lambda s: F.get(state["loads"], s) + arc["size"] <= bound)
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.coalesce(F.get(fits, F.lit(0)), least)

    def step(state: Column, arc: Column) -> Column:
        after = lambda shard: F.struct(
            F.transform(state["loads"], lambda load, s: load + F.when(s == shard, arc["size"]).otherwise(F.lit(0).cast("long")))
            .alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))
        return F.get(F.transform(F.array(chosen(state, arc)), after), F.lit(0))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = F.aggregate("arcs", start, step, lambda state: state["shards"])
    return (one.select("arcs", placed.alias("shards")).select(F.explode(F.arrays_zip("arcs", "shards")).alias("x"))
            .select("x.arcs.arc", "x.arcs.n", F.col("x.shards").alias("shard")))


def shard_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 8,
                    virtual_nodes: int = 64, arcs: int = 4096, slack: float = 0.001) -> DataFrame:
    """Give every row a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; NULL counts
    as empty), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 within a
    shard). Repeated rows stay together on one arc and each get a slot; an
    empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = saved(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                              F.crc32(body).alias("text_crc32"),
                              F.pmod(F.xxhash64(F.col(doc_id)), F.lit(arcs)).alias("arc")), "shard-sizes")
    loads = sized.groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    placed = (place_arcs(loads, shards, virtual_nodes, arcs, slack)
              .select("arc", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot")))
    within = F.row_number().over(Window.partitionBy("arc").orderBy("doc_id", "size", "text_crc32"))
    return (sized.join(F.broadcast(placed), "arc")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + within - 1).alias("slot")))
