"""Merkle manifest of a table: one digest for all rows, and for each row what proves that it is one of them.

Rows are leaves, in order within their branch. Eight neighbouring digests make
their parent's, until one is left per branch; the branches' digests make the
root in the same way. Aligned blocks of 512 digests keep each level of their
subtree as one string of hexadecimal text. Fixed-width substrings of a level
are hashed into the next, and the substrings beside a node are its siblings.
The blocks' own digests are again leaves of such blocks, so no task ever
holds more than 512 rows, however large a branch is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmap.llm.common import saved
from cohortmap.operators.relational import bounded_broadcast

FAN = 8
DEPTH = 3
BLOCK = FAN ** DEPTH
WIDTH = 64  # characters of a digest


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; ``-`` where it is NULL."""
    def told(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(told, fields))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to beside the siblings of ``proof``. Any change to the row changes it."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``position`` within their ``branch`` from 0, and the branch's ``total``.

    Sorted ranges are numbered side by side; only the size of each range is added up across them.
    """
    sorted_ = saved(nodes.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
                    .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    pieces = (sorted_.groupBy("branch", F.shiftright("row", 33).alias("piece"))
              .agg(F.min("row").alias("first"), F.count("*").alias("n")))
    branch = Window.partitionBy("branch")
    before = F.sum("n").over(branch.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = saved(pieces.select("branch", "piece", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                 F.sum("n").over(branch).alias("total")), "manifest-ranges")
    return (sorted_.withColumn("piece", F.shiftright("row", 33))
            .join(bounded_broadcast(starts, 200_000), ["branch", "piece"])
            .select("branch", (F.col("row") + F.col("shift")).alias("position"), "total", "digest", "kept"))


def cut(level: Column, start: Column, nodes: Column | int) -> Column:
    """``nodes`` digests of a level from number ``start`` on."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), (F.lit(nodes) * WIDTH).cast("int"))


def parents(level: Column, alone: Column) -> Column:
    """The level above: each run of eight digests hashed. A branch's only digest stays as it is."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    hashed = F.array_join(F.transform(runs, lambda i: F.sha2(cut(level, i * FAN, FAN), 256)), "").cast("binary")
    return F.when(alone & (F.length(level) == WIDTH), level).otherwise(hashed)


def blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes`` with the levels of their subtree: ``level0`` holds the nodes, ``level3`` the top."""
    member = F.struct("position", "digest", "kept")
    grouped = (nodes.groupBy("branch", "total", F.floor(F.col("position") / BLOCK).cast("long").alias("block"))
               .agg(F.sort_array(F.collect_list(member)).alias("members")))
    # Levels are kept as bytes: substrings of bytes are found without counting characters.
    found = grouped.select("branch", "total", "block", F.transform("members", lambda m: m["kept"]).alias("kept"),
                           F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary").alias("level0"))
    for depth in range(DEPTH):
        found = found.withColumn(f"level{depth + 1}", parents(F.col(f"level{depth}"), F.col("total") <= BLOCK))
    return saved(found, "manifest-blocks")


def tree(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, the leaves' first; in the last one each branch has one block."""
    levels = [blocks(nodes)]
    largest = levels[0].agg(F.max("total")).first()[0] or 0
    while largest > BLOCK:
        above = levels[-1].select("branch", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).cast("long").alias("total"),
                                  F.col(f"level{DEPTH}").cast("string").alias("digest"), F.struct("block").alias("kept"))
        levels.append(blocks(above))
        largest = -(-largest // BLOCK)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``branch`` and ``digest``: what remains of each branch."""
    return levels[-1].select("branch", F.col(f"level{DEPTH}").cast("string").alias("digest"))


def beside(depth: int, place: Column) -> Column:
    """Siblings, at ``depth``, of the node above the block's leaf number ``place``; NULL where nothing was hashed."""
    level, node = F.col(f"level{depth}"), F.shiftright(place, 3 * depth)
    start = F.shiftleft(F.shiftright(node, 3), 3)
    step = F.struct(cut(level, start, node - start).cast("string").alias("left"),
                    cut(level, node + 1, start + FAN - 1 - node).cast("string").alias("right"))
    return F.when((F.col("total") > BLOCK) | (F.length(level) > WIDTH), step)


def proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's ``branch``, ``kept``, ``digest`` and ``proof``, from the top down.

    ``above`` has one row per branch: ``branch``, ``block`` 0, the ``proof`` of
    the branch's own digest, and columns that every leaf gets.
    """
    told = [c for c in above.columns if c not in ("branch", "block", "proof")]
    for at, level in reversed(list(enumerate(levels))):
        steps = lambda place: F.filter(F.array(*[beside(d, place) for d in range(DEPTH)]), lambda s: s.isNotNull())
        leaf = lambda kept, place: F.struct(
            kept.alias("kept"), cut(F.col("level0"), place, 1).cast("string").alias("digest"),
            F.concat(steps(place), F.col("proof")).alias("proof"))
        above = (level.join(above, ["branch", "block"])
                 .select("branch", *told, F.explode(F.transform("kept", leaf)).alias("leaf")).select("branch", *told, "leaf.*"))
        if at:
            above = above.select("branch", *told, "kept.block", "proof")
    return above


def build_manifest(rows: DataFrame, leaf: Column, branch: Column, order: Column, keep: dict[str, Column]) -> DataFrame:
    """Place every row in a Merkle tree and return what proves it.

    ``leaf`` is the row's digest (see ``row_digest``). Rows stand by ``order``,
    then by digest, in the branch that ``branch`` names; branches stand by name,
    NULL first. Returns the columns of ``keep``, ``leaf``, ``subroot`` (the
    branch's digest), ``root`` and ``proof``, an array of the siblings to the
    ``left`` and ``right`` on each level up to the root. Repeated rows are
    leaves of their own; NULLs in any column are allowed; an empty table gives
    no rows. A table's single row is its own root and has an empty proof.
    """
    named = F.coalesce(F.concat(F.lit("="), branch.cast("string")), F.lit(""))
    leaves = saved(rows.select(named.alias("branch"), order.alias("place"), leaf.alias("digest"),
                               F.struct(*[column.alias(name) for name, column in keep.items()]).alias("kept")), "manifest-leaves")
    levels = tree(numbered(leaves, ["place", "digest"]))
    subroots = tops(levels)
    branches = tree(numbered(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest",
                                             F.struct(F.col("branch").alias("name")).alias("kept")), ["name"]))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = tops(branches).select("branch", F.lit(0).cast("long").alias("block"), nothing.alias("proof"), F.col("digest").alias("root"))
    of_branch = proofs(branches, root).select(F.col("kept.name").alias("branch"), F.lit(0).cast("long").alias("block"), "proof",
                                              "root", F.col("digest").alias("subroot"))
    return proofs(levels, of_branch).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
