"""Nearest vectors by multi-index hashing.

Rotations, learned so that vectors lie close to the corners of a cube, turn each
vector into a binary code. Codes are cut into substrings of 16 bits and each
substring is indexed. A search probes every index for all values that differ
in a few bits: codes that differ in fewer bits than all probes together cover are found for
certain. The vectors themselves rank what is found.

Each index is dealt out by the first bits of its values, so a search only visits
the cells in which values close to its own can be. Vectors that form clusters are
found by reading a small share of all; of vectors without any structure a
large share has to be read by any index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import saved

PART = 16  # bits of a substring
FOUND = "query_id long, found array<struct<minus:double,vec_id:long>>, n_probed long"


class Codes(NamedTuple):
    """Directions whose signs are the bits, the largest norm, and how many bits of a substring a probe may change."""

    directions: np.ndarray
    largest: float
    reach: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as 16-bit substrings. An added component makes the largest inner product the smallest angle."""
        vectors = vectors.astype(np.float64)
        lift = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.largest ** 2 - (vectors ** 2).sum(1), 0))
        packed = np.packbits(np.column_stack([vectors, lift]) @ self.directions > 0, axis=1)
        return np.pad(packed, ((0, 0), (0, packed.shape[1] % 2))).view(np.uint16)


def closest(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Differing bits of each code in the substring that is closest to that of ``code``."""
    return np.bitwise_count(codes ^ code).min(1)


def learn_codes(vectors: np.ndarray, largest: float, k: int, most_rotations: int = 3, bits: int = 4 * PART, recall: float = 0.93,
                rounds: int = 30, trials: int = 200) -> Codes:
    """Rotations by iterative quantisation, each of up to ``bits`` main directions.

    Trial searches decide how many rotations to use and how many bits a probe changes: the choice that compares the
    fewest vectors of those that find ``recall`` of the ``k`` nearest.
    """
    dice = np.random.default_rng(7)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(largest ** 2 - (vectors ** 2).sum(1), 0))])
    main = np.linalg.svd(lifted.T @ lifted)[0]
    size = len(main) if len(main) < PART else min(bits, len(main) // PART * PART)
    main, found = main[:, :size], []
    for _ in range(most_rotations):
        turn = np.linalg.qr(dice.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(lifted @ main @ turn).T @ (lifted @ main))
            turn = (left @ right).T
        found.append(main @ turn)
    codes = Codes(np.hstack(found), largest, PART)
    own, asked = codes.encode(vectors), codes.encode(vectors[:trials], queries=True)
    products = vectors[:trials] @ vectors.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, :min(k, len(vectors) - 1)]
    choices = [(2.0, codes)]
    for n in range(1, most_rotations + 1):
        parts = own.shape[1] * n // most_rotations
        away = np.stack([closest(own[:, :parts], code[:parts]) for code in asked])
        for reach in range(PART + 1):
            if near.size and (np.take_along_axis(away, near, 1) <= reach).mean() >= recall:
                choices.append(((away <= reach).mean(), Codes(np.hstack(found[:n]), largest, reach)))
                break
    return min(choices, key=lambda c: c[0])[1]


def search_cell(both: pd.DataFrame, k: int, reach: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a cell for each search that visits it, among those that its index finds.

    What an earlier index finds is left to that one.
    """
    asks, part = both["asks"].to_numpy(), both["part"].iloc[0]
    ids, codes, vectors = both["vec_id"].to_numpy(), np.stack(both["code"].to_numpy()).astype(np.uint16), np.stack(both["vector"].to_numpy())
    order = np.argsort(codes[~asks, part], kind="stable")
    own, points, index = ids[~asks][order], vectors[~asks][order].astype(np.float64), codes[~asks][order]
    values, starts = np.unique(index[:, part], return_index=True)
    sizes = np.diff(np.append(starts, len(own)))
    found, probed = [], []
    for query, vector, code in zip(ids[asks], vectors[asks].astype(np.float64), codes[asks]):
        rows = np.flatnonzero(np.repeat(np.bitwise_count(values ^ code[part]) <= reach, sizes))
        if part:
            rows = rows[closest(index[rows, :part], code[:part]) > reach]
        rows = rows[own[rows] != query]
        scores = (points[rows] * vector).sum(1)
        probed.append(len(rows))
        if len(rows) > k:
            near = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[near], scores[near]
        best = np.lexsort((own[rows], -scores))[:k]
        found.append([{"minus": -s, "vec_id": i} for s, i in zip(scores[best].tolist(), own[rows[best]].tolist())])
    return pd.DataFrame({"query_id": ids[asks], "found": found, "n_probed": probed})


def usable(vector: Column) -> Column:
    """Whether a vector is present, not zero, and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def probe(coded: DataFrame, searches: DataFrame, k: int, reach: int, cell_bits: int, cell_rows: int) -> DataFrame:
    """One row per search that found anything: ``query_id``, ``found`` (at most ``k``, nearest first) and ``n_probed``.

    Large cells are cut into blocks, and so are the searches that visit a cell.
    """
    cell = lambda value: F.shiftright(value, PART - cell_bits)
    near = [sum(bits) for bits in product(*[(0, 1 << i) for i in range(cell_bits)]) if sum(b > 0 for b in bits) <= reach]
    entries = coded.select("vec_id", "code", "vector", F.lit(False).alias("asks"), F.posexplode("code").alias("part", "value")).withColumn("cell", cell(F.col("value")))
    visits = (searches.select("vec_id", F.col("asked").alias("code"), "vector", F.lit(True).alias("asks"), F.posexplode("asked").alias("part", "value"))
              .select("*", F.explode(F.transform(F.lit(near), lambda x: x.bitwiseXOR(cell(F.col("value")).cast("int")))).alias("cell")))
    count = lambda rows, name: rows.groupBy("part", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias(name))
    cells = saved(count(entries, "blocks").join(count(visits, "lots"), ["part", "cell"]), "nearest-cells")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["vec_id", "code", "vector", "asks", "part", "cell", "block", "lot"]
    meet = (entries.join(cells, ["part", "cell"]).withColumn("block", own("blocks")).withColumn("lot", every("lots")).select(*columns)
            .unionByName(visits.join(cells, ["part", "cell"]).withColumn("lot", own("lots")).withColumn("block", every("blocks")).select(*columns)))
    found = meet.groupBy("part", "cell", "block", "lot").applyInPandas(lambda both: search_cell(both, k, reach), FOUND)
    return saved(found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"),
                                               F.sum("n_probed").alias("n_probed")), "nearest-found")


def search_nearest(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id",
                   embedding: str = "embedding", sample: int = 10_000, cell_rows: int = 4000) -> DataFrame:
    """The ``k`` nearest vectors by inner product of each row of ``vectors`` where ``queries`` holds.

    Codes are learned on at most ``sample`` vectors; every vector is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``, and ``n_probed``, how many vectors the search compared.
    Searches that find fewer than ``k`` are repeated with probes that change one
    more bit until they have ``k`` or all others. Ids are distinct. Vectors
    that are NULL, zero, of another length than most, or hold NULL or non-finite
    components take no part; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    kept = saved(vectors.where(usable(F.col(embedding)))
                 .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"),
                         F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    length = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = kept.where(F.size("vector") == (length["n"] if length else 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    sizes = kept.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"), F.max(norm).alias("largest")).first()
    if not sizes["asks"] or sizes["n"] < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, n_probed long")

    chosen = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    # Of the nearest k of all vectors, the sample holds its share.
    codes = learn_codes(np.array([r["vector"] for r in chosen], np.float64), sizes["largest"], math.ceil(k * len(chosen) / sizes["n"]))
    told = spark.sparkContext.broadcast(codes)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"].to_numpy())
                yield batch.assign(code=told.value.encode(points).astype(np.int32).tolist(), asked=told.value.encode(points, queries=True).astype(np.int32).tolist())

    kind = dict(kept.dtypes)["vector"]
    coded = saved(kept.mapInPandas(encode, f"vec_id long, vector {kind}, asks boolean, code array<int>, asked array<int>"), "vector-codes")
    cell_bits = min(PART, max(0, round(math.log2(sizes["n"] / cell_rows))))
    searches, reach, done = coded.where("asks"), codes.reach, None
    while True:
        found = probe(coded, searches, k, reach, cell_bits, cell_rows)
        whole = found.where(F.size("found") >= min(k, sizes["n"] - 1))
        done = whole if done is None else done.unionByName(whole)
        if reach >= PART or whole.count() == searches.count():
            break
        searches = saved(searches.join(whole.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"), "nearest-searches")
        reach += 1
    return (done.select("query_id", F.posexplode("found").alias("at", "x"), "n_probed")
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.minus")).alias("score"), "n_probed"))
