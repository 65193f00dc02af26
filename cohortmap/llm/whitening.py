"""Whitening of vectors: their main directions, each scaled to variance one.

Vectors are centred and cut into blocks. Each block is reduced to a small
triangle by a QR step that starts from the triangle of the blocks before it, and the
triangles of all tasks are joined in the same way. The last one has the
singular values and directions of all centred vectors, without their products
ever being formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.bidiagonal import EPS, principal_directions
from cohortmap.llm.common import saved

TRIANGLE = "part long, triangle array<double>"


class Whitening(NamedTuple):
    """What was learned: ``n`` vectors, their sums per dimension, and the first directions with their variances."""

    n: int
    sums: list
    directions: np.ndarray  # a column per component, scaled to variance one
    variances: np.ndarray
    total: float  # variance over all directions

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, np.float64) / max(self.n, 1)) @ self.directions


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums_of(vectors: DataFrame, column: str, f, size: int) -> list:
    """Sums over all rows of the ``size`` numbers per vector that ``f`` gives, added up per task and then by Spark."""
    kind = dict(vectors.dtypes)[column] if f is None else "array<double>"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(0))
                total = total + (rows if f is None else f(rows)).sum(0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    parts = vectors.select(column).mapInArrow(add, f"sums {kind}").select(F.posexplode("sums").alias("at", "x"))
    found = {r["at"]: r["x"] for r in parts.groupBy("at").agg(F.sum("x").alias("x")).collect()}
    return [found.get(i, 0) for i in range(size)]


def triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    """The triangular factor of all blocks below each other, taken in one after another."""
    found = np.zeros((size, size))
    for block in blocks:
        found = np.linalg.qr(np.vstack([found, block]), mode="r")
    return found


def joined_triangle(vectors: DataFrame, column: str, mean: np.ndarray, fan: int = 16) -> np.ndarray:
    """The triangular factor of all centred vectors. Tasks' triangles are joined ``fan`` at a time."""
    size = len(mean)

    def reduce_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (matrix(b.column(0)) - mean for b in batches if b.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([triangle(blocks, size).ravel().tolist()])], ["part", "triangle"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found = triangle((t.reshape(size, size) for t in group["triangle"]), size)
        return pd.DataFrame({"part": [0], "triangle": [found.ravel()]})

    parts = saved(vectors.select(column).mapInArrow(reduce_, TRIANGLE), "whitening-triangles")
    while (count := parts.count()) > fan:
        dealt = parts.withColumn("part", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(-(-count // fan))))
        parts = saved(dealt.groupBy("part").applyInPandas(join, TRIANGLE), "whitening-triangles")
    return triangle((np.array(r["triangle"]).reshape(size, size) for r in parts.collect()), size)


def learn_whitening(vectors: DataFrame, column: str = "vector", components: int = 4) -> Whitening:
    """The first ``components`` directions of ``vectors``, numbered by falling variance (divisor: their number).

    ``column`` holds arrays of one length, of whole or floating-point numbers,
    without NULLs. Whole numbers are summed exactly. Directions without variance
    are left out, so a table without two different vectors has none.
    """
    head = vectors.agg(F.count("*").alias("n"), F.max(F.size(column)).alias("size")).first()
    if not head["n"]:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = sums_of(vectors, column, None, head["size"])
    factor = joined_triangle(vectors, column, np.array(sums, np.float64) / head["n"])
    values, directions = principal_directions(factor, min(components, head["size"]))
    values = values / head["n"]
    # What rounding leaves of directions in which the vectors don't vary.
    least = (EPS * max(values[0], (np.abs(sums).max() / head["n"]) ** 2 * EPS)) * head["size"]
    kept = int((values[:components] > least).sum())
    return Whitening(head["n"], sums, directions[:, :kept] / np.sqrt(values[:kept]), values[:kept], float(values.sum()))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector", name: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components as array ``name`` instead of ``column``."""
    kept = [c for c in vectors.columns if c != column]
    told = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = told.value.apply(matrix(batch.column(column)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found.tolist(), pa.list_(pa.float64()))], [*kept, name])

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(apply, ", ".join([*(f"`{c}` {types[c]}" for c in kept), f"`{name}` array<double>"]))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, measured on all ``vectors``."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        w = model.apply(rows)
        return np.column_stack([w, (w[:, :, None] * w[:, None, :]).reshape(len(w), -1)])

    sums = np.array(sums_of(vectors, column, products, size + size * size)) / model.n
    mean, squares = sums[:size], sums[size:].reshape(size, size)
    return float(np.abs(squares - np.outer(mean, mean) - np.eye(size)).max())
