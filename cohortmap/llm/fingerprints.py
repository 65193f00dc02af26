"""SimHash fingerprints of documents, and all fingerprints that lie within a Hamming radius of each other.

Every run of five words votes on each bit of the fingerprint with the bits of
its own hash, so texts that share most of their runs agree in most bits. To
find close fingerprints, the bits are cut into more blocks than the radius
allows differing bits. Two close fingerprints are then equal in some block, and
one table per block, keyed by that block, brings them together.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows, saved, worker_value
from cohortmap.llm.near_copies import WORD, WordHashes

WORDS = 4  # 64-bit words of a fingerprint
BITS = 64 * WORDS
FINGERPRINT = "array<long>"


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers with all bits stirred."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def terms(text: str, n: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words and their weights, which grow with the logarithm of their number.

    A shorter text is one run; a text without words is one term as it stands.
    """
    words = WORD.findall(text.lower()) or [text]
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs + values[i:len(values) - size + 1 + i])
    found, counts = np.unique(runs, return_counts=True)
    return found, (1 + np.log(counts)).astype(np.float32)


def simhash(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """The fingerprint as four 64-bit numbers: a bit is set where more weight votes for it than against."""
    found, weights = terms(text or "", n, hashes)
    votes = np.zeros(BITS, np.float64)
    for at in range(0, len(found), 4096):  # long texts vote in parts
        ballots = mixed(found[at:at + 4096, None] + np.arange(1, WORDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        votes += weights[at:at + 4096] @ np.unpackbits(ballots.view(np.uint8), axis=1, bitorder="little").astype(np.float32)
    return np.packbits(votes > weights.sum(dtype=np.float64) / 2, bitorder="little").view(np.int64)


def add_fingerprints(docs: DataFrame, texts: dict[str, str], n: int = 5) -> DataFrame:
    """``docs`` with a fingerprint for each text column, which it replaces: ``texts`` maps new names to text columns.

    Whole texts count. Equal texts have equal fingerprints; NULL counts as empty.
    """
    kept = [c for c in docs.columns if c not in texts.values()]
    run = uuid.uuid4().hex

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_value(run, WordHashes)
        for batch in batches:
            codes = [pa.array([simhash(text, n, hashes) for (part,) in rows(iter([batch.select([column])])) for text in part],
                              pa.list_(pa.int64())) for column in texts.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *codes], [*kept, *texts])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), *(f"`{name}` {FINGERPRINT}" for name in texts)])
    return docs.mapInArrow(sign, schema)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), "")


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return reduce(Column.__add__, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(WORDS)])


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the weighted terms of two texts, from 0 for unrelated ones to 1 for equal ones."""
    return F.greatest(F.cos(distance(a, b) * (np.pi / BITS)), F.lit(0.0))


def cut_blocks(radius: int) -> list[tuple[int, int, int]]:
    """More than ``radius`` blocks that cover a fingerprint, as (word, first bit, bits)."""
    each = -(-(radius + 1) // WORDS)
    edges = [64 * i // each for i in range(each + 1)]
    return [(word, low, high - low) for word in range(WORDS) for low, high in zip(edges, edges[1:])]


def links_in_cells(cells: pd.DataFrame, radius: int) -> pd.DataFrame:
    """For each ``id``, how many others of its cells are close to it and the smallest of them.

    Rows of a cell are compared at growing distance in a sorted list, all cells
    at once. A pair that is equal in an earlier block is left to that table.
    """
    cells = cells.sort_values(["at", "value", "low", "high", "id"], ignore_index=True)
    words = np.stack(cells["fingerprint"].to_numpy()).astype(np.int64).view(np.uint64)
    cell = cells.groupby(["at", "value", "low", "high"], sort=False).ngroup().to_numpy()
    ids, copies, first, block, table = (cells[c].to_numpy() for c in ("id", "copies", "id", "block", "at"))
    first, links, across = first.copy(), np.zeros(len(ids), np.int64), (cells["low"] != cells["high"]).to_numpy()
    blocks = cut_blocks(radius)
    for step in range(1, len(ids)):
        a = np.flatnonzero(cell[step:] == cell[:-step])
        if not len(a):
            break
        b = a + step
        a, b = (side[~across[a] | (block[a] != block[b])] for side in (a, b))
        differ = words[a] ^ words[b]
        close = np.bitwise_count(differ).sum(1, dtype=np.int64) <= radius
        a, b, differ = a[close], b[close], differ[close]
        earlier = np.zeros(len(a), bool)
        for i, (word, low, bits) in enumerate(blocks):
            part = differ[:, word] >> np.uint64(low) & np.uint64((1 << bits) - 1)
            earlier |= (part == 0) & (i < table[a])
        a, b = a[~earlier], b[~earlier]
        links[a] += copies[b]  # at one step each row is the first of at most one pair, and the second of one
        links[b] += copies[a]
        first[a], first[b] = np.minimum(first[a], ids[b]), np.minimum(first[b], ids[a])
    found = pd.DataFrame({"id": ids, "links": links, "first": first})
    return found[links > 0].groupby("id", as_index=False).agg({"links": "sum", "first": "min"})


def find_close(signed: DataFrame, radius: int = 11, cell_rows: int = 2000, task_rows: int = 200_000) -> DataFrame:
    """All documents whose fingerprints differ in at most ``radius`` bits.

    ``signed`` has distinct ``doc_id`` and ``fingerprint``. Returns ``doc_id``,
    ``n_near`` (other documents within the radius) and ``first_near`` (the
    smallest id among them and the document itself, so a document that is its
    own has no earlier near copy). Equal fingerprints are compared once. The
    rows of a large table entry are cut into parts that meet in separate
    tasks; only counts leave a task. An empty table gives no rows.
    """
    same = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "fingerprints")
    values = F.array(*[F.shiftrightunsigned(F.get("fingerprint", F.lit(word)), low).bitwiseAND(F.lit((1 << bits) - 1 if bits < 64 else -1))
                       for word, low, bits in cut_blocks(radius)])
    entries = same.select("id", F.posexplode(values).alias("at", "value"))
    shared = saved(entries.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
                   .select("at", "value", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts"), "n"), "fingerprint-blocks")
    tasks = -(-int(shared.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 1) // task_rows)
    block, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = (entries.join(shared.drop("n"), ["at", "value"]).join(same, "id")
             .select("id", "copies", "fingerprint", "at", "value", "parts", block.alias("block"), other.alias("other"))
             .select("id", "copies", "fingerprint", "at", "value", "block", low.alias("low"), high.alias("high"),
                     F.when(F.col("parts") > 1, F.xxhash64("at", "value", low, high))
                     .otherwise(F.pmod(F.xxhash64("at", "value"), F.lit(tasks))).alias("task")))
    links = (cells.groupBy("task").applyInPandas(lambda c: links_in_cells(c, radius), "id long, links long, first long")
             .groupBy("id").agg(F.sum("links").alias("links"), F.min("first").alias("first")))
    near = same.join(links, "id", "left").select("fingerprint", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_near"),
                                                 F.least("id", "first").alias("first_near"))
    return signed.select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", "n_near", "first_near")
