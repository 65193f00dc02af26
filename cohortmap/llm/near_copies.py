"""Documents whose word n-grams are nearly the same, by MinHash banding and full verification.

Texts with equal n-gram sets are copies and are represented by one of them.
Representatives that share a band of MinHash values meet at the smallest of
their ids, once, however many bands they share. There their full n-gram sets
are compared in blocks of bounded size; only link counts and a spanning forest
leave a block, never all pairs.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows, saved, worker_value

WORD = re.compile(r"\w+")
LINKS = "id long, root long, links long"


class WordHashes(dict):
    """64-bit hash of each word, remembered for up to ``limit`` words."""

    limit = 200_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, a text without words has none."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = (grams ^ values[i:len(values) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def choose_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find a pair of ``similarity`` with ``recall``."""
    best = (most_hashes, 1)
    for size in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** size))
        if bands * size > most_hashes:
            break
        best = (bands, size)
    return best


class MinHash:
    """Band hashes of n-gram sets."""

    def __init__(self, bands: int, size: int):
        dice = np.random.default_rng(11)
        self.shape = (bands, size)
        self.factors = dice.integers(1, 1 << 63, bands * size, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.terms = dice.integers(0, 1 << 63, bands * size, np.uint64)[:, None]

    def bands(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 2048):
            mixed = grams[at:at + 2048] * self.factors + self.terms
            least = np.minimum(least, (mixed >> np.uint64(24)).min(1))
        value = np.zeros(self.shape[0], np.uint64)
        for column in least.reshape(self.shape).T:
            value = (value ^ column) * np.uint64(0xD6E8FEB86659FD93)
            value ^= value >> np.uint64(32)
        return value.view(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, size: int) -> DataFrame:
    """``id``, ``same`` (equal for equal n-gram sets, NULL without words), ``grams`` (their number) and ``bands``."""
    run = uuid.uuid4().hex

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhash = worker_value(run, WordHashes), MinHash(bands, size)
        for batch in batches:
            sets = (ngram_set(t, n, hashes) for (texts,) in rows(iter([batch.select(["text"])])) for t in texts)
            found = [(xxhash.xxh3_128_digest(s.tobytes()), len(s), minhash.bands(s)) if len(s) else (None, 0, None) for s in sets]
            same, grams, codes = zip(*found) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(same, pa.binary()), pa.array(grams, pa.int64()),
                 pa.array(codes, pa.list_(pa.int64()))], ["id", "same", "grams", "bands"])

    return docs.mapInArrow(sign, "id long, same binary, grams long, bands array<long>")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set of ``left`` with every set of ``right``."""
    if len(left) * len(right) <= 4:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), list(map(len, s)))) for s in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)), np.float64)
    places = [(np.searchsorted(common, grams), grams, owner) for grams, owner in sides]
    places = [(at[ok], owner[ok]) for at, grams, owner in places
              for ok in [common[np.minimum(at, len(common) - 1)] == grams if len(common) else np.zeros(len(at), bool)]]
    width = max(256, 8_000_000 // (len(left) + len(right)))
    for start in range(0, len(common), width):
        tables = []
        for (at, owner), rows_ in zip(places, (len(left), len(right))):
            here = (at >= start) & (at < start + width)
            table = np.zeros((rows_, min(width, len(common) - start)), np.float32)
            table[owner[here], at[here] - start] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def link_block(members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the ``members`` of one meeting point, or between its two blocks.

    A pair that also meets at a smaller id is left to that place.
    """
    first, second = members["low"].iloc[0], members["high"].iloc[0]
    members = members.sort_values("id", ignore_index=True)
    left = members[members["block"] == first]
    right = left if first == second else members[members["block"] == second]
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "root": [], "links": []})
    sets = [[np.frombuffer(b, np.uint64) for b in side["set"]] for side in (left, right)]
    sizes = [np.array(list(map(len, s)), np.float64) for s in sets]
    common = overlaps(*sets)
    linked = common >= similarity * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-9
    here = members["meets"].iloc[0]
    smaller = [[[m for m in ids if m < here] for ids in side["others"]] for side in (left, right)]
    names = {m: i for i, m in enumerate({m for side in smaller for ids in side for m in ids})}
    if names:
        tables = [np.zeros((len(side), len(names)), np.float32) for side in smaller]
        for table, side in zip(tables, smaller):
            for row, ids in enumerate(side):
                table[row, [names[m] for m in ids]] = 1
        linked &= (tables[0] @ tables[1].T) == 0
    ids = [left["id"].to_numpy(), right["id"].to_numpy()]
    if first == second:
        np.fill_diagonal(linked, False)
    counts = [linked @ right["copies"].to_numpy(), linked.T @ left["copies"].to_numpy()]
    roots = [ids[0].copy(), ids[1].copy()]
    largest = np.iinfo(np.int64).max
    while True:
        after = [np.minimum(roots[0], np.where(linked, roots[1][None, :], largest).min(1))]
        after.append(np.minimum(roots[1], np.where(linked, after[0][:, None], largest).min(0)))
        if all((a == b).all() for a, b in zip(after, roots)):
            break
        roots = after
    sides = (0,) if first == second else (0, 1)
    found = pd.DataFrame({"id": np.concatenate([ids[s] for s in sides]), "root": np.concatenate([roots[s] for s in sides]),
                          "links": np.concatenate([counts[s] for s in sides])})
    return found[found["links"] > 0]


def link_counts(docs: DataFrame, same: DataFrame, n: int, similarity: float, block_grams: int) -> DataFrame:
    """``id``, ``root`` and ``links`` of representatives ``same`` (``id``, ``copies``, ``grams``, ``bands``), per block."""
    keys = same.select("id", "grams", F.posexplode("bands").alias("band", "value"))
    shared = keys.groupBy("band", "value").agg(F.min("id").alias("meets"), F.count("*").alias("n")).where("n > 1").drop("n")
    meeting = saved(keys.join(shared, ["band", "value"]).select("id", "grams", "meets").distinct(), "near-copy-meetings")
    blocks = (meeting.groupBy("meets").agg(F.sum("grams").alias("grams"), F.count("*").alias("n"))
              .select("meets", F.greatest(F.ceil(F.col("grams") / block_grams), F.ceil(F.col("n") / 1500)).cast("int").alias("blocks")))
    tasks = max(1, math.ceil((meeting.agg(F.sum("grams")).first()[0] or 0) / block_grams))
    places = (meeting.join(blocks, "meets").groupBy("id")
              .agg(F.collect_list(F.struct("meets", "blocks")).alias("places")))
    candidates = places.join(same.select("id", "copies"), "id").join(docs, "id")
    run = uuid.uuid4().hex

    def with_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_value(run, WordHashes)
        for batch in batches:
            sets = [ngram_set(t, n, hashes).tobytes() for (texts,) in rows(iter([batch.select(["text"])])) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "copies", "places")), pa.array(sets, pa.binary())],
                ["id", "copies", "places", "set"])

    block = F.pmod(F.xxhash64("id"), F.col("place.blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1))
    cells = (candidates.select("id", "copies", "places", "text")
             .mapInArrow(with_set, "id long, copies long, places array<struct<meets:long,blocks:int>>, set binary")
             .select("id", "copies", "set", F.transform("places", lambda p: p["meets"]).alias("others"), F.explode("places").alias("place"))
             .select("*", block.alias("block"), other.alias("other"))
             .select("id", "copies", "set", "others", "place.meets", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     # Small meeting points share tasks; each block pair of a large one has its own.
                     F.when(F.col("place.blocks") > 1, F.xxhash64("place.meets", F.least("block", "other"), F.greatest("block", "other")))
                     .otherwise(F.pmod(F.xxhash64("place.meets"), F.lit(tasks))).alias("task")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = [link_block(g, similarity) for _, g in group.groupby(["meets", "low", "high"], sort=False) if len(g) > 1]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "root": [], "links": []})

    return saved(cells.groupBy("task").applyInPandas(link, LINKS), "near-copy-links")


def connected_classes(edges: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of its component) for every id of ``edges`` (``id``, ``root``).

    Alternates pointing larger neighbours, then smaller ones, to the smallest;
    the number of rounds grows with the logarithm of a component's width.
    """
    links = saved(edges.where("id <> root").select(F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b"))
                  .distinct(), "class-links")
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    now = state(links)
    while now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = saved(small.distinct(), "class-links")
        before, now = now, state(links)
        if now == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))


def find_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8,
                     recall: float = 0.9995, most_hashes: int = 128, block_grams: int = 1_000_000) -> DataFrame:
    """Class and number of links of every row of ``docs`` with a distinct integer ``doc_id``.

    Two texts are linked if the Jaccard similarity of their sets of word
    ``n``-grams (lower case, punctuation ignored) is at least ``similarity``;
    bands are chosen to find a pair at that limit with probability ``recall``.
    Returns ``doc_id``, ``class_id`` (smallest id that links lead to) and
    ``n_links`` (other rows linked to this one, copies included). Texts without
    words link to nothing; texts shorter than ``n`` words link to equal ones.
    An empty table gives no rows.
    """
    kept = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = saved(signatures(kept, n, *choose_bands(similarity, recall, most_hashes)), "near-copy-signatures")
    same = saved(signed.where("same IS NOT NULL").groupBy("same")
                 .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.max("grams").alias("grams"), F.min("bands").alias("bands")),
                 "near-copy-texts")
    found = link_counts(kept, same, n, similarity, block_grams)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_text = (same.select("same", "id", "copies").join(links, "id", "left").join(connected_classes(found), "id", "left")
               .select("same", F.coalesce("class_id", "id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "same").join(of_text, "same", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
