"""Packing of tokenized documents into training sequences by a grouping genetic algorithm.

A packing is a set of bins, and bins are what it inherits: a crossover puts
whole well-filled bins of one parent into the other, dissolves the bins that
now hold a document twice, and places the displaced documents where they fit
best. Blocks of documents evolve on several islands, each a Spark group of its own;
after an epoch every island also gets its neighbour's best packing. Badly filled
bins of all blocks are packed again in fewer blocks until one is left.
"""

from __future__ import annotations

import math
import os
import random
import re
import uuid
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortmap.llm.common import Numbers, grown, rows, saved, worker_value

CONTROL = re.compile(r"[\x1c-\x1f]")
NOT_SPACE = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
MARKS = {".": 1, ",": 2}
PIECE = "piece int, start long, length long, ids_crc32 long"
STATE = "block long, island int, lengths array<int>, bins array<int>, fitness double"


def is_plain(word: str) -> bool:
    """Whether a word has only letters that are composed already and have one lower-case form."""
    return word.isalpha() and (word.isascii() or max(word) <= "\u024f" and "\u0130" not in word)


class Encoder:
    """Token ids of texts; encodes each word once and remembers up to ``remember`` of them.

    Only for tokenizers that treat the words between white space
    independently and mark the last token of a word with ``</w>``.
    """

    def __init__(self, tokenizer: str, remember: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.remember = remember
        # Known from the start are only the marks that may follow a word: none, a full stop, a comma.
        self.words, self.stems = Numbers(), Numbers()
        self.parts = np.zeros((1 << 16, 2), np.int64)  # stem and mark of each word
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.first, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)  # ids of each stem
        self.stems.of(["", ".", ","])
        self.learn_stems()

    def forget(self) -> None:
        """Keep the first two thirds of the words, with the stems they need."""
        self.words.keep_first(self.remember * 2 // 3)
        self.stems.keep_first(max(3, int(self.parts[:len(self.words), 0].max(initial=0)) + 1))
        self.used = int((self.first + self.sizes)[:len(self.stems)].max())

    def learn_stems(self) -> None:
        """Ids of new stems. Those of letters alone are encoded many at a time and told apart by their last tokens."""
        new, self.stems.new = self.stems.new, []
        number = len(self.stems) - len(new)
        letters = [w.isalpha() and (w.isascii() or is_plain(w)) for w in new]  # most need no call
        plain = [w for w, ok in zip(new, letters) if ok]
        other = [w for w, ok in zip(new, letters) if not ok]
        texts = [*(" ".join(plain[at:at + 200]) for at in range(0, len(plain), 200)), *other]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.concatenate([np.empty(0, np.uint32), *found[:len(texts) - len(other)]])
        ends = np.concatenate([np.flatnonzero(self.last[joined]) + 1,
                               len(joined) + np.cumsum([len(ids) for ids in found[len(texts) - len(other):]], dtype=np.int64)])
        order = number + np.concatenate([np.flatnonzero(letters), np.flatnonzero(~np.array(letters, bool))])
        starts = np.concatenate([[0], ends[:-1]])
        size = sum(map(len, found))
        self.ids = grown(self.ids, self.used + size)
        self.ids[self.used:self.used + size] = np.concatenate(found)
        self.first, self.sizes = grown(self.first, len(self.stems)), grown(self.sizes, len(self.stems))
        self.first[order], self.sizes[order] = self.used + starts, ends - starts
        self.used += size

    def learn(self) -> None:
        """Stem and mark of new words. Plain words are looked up in lower case and apart from a full stop or comma."""
        new, self.words.new = self.words.new, []
        stems, marks = [], []
        for w in new:
            mark = MARKS.get(w[-1], 0)
            stem = w[:-1] if mark else w
            if stem.isalpha() and (stem.isascii() or is_plain(stem)):
                stems.append(stem.lower())
                marks.append(mark)
            else:
                stems.append(w)
                marks.append(0)
        self.parts = grown(self.parts, len(self.words))
        self.parts[len(self.words) - len(new):len(self.words)] = np.stack([self.stems.of(stems), marks], 1)
        if self.stems.new:
            self.learn_stems()

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        if len(self.words) > self.remember:
            self.forget()
        places = [self.words.of(split_words(text or "")) for text in texts]
        if self.words.new:
            self.learn()
        for place in places:
            parts = self.parts[place].ravel()
            first, sizes = self.first[parts], self.sizes[parts]
            before = np.cumsum(sizes) - sizes
            yield self.ids[np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))]


def split_words(text: str) -> list[str]:
    """Split at Unicode white space. ``str.split`` would also split at four control characters that aren't."""
    return NOT_SPACE.findall(text) if CONTROL.search(text) else text.split()


def tokenize_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                    end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Every document's ids plus ``end_id``, cut into pieces of ``capacity`` where longer.

    ``tokenizer`` is the path of a tokenizer file that the driver reads; it
    defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of
    the little-endian 32-bit ids.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    run = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_value(run, lambda: Encoder(model.value))
        for batch in batches:
            owner, found = [], []
            texts = (t for (texts,) in rows(iter([batch.select(["text"])])) for t in encoder.encode(texts))
            for row, ids in enumerate(texts):
                whole = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start:start + capacity]
                    owner.append(row)
                    found.append((piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(cut, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``items`` in their order, each to the fullest bin that has room, else to a new one."""
    room = sorted((capacity - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for i in items:
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, n = room.pop(at)
            bins[n].append(i)
        else:
            free, n = capacity, len(bins)
            bins.append([i])
        if free > lengths[i]:
            insort(room, (free - lengths[i], n))
    return bins


def fitness(lengths: list[int], bins: list[list[int]], capacity: int) -> float:
    """Fewer bins first; among equals, unevenly filled ones, which leave room that can be used."""
    return -len(bins) + sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / (len(bins) + 1)


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int,
              dice: random.Random) -> list[list[int]]:
    """Whole well-filled bins of ``giver`` in ``taker``; documents displaced by them go where they fit best."""
    full = sorted(giver, key=lambda b: -sum(lengths[i] for i in b))
    gift = [b for b in full[:max(1, len(full) * 2 // 3)] if dice.random() < 0.6] or full[:1]
    given = {i for b in gift for i in b}
    kept, displaced = [], []
    for b in taker:
        if given.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in given]
    # The least filled bins are opened too: their documents may close gaps elsewhere.
    kept.sort(key=lambda b: -sum(lengths[i] for i in b))
    for b in kept[max(len(kept) - 3, 0):]:
        displaced += b
    del kept[max(len(kept) - 3, 0):]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(lengths, displaced, [list(b) for b in gift] + kept, capacity)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int, population: int = 6,
           generations: int = 24) -> list[list[int]]:
    """The best packing an island finds from ``elites``; stops at the least number of bins there can be."""
    dice = random.Random(seed)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    least = math.ceil(sum(lengths) / capacity)
    people = elites or [best_fit(lengths, falling, [], capacity)]
    if min(map(len, people)) > least:
        while len(people) < population:
            noise = {i: lengths[i] * dice.uniform(0.8, 1.25) for i in falling}
            people.append(best_fit(lengths, sorted(falling, key=lambda i: -noise[i]), [], capacity))
    people = sorted(((fitness(lengths, p, capacity), n, p) for n, p in enumerate(people)), reverse=True)
    for generation in range(generations):
        if len(people[0][2]) <= least:
            break
        giver, taker = dice.sample(people[:max(2, population // 2)], 2)
        child = crossover(lengths, giver[2], taker[2], capacity, dice)
        people.append((fitness(lengths, child, capacity), population + generation, child))
        people = sorted(people, reverse=True)[:population]
    return people[0][2]


def spread(states: DataFrame, blocks: int, islands: int, a_task: int = 4) -> DataFrame:
    """``states`` dealt to one task per ``a_task`` of them. They are small but slow, so their bytes say little about the work."""
    return states.repartition(-(-blocks * islands // a_task), "block", "island")


def pack_blocks(pieces: DataFrame, blocks: int, capacity: int, islands: int, epochs: int) -> DataFrame:
    """``pieces`` with ``block`` and ``bin``, packed block by block. A block is held by one task at a time."""
    fields = ["length", *(c for c in pieces.columns if c != "length")]
    held = saved(pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).alias("block"))
                 .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items")), "packing-blocks")

    def epoch(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        lengths = [int(x) for x in found["lengths"].iloc[0]]
        elites = []
        for numbers in found["bins"]:
            if numbers is not None:
                bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
                for i, n in enumerate(numbers):
                    bins[n].append(i)
                elites.append(bins)
        best = evolve(lengths, elites, capacity, seed=int(key[0]) * 1009 + int(key[1]))
        place = [0] * len(lengths)
        for n, b in enumerate(best):
            for i in b:
                place[i] = n
        return pd.DataFrame({"block": [key[0]], "island": [key[1]], "lengths": [lengths], "bins": [place],
                             "fitness": [fitness(lengths, best, capacity)]})

    states = held.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.transform("items", lambda x: x["length"].cast("int")).alias("lengths"),
                         F.lit(None).cast("array<int>").alias("bins"))
    for number in range(epochs):
        if number:
            states = states.unionByName(states.withColumn("island", (F.col("island") + 1) % islands))
        states = saved(spread(states, blocks, islands).groupBy("block", "island").applyInPandas(epoch, STATE), "packing-islands")
    best = states.groupBy("block").agg(F.max_by("bins", F.struct("fitness", "island")).alias("bins"))
    return (held.join(best, "block").select("block", F.explode(F.arrays_zip("items", "bins")).alias("x"))
            .select(*(F.col(f"x.items.{c}").alias(c) for c in pieces.columns), "block", F.col("x.bins").alias("bin")))


def pack_pieces(pieces: DataFrame, capacity: int = 4096, block_size: int = 2000, islands: int = 2, epochs: int = 2,
                well_filled: float = 0.98, block_bins: int = 20) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) its ``sequence_id`` and ``offset``.

    Pieces of full length stand alone. A block has about ``block_size`` pieces,
    or more where they are so short that they wouldn't fill ``block_bins`` bins.
    Bins filled below ``well_filled`` are opened and packed again while there is
    more than one block and their pieces could do with fewer bins.
    """
    whole = pieces.where(F.col("length") >= capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, level = [], pieces.where(F.col("length") < capacity), 0
    left, tokens = rest.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    opened = math.inf
    while left:
        blocks = max(1, min(math.ceil(left / block_size), tokens // (block_bins * capacity)))
        number = F.lit(level) * (1 << 56) + F.col("block") * (1 << 24) + F.col("bin")
        packed = pack_blocks(rest, blocks, capacity, islands, epochs).withColumn("sequence_id", number)
        bin_rows = Window.partitionBy("sequence_id")
        before = bin_rows.orderBy("doc_id", "piece", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
        packed = saved(packed.select(*pieces.columns, "sequence_id", F.sum("length").over(bin_rows).alias("filled"),
                                     F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")), "packing-level")
        if blocks == 1:
            done.append(packed.drop("filled"))
            break
        is_poor, is_first = F.col("filled") < well_filled * capacity, F.col("offset") == 0
        made, bins, fewer, tokens, large = packed.agg(
            F.count_if(is_first), F.count_if(is_poor & is_first), F.count_if(is_poor),
            F.coalesce(F.sum(F.when(is_poor, F.col("length"))), F.lit(0)),
            F.count_if(is_poor & (F.col("length") > capacity / 2))).first()
        # No two large pieces share a bin. What the last repacking hardly improved would stay as it is.
        stuck = fewer > 0.7 * left and made > 0.98 * opened
        if stuck or bins <= max(math.ceil(tokens / capacity), large):
            done.append(packed.drop("filled"))
            break
        done.append(packed.where(~is_poor).drop("filled"))
        rest, left, opened, level = packed.where(is_poor).select(*pieces.columns), fewer, bins, level + 1
    return reduce(DataFrame.unionByName, done, whole)


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A NULL or empty text is the
    end token alone; repeated rows are packed each; an empty table gives none.
    """
    return pack_pieces(saved(tokenize_pieces(docs, doc_id, text, tokenizer, end_id, capacity), "packing-pieces"), capacity)
