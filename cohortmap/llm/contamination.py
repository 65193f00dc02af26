"""Benchmark passages in documents, found within an edit distance.

A passage changed by at most k edits still holds one of k + 1 pieces of it
unchanged. So each benchmark item is cut into its error budget plus one pieces, one
automaton finds exact occurrences of all pieces, and Myers' bit-parallel
algorithm measures the distance around each occurrence.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows, worker_value

# Normalised characters of benchmark text that one automaton holds.
AUTOMATON_CHARS = 20_000_000
# Thai to Khmer, and Chinese and Japanese characters: written without spaces, so any place may be a word's border.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
INSIDE_WORD = re.compile(rf"[^\W{UNSPACED}]{{2}}")


def normalize(text: str | None) -> str:
    """Lower case, with one space for any white space."""
    return " ".join((text or "").lower().split())


def edit_budget(size: int, rate: float, least_piece: int) -> int:
    """Edits allowed for an item of ``size`` characters, so that no piece is shorter than ``least_piece``."""
    return max(0, min(int(size * rate), size // least_piece - 1))


def at_borders(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither starts nor ends inside a word."""
    return not any(INSIDE_WORD.fullmatch(text[max(0, at - 1):at + 1]) for at in (start, end))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any substring of ``text``, and where the first such substring ends."""
    size = len(item)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    whole, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = whole, 0, size
    best, end = size, 0
    for at, c in enumerate(text):
        same = masks.get(c, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up_plus, up_minus = minus | (~(across | plus) & whole), plus & across
        if up_plus & top:
            score += 1
        elif up_minus & top:
            score -= 1
        up_plus, up_minus = (up_plus << 1) & whole, (up_minus << 1) & whole
        plus, minus = up_minus | (~(down | up_plus) & whole), up_plus & down
        if score < best:
            best, end = score, at + 1
    return best, end


class Passages:
    """Benchmark items with their pieces in one automaton."""

    def __init__(self, items: list[tuple], rate: float, least_piece: int):
        self.items = [(number, normalize(text)) for number, text in items]
        self.budgets = [edit_budget(len(text), rate, least_piece) for _, text in self.items]
        self.short = [len(text) < 2 * least_piece for _, text in self.items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, ((_, text), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces[text[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple]:
        """Each item in ``text``: number, least distance, where that match ends in the normalised text, and if it is short."""
        if not len(self.automaton):
            return
        body = normalize(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for last, places in self.automaton.iter(body):
            for n, end in places:
                starts[n].add(last + 1 - end)
        for n, found in starts.items():
            (number, item), budget = self.items[n], self.budgets[n]
            if self.short[n]:
                end = min((s + len(item) for s in found if at_borders(body, s, s + len(item))), default=None)
                if end is not None:
                    yield number, 0, end, True
                continue
            best = (budget + 1, 0)
            spans: list[list[int]] = []
            for start in sorted(found):
                if spans and start - spans[-1][1] <= 2 * budget:
                    spans[-1][1] = start
                else:
                    spans.append([start, start])
            for first, last in spans:
                low = max(0, first - budget)
                edits, end = best_match(item, body[low:last + len(item) + budget])
                best = min(best, (edits, low + end))
            if best[0] <= budget:
                yield number, best[0], best[1], False


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", rate: float = 0.08,
                       least_piece: int = 12) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, whole but for few edits.

    ``rate`` is the number of edits allowed per character of an item; items
    shorter than twice ``least_piece`` must stand unchanged, as whole words.
    Returns ``doc_id``, ``item_id``, ``edits``, ``end`` (in the text in lower
    case with single spaces) and ``short``: true for those shorter items, which
    also stand in texts that have nothing to do with the benchmark. A benchmark too large for one automaton is searched in blocks.
    NULL and empty texts and items match nothing; repeated rows give repeated
    pairs; empty tables give none.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / AUTOMATON_CHARS)
    id_types = [kept.schema["doc_id"].dataType, items.schema["item_id"].dataType]
    schema = f"doc_id {id_types[0].simpleString()}, item_id {id_types[1].simpleString()}, edits int, end long, short boolean"

    def search(block: DataFrame) -> DataFrame:
        shared, run = context.broadcast([tuple(r) for r in block.collect()]), uuid.uuid4().hex

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = worker_value(run, lambda: Passages(shared.value, rate, least_piece))
            for batch in batches:
                texts = (t for (texts,) in rows(iter([batch.select(["text"])])) for t in texts)
                found = [(row, *hit) for row, t in enumerate(texts) for hit in passages.find(t)]
                owner, number, edits, end, short = zip(*found) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(number, numbers),
                     pa.array(edits, pa.int32()), pa.array(end, pa.int64()), pa.array(short, pa.bool_())],
                    ["doc_id", "item_id", "edits", "end", "short"])

        return kept.mapInArrow(scan, schema)

    numbers = pa.string() if id_types[1].simpleString() == "string" else pa.int64()
    if blocks == 1:
        return search(items)
    return reduce(DataFrame.unionByName,
                  (search(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n)) for n in range(blocks)))
