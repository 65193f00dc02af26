"""Licence notices in texts, found through a positional index of rare words.

Every template, a phrase, a notice or a whole licence, is stored as words with positions, and
its rarest words (highest inverse document frequency over the whole corpus)
are indexed. A text's licence words are looked up from the rarest on; each
posting votes for the place where its template would start. Where enough
votes agree, the template is laid over the text, with room for a few added or missing
words, and counts if its mandatory key phrase stands there word for word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows
from cohortmap.llm.license_texts import WHOLE_TEXTS

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class Template(NamedTuple):
    """A notice: its label, its words, and the phrase in it that must stand word for word."""

    label: str
    text: str
    key: str


# Phrases that count wherever their words stand consecutively.
PHRASES = [
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
]

# Opening sentences of common public licence notices.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0 1 0", "cc0 1 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]

LICENCES = [Template(label, text, key) for label, text, key in WHOLE_TEXTS]
# Words that may be added or missing before a template is out of step.
DRIFT = 3

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words: runs of digits, letters and non-ASCII characters."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def word_idf(docs: DataFrame, text: str, vocabulary: Iterable[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all rows of ``docs``.

    One partial count per task and word leaves the tasks, so the result is as
    large as the vocabulary whatever the corpus.
    """
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = defaultdict(int)
        for (texts,) in rows(batches):
            for t in texts:
                seen[b""] += 1
                for w in wanted.intersection(words_of(t)):
                    seen[w] += 1
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()),
                                          pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"].encode(): r["n"] for r in counts.collect()}
    total = found.get(b"", 0)
    return {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 1e-6 for w in wanted}


class Entry(NamedTuple):
    """A template as words: where its key phrase stands, the words' weights, and the votes that make a place worth a look."""

    label: str
    is_base: bool
    words: list[bytes]
    at: int
    key: list[bytes]
    weights: list[float]
    votes: float


class Index:
    """Postings of the templates' rarest words.

    Words are left out while what stays indexed is so much that a template that agrees by the share ``least``
    must get votes for half of that share. Base phrases have to stand word for word, so one word finds them.
    """

    def __init__(self, phrases: list[Template], notices: list[Template], idf: dict[bytes, float], least: float):
        self.least, self.idf = least, idf
        self.entries: list[Entry] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, t in enumerate([*phrases, *notices]):
            words, key = words_of(t.text), words_of(t.key)
            weights = [idf[w] for w in words]
            at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            rare = sorted(range(len(words)), key=lambda i: (-weights[i], i))
            is_base, left, total = number < len(phrases), sum(weights), sum(weights)
            for i in rare:
                self.postings[words[i]].append((number, i))
                left -= weights[i]
                if is_base or left < least * total / 2:
                    break
            self.entries.append(Entry(t.label, is_base, words, at, key, weights, 0.0 if is_base else least * total - left))

    def agreement(self, words: list[bytes], start: int, entry: Entry) -> float:
        """Share of the template's weight that stands in ``words`` from ``start`` on, in step or after a small shift."""
        found, template, shift = 0.0, entry.words, start
        for q, word in enumerate(template):
            for drift in (0, 1, -1, 2, -2, 3, -3)[:1 + 2 * DRIFT]:
                i = q + shift + drift
                if 0 <= i < len(words) and words[i] == word and (not drift or words[i:i + 2] == template[q:q + 2]):
                    found, shift = found + entry.weights[q], shift + drift
                    break
        return found / sum(entry.weights)

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Templates and the starts that enough of the text's licence words vote for."""
        seen: dict[bytes, list[int]] = defaultdict(list)
        for i, w in enumerate(words):
            if w in self.postings:
                seen[w].append(i)
        votes: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
        for w in sorted(seen, key=lambda w: (-self.idf[w], w)):
            for number, offset in self.postings[w]:
                for i in seen[w]:
                    votes[number][i - offset] += self.idf[w]
        for number, starts in votes.items():
            entry = self.entries[number]
            if entry.is_base:
                yield from ((number, start) for start in starts)
                continue
            last = -math.inf
            for start in sorted(starts):
                near = range(start, start + DRIFT + 1)  # added or missing words split the votes between neighbours
                if start > last + DRIFT and sum(starts.get(s, 0.0) for s in near) >= entry.votes * (1 - 1e-9):
                    last = start
                    yield number, max(near, key=lambda s: (starts.get(s, 0.0), -s))

    def scan(self, text: str | None) -> tuple:
        """The result columns for one text."""
        words = words_of(text)
        base, labels, starts, score = set(), set(), [], 0.0
        for number, start in self.places(words):
            entry = self.entries[number]
            room = 0 if entry.is_base else 2 * DRIFT
            at = start + entry.at
            if not any(words[i:i + len(entry.key)] == entry.key for i in range(max(0, at - room), at + room + 1)):
                continue
            agree = 1.0 if entry.is_base else self.agreement(words, start, entry)
            if agree < self.least:
                continue
            labels.add(entry.label)
            score = max(score, agree)
            if entry.is_base:
                base.add(entry.label)
                starts.append(start)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(score, 1.0))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: list[Template] = PHRASES,
                  notices: list[Template] = [*NOTICES, *LICENCES], least: float = 0.6) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``, one result row each.

    ``least`` is the share of a template's word weight that must agree by
    relative position. Returns ``doc_id``, ``n_words``, ``n_base`` (places of
    ``phrases``), ``first_word`` and ``last_word`` (smallest and largest start
    of those places, NULL without any), ``base_labels``, ``labels`` and
    ``score`` (best agreement, 0 without a notice). A NULL or empty text has no
    words and no labels; repeated rows give repeated results; an empty table
    gives none.
    """
    vocabulary = {w for t in [*phrases, *notices] for w in words_of(t.text)}
    index = Index(phrases, notices, word_idf(docs, text, vocabulary), least)
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = kept.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(t) for (texts,) in rows(iter([batch.select(["text"])])) for t in texts]
            columns = list(zip(*found)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return kept.mapInArrow(scan, f"doc_id {id_type}, {RESULT}")
