"""SimHash fingerprints and the search for close ones against all pairs. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortmap.llm.fingerprints import add_fingerprints, as_text, distance, find_close, likeness

DICE = random.Random(8)


def signed(spark, texts):
    docs = spark.createDataFrame([(10 + i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, id int")
    return add_fingerprints(docs, {"fingerprint": "text"}).select("doc_id", "fingerprint")


def test_close_fingerprints_equal_all_pairs(spark):
    texts: list[str | None] = [None, "", "", "...", "one two"]
    for size in (8, 300, 9000):  # the last is cut into parts while it votes
        words = [f"w{DICE.randrange(10 ** 6)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 6, 12, 25, 60):
            copy = list(words)
            for at in DICE.sample(range(size), min(edits, size)):
                copy[at] = f"w{DICE.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    both = signed(spark, texts).cache()
    codes = {r["doc_id"]: np.array(r["fingerprint"]).view(np.uint64) for r in both.collect()}
    far = {(a, b): int(np.bitwise_count(x ^ y).sum()) for a, x in codes.items() for b, y in codes.items()}
    for radius in (3, 11, 40):
        near = {a: [b for b in codes if far[a, b] <= radius] for a in codes}
        want = sorted((a, len(close) - 1, min(close)) for a, close in near.items())
        for cell_rows in (3, 2000):  # small cells: every group is cut into parts
            assert sorted(map(tuple, find_close(both, radius, cell_rows=cell_rows, task_rows=50).collect())) == want
    pairs = both.crossJoin(both.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("code")))
    assert {(r[0], r[1]): r[2] for r in pairs.select("doc_id", "other", distance(F.col("fingerprint"), F.col("code"))).collect()} == far


def test_likeness_follows_the_shared_share(spark):
    words = [f"w{DICE.randrange(10 ** 6)}" for _ in range(3000)]
    texts = [" ".join(words[:keep] + [f"x{DICE.randrange(10 ** 6)}" for _ in range(3000 - keep)]) for keep in (3000, 2700, 2000, 1000, 0)]
    both = signed(spark, texts)
    first = both.where("doc_id = 10").select(F.col("fingerprint").alias("first"))
    # 256 bits estimate a likeness with a standard error of up to 0.07.
    found = [r[0] for r in both.crossJoin(first).orderBy("doc_id").select(likeness(F.col("fingerprint"), F.col("first"))).collect()]
    assert np.allclose(found, [1, 0.9, 2 / 3, 1 / 3, 0], atol=0.2) and found == sorted(found, reverse=True)


def test_texts_without_words_and_empty_tables(spark):
    codes = [r[0] for r in signed(spark, [None, "", "?!", "Same text.", "same   TEXT"]).orderBy("doc_id").select(as_text(F.col("fingerprint"))).collect()]
    assert codes[0] == codes[1] != codes[2] and codes[3] == codes[4] and {len(c) for c in codes} == {64}
    empty = spark.createDataFrame([], "doc_id long, fingerprint array<long>")
    assert find_close(empty).count() == 0
