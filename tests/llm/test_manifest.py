"""The Merkle manifest against a plain tree built with hashlib. All rows are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cohortmap.llm.manifest import build_manifest, fold, row_digest, siblings

SCHEMA = "doc_id long, lang string, text string, level0 int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and every node's siblings to the left and right, level by level."""
    proofs, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            start = place // 8 * 8
            proof.append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
        places = [p // 8 for p in places]
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(rows):
    told = lambda r: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3])
    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], sha(told(r))))
              for lang in sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))}
    trees = [plain_tree([sha(told(r)) for r in group]) for group in groups.values()]
    root, above = plain_tree([t[0] for t in trees])
    return sorted((str(r[0]), sha(told(r)), subroot, root, "".join(a + b for a, b in proof + up))
                  for group, (subroot, proofs), up in zip(groups.values(), trees, above) for r, proof in zip(group, proofs))


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = row_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    return build_manifest(docs, leaf, F.col("lang"), F.col("doc_id"), {"doc_id": F.col("doc_id"), "text": F.col("text")})


def found(df):
    return sorted(map(tuple, df.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root",
                                       siblings(F.col("proof"))).collect()))


def test_manifest_equals_a_plain_tree(spark):
    # One branch of several blocks, one that ends in a run of a single node, one lone row, NULLs, a long text and repeated rows.
    rows = ([(i * 7 % 5003, "en", f"text {i}", 1) for i in range(4609)] + [(i, "dé", None, 1) for i in range(513)]
            + [(9, "x", "ab" * 50_000, None), (3, None, "", 0), (3, None, "", 0), (None, None, "no number", 0), (None, "x", None, 0)])
    assert found(manifest(spark, rows)) == plain_manifest(rows)


def test_small_tables(spark):
    assert manifest(spark, []).count() == 0
    row = [(5, "en", "alone", 1)]
    assert found(manifest(spark, row)) == plain_manifest(row)
    assert manifest(spark, row).select((F.col("leaf") == F.col("root")) & (F.size("proof") == 0)).first()[0]


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i, "en" if i % 3 else "de", f"Text {i}", 1) for i in range(40)]
    changed = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    leaf = row_digest([F.col("doc_id").cast("long"), F.when(F.col("doc_id") % 3 == 0, "de").otherwise("en"), changed])
    checked = manifest(spark, rows).select("doc_id", (fold(leaf, F.col("proof")) == F.col("root")).alias("holds"))
    assert {r["doc_id"] for r in checked.where("holds").collect()} == {i for i in range(40) if i % 4}
