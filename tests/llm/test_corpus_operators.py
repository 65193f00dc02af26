"""Operators that compare, place or judge rows together. All texts, addresses and vectors are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from cohortmap.llm import near_copies, nearest, packing, sharding, toxicity, url_filter

DICE = random.Random(4)


def words(n: int) -> list[str]:
    return ["".join(DICE.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def test_near_copies_equal_all_pairs(spark):
    texts: list[str | None] = [None, "", "...", "one two", "One, two!", "one two three"]
    for size in (30, 120, 2000):
        base = words(size)
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for i in range(edits):
                copy[(i * 37) % size] = "changed" + str(DICE.random())
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(100 + i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id string, id int")
    sets = []
    for t in texts:
        own = re.findall(r"\w+", (t or "").lower())
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links, classes = [0] * len(texts), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    # Small blocks make the same pairs meet across several tasks.
    for block in (1_000_000, 300):
        got = near_copies.find_near_copies(docs, block_grams=block).orderBy("doc_id").collect()
        assert [r["n_links"] for r in got] == links
        assert [r["class_id"] - 100 for r in got] == classes
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0


def test_classes_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(near_copies.connected_classes(spark.createDataFrame(edges, "id long, root long")).collect())
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def test_band_choice_keeps_the_target_recall():
    bands, size = near_copies.choose_bands(0.8, 0.9995, 128)
    assert bands * size <= 128 and 1 - (1 - 0.8 ** size) ** bands >= 0.9995


def test_url_rules_and_odd_addresses(spark):
    cases = [("http://www.Example.com/en/x?q", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
             ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
             ("https://m.example.com/de#/en/", "m.example.com", "/de", "com/", "allow"), ("http://a.com", "a.com", "", None, None),
             ("x://notexample.com/en/://b", "notexample.com", "/en/://b", "com/", "allow"), ("a.net/fr/", "", "", None, "allow"),
             (None, "", "", None, "allow"), ("http://b.net/fr/1", "b.net", "/fr/1", "net/fr/", "block"), ("http://c.org\n/x", "c.org\n", "/x", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], None, "x") for i, c in enumerate(cases)], "page_id long, url string, html string, host string")
    for row in url_filter.filter_urls(pages).collect():
        _, host, path, rule, verdict = cases[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert verdict in (None, row["verdict"])
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = spark.createDataFrame([(1, "http://good.com/a", link("friend.org")), (2, "http://friend.org/a", ""),
                                   (3, "http://bad.net/fr/a", ""), (4, "http://farm.org/a", link("bad.net") * 3)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert [got[i]["verdict"] for i in (1, 2, 3, 4)] == ["allow", "allow", "block", "block"]
    assert math.isclose(got[2]["trust"], 0.85, abs_tol=0.01) and math.isclose(got[4]["distrust"], 0.85, abs_tol=0.01)


def test_trust_reaches_hosts_many_links_away(spark):
    edges = spark.createDataFrame([("trust", f"h{i}", f"h{i + 1}", 1.0) for i in range(33)], "kind string, src string, dst string, share double")
    seeds = spark.createDataFrame([("trust", "h0", 1.0)], "kind string, host string, mass double")
    ranks = {r["host"]: r["mass"] for r in url_filter.propagate(edges, seeds, tolerance=0.1).collect()}
    assert len(ranks) == 34 and min(ranks.values()) > 0


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    html = '<a href="//b.org/x?u=http://c.org">x</a><a href=\'https://d.org\'>x</a><a href="/local//e.org">x</a>'
    links = url_filter.host_links(spark.createDataFrame([("http://a.com/", html)], "url string, html string"))
    assert {(r["src"], r["dst"]) for r in links.collect()} == {("a.com", "b.org"), ("a.com", "d.org")}


def test_trust_finds_bad_hosts_and_leaves_good_ones(spark):
    """2,000 good and 200 bad hosts; one in five is ruled. Bad hosts link to each other and, as a cover, to good ones; a few good ones link to bad."""
    dice = random.Random(12)
    names = [f"h{i}.{'other' if i % 5 else 'good' if i < 2000 else 'bad'}.org" for i in range(2200)]
    bad = set(names[2000:])
    links = []
    for i, name in enumerate(names):
        for _ in range(12):
            to_bad = dice.random() < (0.6 if name in bad else 0.01)
            links.append((name, names[2000 + dice.randrange(200) if to_bad else dice.randrange(2000)], 1))
    ruled = names[::5]
    rules = [url_filter.Rule("allow", "good.org", "/ruled/"), url_filter.Rule("block", "bad.org", "/ruled/")]
    pages = [(i, f"http://{n}/ruled/x", "") for i, n in enumerate(ruled)] + [(5000 + i, f"http://{n}/x", "") for i, n in enumerate(names)]
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules=rules,
                                 links=spark.createDataFrame([x for x in links if x[0] != x[1]], "src string, dst string, weight long")).collect()
    assert all((r["verdict"] == "block") == (r["host"] in bad) for r in got if r["rule"])
    judged = {r["host"]: r["verdict"] == "block" for r in got if not r["rule"]}
    assert sum(judged[n] for n in bad) >= 0.9 * len(bad)
    assert sum(judged[n] for n in judged if n not in bad) <= 0.02 * 2000


def test_a_rule_for_some_pages_does_not_condemn_their_host(spark):
    pages = spark.createDataFrame([(1, "http://a.net/es/x", ""), (2, "http://a.net/x", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages).collect()} == {1: "block", 2: "allow"}


def test_crossover_keeps_every_document_once_and_bins_within_capacity():
    lengths = [DICE.randint(20, 70) for _ in range(200)]
    first, second = (packing.best_fit(lengths, DICE.sample(range(200), 200), [], 100) for _ in range(2))
    child = packing.crossover(lengths, first, second, 100, DICE)
    assert sorted(i for b in child for i in b) == list(range(200))
    assert max(sum(lengths[i] for i in b) for b in child) <= 100


def test_evolution_beats_its_first_packing():
    # Triples that fill bins exactly; best fit by falling size breaks them up.
    lengths = [n for _ in range(40) for a in [DICE.randint(260, 450)] for b in [DICE.randint(260, 450)] for n in (a, b, 1000 - a - b)]
    first = packing.best_fit(lengths, sorted(range(120), key=lambda i: -lengths[i]), [], 1000)
    assert len(packing.evolve(lengths, [], 1000, 1, population=12, generations=400)) < len(first)


def test_packed_sequences_are_gapless_and_hold_every_token(spark):
    texts = [" ".join(words(n)) for n in (0, 1, 3, 50, 51, 400)] * 6 + [None, " ".join(words(3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    pieces = packing.tokenize_pieces(docs, capacity=512)
    placed = packing.pack_pieces(pieces, capacity=512, block_size=10).collect()
    key = lambda r: (r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
    assert sorted(map(key, placed)) == sorted(map(key, pieces.collect()))
    used: dict[int, list] = {}
    for r in placed:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in used.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 512
    assert next(r for r in placed if r["doc_id"] == 36)["ids_crc32"] == zlib.crc32(b"\x01\0\0\0")
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_tiny_pieces_fill_their_sequences(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1 + id % 2 AS length", "id AS ids_crc32")
    placed = packing.pack_pieces(pieces, capacity=100, block_size=30)
    assert placed.count() == 3000 and placed.select("sequence_id").distinct().count() == 45


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.createDataFrame([(i, None if i % 50 == 0 else "é" * DICE.randint(0, 300), 1) for i in range(3000)]
                                 + [(7, "again", 1), (7, "again", 1)], "doc_id long, text string, shard int")
    got = sharding.shard_documents(docs).collect()
    loads = [sum(r["size"] for r in got if r["shard"] == s) for s in range(8)]
    assert len(got) == 3002 and max(loads) <= math.ceil(sum(loads) / 8 * 1.001) and min(loads) > 0.98 * max(loads)
    for s in range(8):
        own = sorted(r["slot"] for r in got if r["shard"] == s)
        assert own == list(range(len(own)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.shard_documents(docs, shards=n, slack=0.25).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_nearest_vectors_reach_the_recall_of_a_full_search(spark):
    dice = np.random.default_rng(5)
    points = dice.standard_normal((1500, 24)) * dice.uniform(0.8, 1.2, (1500, 1))
    points[3:40] = points[0]  # ties
    data = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    data += [(2000, None, "x"), (2020, [0.0] * 24, "x"), (2040, [float("nan")] * 24, "x"), (2060, [None] * 24, "x"), (2080, [1.0], "x")]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, score string")
    got = nearest.search_nearest(vectors, F.col("vec_id") % 20 == 0, cell_rows=150).toPandas()
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = (points * points[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & set(found["vec_id"]))
        assert list(found["rank"]) == list(range(1, 21))
        assert np.allclose(found["score"], scores[found["vec_id"]])
        if query == 0:
            assert list(found["vec_id"][:20]) == list(best)
    assert got["query_id"].nunique() == 75 and hits >= 0.9 * 75 * 20
    assert nearest.search_nearest(vectors.where("vec_id < 5"), F.col("vec_id") == 0).count() == 4
    assert nearest.search_nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_gradients_equal_differences():
    dice = np.random.default_rng(6)
    network = toxicity.new_network()._replace(output=dice.standard_normal(2 * toxicity.HIDDEN + 1))
    features, labels = dice.standard_normal((6, 5, toxicity.FEATURES)), np.array([0, 1, 1, 0, 1.0])
    loss, slopes = toxicity.gradients(network, features, labels)
    for name, slope in slopes._asdict().items():
        moved = getattr(network, name).copy()
        at = tuple(n // 2 for n in moved.shape)
        moved[at] += 1e-5
        other, _ = toxicity.gradients(network._replace(**{name: moved}), features, labels)
        assert math.isclose((other - loss) / 1e-5, slope[at], rel_tol=1e-3, abs_tol=1e-6)


def test_words_of_few_texts_weigh_little():
    texts = [["blorgface", f"once{i}"] if i % 10 == 0 else ["fine", f"once{i}"] for i in range(400)]
    weights = toxicity.label_weights(texts, np.array([int(i % 10 == 0) for i in range(400)]))
    common, rare, fine = weights[-1][toxicity.word_buckets(["blorgface", "once10", "fine"])]
    assert common > 3 * rare > 0 > fine


def test_calibration_follows_the_share_of_toxic_texts():
    dice = np.random.default_rng(8)
    labels = np.repeat([0, 1], 2000)
    logits = dice.normal(np.where(labels == 1, 1.0, -1.0), 1.0)  # log-odds of the label: 2 * logits when both are as common
    slope, offset = toxicity.calibrate(logits, labels, 0.1)
    assert math.isclose(slope, 2.0, rel_tol=0.15) and math.isclose(offset, math.log(0.1 / 0.9), rel_tol=0.15)
    assert toxicity.calibrate(logits[:5], labels[:5], 0.1) == (1.0, 0.0)


def test_toxicity_of_held_out_texts(spark):
    insults = ["blorgface", "snarkwit", "dumblefug"]  # invented insults

    def text(toxic):
        own = words(DICE.randint(5, 150))
        for at in range(0, len(own), 30) if toxic else ():
            own.insert(at, DICE.choice(insults))
        return " ".join(own)

    made = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in made] + [(1000, None, "x"), (1001, "", "x"), (1002, "fine " * 50000, "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in made if i < 600] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in made if i >= 600]) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s < 0.3}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_clustered_vectors_are_found_by_reading_few(spark):
    dice = np.random.default_rng(1)
    points = dice.standard_normal((500, 64))[dice.integers(0, 500, 50_000)] + 0.35 * dice.standard_normal((50_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>").repartition(8)
    got = nearest.search_nearest(vectors, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found["vec_id"]))
    assert len(got) == 500 * 20 and hits >= 0.9 * len(got)
    assert got.groupby("query_id")["n_probed"].first().mean() < 0.05 * len(points)


def test_packing_work_grows_with_the_number_of_blocks(spark, monkeypatch):
    tasks, saved = [], packing.saved
    monkeypatch.setattr(packing, "saved", lambda df, name: tasks.append(df.rdd.getNumPartitions()) or saved(df, name) if name == "packing-islands" else saved(df, name))
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                                      (F.col("id") % 900 + 100).alias("length"), F.lit(0).cast("long").alias("ids_crc32"))
    for blocks in (4, 40):
        assert packing.pack_blocks(pieces, blocks, 4096, islands=2, epochs=1).count() == 3000
    assert tasks == [2, 20]
