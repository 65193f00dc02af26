"""Operators that read one text at a time, against plain versions and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer, models, normalizers

from cohortmap.llm import contamination, license_scan, license_texts, main_text, packing, queries, token_count

ODD = "doc_id long, text string, score string, id long, size string, n_words int"


def odd_docs(spark, *texts):
    """Rows with the given texts and with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", -1, None, 7) for i, t in enumerate(texts)], ODD)


def test_licence_places_equal_a_plain_search(spark):
    texts = ["CC BY-NC 4.0, cc-by cc by", "GNU General  Public\nLicense. All rights reserved; ALL RIGHTS RESERVED",
             "all all rights reserved rights", "éall rights reserved", None, "", "Released under the MIT License.", "all rights " * 20000]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(odd_docs(spark, *texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        starts = {(t.label, at) for t in license_scan.PHRASES for at in range(len(words))
                  if words[at:at + len(t.text.split())] == t.text.split()}
        places = [at for _, at in starts]
        assert (found[i]["n_words"], found[i]["n_base"], found[i]["first_word"], found[i]["last_word"]) == (
            len(words), len(starts), min(places, default=None), max(places, default=None))
        assert found[i]["base_labels"] == ",".join(sorted({label for label, _ in starts}))
    assert found[6]["labels"] == "mit" and found[6]["score"] == 1.0
    assert found[4]["score"] == 0.0


def test_whole_licences_are_found_with_changed_words(spark):
    dice = random.Random(7)
    texts, want = [], []
    for label, text, key in license_texts.WHOLE_TEXTS:
        words = re.findall(r"[A-Za-z0-9]+", text)
        plain = " ".join(words).lower()
        fixed = len(plain[:plain.index(key)].split())
        for kind in ("same", "replaced", "added", "missing", "key gone"):
            own = list(words)
            for at in sorted(dice.sample([i for i in range(2, len(words)) if not fixed <= i < fixed + len(key.split())], 5), reverse=True):
                own[at:at + 1] = {"replaced": ["zebra"], "added": [own[at], "zebra"], "missing": []}.get(kind, [own[at]])
            if kind == "key gone":
                own[fixed + 1] = "zebra"
            texts.append("Some code of ours. " * 30 + " ".join(own) + " print it")
            want.append((label, kind))
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(odd_docs(spark, *texts, "free software without warranty of any kind " * 50)).collect()}
    for i, (label, kind) in enumerate(want):
        if kind == "key gone":
            assert label != "zlib" or found[i]["labels"] == ""  # the others' shorter notices are still whole
        else:
            assert label in found[i]["labels"].split(",") and found[i]["score"] > (0.99 if kind == "same" else 0.7), (label, kind, found[i])
    assert found[len(want)]["labels"] == ""


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy now</div>
<article><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld<br>word.<p>Second
 block</p><aside>Aside</aside><div id="comments"><p>Nice post</p></div><p>Third &eacute;</p></article>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_leaves_out_what_is_not_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>cut <b>off</b> &amp", "x"),
                                   (5, "u", "<nav>only a menu</nav>", "x"), (6, "u", "a < b <" + "p>c<" * 20000, "x")],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert got[1]["text"] == "Head & line\nOne bold word.\nSecond block\nThird é"
    assert got[1]["n_chars"] == len(got[1]["text"])
    assert [got[i]["text"] for i in (2, 3, 4, 5)] == ["", "", "cut off &", ""]
    assert got[6]["text"].startswith("a < b")
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><div class="page no-header"><p>One two three.</p></div></body>', "One two three."),
    ('<ul class="menu"><li>Home<ul><li>Sub</li></ul><li>About</ul><p>One two.</p><ul><li>a<li>b</ul>', "One two.\na\nb"),
    ('<p>One two three four five.<p class="notice">We use <b>cookies</b><br>here<p>Six seven.', "One two three four five.\nSix seven."),
    ('<div class="siteHeader">Name</div><div class="post-header"><h1>Head</h1></div><p>One two.</p><button>Share</button>', "Head\nOne two."),
    ('<p>One.</p><svg-icon name="x"></svg-icon><p>Two <svg class="a > b"/>three.</p><select-box>Four.</select-box>', "One.\nTwo three.\nFour."),
    ('<p>One <svg><title>Icon</title><path d="M0"/></svg>two.<svg width="1"><p>Three.<svg><text>Icon</text></svg>', "One two.\nThree."),
    ('<div role="main"><p>One two.</p></div><div role="complementary">Side</div><ol class="commentlist"><li>Nice</ol>', "One two."),
])
def test_class_and_role_mark_what_is_left_out(page, text):
    assert main_text.main_text(page, main_text.Weights({}, {})) == text


ARTICLE = "<article><h1>Head</h1><p>One two three four.</p></article>"


@pytest.mark.parametrize("before, after", [
    ('<div class="widget Blog">', "</div>"), ('<div class="elementor-widget elementor-widget-text">', "</div>"),
    ('<div id="wrapper" class="right-sidebar">', "</div>"), ('<form id="aspnetForm">', "</form>"), ("<article>", '<p class="market-share">Five.</p></article>'),
])
@pytest.mark.parametrize("marked", [True, False])
def test_boxes_around_an_article_are_no_boxes(before, after, marked):
    inside = ARTICLE if marked else re.sub("</?article>", "", ARTICLE)
    menu = '<nav>Menu</nav><div class="sidebar"><article>Teaser.</article></div><div class="comments"><article>' + "<p>So many words.</p>" * 9 + "</article></div>"
    text = main_text.main_text(f"<body>{before}{inside}<div class='share'>Share</div>{after}{menu if marked else '<nav>Menu</nav>'}</body>", main_text.Weights({}, {}))
    assert text.startswith("Head\nOne two three four.") and "Menu" not in text and "many" not in text
    assert not marked or "Share" not in text and "Teaser" not in text and ("Five." in text) == ("Five" in after)


def test_sections_with_long_class_lists_find_their_weight(spark):
    long = f'<div class="{" ".join(f"pad-{i}" for i in range(60))}"><p>teaser words again</p></div>'
    pages = spark.createDataFrame([(i, "u", f"<body><article><p>Story {i}.</p></article>{long}</body>") for i in range(9)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in main_text.extract_main_text(pages).collect()} == {f"Story {i}." for i in range(9)}


def test_articles_are_kept_where_other_text_outweighs_them(spark):
    thread = '<div class="thread-x"><div>' + "<p>so many words of talk</p>" * 60 + "</div></div>"
    marked = '<html><body class="home"><div class="wrap"><article><div class="story"><p>Short {} piece.</p></div></article>' + thread + "</div></body></html>"
    plain = '<html><body class="home"><div class="wrap"><div class="story"><div><p>No article mark.</p></div></div>' + thread + "</div></body></html>"
    pages = spark.createDataFrame([(i, "u", marked.format(i)) for i in range(20)] + [(20, "u", plain)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {**{i: f"Short {i} piece." for i in range(20)}, 20: "No article mark."}


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", '<div class="story"><div>{}</div></div>'])
def test_boxes_inside_an_article_cut_nothing_off(around):
    weights = main_text.Weights({"div story": 1.0}, dict.fromkeys(("a", "li", "ul", "div", "img"), -0.1))
    links = '<div class="related"><ul>' + '<li><a href="/x">More</a></li>' * 50 + "</ul></div>"
    page = f"<nav>{links}</nav>" + around.format(f"<h1>Head</h1>{links}<p>Long {'text ' * 40}</p>{links}{'<img>' * 50}<p>The end.</p>") + links
    assert main_text.main_text(page, weights) == f"Head\nLong {'text ' * 40}".strip() + "\nThe end."


def test_token_counts_equal_a_unigram_tokenizer(spark):
    pieces = token_count.read_pieces()
    low = min(score for _, score in pieces)
    # The tokenizer needs its byte pieces in the vocabulary; they get the lowest score, as unknown text does.
    vocabulary = [("<unk>", low)] + [(f"<0x{b:02X}>", low) for b in range(256)] + pieces
    plain = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    plain.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    dice = random.Random(1)
    texts = ["".join(dice.choice("aabcdeimnorst  \n\t\r\u00a0▁éß中\U0001F600\x02.,1") for _ in range(60)) for _ in range(300)] + [None, "", " ", "  ", "\n", "a\n\n  b\t\tc ", "    def f():\n        return 1\n", "ab " * 50000]
    got = {r["doc_id"]: r["n_tokens"] for r in token_count.count_tokens(odd_docs(spark, *texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [len(plain.encode(t or "").ids) for t in texts]


def test_ties_go_to_the_earliest_start():
    counter = token_count.Counter([("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("▁aa", -3.0)])
    assert counter.word("▁aa") == (1, -3.0)


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["İstanbul ΑΣ x. Σ, é ’s it's don't a\x1cb c\u2003d <|endoftext|> ab<|endoftext|>c. 中文 1234. ﬁ ǅ. a.b ,. ŉ E\u0301a", None, "", " "]
    encoder = packing.Encoder(tokenizer.to_str(), remember=5)
    for _ in range(3):  # from an empty memory, a filled one and after forgetting
        assert [ids.tolist() for ids in encoder.encode(texts)] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_best_match_is_the_least_distance_to_a_substring():
    dice = random.Random(2)
    for _ in range(60):
        item, text = ("".join(dice.choice("ab c") for _ in range(n)) for n in (dice.randint(1, 9), dice.randint(0, 12)))
        every = [edit_distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
        assert contamination.best_match(item, text)[0] == min(every)


def test_changed_passages_are_found_up_to_the_budget(spark):
    dice = random.Random(3)
    words = lambda n: " ".join("".join(dice.choice("abcdefghijkl") for _ in range(dice.randint(2, 8))) for _ in range(n))
    item, other = words(40), words(40)
    budget = contamination.edit_budget(len(item), 0.08, 12)

    def changed(edits):
        at = sorted(dice.sample(range(0, len(item), 5), edits))
        return "".join(c if i not in at else "#" for i, c in enumerate(item))

    texts = [f"{words(300)} {item.upper()}\n{words(9)}", f"{words(50)} {changed(budget)}", changed(budget + 1), words(400), None, "",
             f"{item} {other}"]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in
           contamination.find_contamination(odd_docs(spark, *texts), benchmark).collect()}
    assert got == {(0, 1): 0, (1, 1): budget, (6, 1): 0, (6, 2): 0}
    assert contamination.find_contamination(odd_docs(spark, *texts), benchmark.limit(0)).count() == 0


def test_short_items_match_whole_words_and_are_marked(spark):
    texts = ["It was yesterday.", "Yesterday? Yes!", "eyes, yes_no", "我说是的。", "yes"]
    benchmark = spark.createDataFrame([(1, "yes"), (2, "是")], "item_id long, text string")
    got = contamination.find_contamination(odd_docs(spark, *texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"], r["end"], r["short"]) for r in got) == [
        (1, 1, 0, 14, True), (3, 2, 0, 3, True), (4, 1, 0, 3, True)]


@pytest.mark.parametrize("query", [queries.license_labels, queries.token_counts, queries.document_shards, queries.near_copy_classes])
def test_every_document_of_a_dirty_table_has_one_row(spark, odd, query):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert sorted(r[0] for r in query(spark, odd).select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())
