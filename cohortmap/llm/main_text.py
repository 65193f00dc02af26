"""Main text of HTML pages by the maximum-scoring run of words and tags.

A page is a sequence of words and tags. Words score positive where pages with
a marked article show content, tags score negative by how typical they are of
the rest of a page, and one linear scan finds the contiguous run with the
highest score. Words that stand in menus, adverts, forms, comments and the
like inside that run are left out of the text; inside an article they and all
tags score nothing, so that no part of it is cut off.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import rows

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # A drawing is complete when its tag closes itself; one that is never closed doesn't swallow what follows.
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:(?<=/)>|>[^<]*+(?:<(?!/?svg[\s/>])[^<]*+)*+</svg\s*>)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(/?)([a-z][\w:-]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*[\"']?([^\"'>]+)", re.I)

SECTIONS = frozenset("html head title body main article section div nav header footer aside form dialog".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements that count as sections only where their class, id or role says that they aren't content.
GROUPS = frozenset("ul ol dl table p button".split())
# Elements, and words in class, id or role, that mark what isn't part of an article.
ASIDE_TAGS = frozenset("head nav footer aside dialog button".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|disqus|footer|menu"
    r"|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|search|sponsor\w*|subscribe|toolbar)(?:$|[-_\s])", re.I)
# These often mark the same, but are also given to what stands around an article.
BOX_TAGS = frozenset(["form"])
BOXES = (r"(?<!has-)(?<!no-)(?<!with-)(?:banner|form|(?<!article-)(?<!entry-)(?<!post-)header|share|sharing|sidebar|social"
         r"|(?<!elementor-)widget)")
BOX_NAMES = re.compile(rf"(?:^|[-_\s]){BOXES}(?:$|[-_\s])", re.I)
# A paragraph is such a box only if that is its whole class: "market-share" isn't one.
BOX_CLASS = re.compile(rf"(?:^|\s){BOXES}(?:$|\s)", re.I)
# Their class describes the whole page, not what stands in them.
WHOLE = frozenset("html body main article".split())
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Part(NamedTuple):
    """A run of text (``tag`` None) or a tag, with the sections around it."""

    tag: str | None
    text: str
    sections: tuple[str, ...]


class Weights(NamedTuple):
    """Score of a word by its section, and of a tag by its name; what is missing scores like content."""

    sections: dict[str, float]
    tags: dict[str, float]


def parts(page: str) -> Iterator[Part]:
    """Texts and tags in page order. Markup may be cut off or left unclosed."""
    open_sections: list[tuple[str, str]] = []
    names: tuple[str, ...] = ()
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield Part(None, page[at:m.start()], names)
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing = bool(m[2] or m[5])
        if open_sections and open_sections[-1][0] == "p" and tag != "br" and tag not in INLINE:
            open_sections.pop()  # any other block ends a paragraph
            names = tuple(name for _, name in open_sections if name)
        if tag in SECTIONS or tag in GROUPS:
            if closing:
                last = next((i for i in range(len(open_sections) - 1, -1, -1) if open_sections[i][0] == tag), None)
                if last is not None:
                    del open_sections[last:]
            else:
                marks = " ".join(CAMEL.sub("-", v.strip()) for _, v in ATTRIBUTE.findall(m[4] or m[7] or ""))
                named = tag in SECTIONS or tag in ASIDE_TAGS or ASIDE_NAMES.search(marks) or BOX_NAMES.search(marks)
                open_sections.append((tag, f"{tag} {marks}".strip() if named else ""))
            names = tuple(name for _, name in open_sections if name)
        yield Part(tag, "", names)
    if at < len(page):
        yield Part(None, page[at:], names)


def is_aside(name: str) -> bool:
    """Whether a section is known not to be content, whatever it holds."""
    tag, _, marks = name.partition(" ")
    return tag in ASIDE_TAGS or tag not in WHOLE and ASIDE_NAMES.search(marks) is not None


def is_box(name: str) -> bool:
    """Whether a section is no content unless the article stands in it."""
    tag, _, marks = name.partition(" ")
    return tag in BOX_TAGS or tag not in WHOLE and (BOX_CLASS if tag == "p" else BOX_NAMES).search(marks) is not None


def aside_at(sections: tuple[str, ...], wrappers: frozenset[str] = frozenset()) -> int | None:
    """Place of the outermost section that isn't content. Boxes among ``wrappers`` and an article's own header are."""
    for i, name in enumerate(sections):
        if is_aside(name) or name not in wrappers and is_box(name):
            return i
        if name.partition(" ")[0] == "header" and not any(s.startswith("article") for s in sections[:i]):
            return i
    return None


def find_wrappers(found: list[Part]) -> frozenset[str]:
    """Boxes that hold at least half of the words that stand in articles, as where a page's layout is named after its sidebar."""
    total, words = 0, defaultdict(int)
    for sections, n in word_counts(found).items():
        article = article_at(sections)
        if article is not None and not any(map(is_aside, sections)):
            total += n
            for name in set(sections[:article]):
                words[name] += n
    return frozenset(name for name, n in words.items() if 2 * n >= total > 0 and is_box(name))


def word_counts(found: list[Part]) -> dict[tuple[str, ...], int]:
    """Number of words by the sections around them."""
    words: dict[tuple[str, ...], int] = defaultdict(int)
    for p in found:
        if p.tag is None:
            words[p.sections] += len(p.text.split())
    return words


def article_at(sections: tuple[str, ...]) -> int | None:
    """Place of the outermost article among ``sections``."""
    return next((i for i, s in enumerate(sections) if s.partition(" ")[0] == "article"), None)


def judge(sections: tuple[str, ...], weights: Weights, main: bool, wrappers: frozenset[str]) -> tuple[bool, float, bool]:
    """Whether a text in ``sections`` is content, the score of its words, and whether tags there cost anything.

    What stands in an article is content; elsewhere the innermost section with
    a weight decides. Inside an article, a section known as content or (with
    ``main``) the page's main element, boxes and tags cost nothing, so that the
    best run spans them.
    """
    aside = aside_at(sections, wrappers)
    around = sections[:aside]
    article = article_at(around) is not None
    known = [weights.sections[s] for s in around if s in weights.sections]
    score = 1.0 if article or not known else known[-1]
    within = article or any(v > 0 for v in known) or main and any(s.partition(" ")[0] == "main" for s in around)
    if aside is None and score > 0:
        return True, score, not within
    return False, 0.0 if within else -0.02, not within


def learn_weights(pages: DataFrame, page_id: str = "page_id", html: str = "html", sample: int = 2000) -> Weights:
    """Weights from pages that mark their article, at most ``sample`` of them, taken by a hash of their number.

    For each section and tag: the log of how often it holds content against
    how often it doesn't. Left out are sections seen on fewer than 5 occasions
    and those that tell nothing: without class, id or role, seen around an
    article, or with both kinds of text.
    """
    known = pages.select(F.col(page_id).alias("page_id"), F.col(html).alias("html"))
    chosen = (known.where(F.col("html").rlike("(?i)<article[\\s>]")).select("page_id")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0])
        for (texts,) in rows(batches):
            for page in texts:
                found = list(parts(page or ""))
                wrappers = find_wrappers(found)
                for p in found:
                    article, aside = article_at(p.sections), aside_at(p.sections, wrappers) is not None
                    inside = article is not None and not aside
                    if p.tag:
                        seen["tag", p.tag][inside] += 1
                    elif not aside:  # a menu inside a section says nothing about the section
                        for s in p.sections[article:]:
                            seen["section", s][inside] += len(p.text.split())
                    for s in p.sections[:article or 0] if p.tag == "article" else ():
                        seen["around", s][0] += 1
        yield pa.RecordBatch.from_pylist([{"kind": k, "name": n, "outside": v[0], "inside": v[1]}
                                          for (k, n), v in seen.items()],
                                         pa.schema([("kind", pa.string()), ("name", pa.string()),
                                                    ("outside", pa.int64()), ("inside", pa.int64())]))

    counted = (known.join(F.broadcast(chosen), "page_id").select("html")
               .mapInArrow(count, "kind string, name string, outside long, inside long")
               .groupBy("kind", "name").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
               .where("outside + inside >= 5 OR kind = 'around'").collect())
    odds = {(r["kind"], r["name"]): math.log((r["inside"] + 1) / (r["outside"] + 1)) for r in counted}
    return Weights({n: max(-0.02, min(1.0, v)) for (k, n), v in odds.items()
                    if k == "section" and " " in n and abs(v) >= 1 and ("around", n) not in odds},
                   {n: max(-0.1, min(-0.01, (v - 2.0) / 20)) for (k, n), v in odds.items() if k == "tag"})


def main_text(page: str | None, weights: Weights) -> str:
    """Text of the best run of ``page``: one line per block, white space inside a block as one space.

    Where nothing but boxes holds text, as on a page that is one form, they are the content.
    """
    found = list(parts(page or ""))
    return best_run(found, weights, find_wrappers(found)) or best_run(
        found, weights, frozenset(name for p in found for name in p.sections if is_box(name)))


def best_run(found: list[Part], weights: Weights, wrappers: frozenset[str]) -> str:
    """Text of the run with the highest score."""
    best = total = 0.0
    start = first = last = 0
    content: list[bool] = []
    main = not any(p.tag == "article" and aside_at(p.sections, wrappers) is None for p in found)
    known: dict[tuple[str, ...], tuple[bool, float, bool]] = {}
    sections = None
    for i, p in enumerate(found):
        if p.sections is not sections:
            sections = p.sections
            if sections not in known:
                known[sections] = judge(sections, weights, main, wrappers)
            wanted, score, costly = known[sections]
        if p.tag:
            if costly:
                total += weights.tags.get(p.tag, -0.01)
        else:
            total += score * len(p.text.split())
        content.append(wanted and not p.tag)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    blocks, current = [], []
    for p, wanted in zip(found[first:last], content[first:last]):
        if p.tag is None and wanted:
            current.append(p.text)
        elif p.tag == "br":
            current.append(" ")
        elif p.tag and p.tag not in INLINE:
            blocks.append(current)
            current = []
    lines = (" ".join(entities.unescape("".join(b)).split()) for b in [*blocks, current])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                      weights: Weights | None = None) -> DataFrame:
    """Main text of every page as ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    A page that is NULL, empty or without words outside menus and the like has
    an empty text. Repeated pages give repeated rows, an empty table none.
    """
    learned = weights or learn_weights(pages, page_id, html)
    kept = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, learned) for (pages,) in rows(iter([batch.select(["html"])])) for page in pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = kept.schema["page_id"].dataType.simpleString()
    return kept.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
