"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of tags from the root.  Blocks of one path
share a role on the page, so text length and punctuation are summed up by
path: article text sits on paths with long, punctuated blocks, menus on paths
with many short ones.  Both ratios are smoothed over neighbouring paths, fused
to one score, and paths above a threshold are content.  An article or main
element raises the score by the share of the page's text it holds, and a name
such as "sidebar" lowers it.  A heading goes with the text below it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.common import table
from sitecorpus.session import ship_package

#: Comments, declarations and tags.  A tag ends at ">" outside quotes, or before the next "<" if it is never closed.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:(?:[^<>\"']|\"[^\"<]*+\"|'[^'<]*+')*+(?=>)|[^<>]*+))>?", re.S
)
#: Elements whose content is no markup; it is skipped up to the end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same set closes, as browsers do.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: Page parts that never belong to the article.
ASIDES = set("nav aside footer menu dialog button select object svg canvas audio video head".split())
#: Names in class, id and role attributes of comments, which can be longer than the article.
COMMENT_NAMES = set("comment comments commentlist discussion disqus replies respond".split())
#: Names that mark other parts outside the article; their texts are short.
ASIDE_NAMES = COMMENT_NAMES | set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "dialog footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words that a name can add to one of the above without changing what it names.
PLAIN_PARTS = set(
    "area bar block body bottom box button buttons center column container content fixed form group header inner item items left link links list "
    "main module open outer page panel post posts primary right row secondary section side site small text title top wrap wrapper".split()
)
#: Names that say what an element has or lacks, not what it is.
STATE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+", re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟।]")
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: How much an article element that holds all text of the page adds to the score, as a multiple of it.
ARTICLE_BONUS = 2
#: Characters of prose that can speak against a name.
LEAST_PROSE = 100
#: What the score of a path counts outside the article or container of the best path, and below a name that speaks against it.
STRAY_WEIGHT = 0.5
NAMED_WEIGHT = 0.2


@dataclass
class TagPath:
    """What the text blocks of one path of tags amount to.

    ``names`` are the last element's names that speak against it; ``article`` is the
    outermost article or main element on the path, -1 if there is none; ``prose``
    counts the characters of punctuated blocks outside links; ``is_named`` tells
    that a name on the path speaks against it after a look at the page's text.
    """

    parent: int
    label: str
    aside: bool
    names: frozenset[str]
    article: int
    blocks: int = 0
    chars: int = 0
    linked: int = 0
    marks: int = 0
    prose: int = 0
    is_named: bool = False


@dataclass
class Page:
    """A page cut into blocks of text, each on its tag path."""

    paths: list[TagPath] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _aside_names(name: str) -> set[str]:
    """The names of ``ASIDE_NAMES`` that a class or id consists of; none if it has a word that may mean something else."""
    whole, parts = re.sub(r"[^a-z]", "", name.lower()), {x.lower() for x in NAME.findall(name) if not x.isdigit()}
    if whole in ASIDE_NAMES:
        return {whole}
    return parts & ASIDE_NAMES if parts <= ASIDE_NAMES | PLAIN_PARTS else set()


def _describe(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str], str]:
    """Whether an element is outside the article for certain, its names that speak for it, and its first class or id."""
    name, names = "", {"form"} if tag == "form" else set()
    aside = tag in ASIDES or (tag == "header" and not in_article)
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(values)
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true") or (key == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            aside = True
        elif key in ("class", "id", "role"):
            name = name or value
            if tag not in ("html", "body", "main", "article"):
                value = STATE.sub(" ", value)
                names.update(*map(_aside_names, value.split()))
    return aside, frozenset(names), name


def _weigh_names(paths: list[TagPath]) -> None:
    """Mark the paths below named parts and forms, unless the page's text speaks against it.

    A name means nothing on an element that holds most of the prose, nor
    anywhere on the page if all elements with it hold most of it together;
    prose in an article element counts more.
    Comments can be most of a page, so they are outside the article for
    certain, but for names around the first article, main or h1 element.
    """
    if not any(p.names for p in paths):
        return
    first = next((i for i, p in enumerate(paths) if not p.aside and (p.label in ARTICLES or p.label == "h1")), 0)
    around = set()
    while first > 0:
        around.add(first)
        first = paths[first].parent
    for i, p in enumerate(paths):
        p.aside = p.aside or (i > 0 and paths[p.parent].aside) or (i not in around and not COMMENT_NAMES.isdisjoint(p.names))
    held = [0 if p.aside else p.prose * (1 + ARTICLE_BONUS * (p.article >= 0)) for p in paths]
    prose = held.copy()
    for i in range(len(paths) - 1, 0, -1):
        held[paths[i].parent] += held[i]
    most = max(LEAST_PROSE, held[0] / 2)
    named: list[frozenset[str]] = []
    by_name = Counter()
    for i, p in enumerate(paths):
        own = frozenset() if held[i] > most else p.names - COMMENT_NAMES
        named.append(own | named[p.parent] if i else own)
        by_name.update(dict.fromkeys(named[i], prose[i]))
    for p, names in zip(paths, named):
        p.is_named = any(by_name[name] <= most for name in names)


def cut_page(source: str) -> Page:
    """Read the markup once, from start to end."""
    page, known = Page([TagPath(-1, "", False, frozenset(), -1)]), {}
    open_tags: list[tuple[str, int]] = []
    open_counts: dict[str, int] = {}
    text: list[str] = []
    links = [0, 0]  # open links, characters inside links

    def end_block() -> None:
        block = " ".join("".join(text).split())
        if block:
            at = open_tags[-1][1] if open_tags else 0
            path = page.paths[at]
            page.blocks.append((at, block))
            path.blocks += 1
            path.chars += len(block)
            path.linked += min(links[1], len(block))
            marks = len(PUNCTUATION.findall(block))
            path.marks += marks
            path.prose += max(0, len(block) - links[1]) if marks else 0
        text.clear()
        links[1] = 0

    def close(tag: str) -> None:
        while open_tags:
            last = open_tags.pop()[0]
            open_counts[last] -= 1
            if last == tag:
                return

    def add(part: str) -> None:
        if part:
            part = html.unescape(part) if "&" in part else part
            text.append(part)
            links[1] += len(part) if links[0] else 0

    at = 0
    while found := MARKUP.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in INLINE:
            if tag == "a":
                links[0] = 0 if closing else 1
            elif tag == "br":
                text.append(" ")
            continue
        end_block()
        if closing:
            if open_counts.get(tag):
                close(tag)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID or found[3].endswith("/") and tag in ("path", "use"):
            continue
        for group in SIBLINGS:
            if tag in group and open_tags and open_tags[-1][0] in group:
                close(open_tags[-1][0])
        if open_tags and open_tags[-1][0] == "p":
            close("p")
        outer = open_tags[-1][1] if open_tags else 0
        above = page.paths[outer]
        aside, names, name = _describe(tag, found[3], above.article >= 0)
        key = (outer, tag, name, aside, names)
        if key not in known:
            known[key] = new = len(page.paths)
            article = above.article if above.article >= 0 or tag not in ARTICLES else new
            page.paths.append(TagPath(outer, tag, aside or above.aside, names, article))
        open_tags.append((tag, known[key]))
        open_counts[tag] = open_counts.get(tag, 0) + 1
    add(source[at:])
    end_block()
    _weigh_names(page.paths)
    return page


def _reach(paths: list[TagPath]) -> list[tuple[int, int]]:
    """For each path a number and the last number below it, so that two numbers tell whether a path goes on from another."""
    below = [1] * len(paths)
    for i in range(len(paths) - 1, 0, -1):
        below[paths[i].parent] += below[i]
    first, free = [0] * len(paths), [1] * len(paths)
    for i in range(1, len(paths)):
        parent = paths[i].parent
        first[i] = first[parent] + free[parent]
        free[parent] += below[i]
    return [(start, start + size - 1) for start, size in zip(first, below)]


def _neighbours(page: Page, runs: list[int], reach: list[tuple[int, int]]) -> Counter:
    """How often each path stands between which two others, as (path, before, after).

    A neighbour counts where the path stands in the neighbour's own article and container, and a name speaks against both or
    neither; else the path itself takes its place.
    """

    def beside(path: int, other: int) -> int:
        here, there = page.paths[path], page.paths[other]
        start, end = reach[max(0, there.parent)]
        together = here.article == there.article and here.is_named == there.is_named and start <= reach[path][0] <= end
        return other if together else path

    triples = Counter(zip(runs, [runs[0], *runs], [*runs[1:], runs[-1]]))
    found = Counter()
    for (path, before, after), n in triples.items():
        found[path, beside(path, before), beside(path, after)] += n
    return found


def _smooth(values: dict[int, float], neighbours: Counter) -> dict[int, float]:
    """Weigh each value with its neighbours, one to two to one."""
    sums, counts = dict.fromkeys(values, 0.0), Counter()
    for (path, before, after), n in neighbours.items():
        sums[path] += n * (values[before] + 2 * values[path] + values[after]) / 4
        counts[path] += n
    return {path: total / counts[path] for path, total in sums.items()}


def _headings_of(page: Page, headings: set[int], content: set[int]) -> set[int]:
    """The headings with content below them, before the next heading of their rank, in at least half of their places."""
    opened, places = Counter(), Counter()
    has_content = dict.fromkeys(HEADINGS, False)
    for path, _ in reversed(page.blocks):
        if path in content:
            has_content = dict.fromkeys(HEADINGS, True)
        elif path in headings:
            rank = page.paths[path].label
            places[path] += 1
            opened[path] += has_content[rank]
            has_content.update((h, False) for h in HEADINGS if h >= rank)
    return {path for path, n in places.items() if 2 * opened[path] >= n}


def content_paths(page: Page, threshold: float) -> set[int]:
    """The paths whose score is at least ``threshold`` of the best path's, and their headings.

    Paths in menus and the like are out, and so are named parts and mostly linked ones outside the best path's article.
    """
    used = {i for i, p in enumerate(page.paths) if p.blocks and not p.aside}
    headings = {i for i in used if page.paths[i].label in HEADINGS}
    body = used - headings or used
    if not body:
        return set()
    reach = _reach(page.paths)
    neighbours = _neighbours(page, [path for path, _ in groupby(path for path, _ in page.blocks if path in body)], reach)
    plain = {i: page.paths[i].chars - page.paths[i].linked for i in body}
    held = Counter()
    for i in body:
        held[page.paths[i].article] += plain[i]
    held[-1] = 0
    bonus = {article: 1 + ARTICLE_BONUS * n / max(1, sum(plain.values())) for article, n in held.items()}
    marks = _smooth({i: page.paths[i].marks / page.paths[i].blocks for i in body}, neighbours)

    def scores(chars: dict[int, float]) -> dict[int, float]:
        length = _smooth({i: chars[i] / page.paths[i].blocks for i in body}, neighbours)
        weight = {i: bonus[page.paths[i].article] * (NAMED_WEIGHT if page.paths[i].is_named else 1) for i in body}
        return {i: weight[i] * (length[i] * (1 + marks[i])) ** 0.5 for i in body}

    fused = scores(plain)
    best = max(fused, key=fused.get)
    article, (start, end) = page.paths[best].article, reach[max(0, page.paths[best].parent)]
    near = {i for i in body if page.paths[i].article == article and (article >= 0 or start <= reach[i][0] <= end)}
    # In an article, links count as text: titles of sources then pass, words of menus don't.
    with_links = scores({i: page.paths[i].chars for i in body}) if article >= 0 else fused
    linked = {i for i in used if 2 * page.paths[i].linked > page.paths[i].chars}
    least = threshold * fused[best]
    content = {i for i in near if (with_links[i] if i in linked else fused[i]) >= least and (article >= 0 or i not in linked)}
    content |= {i for i in body - near - linked if not page.paths[i].is_named and fused[i] * STRAY_WEIGHT >= least}
    return content | _headings_of(page, headings - content - linked, content)


def main_text(source: str | None, threshold: float = 0.2) -> str:
    """The article of a page: its blocks in page order, two line feeds between them; empty for null."""
    page = cut_page(source or "")
    wanted = content_paths(page, threshold)
    return "\n\n".join(block for path, block in page.blocks if path in wanted)


def extract_main_text(source: Column, threshold: float = 0.2) -> Column:
    """A column of ``main_text``."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, threshold) for p in pages], dtype="object")

    return extracted(source)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
