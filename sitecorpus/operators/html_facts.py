"""Parse every HTML page once into structural facts.

This is the only Python stage of the page pipeline.  Each task decodes its
pages (UTF-8, invalid bytes dropped), runs the standard library's
``html.parser`` over them, and emits one ``page_facts`` row per page: those
of the elements that the job at hand looks at, in document order, with their
text and attributes.  Pages are parsed where they are read; only the facts
asked for leave the task.  It applies no business rule; titles, headings, dates,
tags, emails, phones and people are all derived afterwards with Spark
Column expressions, joins and windows.

The tree is built the way a lenient HTML tree builder does it: void
elements never take children, an end tag closes the nearest open element
with that name (or is ignored when none is open), and elements still open
at the end are closed.  An element whose whole text is read, such as a heading
or a link, also ends where the next of its kind begins.  ``script`` and ``style`` content is raw text, so a
``</p>`` inside a script does not close anything.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.emails import EMAIL_PATTERN
from ..session import ship_package

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
RAW_TEXT_TAGS = frozenset({"script", "style"})
# Elements whose whole text is read; they never hold each other.
WHOLE_TEXT_TAGS = frozenset({"title", "h1", "h2", "a", "time"})
# Elements inside a line of text; all others start a new block.
INLINE_TAGS = frozenset("a abbr b big br cite code em font i mark q s small span strong sub sup time u".split())
# Where an article stands, from the widest to the narrowest.
REGION_TAGS = {"body": 1, "main": 2, "article": 3}
# Parts of a page that aren't its content, by tag and by class.
ASIDE_TAGS = frozenset("nav header footer aside noscript template title head button select textarea label".split())
LONE_SURROGATE = re.compile("[\ud800-\udfff]")
ASIDE_CLASS = re.compile("ad|ads|advert.*|banner|cookie.*|comments?|sidebar|share|social|newsletter|breadcrumbs?")

PAGE_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
        T.StructField("titles", T.ArrayType(T.StringType())),
        T.StructField("h1", T.ArrayType(T.StringType())),
        T.StructField("h2", T.ArrayType(T.StringType())),
        T.StructField(
            "metas",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("property", T.StringType()),
                        T.StructField("content", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "times",
            T.ArrayType(
                T.StructType(
                    [T.StructField("datetime", T.StringType()), T.StructField("text", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "anchors",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("href", T.StringType()),
                        T.StructField("abs_href", T.StringType()),
                        T.StructField("rel", T.StringType()),
                        T.StructField("text", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "jsonld",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("block_no", T.IntegerType()),
                        T.StructField("obj_no", T.IntegerType()),
                        T.StructField("date_published", T.StringType()),
                        T.StructField("date_created", T.StringType()),
                        T.StructField("date_modified", T.StringType()),
                        T.StructField("keywords_text", T.StringType()),
                        T.StructField("keywords_items", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "email_elems",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("kind", T.StringType()),
                        T.StructField("value", T.StringType()),
                        T.StructField("context", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "blocks",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("region", T.StringType()),
                        T.StructField("aside", T.BooleanType()),
                        T.StructField("text", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("lines", T.ArrayType(T.StringType())),
        T.StructField("images", T.ArrayType(T.StructType([T.StructField("src", T.StringType()), T.StructField("alt", T.StringType())]))),
    ]
)


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _Text:
    """A string in the tree; ``kind`` is 'text', 'raw' (script/style) or 'comment'."""

    __slots__ = ("data", "kind", "parent")

    def __init__(self, data, kind, parent):
        self.data = data
        self.kind = kind
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {}, None)
        self.stack = [self.root]
        self.open = Counter()  # how many elements of each name are on the stack
        self.elements = []  # every element in document order

    def _append_text(self, data, kind):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], _Text) and parent.children[-1].kind == kind:
            parent.children[-1].data += data
        else:
            parent.children.append(_Text(data, kind, parent))

    def handle_starttag(self, tag, attrs):
        if tag in WHOLE_TEXT_TAGS:
            self.handle_endtag(tag)
        parent = self.stack[-1]
        attr_map = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = "" if v is None else v
        node = _Node(tag, attr_map, parent)
        parent.children.append(node)
        self.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while self.open[tag]:
            closed = self.stack.pop().tag
            self.open[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data):
        kind = "raw" if self.stack[-1].tag in RAW_TEXT_TAGS else "text"
        self._append_text(data, kind)

    def handle_comment(self, data):
        self.stack[-1].children.append(_Text(data, "comment", self.stack[-1]))


def _strings(node):
    """Visible strings under ``node`` in document order (no script, style or comments)."""
    out = []
    todo = [node]
    while todo:
        cur = todo.pop()
        if isinstance(cur, _Text):
            if cur.kind == "text":
                out.append(cur.data)
        else:
            todo.extend(reversed(cur.children))
    return out


def _text_tight(node):
    return "".join(s.strip() for s in _strings(node))


def _text_spaced(node):
    return " ".join(p for p in (s.strip() for s in _strings(node)) if p)


def _is_mailto(anchor):
    return (anchor.attrs.get("href") or "").strip().lower().startswith("mailto:")


def _is_address(node):
    """Whether an element publishes an e-mail address, plain or obfuscated."""
    return "data-cfemail" in node.attrs or (node.tag == "a" and _is_mailto(node))


class _AddressContexts:
    """The words that go with each address element of a page.

    They stand in the nearest block that has any words besides addresses,
    between the address before and the address after it, so neighbours in a
    list of contacts don't mix and no text is cut.
    """

    def __init__(self, root):
        self._root = root
        self._pieces = []  # the page's texts in order, None where an address starts
        self._words = [0]  # how many of the first n pieces are words
        self._spans = {}  # the pieces of each element
        self._blocks = {}

    def _read_page(self):
        todo = [(self._root, None)]
        while todo:
            node, start = todo.pop()
            if start is not None:
                self._spans[id(node)] = (start, len(self._pieces))
                continue
            if isinstance(node, _Text):
                text = node.data.strip() if node.kind == "text" else ""
                if text:
                    self._add(text, "@" not in text and not text.startswith("[email"))
                continue
            todo.append((node, len(self._pieces)))
            if _is_address(node):
                self._add(None, False)
            todo.extend((child, None) for child in reversed(node.children))

    def _add(self, piece, is_word):
        self._pieces.append(piece)
        self._words.append(self._words[-1] + is_word)

    def _block_around(self, node):
        """The pieces of the nearest block with words, from ``node`` upwards."""
        passed = []
        while id(node) not in self._blocks:
            passed.append(id(node))
            start, end = self._spans[id(node)]
            if node.parent is None or (node.tag not in INLINE_TAGS and self._words[start] < self._words[end]):
                self._blocks[id(node)] = (start, end)
            else:
                node = node.parent
        self._blocks.update(dict.fromkeys(passed, self._blocks[id(node)]))
        return self._blocks[id(node)]

    def of(self, node):
        if not self._spans:
            self._read_page()
        at = self._spans[id(node)][0]
        start, end = self._block_around(node.parent)
        first, last = at, at + 1
        while first > start and self._pieces[first - 1] is not None:
            first -= 1
        while last < end and self._pieces[last] is not None:
            last += 1
        return " ".join(self._pieces[first:at]) + "\n" + " ".join(self._pieces[at + 1 : last])


def _text_blocks(root):
    """Blocks of text in page order: neighbouring inline text stays together.

    Each has the innermost of article, main and body around it, and whether
    it lies in a part of the page that isn't content.
    """
    blocks, parts = [], []
    todo = [(root, None, False, False)]

    def end_block(region, aside):
        text = " ".join("".join(parts).split())
        if text:
            blocks.append({"region": region, "aside": aside, "text": text})
        parts.clear()

    while todo:
        node, region, aside, leaving = todo.pop()
        if isinstance(node, _Text):
            if node.kind == "text":
                parts.append(node.data)
            continue
        if node.tag == "br":
            parts.append(" ")
        if node.tag in INLINE_TAGS:
            todo.extend((child, region, aside, False) for child in reversed(node.children))
            continue
        end_block(region, aside)
        if leaving:
            continue
        if REGION_TAGS.get(node.tag, 0) > REGION_TAGS.get(region, 0):
            region = node.tag
        classes = (node.attrs.get("class") or "").lower().split()
        aside = aside or node.tag in ASIDE_TAGS or any(ASIDE_CLASS.fullmatch(c) for c in classes)
        todo.append((node, region, aside, True))
        todo.extend((child, region, aside, False) for child in reversed(node.children))
    return blocks


def _json_text(value):
    """A JSON value as text that can be stored: half a surrogate pair becomes a replacement character."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return LONE_SURROGATE.sub("\ufffd", text)


def _read_json(script):
    """The top-level values of a data script: an array's items or one value, none if it doesn't parse."""
    try:
        value = json.loads(script) if script.strip() else {}
    except (ValueError, RecursionError):
        return []
    return value if isinstance(value, list) else [value]


def _jsonld_entry(block_no, obj_no, fields):
    keywords = fields.get("keywords")
    dates = {"date_published": "datePublished", "date_created": "dateCreated", "date_modified": "dateModified"}
    return {
        "block_no": block_no,
        "obj_no": obj_no,
        "keywords_text": _json_text(keywords) if isinstance(keywords, str) else None,
        "keywords_items": list(map(_json_text, keywords)) if isinstance(keywords, list) else None,
        **{column: _json_text(fields.get(name)) for column, name in dates.items()},
    }


def _jsonld_objects(scripts):
    values = ((b, o, value) for b, script in enumerate(scripts) for o, value in enumerate(_read_json(script)))
    return [_jsonld_entry(b, o, value) for b, o, value in values if isinstance(value, dict)]


def _safe_join(base, href):
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _anchor(url, attrs, text_of):
    href, rel = attrs.get("href"), attrs.get("rel")
    return {
        "href": href,
        "abs_href": _safe_join(url, href) if href else None,
        "rel": rel,
        # only tag links are read for their text
        "text": text_of() if "tag" in (rel or "").split() else None,
    }


def _image(url, attrs):
    """The absolute address and the alternative text of an ``img`` element, which may be loaded late from ``data-src``."""
    src = (attrs.get("src") or "").strip()
    if not src or src.lower().startswith("data:"):
        src = (attrs.get("data-src") or "").strip()
    return {"src": _safe_join(url, src) if src else None, "alt": attrs.get("alt")}


def parse_page(fetch_id, url, body, fields=None):
    """Structural facts of one page: a dict with the ``fields`` of ``PAGE_FACTS_SCHEMA``, all if none are given."""
    html = body.decode("utf-8", errors="ignore")
    tb = _TreeBuilder()
    try:
        tb.feed(html)
        tb.close()
    except Exception:  # html.parser gives up on some garbage; keep what was built
        pass

    def texts(tag):
        return [_text_tight(el) for el in tb.elements if el.tag == tag]

    def address_elements():
        contexts = _AddressContexts(tb.root)
        found = []
        for el in tb.elements:
            if el.tag == "a" and _is_mailto(el):
                found.append({"kind": "mailto", "value": el.attrs["href"], "context": contexts.of(el)})
            if "data-cfemail" in el.attrs:
                found.append({"kind": "cfemail", "value": el.attrs["data-cfemail"], "context": contexts.of(el)})
        return found

    def data_scripts():
        scripts = (el for el in tb.elements if el.tag == "script" and el.attrs.get("type") == "application/ld+json")
        return ["".join(c.data for c in el.children if isinstance(c, _Text) and c.kind == "raw") for el in scripts]

    read = {
        "fetch_id": lambda: fetch_id,
        "url": lambda: url,
        "addresses": lambda: list(dict.fromkeys(re.findall(EMAIL_PATTERN, html))),
        "titles": lambda: texts("title"),
        "h1": lambda: texts("h1"),
        "h2": lambda: texts("h2"),
        "metas": lambda: [{k: el.attrs.get(k) for k in ("name", "property", "content")} for el in tb.elements if el.tag == "meta"],
        "times": lambda: [{"datetime": el.attrs.get("datetime"), "text": _text_tight(el)} for el in tb.elements if el.tag == "time"],
        "anchors": lambda: [_anchor(url, el.attrs, lambda: _text_tight(el)) for el in tb.elements if el.tag == "a"],
        "jsonld": lambda: _jsonld_objects(data_scripts()),
        "email_elems": address_elements,
        "blocks": lambda: _text_blocks(tb.root),
        "lines": lambda: [line.strip() for line in "\n".join(_strings(tb.root)).splitlines()],
        "images": lambda: [_image(url, el.attrs) for el in tb.elements if el.tag == "img"],
    }
    return {name: read[name]() for name in fields or PAGE_FACTS_SCHEMA.fieldNames()}


# Pages held as Python objects at a time, so that a task's memory doesn't grow with its batches.
PAGES_AT_ONCE = 200


def page_facts(pages: DataFrame, *fields: str) -> DataFrame:
    """Parse ``pages(fetch_id, url, body)`` into one row each: ``fetch_id``, ``url`` and the given
    ``fields`` of ``PAGE_FACTS_SCHEMA``, all if none are given.

    Nothing is shuffled.  A fetch that was delivered twice gives two equal
    rows; jobs drop one from their own, much narrower result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(pages.sparkSession)
    names = ["fetch_id", "url", *fields] if fields else PAGE_FACTS_SCHEMA.fieldNames()
    schema = T.StructType([PAGE_FACTS_SCHEMA[name] for name in names])

    def parse(batches):
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(start, PAGES_AT_ONCE).to_pylist()
                facts = [parse_page(r["fetch_id"], r["url"], r["body"], names) for r in rows]
                yield pa.RecordBatch.from_pylist(facts, schema=arrow_schema)

    return pages.select("fetch_id", "url", "body").mapInArrow(parse, schema)
