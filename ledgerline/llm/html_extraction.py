"""Main text of web pages, by gradient-boosted trees over the nodes of the page's tree.

A page becomes a tree of elements.  Boosted trees give every element the odds
that it leads to main text, from the density of text and links below it,
the words in its tag and attributes, its depth and its siblings.  Decoding
goes over the whole tree at once: an element can only be kept together with
its parent, and of all such choices the one with the greatest total log-odds
wins, so an element and its ancestors never contradict each other.
"""

from __future__ import annotations

import re
from html import escape, unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import Workspace

TRAINING_PAGES = 120

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Opening one of these ends an open element of the same group.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"},
        "dd": {"dt", "dd"}, "option": {"option"}}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
            "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
BOUNDS = {"article", "aside", "body", "div", "footer", "form", "header", "html", "main", "nav", "section", "table",
          "td", "ul", "ol"}
#: Words in tags and attributes that tell what an element is for.
WORD_GROUPS = (
    {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "toc", "pagination", "pager"},
    {"header", "masthead", "banner", "topbar", "logo"},
    {"footer", "bottom", "copyright", "colophon", "legal"},
    {"aside", "sidebar", "widget", "related", "recommended", "trending", "popular", "share", "social"},
    {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr", "dialog"},
    {"comment", "comments", "reply", "replies", "discussion", "disqus", "respond"},
    {"form", "subscribe", "subscription", "newsletter", "signup", "login", "search", "button", "input", "select"},
    {"article", "content", "main", "post", "story", "entry", "text", "body"},
)
FEATURES = len(WORD_GROUPS) * 2 + 14


class Node(NamedTuple):
    tag: str
    parent: int
    words: frozenset[str]


#: Elements that part the words on either side of them.
BREAKS = {"br", "hr", "img"}


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, and the pieces of text with their element's index; the root is 0."""
    nodes, texts, stack, at = [Node("", -1, frozenset())], [], [0], 0
    raw_end = None
    for match in _TAG.finditer(html):
        if raw_end is not None:
            if match.start() < raw_end:
                continue
            raw_end = None
        if match.start() > at:
            texts.append((stack[-1], unescape(html[at:match.start()])))
        at = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3)
        if not tag:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = nodes[stack[depth]].tag
                if open_tag == tag:
                    del stack[depth:]
                    break
                if open_tag in BOUNDS and tag not in BOUNDS:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            raw_end = at = end.end() if end else len(html)
            continue
        ends = ENDS.get(tag, set()) | ({"p"} if tag in CLOSES_P else set())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            open_tag = nodes[stack[depth]].tag
            if open_tag in ends:
                del stack[depth:]
                break
            if open_tag in BOUNDS:
                break
        words = {w.lower() for value in _ATTRIBUTE.findall(attributes) for w in _WORD.findall(value)}
        nodes.append(Node(tag, stack[-1], frozenset(words | {tag})))
        if tag in BREAKS:
            texts.append((stack[-1], " "))
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(len(nodes) - 1)
    if at < len(html):
        texts.append((stack[-1], unescape(html[at:])))
    return nodes, texts


def features(nodes: list[Node], texts: list[tuple[int, str]]) -> np.ndarray:
    """One row per element: words of its own and of its ancestors, densities, depth and siblings."""
    n, groups = len(nodes), len(WORD_GROUPS)
    out = np.zeros((n, FEATURES))
    chars, linked, elements, marks = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
    depth, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    in_link = [False] * n
    for i, node in enumerate(nodes):
        if i:
            depth[i] = depth[node.parent] + 1
            place[i] = siblings[node.parent]
            siblings[node.parent] += 1
            in_link[i] = in_link[node.parent] or node.tag == "a"
            out[i, groups:2 * groups] = np.maximum(out[node.parent, :groups], out[node.parent, groups:2 * groups])
        for g, known in enumerate(WORD_GROUPS):
            if node.words & known:
                out[i, g] = 1
    for i, text in texts:
        size = len(text.strip())
        chars[i] += size
        linked[i] += size * in_link[i]
        marks[i] += text.count(".") + text.count(",")
    own = chars.copy()
    for i in range(n - 1, 0, -1):
        parent = nodes[i].parent
        for total in (chars, linked, elements, marks):
            total[parent] += total[i]
    parents = np.array([max(x.parent, 0) for x in nodes])
    whole = max(chars[0], 1)
    out[:, 2 * groups:] = np.stack([
        out[:, :groups - 1].max(axis=1), out[:, groups:2 * groups - 1].max(axis=1),
        np.log1p(chars), np.log1p(own), chars / whole, chars / np.maximum(chars[parents], 1),
        linked / np.maximum(chars, 1), np.log1p(chars / elements), marks / np.maximum(chars, 1), depth,
        place / np.maximum(siblings[parents], 1), np.log1p(siblings[parents]), np.log1p(siblings),
        np.array([x.tag in INLINE for x in nodes])], 1)
    return out


def decode(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The kept elements: the choice closed under parents with the greatest total log-odds.

    Inline elements go with the block they stand in.
    """
    inline = [x.tag in INLINE for x in nodes]
    gain = np.where(inline, 0.0, log_odds)
    gain[0] = 0
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and (inline[i] or gain[i] > 0)
    return kept


def blocks(nodes: list[Node], texts: list[tuple[int, str]], kept: np.ndarray) -> str:
    """Text of the kept elements, one line per block."""
    block = list(range(len(nodes)))
    for i, node in enumerate(nodes):
        if i and node.tag in INLINE:
            block[i] = block[node.parent]
    lines, before = [], None
    for i, text in texts:
        if block[i] != before:
            lines.append([])
            before = block[i]
        if kept[i] and i:
            lines[-1].append(text)
    joined = (" ".join("".join(line).split()) for line in lines)
    return "\n".join([line for line in joined if line])


#: Page layouts for training.  MAIN stands for an article's elements, T for a line of text; what
#: stands outside MAIN is not main text.
LAYOUTS = (
    "<nav><ul><li><a>T</a></li><li><a>T</a></li></ul></nav><div class='ad'>T</div><article>MAIN</article><footer>T</footer>",
    "<header><h1><a>T</a></h1><p>T</p></header><main><article>MAIN</article><section class='comments'><h3>T</h3>"
    "<div class='comment'><p>T T</p></div><div class='comment'><p>T</p></div></section></main><aside><h4>T</h4><p>T</p>"
    "</aside><footer><p>T</p></footer>",
    "<div id='top-menu'><a>T</a> <a>T</a></div><div class='cookie-notice'><p>T T</p><button>T</button></div>"
    "<div id='content'><div class='post'>MAIN<div class='share'><a>T</a></div></div><form><label>T</label><p>T</p></form>"
    "</div><div class='sidebar'><ul><li>T</li></ul></div><div id='footer'>T</div>",
    "<div class='header'>T</div><div class='wrap'><div class='story'>MAIN</div><div class='related'><ul><li><a>T</a></li>"
    "<li><a>T</a></li></ul></div></div><div class='newsletter'><form><p>T</p></form></div><div class='copyright'>T</div>",
    "<table><tr><td><a>T</a><br><a>T</a></td><td>MAIN</td></tr></table><div class='promo'><p>T</p></div><p><a>T</a></p>",
    "<div class='ad'>T</div><div class='page'>MAIN</div><div class='ad'>T T</div><div class='comments'>T</div>"
    "<div class='footer'>T</div>",
    "<div>MAIN</div><div class='notice'>T</div><div class='sidebar'>T</div><div class='ads'>T</div><div class='menu'>T</div>"
    "<div class='login'>T</div>",
    "<article>MAIN<aside class='promo'><p>T</p></aside><div class='ad'>T</div></article><div id='disqus'><p>T</p><p>T</p></div>",
)


def training_rows(html: str, layout: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a layout filled with a page's own texts."""
    lines = [" ".join(text.split()) for _, text in parse(html)[1]]
    lines = [escape(x) for x in lines if x] or ["."]
    some = range(1, len(lines), 1 + len(lines) // 12)
    main = "".join(f"<p data-main>{lines[i]}</p>" if i % 3 else f"<p data-main><b data-main>{lines[i]}</b> <a data-main>"
                   f"{lines[i][:30]}</a></p>" for i in some)
    main = f"<h1 data-main>{lines[0]}</h1>{main}<ul data-main><li data-main>{lines[-1]}</li></ul>"
    spare, at = [x if i % 3 else x[:60] for i, x in enumerate(lines)], len(html) % 7
    parts = layout.replace("MAIN", "\0").split("T")
    page = parts[0]
    for part in parts[1:]:
        page += spare[at % len(spare)] + part
        at += 1
    page = f"<html><body>{page}</body></html>".replace("\0", main)
    nodes, texts = parse(page.replace(" data-main", " class='trainingmark'"))
    label = np.array(["trainingmark" in x.words for x in nodes], float)
    for i in range(len(nodes) - 1, 0, -1):
        label[nodes[i].parent] = max(label[nodes[i].parent], label[i])
    block = np.array([x.tag not in INLINE for x in nodes])
    return features(nodes, texts)[block], label[block]


class Booster:
    """Boosted regression trees as arrays, applied to all rows at once."""

    def __init__(self, model):
        self.trees = []
        for weight, tree in zip(model.treeWeights, model.trees):
            rows, waiting = [], [(tree._call_java("rootNode"), None, 0)]
            while waiting:
                node, parent, side = waiting.pop()
                if parent is not None:
                    rows[parent][2 + side] = len(rows)
                if node.subtreeDepth() == 0:
                    rows.append([-1, weight * node.prediction(), 0, 0])
                else:
                    split = node.split()
                    rows.append([split.featureIndex(), split.threshold(), 0, 0])
                    here = len(rows) - 1
                    waiting += [(node.leftChild(), here, 0), (node.rightChild(), here, 1)]
            self.trees.append(np.array(rows))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(tree[node, 0] >= 0)).size:
                at = tree[node[inner]]
                right = rows[inner, at[:, 0].astype(np.int64)] > at[:, 1]
                node[inner] = np.where(right, at[:, 3], at[:, 2]).astype(np.int64)
            total += tree[node, 1]
        return 2 * total


def train(pages: DataFrame, work: Workspace, training_pages: int = TRAINING_PAGES) -> Booster:
    """Boosted trees fitted on up to ``training_pages`` pages' texts in every layout."""
    schema = pa.schema([("row", pa.list_(pa.float64())), ("label", pa.float64())])

    def run(batches):
        for batch in batches:
            for html in batch.column(0).to_pylist():
                for layout in LAYOUTS:
                    rows, labels = training_rows(html, layout)
                    yield pa.RecordBatch.from_arrays([pa.array(list(rows), schema[0].type), pa.array(labels)],
                                                     schema=schema)

    some = pages.where(F.length("html") > 0).orderBy(F.xxhash64("html")).limit(training_pages)
    rows = work.save(some.mapInArrow(run, "row array<double>, label double"), "training")
    model = GBTClassifier(featuresCol="features", maxIter=15, maxDepth=5, stepSize=0.4, seed=5).fit(
        rows.select(array_to_vector("row").alias("features"), "label"))
    return Booster(model)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 training_pages: int = TRAINING_PAGES, url_col: str | None = None) -> DataFrame:
    """Per row: ``id_col``, ``url_col`` if given, and ``text``, the page's main text.

    White space inside a block is one space, blocks are joined in page order
    by a line break.  A null or empty page, or one without main text, has an
    empty text.  Ids may be null or repeat; other columns are not read.
    """
    work = Workspace(pages.sparkSession, "html-extraction")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        (F.col(url_col) if url_col else F.lit(None)).cast("string").alias("url"))
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    names = [F.col("id").alias(id_col)] + ([F.col("url").alias(url_col)] if url_col else [])
    if rows.where(F.length("html") > 0).isEmpty():
        return rows.select(*names, F.lit("").alias("text"))
    booster = pages.sparkSession.sparkContext.broadcast(train(rows.select("html"), work, training_pages))

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                parsed = [parse(html) for html in batch.column(1).to_pylist()]
                odds = booster.value.log_odds(np.concatenate([features(*page) for page in parsed]))
                ends = np.cumsum([len(nodes) for nodes, _ in parsed])[:-1]
                found = [blocks(nodes, texts, decode(nodes, part))
                         for (nodes, texts), part in zip(parsed, np.split(odds, ends))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.string()),
                                                  pa.array(found, pa.string())], schema=schema)

    return rows.mapInArrow(run, "id long, url string, text string").select(*names, "text")
