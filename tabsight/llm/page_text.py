"""The main text of web pages: boosted trees judge every node of a page, and a decoder makes their judgements agree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.page_layouts import invent_page
from tabsight.llm.shared import stored
from tabsight.session import scratch_path

# Words in tags, classes, ids and roles that tell what part of a page an element is.
PART_WORDS = {
    "article": "article main content post entry story body text prose blog page single".split(),
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc tabs tags categories links".split(),
    "header": "header masthead top topbar logo branding hero".split(),
    "footer": "footer bottom colophon copyright legal imprint".split(),
    "sidebar": "aside sidebar side rail widget widgets complementary secondary".split(),
    "related": "related recommended recommendations more popular trending latest teaser teasers share sharing social follow".split(),
    "notice": "cookie cookies consent notice alert message popup modal overlay dialog gdpr privacy paywall newsletter subscribe".split(),
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner dfp adsense".split(),
    "form": "form search login signup signin register input contact fieldset".split(),
    "comments": "comment comments commentlist respond reply replies discussion disqus thread feedback".split(),
}
_PARTS = {word: 1 << i for i, words in enumerate(PART_WORDS.values()) for word in words}

# Elements that stay inside a block of text; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements without visible text of their own.
HIDDEN = frozenset("script style noscript template head title textarea select button iframe object svg math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag on the left closes the open elements on the right, up to the nearest of those behind them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr"}, {"table"}), "tfoot": ({"tbody", "tr"}, {"table"}), "body": ({"head"}, {"html"}),
}
# Invented pages to learn from for each real one.
INVENTED = 3
# Pages whose nodes are judged together.
PAGES_AT_ONCE = 32
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
KINDS = {"#text": 1, "p": 3, **dict.fromkeys(HEADINGS, 2), **dict.fromkeys(("li", "ul", "ol"), 4), **dict.fromkeys(("td", "tr", "table"), 5)}


class Node(NamedTuple):
    """An element or, with text, a block of text. ``end`` is the number of the first node behind all those inside."""

    parent: int
    depth: int
    tag: str
    parts: int
    inherited: int
    text: str = ""
    link_chars: int = 0
    marked: bool = False


@lru_cache(maxsize=2 ** 14)
def named_parts(tag: str, attributes: str) -> int:
    """A bit for each part of a page that an element's tag, classes, id or role speak of."""
    parts = _PARTS.get(tag, 0)
    for names in _NAMES.findall(attributes):
        for word in _WORD.findall(" ".join(names)):
            parts |= _PARTS.get(word.lower(), 0)
    return parts


class Page:
    """A page's nodes in their order, and where the nodes inside each one end."""

    def __init__(self, html: str):
        self.nodes, self.ends, self.open = [Node(-1, 0, "", 0, 0)], [0], [0]
        self.counts = Counter()  # open elements by tag
        self.words, self.link, self.link_chars = [], False, 0
        at = 0
        while match := _TAG.search(html, at):
            self._text(html[at:match.start()])
            at = match.end()
            if match[2]:
                tag = match[2].lower()
                if match[1]:
                    self._close(tag)
                elif tag in HIDDEN and tag != "head":
                    self._break()
                    closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
                    at = closing.end() if closing else len(html)
                else:
                    self._open(tag, match[3])
        self._text(html[at:])
        self._break()
        while self.open:
            self.ends[self.open.pop()] = len(self.nodes)

    def _text(self, text: str) -> None:
        if text and not any(self.nodes[i].tag == "head" for i in self.open[1:3]):
            text = unescape(text) if "&" in text else text
            self.words.append(text)
            self.link_chars += self.link * len(text)

    def _break(self) -> None:
        """End the block of text, if there is any."""
        if self.words:
            if text := " ".join("".join(self.words).split()):
                self._add("#text", 0, text, min(self.link_chars, len(text)))
            self.words, self.link_chars = [], 0

    def _add(self, tag: str, parts: int, text: str = "", link_chars: int = 0, marked: bool = False) -> None:
        above = self.nodes[self.open[-1]]
        self.nodes.append(Node(self.open[-1], len(self.open), tag, parts, above.inherited | above.parts, text, link_chars, marked or above.marked))
        self.ends.append(len(self.nodes))

    def _open(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            self.link = self.link or tag == "a"
            return
        self._break()
        closed, within = CLOSES.get(tag, (frozenset(), ()))
        closed = closed | {"p"} | (HEADINGS if tag in HEADINGS else frozenset())
        for i in range(len(self.open) - 1, 0, -1) if any(self.counts[name] for name in closed) else ():
            name = self.nodes[self.open[i]].tag
            if name in closed:
                self._pop(i)
            elif name in within:
                break
        self._add(tag, named_parts(tag, attributes), marked="data-main" in attributes)
        if tag not in VOID:
            self.open.append(len(self.nodes) - 1)
            self.counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in INLINE:
            self.link = self.link and tag != "a"
            return
        self._break()
        for i in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.nodes[self.open[i]].tag == tag:
                return self._pop(i)

    def _pop(self, i: int) -> None:
        """Close the open elements from the i-th on."""
        for node in self.open[i:]:
            self.ends[node] = len(self.nodes)
            self.counts[self.nodes[node].tag] -= 1
        del self.open[i:]


def node_features(pages: list[Page]) -> np.ndarray:
    """A row for each node: where it lies, how much text and how many links it holds, its siblings, and its kind."""
    nodes = [node for page in pages for node in page.nodes]
    sizes = [len(page.nodes) for page in pages]
    offsets = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)  # by node: the first of its page
    starts, ends = np.arange(len(nodes)), np.array([end for page in pages for end in page.ends]) + offsets
    parents, depths, parts, inherited, link_chars = np.array([(n.parent, n.depth, n.parts, n.inherited, n.link_chars) for n in nodes]).T
    parents = np.maximum(parents, 0) + offsets
    texts = [node.text for node in nodes]

    def inside(values: list | np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return (sums[ends] - sums[starts]).astype(float)

    lengths = np.array([*map(len, texts)])
    chars, links, blocks = inside(lengths), inside(link_chars), inside(lengths > 0)
    words = inside([text.count(" ") + 1 if text else 0 for text in texts])
    stops = inside([text.count(".") + text.count("!") + text.count("?") + text.count("。") if text else 0 for text in texts])
    before = np.cumsum(lengths) - lengths
    children = np.bincount(parents[starts != offsets], minlength=len(nodes))
    kinds = np.array([KINDS.get(node.tag, 0) for node in nodes])[:, None] == np.arange(1, 6)
    bits = np.arange(len(PART_WORDS))
    return np.column_stack([
        depths, np.log1p(chars), chars / np.maximum(1, chars[offsets]), links / np.maximum(1, chars), np.log1p(chars / (ends - starts)),
        np.log1p(chars / np.maximum(1, blocks)), stops / np.maximum(1, words), np.log1p(children),
        (starts - parents) / np.maximum(1, ends[parents] - parents), np.log1p(children[parents]), chars / np.maximum(1, chars[parents]),
        np.log1p(chars[parents]), links[parents] / np.maximum(1, chars[parents]), (before - before[offsets]) / np.maximum(1, chars[offsets]),
        kinds, kinds[parents], parts[:, None] >> bits & 1, inherited[:, None] >> bits & 1])


class Trees(NamedTuple):
    """Boosted trees as arrays, a row for each tree; leaves lead to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        trees, rows = np.arange(len(self.feature)), np.arange(len(features))[:, None]
        at = np.zeros((len(features), len(trees)), int)
        for _ in range(self.depth):
            goes_left = features[rows, self.feature[trees, at]] <= self.threshold[trees, at]
            at = np.where(goes_left, self.left[trees, at], self.right[trees, at])
        return 2 * self.value[trees, at].sum(1)


def keep_nodes(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Which nodes hold main text: the likeliest choice in which nothing is kept inside a node that isn't."""
    yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    sums = np.append(0, np.cumsum(no))
    dropped = (sums[page.ends] - sums[:-1]).tolist()  # a node goes with all inside
    kept = yes.tolist()
    for i in range(len(kept) - 1, 0, -1):
        kept[page.nodes[i].parent] += max(kept[i], dropped[i])
    keep = [kept[0] > dropped[0]]
    for i in range(1, len(kept)):
        keep.append(keep[page.nodes[i].parent] and kept[i] > dropped[i])
    return keep


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    """The blocks of main text of each page, a line each."""
    parsed = [Page(html) for html in pages]
    odds = np.split(trees.log_odds(node_features(parsed)), np.cumsum([len(page.nodes) for page in parsed])[:-1])
    return ["\n".join(node.text for node, kept in zip(page.nodes, keep_nodes(page, found)) if kept and node.text)
            for page, found in zip(parsed, odds)]


def _labels(page: Page, marked: list[bool]) -> list[float]:
    """1 for each node that holds marked text."""
    sums = np.append(0, np.cumsum([bool(node.text) and mark for node, mark in zip(page.nodes, marked)]))
    return (sums[page.ends] > sums[:-1]).astype(float).tolist()


def training_nodes(html: str, seed: int) -> Iterator[tuple[float, list[float]]]:
    """Labelled nodes from a page and from invented ones with its words.

    A page counts if it says itself where its article is. What lies in an
    article, but in no other part, is main text.
    """
    page = Page(html)
    article, others = 1, (1 << len(PART_WORDS)) - 2
    if any(node.tag in ("article", "main") for node in page.nodes):
        marked = [bool(node.inherited & article) and not node.inherited & others for node in page.nodes]
        yield from zip(_labels(page, marked), node_features([page]).tolist())
    words = " ".join(node.text for node in page.nodes).split()
    for i in range(INVENTED if words else 0):
        page = Page(invent_page(words, seed + i))
        yield from zip(_labels(page, [node.marked for node in page.nodes]), node_features([page]).tolist())


def learn_trees(pages: DataFrame, max_fit_pages: int = 500, html_column: str = "html") -> Trees:
    """Fit boosted trees on the nodes of about ``max_fit_pages`` pages, chosen by a hash of their text.

    Without any text there is nothing to learn, and the trees keep nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, seed in zip(batch.column(0), batch.column(1)):
                labels, features = zip(*training_nodes(html.as_py(), seed.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(features)], ["label", "features"])

    spark = pages.sparkSession
    texts = pages.select(F.col(html_column).alias("html"), F.xxhash64(html_column).alias("seed")).where("length(html) > 0")
    share = max_fit_pages / max(1, texts.count())
    nodes = (texts.where(F.pmod("seed", F.lit(1_000_000)) < int(1_000_000 * min(1, share)))
             .mapInArrow(run, "label double, features array<double>"))
    nodes = stored(nodes, "page-nodes").select("label", array_to_vector("features").alias("features"))
    if nodes.isEmpty():
        return Trees(*(np.zeros((1, 1), int) for _ in range(4)), np.full((1, 1), -1.0), 1)
    path = scratch_path(spark, "page-trees")
    model = GBTClassifier(maxIter=15, maxDepth=6, stepSize=0.5, seed=1).fit(nodes)
    model.write().save(path)
    return read_trees(spark, path, model.treeWeights)


def read_trees(spark: SparkSession, path: str, weights: list[float]) -> Trees:
    """The trees of a saved model: a few hundred nodes."""
    nodes = spark.read.parquet(f"{path}/data").toDF("treeID", "node").select("treeID", "node.*").collect()
    size = max(node.id for node in nodes) + 1
    feature, threshold, value = (np.zeros((len(weights), size), kind) for kind in (int, float, float))
    left, right = (np.tile(np.arange(size), (len(weights), 1)) for _ in range(2))
    for node in nodes:
        at = node.treeID, node.id
        value[at] = node.prediction * weights[node.treeID]
        if node.leftChild >= 0:
            feature[at], threshold[at] = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            left[at], right[at] = node.leftChild, node.rightChild
    return Trees(feature, threshold, left, right, value, size.bit_length())


def extract_texts(pages: DataFrame, trees: Trees, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: the columns in ``keep``, ``text`` and its length ``n_chars``.

    Null and empty pages have an empty text, and so have pages without an
    article. Repeated rows are read alike. Columns in ``keep`` that are named like
    a result give way to it.
    """
    keep = tuple(column for column in keep if column not in ("text", "n_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                *kept, html = batch.slice(start, PAGES_AT_ONCE).columns
                texts = main_texts([page or "" for page in html.to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
                                                 [*keep, "text", "n_chars"])

    kept = [f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep]
    return pages.select(*keep, html_column).mapInArrow(run, ", ".join([*kept, "text string", "n_chars long"]))
