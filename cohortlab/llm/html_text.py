"""The main text of web pages.

A page is cut into flat blocks of text. What tells the article from menus, notices
and comments is how long a block and its neighbours are, how much of them is links,
and what the elements around them call themselves. A decision tree, grown on a
small table of labelled blocks (``labelled_blocks.csv``), weighs these against
each other. The tree is grown once per job and travels to the tasks, which read
each page on its own.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from pathlib import Path

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import pieces

#: Comments, tags (quoted attributes may contain '>'), declarations, and a tag that the page's end cuts off.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attributes>[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>
      | <[a-zA-Z/!?][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements whose content is no text of the page; it ends at their closing tag alone.
UNREAD = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp", "template", "svg", "math", "object"}
#: Elements that stand on lines of their own.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav noscript ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that end where the next block begins, closed or not.
LEAVES = {"p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "option"}
#: Blocks that end where another of their kind begins.
ITEMS = {"li", "dt", "dd", "td", "th", "tr"}

#: What surrounds a block: something beside the article, nothing that tells, or the article.
BESIDE, UNKNOWN, ARTICLE = -1, 0, 1
#: Elements beside the article whatever they contain.
ALWAYS_BESIDE = {"nav", "aside", "footer", "dialog", "menu", "button", "select", "noscript", "label", "legend"}
#: Words in classes, ids and roles. Comments stay comments, whatever they contain.
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "respond", "reviews"}
BESIDE_WORDS = COMMENT_WORDS | set(
    "ad ads adv advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer gdpr header legal login masthead menu menubar modal "
    "nav navbar navigation newsletter notice overlay pager pagination popup privacy promo promotion related search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar topbar warning widget".split()
)
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}

FEATURES = (
    "context", "words", "linked", "words_before", "linked_before", "words_after", "linked_after",
)


@dataclass
class Block:
    """A run of text that no other block interrupts."""

    text: str
    context: int
    words: int
    linked: float  # share of the words that lie in links


@dataclass
class _Open:
    tag: str
    context: int
    sticky: bool


@dataclass
class _Reader:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    around: list[_Open] = field(default_factory=lambda: [_Open("", UNKNOWN, False)])
    parts: list[str] = field(default_factory=list)
    links: int = 0  # words in links so far
    link: int = 0  # open elements around the link that is open, if any

    def add(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.link:
                self.links += len(text.split())

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                linked = min(1.0, self.links / len(words))
                self.blocks.append(Block(" ".join(words), self.around[-1].context, len(words), linked))
            self.parts, self.links = [], 0

    def _leave(self, level: int) -> None:
        """End the elements from ``level`` on, and with them a link that nobody closed."""
        del self.around[level:]
        if self.link > level:
            self.link = 0

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self.around[-1].tag in LEAVES:
            self._leave(len(self.around) - 1)
        if tag in ITEMS and self.around[-1].tag == tag:
            self._leave(len(self.around) - 1)
        self.around.append(_Open(tag, *_context(tag, attributes, self.around[-1])))

    def close(self, tag: str) -> None:
        self.end_block()
        for i in range(len(self.around) - 1, 0, -1):
            if self.around[i].tag == tag:
                self._leave(i)
                break


def _context(tag: str, attributes: str, outer: _Open) -> tuple[int, bool]:
    """Whether an element belongs to the article or lies beside it, and whether that holds for all it contains."""
    if outer.sticky:
        return outer.context, True
    if tag in ALWAYS_BESIDE:
        return BESIDE, True
    names: set[str] = set()
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return BESIDE, True
        if name != "style":
            names.update(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()))
    if names & COMMENT_WORDS:
        return BESIDE, True
    # The heading of an article may sit in a header of its own.
    beside = names & BESIDE_WORDS - ({"header"} if outer.context == ARTICLE else set())
    if tag in ("article", "main"):
        return (BESIDE if tag == "article" and beside else ARTICLE), False
    if tag in ("body", "html"):
        return outer.context, False
    if beside or (tag in ("header", "form") and outer.context != ARTICLE) or tag == "form":
        return BESIDE, False
    if names & ARTICLE_WORDS and outer.context != BESIDE:
        return ARTICLE, False
    return outer.context, False


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    page, at, reader = html, 0, _Reader()
    while True:
        found = TOKEN.search(page, at)
        if found is None:
            break
        reader.add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            reader.parts.append(" ")
        elif tag == "a":
            reader.link = 0 if found["close"] else len(reader.around)
        elif tag in UNREAD and not found["close"]:
            if not found["attributes"].endswith("/"):
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag in BLOCKS:
            if found["close"]:
                reader.close(tag)
            else:
                reader.open(tag, found["attributes"])
    reader.add(page[at:])
    reader.end_block()
    return reader.blocks


def features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """What the tree looks at, block by block, in the order of ``FEATURES``; no neighbour counts as no words."""
    shape = [(0.0, 0.0), *((float(b.words), b.linked) for b in blocks), (0.0, 0.0)]
    for i, block in enumerate(blocks):
        yield (float(block.context), *shape[i + 1], *shape[i], *shape[i + 2])


#: A fitted tree: (feature, threshold, tree up to the threshold, tree above it), or the answer.
Tree = tuple | bool


def labelled_blocks(path: Path = Path(__file__).with_name("labelled_blocks.csv")) -> list[tuple[float, ...]]:
    """Features and label of every block in the table of examples."""
    pages: dict[str, list[tuple[Block, float]]] = {}
    with path.open() as lines:
        for r in csv.DictReader(lines):
            block = Block("", int(r["context"]), int(r["words"]), int(r["linked_words"]) / int(r["words"]))
            pages.setdefault(r["page"], []).append((block, float(r["main"])))
    return [
        (*values, label)
        for page in pages.values()
        for values, (_, label) in zip(features([b for b, _ in page]), page, strict=True)
    ]


def grow_tree(spark: SparkSession, depth: int = 6) -> Tree:
    """Fit the decision tree on the labelled blocks."""
    table = spark.createDataFrame(labelled_blocks(), ", ".join(f"{name} double" for name in (*FEATURES, "label")))
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=128, seed=1).fit(
        table.coalesce(1).select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
    )

    def unpacked(node: JavaObject) -> Tree:
        if not node.subtreeDepth():
            return node.prediction() > 0.5
        split = node.split()
        return split.featureIndex(), split.threshold(), unpacked(node.leftChild()), unpacked(node.rightChild())

    return unpacked(model._call_java("rootNode"))


def main_blocks(blocks: Sequence[Block], tree: Tree) -> Iterator[Block]:
    for block, values in zip(blocks, features(blocks), strict=True):
        node = tree
        while not isinstance(node, bool):
            index, threshold, upto, above = node
            node = upto if values[index] <= threshold else above
        if node:
            yield block


def main_text(pages: DataFrame, html: str = "html", carried: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The main text of every page, its blocks joined by line feeds, and its length in code points.

    One row per input row, with the ``carried`` columns first; other columns are not
    read. A null or empty page, and one without an article, has an empty text. Repeated
    rows give equal rows; an empty table gives none.
    """
    tree = grow_tree(pages.sparkSession)
    source = pages.select(
        F.struct(*[F.col(c) for c in carried]).alias("row"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = ["\n".join(b.text for b in main_blocks(blocks_of(page.as_py()), tree)) for page in batch["html"]]
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"],
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    schema = T.StructType([source.schema["row"]]).add("text", "string").add("n_chars", "long")
    return source.mapInArrow(run, schema).select("row.*", "text", "n_chars")
