"""Main text of web pages: flat text blocks, sorted into content and boilerplate by a decision tree.

A page is cut into blocks of text at its block-level tags. A block is described by its
number of words and share of linked words, by those of the blocks before and after it, and
by the page region that its tags and their class names claim (an article, or a menu, advert,
footer and the like). The tree learns from the small table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without an end tag, and those whose text is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template title svg math iframe object select textarea button datalist".split())
#: Elements within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements, and words in class, id and role, of regions that are not the main text.
ASIDE_TAGS = frozenset("nav footer aside dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that go with those above in names of asides ("related-posts"); any other word makes a name a topic or a layout
#: ("related-work", "has-sidebar").
PLAIN_WORDS = frozenset(
    "area articles bar block body bottom box button buttons center column container content count entry float footer form global group "
    "header icons info inline inner item items label large left link links list main media message meta news outer page panel post posts "
    "primary right row secondary section site slot small sticky stories text title top unit us wrap wrapper zone".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements whose id, within an article, is a place to link to and names a topic.
ANCHORS = frozenset("section p h1 h2 h3 h4 h5 h6 li dt dd figure table".split())
#: Elements whose start ends an open paragraph, and those that keep a paragraph around them open.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr main menu nav ol p pre search section summary table ul".split()
)
KEEPS_PARAGRAPH = frozenset("button caption html marquee object table td template th".split())
ARTICLE, NEITHER, ASIDE = 1, 0, -1

#: Labelled blocks: words and linked share of the block, of the one before and of the one
#: after it (0 words at the ends of a page), its region, and 1 for main text.
LABELLED = """
45 0.00  60 0.00  52 0.00   1  1
 6 0.00   4 1.00  48 0.00   1  1
 1 0.00  30 0.00   2 0.00   1  1
 2 0.00   8 0.00   9 0.00   1  1
12 0.50  40 0.00  35 0.00   1  1
 3 1.00  40 0.00  35 0.00   1  1
 9 0.00   1 0.00   8 0.00   1  1
80 0.05   7 0.00   0 0.00   1  1
 3 0.00   2 1.00   3 0.33   1  1
 3 0.33   3 0.00   1 0.00   1  1
 1 0.00   3 0.33   1 0.00   1  1
 4 0.00   1 1.00   1 1.00   1  1
 2 0.00   0 0.00   2 1.00   1  1
 5 0.20   5 1.00   4 1.00   1  1
 8 1.00   9 1.00   7 1.00   1  1
 1 0.00   0 0.00   0 0.00   1  1
 6 0.00  70 0.10   1 1.00   1  1
25 0.80   1 1.00   0 0.00   1  1
 9 0.00  40 0.00   0 0.00   1  1
 7 0.10   3 0.50   0 0.00   1  1
14 0.00   5 0.00   0 0.00   1  1
11 0.10   6 1.00   0 0.00   1  1
 1 1.00   0 0.00   1 1.00  -1  0
 2 1.00   1 1.00   1 1.00  -1  0
 8 0.00   1 1.00  10 0.00  -1  0
25 0.00  40 0.00  18 0.00  -1  0
60 0.00  55 0.00  20 0.10  -1  0
10 0.00  70 0.00   0 0.00  -1  0
35 0.20   5 0.00   3 1.00  -1  0
 4 0.00  12 0.00   2 1.00  -1  0
90 0.00  40 0.00  50 0.00  -1  0
 6 0.00   1 1.00   3 0.00  -1  0
 3 0.00   0 0.00  44 0.00  -1  0
 1 0.00   1 0.00   1 0.00  -1  0
15 0.00  66 0.00  71 0.00  -1  0
70 0.00   2 0.00   0 0.00  -1  0
12 0.00  30 0.00   9 0.00  -1  0
33 0.00   6 0.00  28 0.00  -1  0
50 0.02  45 0.00  61 0.00   0  1
40 0.00   0 0.00   0 0.00   0  1
25 0.00   1 1.00   3 0.00   0  1
31 0.05  12 0.00   4 1.00   0  1
18 0.00   6 0.00  20 0.00   0  1
28 0.00  33 0.00  40 0.04   0  1
22 0.10  60 0.00  16 0.00   0  1
70 0.00   3 1.00   2 1.00   0  1
19 0.00  24 0.00   5 0.00   0  1
 7 0.00   2 1.00  64 0.00   0  1
 5 0.00  50 0.00  58 0.00   0  1
 9 0.00  35 0.00  41 0.02   0  1
 3 1.00   2 1.00   4 1.00   0  0
 1 1.00   0 0.00   2 1.00   0  0
14 0.90   3 1.00   6 0.80   0  0
30 0.70  20 0.60   9 1.00   0  0
 4 0.00   2 1.00   3 1.00   0  0
 6 0.00   3 1.00   1 1.00   0  0
 8 0.10   4 0.50   0 0.00   0  0
 5 0.00   6 0.00   2 1.00   0  0
"""


@dataclass(frozen=True)
class Node:
    """A question (is the feature at most the limit?) or, without branches, an answer."""

    content: bool
    feature: int = 0
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None

    def __call__(self, features: tuple[float, ...]) -> bool:
        node = self
        while node.below is not None:
            node = node.below if features[node.feature] <= node.limit else node.above
        return node.content


def learn_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """A binary decision tree by Gini impurity; ties go to the first feature and lowest limit."""
    answer = Node(bool(2 * labels.sum() >= len(labels)))
    if not depth or labels.all() or not labels.any():
        return answer
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            best = min(best, (impurity - 1e-12 * (impurity == 0), feature, float(limit)))
    if best[0] == np.inf:
        return answer
    below = rows[:, best[1]] <= best[2]
    return Node(
        answer.content, best[1], best[2], learn_tree(rows[below], labels[below], depth - 1), learn_tree(rows[~below], labels[~below], depth - 1)
    )


def default_tree() -> Node:
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return learn_tree(table[:, :-1], table[:, -1])


#: Region, unseen, linked, whether an article in this aside is main text all the same, and the place of the open paragraph.
OUTSIDE = (NEITHER, False, False, False, -1)


def names_aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether a class, id or role is made of words for asides."""
    for attribute, value in attrs:
        if attribute in ("class", "role") or (attribute == "id" and not (in_article and tag in ANCHORS)):
            for name in (value or "").lower().split():
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
                    return True
    return False


class Blocks(HTMLParser):
    """Collects (text, words, linked words, region) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool, bool, bool, int]] = []  # the tag and its state
        self.open_tags: Counter[str] = Counter()
        self.state = OUTSIDE
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), self.state[0]))
        self.text.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.end_paragraph()
        if tag in VOID:
            return
        region, unseen, linked, wrapper, paragraph = self.state
        if region != ASIDE or wrapper:
            named = {w for name, value in attrs if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
            # Names tell topics and layouts of articles and whole pages, not that these are asides.
            marked = tag not in ("html", "body") and tag not in ARTICLE_TAGS and names_aside(tag, attrs, region == ARTICLE)
            if tag == "form":  # some sites put one around the whole page
                region, wrapper = ASIDE, region != ARTICLE
            elif tag in ASIDE_TAGS or (tag == "header" and region != ARTICLE):
                region, wrapper = ASIDE, False
            elif marked:
                region, wrapper = ASIDE, region != ARTICLE
            elif tag in ARTICLE_TAGS or "main" in named or "article" in named:
                region, wrapper = ARTICLE, False
        paragraph = len(self.open) if tag == "p" else -1 if tag in KEEPS_PARAGRAPH else paragraph
        self.state = (region, unseen or tag in UNSEEN, linked or tag == "a", wrapper, paragraph)
        self.open.append((tag, *self.state))
        self.open_tags[tag] += 1

    def end_paragraph(self) -> None:
        if self.state[-1] >= 0:
            self.close_from(self.state[-1])

    def close_from(self, at: int) -> None:
        self.open_tags.subtract(tag for tag, *_ in self.open[at:])
        del self.open[at:]
        self.state = self.open[-1][1:] if self.open else OUTSIDE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # As browsers do: the slash means nothing, and void elements have no end anyway.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open_tags[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.state[1]:
            self.text.append(data)
            if self.state[2]:
                self.linked += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def main_text(html: str, is_content: Node) -> str:
    """The main text's blocks, one per line."""
    blocks = page_blocks(html)
    sizes = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in blocks), (0, 0.0)]
    return "\n".join(
        text
        for i, (text, _, _, region) in enumerate(blocks)
        if is_content((*sizes[i + 1], *sizes[i], *sizes[i + 2], region))
    )


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html", tree: Node | None = None) -> DataFrame:
    """The columns ``keep`` and ``main_text``, from each row's whole html; every input row gives one row.

    A null or empty page, and one without main text, gives an empty text.
    """
    tree = tree or default_tree()
    row = pages.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{html}`").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py() or "", tree) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.string())], ["row", "main_text"])

    schema = f"row {row.schema['row'].dataType.simpleString()}, main_text string"
    return row.mapInArrow(extract, schema).select("row.*", "main_text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return extract_main_text(pages, ["page_id", "url"]).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
