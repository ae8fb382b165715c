"""Main text of web pages, by classifying flat text blocks with a small decision tree.

A page becomes a flat list of text blocks. Each is described by its word count and link density,
those of its neighbours, and the kind of page area it stands in. A decision tree, trained on the
labelled sample pages below, tells article text from everything around it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table

_TOKEN = re.compile(
    # Of the skipped elements only an svg can end at its own tag.
    r"""<!--.*?(?:-->|$)|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*(?<=/)>"""
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE)
#: Elements that go on inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the name, class, id or role of an element that mark an area around the article.
AROUND = re.compile(
    r"(?<![a-z])(nav|navigation|navbar|menu|breadcrumbs?|header|masthead|banner|footer|aside|sidebar|widget|related|"
    r"recommended|share|social|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|ads?|adverts?|"
    r"advertisement|sponsored|promo|form|button|login|search|comments?|replies|respond|disqus|complementary|"
    r"contentinfo)(?![a-z])", re.IGNORECASE)
ARTICLE = re.compile(r"(?<![a-z])(article|main|post|story|entry)(?![a-z])", re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: int
    article: int


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space made single spaces, references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    linked = links = 0
    open_tags: list[tuple[str, int, int]] = []

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around, article = open_tags[-1][1:] if open_tags else (0, 0)
            found.append(Block(text, len(text.split()), linked, around, article))
        parts, linked = [], 0

    for match in _TOKEN.finditer(page or ""):
        ending, name, attributes, text = match.group(2, 3, 4, 5)
        if text is not None:
            parts.append(text)
            linked += len(text.split()) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
        if name == "a":
            links = 0 if ending else 1
        if name in INLINE:
            continue
        close()
        if ending:
            # An element that was never opened closes nothing; one left open ends with its parent.
            places = [i for i, (tag, *_) in enumerate(open_tags) if tag == name]
            if places:
                del open_tags[places[-1]:]
        elif name not in VOID and not attributes.endswith("/"):
            if name in ("p", "li", "td", "tr", "dt", "dd") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            around, article = open_tags[-1][1:] if open_tags else (0, 0)
            named = " ".join([name, *_NAMED.findall(attributes)])
            inside = name in ("article", "main") or bool(ARTICLE.search(named))
            # A header inside the article is the article's own.
            own = name == "header" and article
            outside = name not in ("body", "html") and not own and bool(AROUND.search(named))
            open_tags.append((name, int(around or outside), int(article or inside)))
    close()
    return found


def features(page_blocks: list[Block]) -> list[list[float]]:
    """Per block: words and link density of itself, the one before and the one after, and its area.

    The area is two flags: inside something around the article, and outside the page's article.
    """
    sizes = [(float(b.words), min(1.0, b.linked / b.words)) for b in page_blocks]
    padded = [(0.0, 0.0), *sizes, (0.0, 0.0)]
    has_article = any(b.article for b in page_blocks)
    return [
        [*padded[i + 1], *padded[i], *padded[i + 2], float(b.around), float(has_article and not b.article)]
        for i, b in enumerate(page_blocks)
    ]


#: Sample pages made up for training. Text that belongs to the article starts with "+".
LABELLED_PAGES = (
    """<body><nav><a>Home</a> <a>News</a></nav><div class="ad">Buy two lamps and get a third one free this week.</div>
    <article><h1>+ Bridge reopens</h1><p>+ The old bridge opened again on Monday after two years of work.</p>
    <p>+ Yes.</p><p>+ Read <a>the full report</a> for more.</p></article><footer>Made by the town office, all rights
    reserved.</footer></body>""",
    """<body><header><h2>The Daily Page</h2></header><ul class="menu"><li><a>Sport</a><li><a>Weather</a></ul><main>
    <h1>+ Rain ahead</h1><p>+ Heavy rain will reach the coast tonight.</p><ul><li>+ Take a coat</li><li>+ Stay in</li>
    </ul><div class="comments"><p>I never trust these forecasts, last week it was sunny all day long.</p></div></main>
    <aside>More stories that our readers liked this month</aside></body>""",
    """<body><div id="cookie-notice">We use cookies to make this page work better for you and for us.</div>
    <div><h1>+ How to bake bread</h1><p>+ Mix flour, water, salt and yeast, and let the dough rest for an hour.</p>
    <p>+ Then bake it until the crust is brown and sounds hollow.</p></div><div><a>Next recipe</a></div>
    <form>Your mail address</form><div class="footer">Contact the kitchen by phone or letter.</div></body>""",
    """<body><div><a>Start</a> <a>Archive</a> <a>About us</a></div><p>+ We walked along the river until the sun went
    down behind the hills.</p><p>+ It was late.</p><p>+ The next day we took the train back to the city and slept.</p>
    <div><a>Older posts</a> <a>Newer posts</a></div></body>""",
    """<article><div class="share"><a>Send</a></div><p>+ One line.</p><div class="advert">A new car for less than you
    think, come and see it at the dealer near you.</div><p>+ <a>A linked line of the article</a></p>
    <section class="comments"><p>Great read, thanks for this!</p></section></article><div>Sign up today</div>""",
    """<div>Welcome to our pages about gardens and trees</div><div>Spring</div><article><h1>+ Pruning</h1><p>+ Cut the branches before the
    frost ends.</p><p>+ Done.</p></article>""",
    """<p>+ A page may hold nothing but its text.</p><p>+ So it ends here.</p>""",
)


@dataclass(frozen=True)
class Tree:
    """A fitted tree as nested (feature, threshold, left, right) tuples with 0 or 1 as leaves."""

    root: tuple | int

    def accepts(self, values: list[float]) -> bool:
        node = self.root
        while isinstance(node, tuple):
            feature, threshold, left, right = node
            node = left if values[feature] <= threshold else right
        return bool(node)


def trained_tree(spark: SparkSession, pages: tuple[str, ...] = LABELLED_PAGES) -> Tree:
    """Fits the decision tree on the blocks of the labelled sample pages."""
    rows = []
    for page in pages:
        found = blocks(page)
        labels = [float(b.text.startswith("+")) for b in found]
        for b in found:
            b.words -= b.text.startswith("+")
        rows += zip(labels, map(Vectors.dense, features(found)), strict=True)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))

    def copied(node) -> tuple | int:
        if node.numDescendants() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), copied(node.leftChild()), copied(node.rightChild())

    return Tree(copied(model._call_java("rootNode")))


def main_text(page: Column, tree: Tree) -> Column:
    """The article of an HTML page, its blocks joined by an empty line; empty for none or null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for page in pages:
            found = blocks(page.as_py())
            kept = [b.text for b, values in zip(found, features(found), strict=True) if tree.accepts(values)]
            texts.append("\n\n".join(kept))
        return pa.array(texts, pa.string())

    return extract(page)


def page_texts(pages: DataFrame, tree: Tree) -> DataFrame:
    """(page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html, any others)."""
    texts = pages.select("page_id", "url", main_text(F.col("html"), tree).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"), trained_tree(spark))
