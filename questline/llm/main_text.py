"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped to lines, one per block element.  Each line counts the
characters of its visible text outside links.  Lengths are summed over sliding
windows of lines.  Text begins where the sum surges and ends where it dives to
nothing, unless it surges again in the same part of the page.  Every line between the
two points is kept, short and linked ones included.

What markup says is weighed against these lengths.  Being marked as an article counts
as half a surge, shared among the page's articles, and the lines that lead up to a surge
inside an article belong to it.  The main text lies inside the articles or outside of
them, wherever more text surges, so a teaser doesn't stand in for the body.  Names such
as ``widget`` or ``comments`` in a class, id or role lower the weight of their text: all
text under such a name is left out, unless it still outweighs the rest of the page.
Menus, footers, forms and the like that have elements of their own are never kept.

White space inside a block becomes one space; blocks are joined by a line feed.
Null or empty html, and pages without text, give an empty string.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content isn't markup, comments, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to the main text.
ASIDE = frozenset("nav footer aside form menu button select dialog head".split())
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that divide a page into parts.
PARTS = frozenset("article body div main section td".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that speak against its being main text.
ASIDE_WORDS = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Weight of text under a name that begins with such a word, and under one that holds it further on.
LEADING, WITHIN = 0.1, 0.5

WINDOW = 3
#: Characters in a window at which text begins.
SURGE = 80


@dataclass
class Line:
    """A line of a page.

    ``weight`` counts characters outside links; ``article`` numbers the outermost article
    around, 0 for none; ``part`` the innermost part; ``named`` is the word that speaks
    against the line, with its weight.
    """

    text: str
    weight: int
    beside: bool = False
    article: int = 0
    heading: bool = False
    part: int = 0
    named: tuple[str, float] = ("", 1.0)


def page_lines(page: str) -> list[Line]:
    """The lines of a page, each with what tells whether it belongs to the main text."""
    lines: list[Line] = []
    text: list[str] = []
    linked = 0
    open_elements: list[tuple[str, bool, int, int, tuple[str, float]]] = []
    beside, named = False, ("", 1.0)
    links = in_article = articles = 0

    def end_line() -> None:
        nonlocal linked
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            heading = any(element[0] in HEADINGS for element in open_elements[-2:])
            part = next((element[3] for element in reversed(open_elements) if element[0] in PARTS), 0)
            lines.append(Line(joined, max(len(joined) - linked, 0), beside, in_article, heading, part, named))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        if links:
            linked += len(part)

    done = 0
    for tag in MARKUP.finditer(page):
        add(page[done : tag.start()])
        done = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name == "a":
            links = 0 if tag[2] else 1
        if name in BLOCKS or name in ASIDE:
            end_line()
        if name in EMPTY:
            continue
        if tag[2]:
            # An end tag closes what is open inside its element; one without a start closes nothing.
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    _, beside, in_article, _, named = open_elements[depth]
                    del open_elements[depth:]
                    break
            continue
        if name in ("p", "li") and open_elements and open_elements[-1][0] == name:
            _, beside, in_article, _, named = open_elements.pop()
        if name not in BLOCKS and name not in ASIDE and not tag[4]:
            continue
        open_elements.append((name, beside, in_article, done, named))
        marks = " ".join(a or b or c for a, b, c in NAMES.findall(tag[4])) if tag[4] else ""
        word = ASIDE_WORDS.search(marks) if marks and name not in ARTICLE and name not in ("html", "body") else None
        if word or name in ASIDE or (name == "header" and not in_article):
            if text:
                end_line()
        if name in ASIDE or (name == "header" and not in_article):
            beside = True
        elif word:
            named = (word[2].lower(), LEADING if word[1].strip() == "" else WITHIN)
        if name in ARTICLE and not beside and not in_article:
            articles += 1
            in_article = articles
    add(page[done:])
    end_line()
    return lines


def without_named(lines: list[Line]) -> list[Line]:
    """The lines that may be main text: those under a name only if they outweigh all others."""
    weights: dict[tuple[str, float], float] = {("", 1.0): 0.0}
    for line in lines:
        if not line.beside:
            weights[line.named] = weights.get(line.named, 0.0) + line.weight * line.named[1]
    heaviest = max(weights, key=weights.__getitem__)
    return [line for line in lines if not line.beside and line.named in (("", 1.0), heaviest)]


def article_text(part: list[Line], aheads: list[int], surge: float) -> list[Line]:
    """An article's lines from the first to the last run of text that surges."""
    surges = [i for i, ahead in enumerate(aheads) if ahead and ahead >= surge]
    if not surges:
        return []
    first, last = surges[0], surges[-1]
    while first and aheads[first - 1]:
        first -= 1
    while last + 1 < len(part) and aheads[last + 1]:
        last += 1
    return part[first : last + 1]


def open_text(part: list[Line], aheads: list[int], surge: float) -> list[Line]:
    """The lines from each surge to the next dive, outside of articles."""
    kept: list[Line] = []
    inside, home = False, 0
    last_surge = {line.part: i for i, (line, ahead) in enumerate(zip(part, aheads)) if line.weight and ahead >= surge}
    for i, (line, ahead) in enumerate(zip(part, aheads)):
        # Text can begin with a linked heading, but not with the links of a menu before it.
        begins = ahead >= surge and (line.weight > 0 or line.heading)
        inside = inside and (ahead > 0 or i < last_surge.get(home, 0)) or ahead > 0 and begins
        if inside:
            kept.append(line)
            home = line.part if line.weight else home
    return kept


def dense_lines(lines: list[Line], window: int = WINDOW, surge: int = SURGE) -> list[str]:
    """The lines between each surge and the next dive of the windowed text lengths."""
    parts = [[*part] for _, part in groupby(without_named(lines), key=lambda line: line.article)]
    mark = surge / 2 / max(len({part[0].article for part in parts if part[0].article}), 1)
    sums = [[sum(line.weight for line in part[i : i + window]) for i in range(len(part))] for part in parts]
    # A page of little text still has its densest place.
    densest = max((max(aheads) + mark * (part[0].article > 0) for part, aheads in zip(parts, sums)), default=0)
    surge = min(surge, densest)
    kept: dict[bool, list[Line]] = {True: [], False: []}
    for part, aheads in zip(parts, sums):
        if part[0].article:
            kept[True] += article_text(part, aheads, surge - mark)
        else:
            kept[False] += open_text(part, aheads, surge)
    inside = sum(line.weight for line in kept[True]) + mark > sum(line.weight for line in kept[False])
    return [line.text for line in kept[inside and bool(kept[True])]]


def main_text(page: str | None) -> str:
    return "\n".join(dense_lines(page_lines(page or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page's whole ``html``."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(page) for page in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
