"""The main text of web pages, found by scoring the page's tree.

Text blocks pass points for their length and commas to the element that holds
them and, halved at each step, to all elements around it; links discount an
element's points.  The best element, or the article element around it, is the
main text, together with what belongs to it among its siblings: elements that
score well, headings, paragraphs and further sections with few links.  Inside a
main or section element the siblings of the elements around it count as well.
Menus, forms, notices and the like are left out by element and by class name.

NULL and empty pages give an empty text.  A page on which no block scores
gives all its text outside left-out elements.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEFT_OUT = set("nav footer aside form script style noscript template button select textarea iframe svg head dialog".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_BLOCK = HEADINGS | {"p"}


class _Page(HTMLParser):
    """Collects text blocks with the element that holds each; elements are rows of ``parents``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags = [-1], ["html"]
        self.open = [0]
        self.left_out = 0  # depth in self.open from which content is left out, 0 for none
        self.blocks: list[tuple[int, str, int]] = []
        self.pieces: list[str] = []
        self.linked = self.in_link = 0
        self.opened = Counter({"html": 1})
        self.hidden: list[int | str] = []  # depth, tag and open tags of that name of an inline advert or the like

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, self.linked))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in INLINE:
            self.in_link += tag == "a"
            if self.hidden and tag == self.hidden[1]:
                self.hidden[2] += 1
            elif not self.hidden and tag not in VOID and LEFT_OUT_NAMES.search(names):
                self.hidden = [len(self.open), tag, 1]
            return
        self.end_block()
        if tag in VOID:
            return
        while self.tags[self.open[-1]] in CLOSED_BY_BLOCK and len(self.open) > 1:
            self.close_one()
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.open.append(len(self.tags) - 1)
        inside = self.opened["article"] + self.opened["main"] > 0
        self.opened[tag] += 1
        if not self.left_out and (tag in LEFT_OUT or tag == "header" and not inside
                                  or tag not in ("article", "main", "body") and LEFT_OUT_NAMES.search(names)):
            self.left_out = len(self.open) - 1

    def close_one(self) -> None:
        self.opened[self.tags[self.open.pop()]] -= 1
        if self.hidden and self.hidden[0] > len(self.open):
            self.hidden = []  # its element ended without an end tag
        if self.left_out >= len(self.open):
            self.left_out = 0

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            if self.hidden and tag == self.hidden[1]:
                self.hidden[2] -= 1
                if not self.hidden[2]:
                    self.hidden = []
            return
        self.end_block()
        if self.opened[tag] > (tag == "html"):
            while self.tags[self.open[-1]] != tag:
                self.close_one()
            self.close_one()

    def handle_data(self, data: str) -> None:
        if not self.left_out and not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.in_link else 0


def main_text(html: str | None) -> str:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    parents, tags = page.parents, page.tags
    points, size, linked = ([0.0] * len(tags) for _ in range(3))
    sentences = {element for element, text, _ in page.blocks if text[-1] in ".!?"}
    for element, text, links in page.blocks:
        holder = parents[element] if tags[element] in CLOSED_BY_BLOCK else element
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        points[holder] += worth
        size[element] += len(text)
        linked[element] += links
    for i in range(len(tags) - 1, 0, -1):  # elements follow their parents
        points[parents[i]] += points[i] / 2
        size[parents[i]] += size[i]
        linked[parents[i]] += linked[i]
    points = [(p + 25 * (p > 0 and t in ("article", "main"))) * (1 - k / max(n, 1))
              for p, t, k, n in zip(points, tags, linked, size)]
    best = max(range(len(tags)), key=points.__getitem__)
    around = [best]
    while parents[around[-1]] >= 0:
        around.append(parents[around[-1]])
    kept = {0}
    if points[best] > 0 and best:
        top = max((i for i, e in enumerate(around) if tags[e] == "article"), default=0)
        last = max((i for i, e in enumerate(around[:-1]) if "main" == tags[around[i + 1]] or "section" in (tags[e], tags[around[i + 1]])), default=top)
        kept = {around[top]}
        for node in around[top:max(top, last) + 1]:
            kept |= {i for i, p in enumerate(parents) if p == parents[node] and size[i] and (
                points[i] >= max(10, 0.2 * points[best]) or linked[i] < 0.25 * size[i] and (
                    tags[i] in HEADINGS or tags[i] == tags[node] == "section" or tags[i] == "p" and (size[i] >= 80 or i in sentences)))}
    inside = [False] * len(tags)
    for i, parent in enumerate(parents):
        inside[i] = i in kept or parent >= 0 and inside[parent]
    return " ".join(text for element, text, _ in page.blocks if inside[element])


def extract_main_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())
    return df.withColumn(out, F.arrow_udf(texts, "string")(F.col(html)))


def run_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
