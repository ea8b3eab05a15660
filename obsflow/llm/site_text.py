"""Main text of web pages, with what a site repeats on its pages removed.

Each page is parsed into elements.  Subtrees are hashed and counted per host;
those on many pages of a host are its template and are deleted, inside an
article too, as are elements whose tag, role or class says that they are no
part of the article (menus, forms, notices, adverts, comments).  Copies of pages
are common, so near copies on a host count as one page together: what only they
share is no template.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.shared import join_sized, pinned, stored
from obsflow.llm.shingles import scramble

MIN_PAGES = 5          # a template stands on at least so many pages of a host,
MIN_SHARE = 0.2        # and on at least this share of them
PAGE = 1 << 40         # what a page without copies counts; copies share it
MARKS, LEAST = 8, 6    # marks of a page, and least hashes that make one
RUN = 24               # bytes from a word's start that are hashed together
FACTORS = scramble(np.arange(1, MARKS * LEAST + 1, dtype=np.uint64)) | np.uint64(1)

SKIPPED = frozenset("nav header footer aside form script style noscript template iframe svg button select "
                    "textarea dialog menu object title head".split())
ARTICLE = frozenset(("article", "main"))
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in a class, id or role that mark what is no part of the article.
MARKED = re.compile(
    r"(?<![a-z])(?:ads?|advert(?:s|isement)?|banner|sponsor(?:ed)?|promo|menu|nav(?:igation|bar)?|breadcrumbs?|"
    r"sidebar|footer|header|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|"
    r"comments?|disqus|replies|related|complementary|contentinfo|search)(?![a-z])", re.I)


class Page(HTMLParser):
    """Collects the text blocks of a page, and hashes of the subtrees they stand in."""

    def __init__(self, html: str, templates: frozenset = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.templates, self.subtrees = templates, set()
        self.parts: list[str | None] = []       # text, with None between blocks
        self.open: list[tuple] = []             # tag, start in parts, skipped, hash
        self.names = Counter()                  # open elements by tag
        self.skipping = 0
        self.articles: list[list[str | None]] = []
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in INLINE:
            if self.open and self.open[-1][0] == "p":
                self._end()
            self.parts.append(None)
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        skipped = tag in SKIPPED or tag not in ("body", "html", *ARTICLE) and bool(named and MARKED.search(named))
        self.skipping += skipped
        self.names[tag] += 1
        self.open.append((tag, len(self.parts), skipped, xxhash.xxh3_64(f"{tag} {named}")))

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag]:
            while self._end() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[-1][3].update(data.encode("utf-8", "replace"))
        if not self.skipping:
            self.parts.append(data)

    def _end(self) -> str:
        tag, start, skipped, digest = self.open.pop()
        self.names[tag] -= 1
        self.skipping -= skipped
        if self.open:
            self.open[-1][3].update(digest.digest())
        inside = any(self.names[a] for a in ARTICLE)
        if tag in ARTICLE and not inside and not self.skipping:
            self.articles.append(self.parts[start:])
        elif tag not in INLINE and tag not in ("body", "html") and not skipped and not self.skipping:
            found = digest.intdigest() - (1 << 63)
            self.subtrees.add(found)
            if found in self.templates:
                del self.parts[start:]
        if tag not in INLINE:
            self.parts.append(None)
        return tag

    def text(self) -> str:
        """Blocks in page order, one a line; of the articles if there are any."""
        blocks, block = [], []
        for part in [p for a in self.articles for p in [*a, None]] or [*self.parts, None]:
            if part is not None:
                block.append(part)
            elif block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(filter(None, blocks))


def copy_marks(text: str) -> np.ndarray:
    """Numbers of which near copies nearly always share one, and other texts rarely.

    Each mark joins the least hashes, by several hash functions, of all runs of words.
    """
    if not text:
        return np.zeros(0, np.int64)
    data = b" " + text.encode("utf-8", "replace") + bytes(RUN)
    starts = np.flatnonzero(np.frombuffer(data, np.uint8)[:-RUN] <= 32) + 1
    longs = np.ndarray(len(data) - 7, "<u8", data, strides=1)      # the eight bytes from each byte on
    least = np.full(len(FACTORS), ~np.uint64(0))
    for at in np.split(starts, range(1 << 14, len(starts), 1 << 14)):
        runs = scramble(sum(longs[at + i] * FACTORS[i] for i in range(0, RUN, 8)))
        least = np.minimum(least, (runs[:, None] * FACTORS).min(axis=0))
    joined = (least.reshape(MARKS, LEAST) * FACTORS.reshape(MARKS, LEAST)).sum(axis=1, dtype=np.uint64)
    return scramble(joined).view(np.int64)


def _parsed(batches):
    for batch in batches:
        pages = [Page(html.as_py() or "") for html in batch.column(1)]
        hashes = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([list(p.subtrees) for p in pages], hashes),
             pa.array([copy_marks(p.text()) for p in pages], hashes)], ["host", "subtrees", "marks"])


def host_of(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame) -> DataFrame:
    """``_host, templates``: hashes of the subtrees that a host repeats.

    A page that shares a mark with others counts as its part of them.  Counts
    combine before the shuffle, so a host with very many pages is one row per
    subtree and task.
    """
    parsed = stored(pages.select(host_of("url").alias("host"), "html").mapInArrow(
        _parsed, "host string, subtrees array<long>, marks array<long>")
        .withColumn("page", F.monotonically_increasing_id()))
    marks = parsed.select("page", "host", F.explode("marks").alias("mark"))
    common = pinned(marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    copies = pinned(join_sized(marks, common, ["host", "mark"], "inner").groupBy("page").agg(
        F.max("copies").alias("copies")))
    # One row without a hash counts the page.
    counts = pinned(join_sized(parsed, copies, ["page"]).select(
        "host", F.ceil(PAGE / F.coalesce("copies", F.lit(1))).alias("part"),
        F.explode(F.concat("subtrees", F.array(F.lit(None).cast("long")))).alias("subtree"))
        .groupBy("host", "subtree").agg(F.sum("part").alias("n"))
        .where(F.col("subtree").isNull() | (F.col("n") >= MIN_PAGES * PAGE)))
    totals = counts.where("subtree is null").select("host", F.col("n").alias("pages"))
    return (counts.where("subtree is not null").join(totals, "host")
            .where(F.col("n") >= MIN_SHARE * F.col("pages"))
            .groupBy(F.col("host").alias("_host")).agg(F.collect_list("subtree").alias("templates")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each page; empty text where there is none."""
    known = pinned(site_templates(pages))
    joined = join_sized(pages.select("page_id", "url", "html", host_of("url").alias("_host")), known, ["_host"])

    def extract(batches):
        sets: dict[tuple, frozenset] = {}
        for batch in batches:
            texts = []
            for html, templates in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                key = tuple(templates or ())
                texts.append(Page(html.as_py() or "", sets.setdefault(key, frozenset(key))).text())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "templates").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page, one row each."""
    return extract_text(spark.read.parquet(f"{location}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))


ship_by_value(__name__)
