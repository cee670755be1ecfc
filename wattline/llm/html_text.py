"""Main text of web pages, without the parts that a site repeats on its pages.

What tags and class names declare to be menus, adverts, comments and the like goes at once.  The rest of a
site's template shows in its repetition: every subtree of a page is hashed, Spark counts on how many pages of
the host each hash occurs, and subtrees found on many of the pages that have such an element are removed.
Each page is parsed once; its text blocks are stored, and Spark's own functions take the template out of them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from wattline.llm.text import table
from wattline.session import new_run_folder

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: What these hold is never shown as text, and text around them stays one block.
SILENT = set("canvas iframe noscript object script style svg template".split())
#: Elements that never hold main text.
ASIDE = set("aside button dialog footer head menu nav select textarea title".split())
#: Names, as a class, id or role, that say the same of an element.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "disclaimer footer login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo "
    "promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = set("comment comments disqus replies".split())
#: Words that only say where such an element lies or how it is built, as in "site-footer" or "ad-slot".
PLAIN_WORDS = set("area bar block bottom box container global inner left list main page post posts right section site slot top unit wrap wrapper".split())
#: An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: How an element is treated: as main text, as an aside only if it isn't the bulk of the page, or as an aside.
KEEP, DOUBT, DROP = range(3)
PAGE = "mark long, blocks array<string>, place array<int>, spot array<long>, inside array<boolean>, hash array<long>, first array<int>, last array<int>"


@lru_cache(maxsize=10_000)
def named_as(names: str) -> int:
    """What the class, id and role of an element say; only whole names count, so "has-sidebar" is no sidebar."""
    found = KEEP
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        rest = words - PLAIN_WORDS
        if rest and rest <= ASIDE_WORDS | COMMENT_WORDS:
            found = max(found, DOUBT if rest.isdisjoint(COMMENT_WORDS) else DROP)
    return found


def _signed(digest: int) -> int:
    return digest - (1 << 63)


class Page(HTMLParser):
    """Text blocks of a page and the elements around them, as (tag, treatment, spot, first block, end)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.elements: list[tuple[str, int, str, int, int]] = []
        self.words: list[str] = []
        #: Tag, treatment, own name, first block.
        self.open: list[tuple[str, int, str, int]] = [("", KEEP, "", 0)]
        self.silent: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.pop()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append(text)

    def pop(self) -> None:
        tag, treatment, name, first = self.open[-1]
        if tag not in INLINE:
            self.end_block()
        self.open.pop()
        if tag not in INLINE and len(self.blocks) > first:
            parent = next((e[2] for e in reversed(self.open) if e[0] not in INLINE), "")
            self.elements.append((tag, treatment, f"{parent}>{name}", first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" and not self.silent:
                self.words.append(" ")
            elif tag == "hr" and not self.silent:
                self.end_block()
            return
        if self.silent or tag in SILENT:
            self.silent.append(tag)
            return
        if tag in INLINE:
            self.open.append((tag, KEEP, "", len(self.blocks)))
            return
        ends = ENDS.get(tag, {"p"})
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                while len(self.open) > k:
                    self.pop()
                break
            if self.open[k][0] not in INLINE and self.open[k][0] != "p":
                break
        self.end_block()
        named = {k: v or "" for k, v in attrs}
        names = f"{named.get('class', '')} {named.get('id', '')} {named.get('role', '')}".strip()
        treatment = KEEP
        if tag in ASIDE or "hidden" in named:
            treatment = DROP
        elif tag not in ("html", "body"):
            loose = tag == "form" or (tag == "header" and not any(e[0] in ("article", "main") for e in self.open))
            treatment = max(DOUBT if loose else KEEP, named_as(names) if names else KEEP)
        self.open.append((tag, treatment, f"{tag} {re.sub('[0-9]+', '0', names)}", len(self.blocks)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only in drawings does a closing slash end an element; elsewhere it says nothing.
        if not self.silent and tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            while self.silent.pop() != tag:
                pass
        elif any(tag == entry[0] for entry in self.open[1:]):
            self.silent = []
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.words.append(data)

    def dropped(self) -> list[bool]:
        """Whether each block lies in an aside.

        An element that only its name, or being a form or header, makes an aside stays if it holds most of the text or the
        ``main`` element, and if no ``main``, ``article`` or top heading (the first of these that the page has) lies outside it.
        """
        gone = [False] * len(self.blocks)
        for _, treatment, _, first, end in self.elements:
            if treatment == DROP:
                gone[first:end] = [True] * (end - first)
        sizes = [0, *accumulate(0 if g else len(b) for g, b in zip(gone, self.blocks))]
        cores: list[tuple[int, int]] = []
        for tag in ("main", "article", "h1"):
            cores = cores or [(a, b) for t, _, _, a, b in self.elements if t == tag and sizes[b] > sizes[a]]
        has_main = any(e[0] == "main" for e in self.elements)
        for _, treatment, _, first, end in self.elements:
            if treatment == DOUBT:
                bulk = 2 * (sizes[end] - sizes[first]) > sizes[-1] or (has_main and cores)
                if not bulk or any(a < first or b > end for a, b in cores):
                    gone[first:end] = [True] * (end - first)
        return gone

    def row(self) -> tuple:
        """A mark of the whole text; the blocks outside asides; 2 for each in ``main``, 1 in an article, else 0.

        Then, in a list each, for each subtree with such blocks: its hashed name, whether it lies in an article, its hash, its first block, its end.
        """
        gone = self.dropped()
        at = [0, *accumulate(int(not g) for g in gone)]
        blocks = [b for b, g in zip(self.blocks, gone) if not g]
        place = [0] * len(blocks)
        digests = b"".join(xxh64_digest(b.encode("utf-8", "surrogatepass")) for b in blocks)
        subtrees = {}
        for tag, _, _, first, end in self.elements:
            if tag in ("main", "article"):
                place[at[first] : at[end]] = [max(p, 2 if tag == "main" else 1) for p in place[at[first] : at[end]]]
        for _, _, spot, first, end in self.elements:
            a, b = at[first], at[end]
            if a == b:
                continue
            inside = min(place[a:b]) > 0
            name = f"{spot} {inside}".encode("utf-8", "surrogatepass")
            subtrees[a, b, name] = (_signed(xxh64_intdigest(name)), inside, _signed(xxh64_intdigest(name + b"\0" + digests[8 * a : 8 * b])), a, b)
        return _signed(xxh64_intdigest(digests)), blocks, place, *map(list, zip(*subtrees.values()) if subtrees else ([],) * 5)


def _parsed(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([Page(h or "").row() for h in html], columns=["mark", "blocks", "place", "spot", "inside", "hash", "first", "last"])


def _size(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0).cast("long"), lambda n, b: n + F.length(b["text"]))


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page; the text is empty if nothing is left.

    A subtree belongs to the template if it lies on at least ``least_pages`` pages of its host, and on ``least_share`` of
    those that have an element of the same name there, so that each of several page layouts shows its own template.
    Inside an article it takes twice as many pages, and half of those with such an element.
    Pages with the same text count once, so copies of an article aren't taken for a template.  Pages without a host, by
    their address, form one group.  Of what is left, the ``main`` element is the text, else the articles if they hold most of it,
    else everything.
    """
    spark, folder = pages.sparkSession, new_run_folder(pages.sparkSession, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"), F.pandas_udf(_parsed, PAGE)("html").alias("p")).select("page_id", "url", "host", "p.*")
    parsed.write.option("compression", "zstd").parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    # A host's pages are told apart by their marks.  Both counts add up within tasks before anything is exchanged.
    each = parsed.select("host", "mark", F.explode(F.arrays_zip("spot", "inside", "hash")).alias("s")).select("host", "mark", "s.*")
    spots = each.select("host", "spot", "mark").distinct().groupBy("host", "spot").agg(F.count("*").alias("pages"))
    common = each.distinct().groupBy("host", "spot", "inside", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    usual = (F.col("n") >= 2 * least_pages) & (2 * F.col("n") >= F.col("pages"))
    template = common.join(spots, ["host", "spot"]).where((F.col("n") >= least_share * F.col("pages")) & (~F.col("inside") | usual))
    # At most 1 / least_share subtrees of each name are left, so a host's list is short.  Written first, its size tells Spark how to join.
    template.groupBy("host").agg(F.collect_set("hash").alias("template")).write.parquet(f"{folder}/template")
    rows = parsed.join(spark.read.parquet(f"{folder}/template"), "host", "left")
    cut = F.filter(F.arrays_zip("hash", "first", "last"), lambda s: F.coalesce(F.array_contains("template", s["hash"]), F.lit(False)))
    rows = rows.select("page_id", "url", cut.alias("cut"), F.arrays_zip(F.col("blocks").alias("text"), F.col("place").alias("place")).alias("blocks"))
    left = F.filter("blocks", lambda b, i: ~F.exists("cut", lambda s: (s["first"] <= i) & (i < s["last"])))
    rows = rows.select("page_id", "url", left.alias("blocks"))
    inner, articles = F.filter("blocks", lambda b: b["place"] == 2), F.filter("blocks", lambda b: b["place"] >= 1)
    chosen = F.when(F.size(inner) > 0, inner).when(2 * _size(articles) >= _size(F.col("blocks")), articles).otherwise(F.col("blocks"))
    return rows.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
