"""Extract the main text of web pages by removing each site's template.

Menus, notices and other furniture recur on the pages of a site. A first pass
hashes the element subtrees of every page: once with their text, and, for
elements that hold no running text, once by markup alone, so a menu with
other links on each page is still the same menu. Spark counts the hashes per
host; those on a large share of its pages are the site's template. A second
pass drops template subtrees and elements that name themselves as furniture
(``nav``, ``footer``, a class ``sidebar`` and the like) and returns the rest as
blocks of text. Wrappers of whole pages have such names too (``with-sidebar``),
so an element with most of the page's running text is kept whatever its name.
What encloses an ``article`` or ``main`` element is never template.

Inside an article only blocks with the same text count as recurring, such as a
notice or a sign-up box. Headings, list items and table cells stay there unless
their whole container recurs: they are the article's own, however common. An
article that consists of little but recurring blocks was published on several
pages and is kept.

Pages are read in a stream without building trees, so depth and broken nesting
do no harm. A host with most of the pages is counted with map-side combining,
and only hashes found on a fifth of its pages or on a thousand come back.

Defined cases: null or empty html gives an empty text; pages without a host
form one site; a page is read in full, however long.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.text_arrays import slices
from granary.llm.url_rules import url_host
from granary.sources.files import input_path
from granary.sources.session import materialize

LEAST_PAGES = 5
LEAST_SHARE = 0.2
ENOUGH_PAGES = 1_000  # on a large host, whatever their share
OWN_SHARE = 0.25
BATCH_BYTES = 8 << 20
BROADCAST_HASHES = 2_000_000
LONGEST_LIST = 1_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
RUNNING_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre b i em strong span a td li dd dt".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li td th tr thead tbody tfoot dt dd caption figcaption summary".split())
PROSE_WORDS = 8  # so many words in one piece are running text in any element
ARTICLE = frozenset(("article", "main"))
NO_TEXT = frozenset("head button select script style noscript template iframe svg object textarea".split())
FURNITURE = NO_TEXT | frozenset("nav footer aside dialog menu".split())
NAMED_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Opening one of these ends an open one of the same set.
_ENDS = {t: {"p"} for t in BLOCKS} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
_ENDS |= {"tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_SCOPE = frozenset("article aside blockquote body div footer form header li main nav section table td ul ol".split())


class _Element:
    __slots__ = ("article", "blocks", "doubtful", "frame", "label", "named", "prose", "tag", "words")

    def __init__(self, tag: str, label: str, named: bool, doubtful: bool, blocks: int):
        self.tag, self.label, self.blocks = tag, label, blocks
        self.named, self.doubtful = named, doubtful  # furniture by its tag, or by a name that wrappers have too
        self.prose = False  # whether it holds running text
        self.article = tag in ARTICLE  # whether it is or encloses an article
        self.frame: list[str] = []
        self.words: list[str] = []


def _hash(kind: str, element: _Element, parts: list[str]) -> int:
    text = "\x1f".join((kind, element.tag, element.label, *parts))
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


class PageReader(HTMLParser):
    """Reads one page: the hashes of its subtrees, and its text without those
    in ``template`` and without named furniture."""

    def __init__(self, template: frozenset[int] = frozenset(), hashing: bool = True):
        super().__init__(convert_charrefs=True)
        self.template, self.hashing = template, hashing
        self.hashes: set[int] = set()
        self.blocks: list[tuple[bool, bool, str]] = []  # inside an article, running text, text
        self.doubtful: list[tuple[int, int]] = []  # first and last block, plus one
        self.recurring: list[tuple[int, int, bool]] = []  # the same, in articles, and whether it can go
        self.open = [_Element("", "", False, False, 0)]
        self.open_tags: Counter = Counter()
        self.text: list[str] = []
        self.inside = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the parser counts here, aren't needed."""
        return j

    def _end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        if block:
            self.blocks.append((self.inside > 0, self.open[-1].tag in PROSE or block.count(" ") >= PROSE_WORDS, block))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            else:
                self.text.append(" ")
            return
        if tag in BLOCKS:
            self._end_block()
        ends = _ENDS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1) if any(map(self.open_tags.get, ends)) else ():
            if self.open[depth].tag in ends:
                self._close(depth)
                break
            if self.open[depth].tag in _SCOPE:
                break
        label = " ".join(f"{k}={v}" for k, v in attrs if v and k in ("class", "id", "role"))
        named = tag in FURNITURE or (tag == "header" and not self.inside)
        doubtful = tag == "form" or bool(
            label
            and tag not in ("html", "body")
            and any(NAMED_FURNITURE.search(v) for k, v in attrs if v and k in ("class", "id", "role"))
        )
        if named or doubtful:
            self._end_block()
        self.open.append(_Element(tag, label, named, doubtful, len(self.blocks)))
        self.open_tags[tag] += 1
        self.inside += tag in ARTICLE

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.open[depth].tag == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            self.text.append(data)
            if self.hashing and (words := data.strip()):
                self.open[-1].words.append(words)
                self.open[-1].prose |= self.open[-1].tag in PROSE or words.count(" ") >= PROSE_WORDS

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open[-1]
            if element.tag in BLOCKS or element.named or element.doubtful:
                self._end_block()
            self.open.pop()
            self.open_tags[element.tag] -= 1
            self.open[-1].article |= element.article
            drop = element.named and (not element.article or element.tag in NO_TEXT)
            if element.tag in ARTICLE:
                self.inside -= 1
            elif self.hashing and element.tag not in ("html", "body", "head"):
                exact = _hash("text", element, element.words)
                parent = self.open[-1]
                parent.words.append(str(exact))
                parent.prose |= element.prose
                own = {exact}
                if not self.inside and not element.prose:
                    frame = _hash("markup", element, element.frame)
                    if parent.frame[-1:] != [str(frame)]:
                        parent.frame.append(str(frame))
                    if element.tag not in RUNNING_TEXT:
                        own.add(frame)
                if element.tag not in BLOCKS or element.article:  # a phrase inside a sentence may recur
                    pass
                elif not self.inside:
                    self.hashes |= own
                    drop = drop or not self.template.isdisjoint(own)
                elif element.words:
                    self.hashes |= own
                    if exact in self.template and len(self.blocks) > element.blocks:
                        part = element.tag in HEADINGS or element.tag in ITEMS or parent.tag in ITEMS
                        self.recurring.append((element.blocks, len(self.blocks), not part))
            if drop:
                if element.tag not in BLOCKS:
                    self._end_block()
                del self.blocks[element.blocks :]
                for spans in (self.doubtful, self.recurring):
                    while spans and spans[-1][1] > element.blocks:
                        spans.pop()
            elif (element.named or element.doubtful) and len(self.blocks) > element.blocks:
                self.doubtful.append((element.blocks, len(self.blocks)))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section that isn't HTML ends at the next ``>``, like a comment."""
        return self.rawdata.find(">", i) + 1 or -1

    def read(self, html: str) -> PageReader:
        self.feed(html)
        if self.rawdata.startswith(("<!", "<?")):  # never closed
            self.rawdata = ""
        self.close()
        self._end_block()
        self._close(1)
        return self

    def _sizes(self, use: list[bool]) -> list[int]:
        """Lengths of the running text, or of all text if none is running."""
        sizes = [len(text) * used for used, (_, _, text) in zip(use, self.blocks, strict=True)]
        running = [size * prose for size, (_, prose, _) in zip(sizes, self.blocks, strict=True)]
        return running if any(running) else sizes

    def _depths(self, sizes: list[int], wraps: Callable[[int, int], bool] = lambda first, last: True) -> list[int]:
        """How many pieces of furniture enclose each block. An element with most
        of the text wraps the page and is none."""
        upto = [0, *accumulate(sizes)]
        edges = [0] * len(upto)
        for first, last in self.doubtful:
            if 2 * (upto[last] - upto[first]) <= upto[-1] or not wraps(first, last):
                edges[first] += 1
                edges[last] -= 1
        return list(accumulate(edges))[:-1]

    def _article_blocks(self) -> list[bool]:
        """Which blocks can be main text: those in articles, unless all articles
        are in furniture and there is more text outside of both."""
        within = [inside for inside, _, _ in self.blocks]
        if not any(within):
            return [True] * len(within)
        if self.doubtful:
            sizes = self._sizes([True] * len(within))
            depths = self._depths(sizes, lambda first, last: any(within[first:last]))
            if all(depth for inside, depth in zip(within, depths, strict=True) if inside):
                free = sum(n for n, inside, depth in zip(sizes, within, depths, strict=True) if not inside and not depth)
                if free > sum(n for n, inside in zip(sizes, within, strict=True) if inside):
                    return [not inside for inside in within]
        return within

    def _without_recurring(self, use: list[bool]) -> list[bool]:
        """``use`` without what recurs in the site's articles. Where hardly
        anything else is left, the article itself was published repeatedly."""
        if not self.recurring:
            return use
        own, kept = use.copy(), use.copy()
        for first, last, removable in self.recurring:
            own[first:last] = [False] * (last - first)
            if removable:
                kept[first:last] = own[first:last]
        length, whole = (sum(len(text) for (_, _, text), used in zip(self.blocks, x, strict=True) if used) for x in (own, use))
        return kept if sum(own) >= OWN_SHARE * sum(use) or length >= OWN_SHARE * whole else use

    def main_text(self) -> str:
        """The article's blocks or, on a page without an article, all blocks;
        without furniture, as far as that leaves half of the running text."""
        use = self._without_recurring(self._article_blocks())
        sizes = self._sizes(use)
        depths = self._depths(sizes)
        most = 0
        while 2 * sum(n for n, depth in zip(sizes, depths, strict=True) if depth <= most) < sum(sizes):
            most += 1
        kept = zip(self.blocks, use, depths, strict=True)
        return "\n\n".join(text for (_, _, text), used, depth in kept if used and depth <= most)


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each subtree hash of a page, with the page's other columns."""
    for batch in slices(batches, "html", BATCH_BYTES):
        rows, hashes = [], []
        for row, html in enumerate(batch["html"]):
            found = PageReader().read(html.as_py() or "").hashes
            hashes += found
            rows += [row] * len(found)
        names = [name for name in batch.schema.names if name != "html"]
        columns = [batch[name].take(pa.array(rows, pa.int64())) for name in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes, pa.int64())], [*names, "hash"])


def site_templates(pages: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``host, hash`` of the subtrees that recur on a host's pages. ``pages`` has
    columns host and html."""
    counts = pages.select("host", "html").mapInArrow(_hash_pages, "host string, hash long").groupBy("host", "hash").count()
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    enough = F.least(F.lit(least_share) * F.col("pages"), F.lit(ENOUGH_PAGES))
    often = (F.col("count") >= LEAST_PAGES) & (F.col("count") >= enough)
    return counts.join(sizes, "host").where(often).select("host", "hash")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", BATCH_BYTES):
        texts = []
        templates: dict[tuple, frozenset[int]] = {}
        lists = zip(batch["host"].to_pylist(), batch["page"].to_pylist(), strict=True)
        for key, template, html in zip(lists, batch["template"], batch["html"], strict=True):
            if key not in templates:
                templates[key] = frozenset(template.as_py() or ())
            texts.append(PageReader(templates[key], bool(templates[key])).read(html.as_py() or "").main_text())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _if_small(table: DataFrame, hashes: int) -> DataFrame:
    return F.broadcast(table) if hashes <= BROADCAST_HASHES else table


def extract_main_text(pages: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (page_id, url, html).

    A host's template goes to each of its pages as one list. If that has more
    than ``longest_list`` hashes, each page gets only those found on it."""
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), F.lit(0).cast("long").alias("page"))
    found = materialize(site_templates(hosted), "site-templates")
    sizes = found.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    hashes, longest = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    lists = found.withColumn("page", F.lit(0).cast("long"))
    if longest > longest_list:
        large = materialize(sizes.where(F.col("n") > longest_list).select("host", F.lit(True).alias("large")), "site-large")
        marked = hosted.join(_if_small(large, hashes), "host", "left")
        hosted = marked.withColumn("page", F.when(F.col("large"), F.xxhash64("html")).otherwise(F.col("page"))).drop("large")
        on_pages = (
            marked.where("large")
            .select("host", F.xxhash64("html").alias("page"), "html")
            .mapInArrow(_hash_pages, "host string, page long, hash long")
            .join(_if_small(found, hashes), ["host", "hash"])
            .distinct()
        )
        lists = materialize(lists.join(large, "host", "left_anti").unionByName(on_pages), "site-lists")
        hashes = lists.count()
    lists = lists.groupBy("host", "page").agg(F.collect_list("hash").alias("template"))
    return hosted.join(_if_small(lists, hashes), ["host", "page"], "left").mapInArrow(_extract, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(spark.read.parquet(input_path(tables_dir, "pages")))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
