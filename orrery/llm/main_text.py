"""Main text of web pages: the article without the template that a site repeats around it.

Pages are parsed once and every element subtree is hashed.  Subtrees that recur
with many different articles of a host are its template and go, from marked
articles as from whole pages that mark none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.common import in_slices, saved, table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd map mark nobr "
                   "picture q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
NOISE = frozenset("head title script style noscript template nav footer aside form button select "
                  "textarea iframe object svg canvas dialog menu".split())
#: Class names, ids and roles of parts that are never an article.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login nav navbar navigation newsletter promo signup sponsor sponsored subscribe".split())
#: Names that wrappers of a whole page have too; they count only where other text is left.
WEAK_NAMES = frozenset("banner menu modal notice notices popup related share sharing sidebar social widget".split())
#: What may stand beside them in a name.  Any other word, as in has-sidebar, makes it tell nothing.
PART_NAMES = frozenset("area bar block box container inner item link links list section slot text unit wrap wrapper".split())
#: A header in one of these belongs to the article.
HOLDS_HEADER = frozenset("article main section".split())
#: An opening tag that ends an open element of the same group.
CLOSES = {t: frozenset(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 "
                   "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SCOPE = frozenset("article aside body button div footer header html main nav section table td th".split())


class Element:
    """An element with its children: texts and further elements.

    ``noise`` tells how surely it is none of the article: 2 by its tag or name, 1 by a weak name.
    """

    __slots__ = ("tag", "noise", "main", "children")

    def __init__(self, tag: str, attributes=()):
        named = {k: v or "" for k, v in attributes if k in ("class", "id", "role")}
        self.tag = tag
        self.noise = 2 if tag in NOISE else 0 if tag in ("body", "html") or not named else max(
            map(name_noise, " ".join(named.values()).split()), default=0)
        self.main = self.noise < 2 and (tag in ("article", "main") or named.get("role") == "main")
        self.children: list = []


def name_noise(name: str) -> int:
    """2 if a class, id or role names a part that is no article, 1 if it may name a wrapper, else 0."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - PART_NAMES
    if not words or words - NOISE_NAMES - WEAK_NAMES:
        return 0
    return 1 if words <= WEAK_NAMES else 2


class Page(HTMLParser):
    """Builds the element tree of a page; unclosed and stray tags are put right as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _end(self, tags: frozenset | set, stop: frozenset) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_P:
            self._end({"p"}, SCOPE)
        if tag in CLOSES:
            self._end(CLOSES[tag], SCOPE | {"ul", "ol", "dl", "select"} if tag not in ("td", "th", "tr")
                      else frozenset({"table"}))
        element = Element(tag, attrs)
        if tag == "header" and all(e.tag not in HOLDS_HEADER for e in self.open):
            element.noise = 2
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, frozenset({"article"}) if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _walk(top: Element):
    """All elements below ``top`` and itself, parents first."""
    todo = [top]
    while todo:
        yield (node := todo.pop())
        todo += [c for c in reversed(node.children) if isinstance(c, Element)]


def _mains(root: Element) -> list[Element]:
    """The outermost marked articles; one inside boilerplate counts only if there is no other."""
    for skip_noise in (True, False):
        found, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.main:
                found.append(node)
            elif not (skip_noise and node.noise):
                todo += [c for c in reversed(node.children) if isinstance(c, Element)]
        inner = [n for m in found if m.tag != "article" for n in _walk(m) if n.main and n.tag == "article"]
        if found:
            return inner or found
    return []


def blocks(top: Element, hashes: dict[int, int], noise: int = 1) -> list[tuple[str, list[int]]]:
    """Texts of the blocks of ``top`` in page order, each with the hashes of what encloses it.

    Parts that are at least as surely noise as ``noise`` are left out.
    """
    out, line = [], []

    def flush(around):
        if text := " ".join("".join(line).split()):
            out.append((text, around))
        line.clear()

    todo: list = [(top, [], False)]
    while todo:
        node, around, done = todo.pop()
        if isinstance(node, str):
            line.append(node)
        elif done:
            flush(around)
        elif node.noise >= noise and node is not top:
            if node.tag in ENDS_P:
                flush(around)
        else:
            if node.tag not in INLINE:
                flush(around)
                around = around + [hashes[id(node)]]
                todo.append((node, around, True))
            todo += [(c, around, False) for c in reversed(node.children)]
    flush([])
    return out


def subtree_hashes(root: Element) -> dict[int, int]:
    """A hash of tag, text and inner elements for every element, by its identity."""
    found: dict[int, int] = {}
    for node in reversed([*_walk(root)]):
        inner = (" ".join(c.split()) if isinstance(c, str) else f"<{found[id(c)]}" for c in node.children)
        found[id(node)] = xxhash.xxh64_intdigest("\0".join([node.tag, *filter(None, inner)])) >> 1
    return found


def _parsed(pages: DataFrame) -> DataFrame:
    """One parse of every page: the blocks of its articles, or of all of it if it marks none.

    ``article`` is a hash of the longest block, ``outside`` holds the subtrees around and beside them.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("article", pa.int64()),
                        ("blocks", pa.list_(pa.struct([("text", pa.string()),
                                                       ("around", pa.list_(pa.int64()))]))),
                        ("outside", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                root = Page(html).root
                hashes, mains = subtree_hashes(root), _mains(root)
                own = next(filter(None, ([b for m in mains or [root] for b in blocks(m, hashes, noise)]
                                         for noise in (1, 2))), [])
                outside = {h for _, a in blocks(root, hashes) for h in a} if mains else set()
                rows.append({"page_id": page_id, "url": url,
                             "article": xxhash.xxh64_intdigest(max((t for t, _ in own), key=len, default="")) >> 1,
                             "blocks": [{"text": t, "around": a} for t, a in own],
                             "outside": sorted(outside.difference(*(a for _, a in own)))})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit(""))).mapInArrow(
        run, "page_id long, url string, article long, "
             "blocks array<struct<text: string, around: array<long>>>, outside array<long>")


def main_text(pages: DataFrame, min_share: float = 0.1, chance: float = 1.2) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars, its code points.  Character references are
    decoded, white space inside a block becomes one blank, and blocks are joined by one.
    Subtrees that stand with more than ``min_share`` of a host's n different articles, and
    ``chance`` times the square root of n beyond it, are deleted.  So both articles of a host with
    two have to hold them, and a quarter of 64; on a large host short paragraphs that recur by chance
    stay.  Pages with the same longest paragraph count as one article, so its copies and
    versions don't make it a template.
    A null or empty html gives an empty text; pages without a url share a host.
    """
    name = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]*)", 1)), F.lit(""))
    parsed = saved(_parsed(pages), "main-text").withColumn("host", F.xxhash64(name))
    subtrees = F.array_distinct(F.concat(F.flatten("blocks.around"), "outside"))
    articles = parsed.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    templates = (parsed.select("host", "article", F.explode(subtrees).alias("hash")).distinct()
                 .groupBy("host", "hash").count().filter("count > 1").join(articles, "host")
                 .filter(F.col("count") > min_share * F.col("articles") + chance * F.sqrt("articles")))
    # Stored first, so that its size is known and a small table is sent to the texts.
    by_host = saved(templates.groupBy("host").agg(F.collect_list("hash").alias("template")), "site-templates")
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["around"], "template"))
    return (parsed.join(by_host, "host", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return main_text(table(spark, folder, "pages"))
