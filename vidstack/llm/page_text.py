"""Main text of web pages: page furniture is found by its markup and by a merged style tree of each site."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidstack.llm.tables import column, free_name, read, written

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody
td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends an open one of these kinds, up to the nearest element of the other kinds.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# Elements, and words in class, id and role, that state a part isn't main text.
FURNITURE_TAGS = frozenset("""aside button canvas datalist dialog footer form header iframe menu nav noscript object script search
select style svg template textarea title""".split())
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements advertising adsense alert banner breadcrumb
breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr header login
masthead menu menus modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo
promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe
subscription toolbar topbar widget widgets""".split())
# "article-body" is text whatever comes before; "has-sidebar" says something about another part.
TEXT_WORDS = frozenset("article body content entry main post story text".split())
ABOUT_OTHERS = frozenset("has is no with without".split())
# An article may stand in these, as where a form holds the whole page.
WRAPPERS = frozenset(("form", "header", "nav"))
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A site's tree judges nodes of at least so many pages, and of at least this share of the site's pages, so that the
# nodes it lists for a site are at most a hundred times those of an average page.
LEAST_PAGES = 10
LEAST_SHARE = 0.01
LEAST_IMPORTANCE = 0.2

PARSED = ("blocks array<struct<node: bigint, parent: bigint, main: boolean, text: string>>, "
          "styles array<struct<node: bigint, style: bigint>>")


@lru_cache(maxsize=100_000)
def number(path: str) -> int:
    return xxhash.xxh64_intdigest(path) >> 1


@lru_cache(maxsize=100_000)
def furniture(names: str) -> bool:
    """Whether a class, id or role names page furniture."""
    for name in names.split():
        words = [word.lower() for word in WORD.findall(name)]
        if words and words[0] not in ABOUT_OTHERS and words[-1] not in TEXT_WORDS and not FURNITURE_WORDS.isdisjoint(words):
            return True
    return False


class Page(HTMLParser):
    """The blocks of text of one page outside its furniture, and how each element's children are laid out.

    ``blocks`` holds the element's place in the site's tree, its parent's, whether
    it stands in an article or main part, and the text.  Elements of the same
    names under the same parent are one node.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, bool, str]] = []
        self.layout: dict[str, list[str]] = {}
        self.words: list[str] = []
        # Tag, path, why its text isn't wanted, whether it is in an article.
        self.open: list[tuple[str, str, str, bool]] = [("", "", "", False)]
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            _, path, _, main = self.open[-1]
            self.blocks.append((number(path), number(path.rpartition("/")[0]), main, text))

    def leave(self, kinds: set[str], within: set[str] | frozenset[str]) -> None:
        """End the nearest open element of some kinds, unless one of the other kinds is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in kinds:
                self.end_block()
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                self.leave(*ENDS[tag])
        if tag in VOID:
            if tag == "br":
                self.words.append(" ")
            return
        _, path, why, main = self.open[-1]
        told = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        if why in WRAPPERS and tag in ("article", "main"):
            why = ""
        if not why:
            if tag in FURNITURE_TAGS and not (tag == "header" and main):
                why = tag
            elif told and tag not in ("html", "body", "main") and (
                    "hidden" in told or told.get("aria-hidden") == "true" or "display:none" in told.get("style", "").replace(" ", "")
                    or furniture(" ".join(told.get(name, "") for name in ("class", "id", "role")))):
                why = "named"
        if tag in BLOCKS:
            name = ".".join([tag, *sorted(set(re.findall(r"[a-z]+", told.get("class", "").lower())))])
            self.layout.setdefault(path, []).append(name)
            path = f"{path}/{name}"
        self.open.append((tag, path, why, main or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.words.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.leave({tag}, frozenset())
        else:
            # What isn't a block ends within the block around it, and doesn't end its text.
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    return
                if self.open[at][0] in BLOCKS:
                    return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.words.append(data)

    def styles(self) -> list[tuple[int, int]]:
        parents = {parent for _, parent, _, _ in self.blocks}
        return [(at, number(" ".join(names))) for path, names in self.layout.items() if (at := number(path)) in parents]


def parsed(html: Column) -> Column:
    """``PARSED`` for a column of pages; NULL is an empty page."""

    @F.arrow_udf(f"struct<{PARSED.replace('blocks ', 'blocks: ').replace('styles ', 'styles: ')}>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"blocks": pa.list_(pa.struct({"node": pa.int64(), "parent": pa.int64(), "main": pa.bool_(), "text": pa.string()})),
                          "styles": pa.list_(pa.struct({"node": pa.int64(), "style": pa.int64()}))})
        for texts in batches:
            pages = [Page(text or "") for text in texts.to_pylist()]
            yield pa.array([{"blocks": [dict(zip(("node", "parent", "main", "text"), block)) for block in page.blocks],
                             "styles": [dict(zip(("node", "style"), style)) for style in page.styles()]} for page in pages], kind)

    return of(html)


def host(url: Column) -> Column:
    """The host of an address in lower case; NULL if it names none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def unimportant(pages: DataFrame) -> DataFrame:
    """For each ``site`` the ``nodes`` of its merged tree that carry nothing of a page's own.

    ``pages`` has ``site`` and the columns of ``PARSED``.  A node's content
    matters by how few pages share each of its texts: 1 - log(pages with the
    text) / log(pages with the node), averaged over its texts on all pages.  Its
    surroundings matter by the entropy of its parent's layouts over the pages
    that have the parent.  Nodes whose mean of both is low are listed.
    """
    known = pages.where(F.col("site").isNotNull())
    texts = F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), b["parent"].alias("parent"), F.xxhash64(b["text"]).alias("text")))
    nodes = F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), b["parent"].alias("parent"), F.lit(None).cast("bigint").alias("text")))
    counts = (known.select("site", F.explode(F.array_distinct(F.concat(texts, nodes))).alias("at"))
              .groupBy("site", "at.node", "at.parent", "at.text").agg(F.count("*").alias("count")))
    contents = counts.groupBy("site", "node", "parent").agg(
        F.max(F.when(F.col("text").isNull(), F.col("count"))).alias("pages"), F.sum(F.when(F.col("text").isNotNull(), F.col("count"))).alias("all"),
        F.sum(F.when(F.col("text").isNotNull(), F.col("count") * F.log("count"))).alias("shared"))
    layouts = (known.select("site", F.explode("styles").alias("at")).groupBy("site", "at.node", "at.style").agg(F.count("*").alias("count"))
               .groupBy("site", F.col("node").alias("parent")).agg(F.sum("count").alias("of"), F.sum(F.col("count") * F.log("count")).alias("same")))
    sizes = known.groupBy("site").agg(F.count("*").alias("size"))
    content = 1 - F.col("shared") / F.col("all") / F.log("pages")
    layout = F.when(F.col("of") > 1, 1 - F.col("same") / F.col("of") / F.log("of")).otherwise(1)
    judged = contents.where(F.col("pages") >= LEAST_PAGES).join(sizes, "site").where(F.col("pages") >= F.col("size") * LEAST_SHARE)
    return (judged.join(layouts, ["site", "parent"], "left").where((content + F.coalesce(layout, F.lit(1))) / 2 < LEAST_IMPORTANCE)
            .groupBy("site").agg(F.collect_set("node").alias("nodes")))


def with_main_text(df: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """``df`` without its html, but with ``text``, the main text of each page, and ``n_chars``, its code points.

    Left out are parts that their markup names as furniture (menus, headers,
    footers, sidebars, notices, adverts, forms, comments, scripts), all that
    stands outside the article or main part if a page has one, and what the
    site's tree finds unimportant, unless nothing would be left.  A block of
    text is a line, with single blanks for white space and line breaks.  NULL,
    empty and textless pages have an empty text.  Pages without a usable address
    are judged by their markup alone.  ``text`` and ``n_chars`` are lengthened
    by underscores if other columns have these names.
    """
    rest = df.drop(html_column)
    page, site, nodes = (free_name(df, name) for name in ("page", "site", "nodes"))
    pages = written(df.withColumns({page: parsed(column(df, html_column).cast("string")), site: host(column(df, url_column))}).drop(html_column), "pages")
    tree = written(unimportant(pages.select(column(pages, site).alias("site"), f"{page}.*")), "site-trees")
    joined = pages.join(tree.select(F.col("site").alias(free_name(df, "of_site")), F.col("nodes").alias(nodes)),
                        column(pages, site) == F.col(free_name(df, "of_site")), "left")
    blocks = F.col(f"{page}.blocks")
    inside = F.filter(blocks, lambda b: b["main"])
    wanted = F.when(F.size(inside) > 0, inside).otherwise(blocks)
    important = F.filter(wanted, lambda b: ~F.coalesce(F.array_contains(F.col(nodes), b["node"]), F.lit(False)))
    text, size = free_name(rest, "text"), free_name(rest, "n_chars")
    lines = F.when(F.size(important) > 0, important).otherwise(wanted)
    return (joined.select(*(column(pages, name) for name in rest.columns), F.array_join(lines["text"], "\n").alias(text))
            .withColumn(size, F.length(text).cast("bigint")))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read(spark, root, "pages"))
