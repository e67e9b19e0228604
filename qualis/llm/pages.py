"""Main text of web pages, by the container that a host's pages agree on.

Menus, notices and the like are told by their tags and names. Of the rest, each
page scores its containers by the text in them and names the innermost one with
most of it. The pages of a host vote on these containers' paths of tags and
classes (without numbers). From the winner, the host's path climbs outwards as
long as the text that this adds differs from page to page, as headings and
introductions do, and stops before text that the host repeats. Every page is
then read again at its host's path, unless its own container holds much more.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from qualis.llm.text import blocks, strings

#: Elements without text of their own, those whose text is never part of an
#: article, and those that stand beside articles but may also be put around a whole page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset(
    "audio button canvas head iframe math noscript object script select style svg template textarea title video".split()
)
BESIDE = frozenset("aside dialog footer form menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that don't interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that may hold an article, and those that are one.
CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
ARTICLES = frozenset(("article", "main"))
#: Start tags that end an open element of the same group.
CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in classes, ids and roles of menus, sidebars, notices, adverts and reader comments.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that these names are joined with, as in "site-footer" or "comments-area".
PLACE_WORDS = frozenset("area articles bar block body bottom box container form global inner left links list main page posts reader readers right section site stories top user wrapper".split())
#: The share of the text around it that a container must hold to be preferred to it.
LEAST_SHARE = 0.7
#: The least share of its own container's text that a page must have at its
#: host's path, if that lies within the container, to be read there.
AGREEING = 1 / 3
#: Copies of each host's path, so that no task gets all pages of a host.
SALTS = 64
#: Beside how many different main texts a text must stand to count as repeated.
REPEATED = 3


def names(about: dict[str, str | None], keys: tuple[str, ...], wanted: frozenset[str]) -> bool:
    """Whether a whole class, id or role is one of the wanted words, alone or
    with words for a place. "has-sidebar" and "market-share" are neither."""
    for name in " ".join(about.get(k) or "" for k in keys).lower().split():
        parts = set(re.findall("[a-z]+", name))
        if parts & wanted and parts <= wanted | PLACE_WORDS:
            return True
    return False


class Page(HTMLParser):
    """Blocks of text outside menus, notices and the like, each with the path
    of containers that it is in. Handles unclosed and misnested elements.

    What is named like a menu or notice but holds the page's article is read."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Tag, name in paths, and the numbers of the asides around the text (None if it is never read).
        self.open: list[tuple[str, str, tuple[int, ...] | None]] = []
        self.text: list[str] = []
        self.found: list[tuple[tuple[str, ...], str, tuple[int, ...], bool]] = []
        #: Per aside, whether it may be a wrapper by its text alone; and the asides around each article.
        self.asides: list[bool] = []
        self.articles: list[tuple[int, ...]] = []
        self.feed(html)
        self.close()
        self.end_block()
        wrappers = self.wrappers()
        self.blocks = [(path, text) for path, text, around, _ in self.found if wrappers.issuperset(around)]

    def wrappers(self) -> set[int]:
        """The asides that hold the page's only articles or, on pages without
        articles and without a heading elsewhere, most of its text."""
        wrappers: set[int] = set()
        while self.articles and not any(map(wrappers.issuperset, self.articles)):
            wrappers |= {next(a for a in around if a not in wrappers) for around in self.articles}
        while not self.articles and not any(heading and wrappers.issuperset(around) for _, _, around, heading in self.found):
            held = Counter()
            for _, text, around, _ in self.found:
                if outer := next((a for a in around if a not in wrappers), None):
                    held[outer] += len(text)
            most, size = max(held.items(), key=lambda item: item[1], default=(0, 0))
            if 2 * size <= sum(len(text) for _, text, _, _ in self.found) or not self.asides[most - 1]:
                break
            wrappers.add(most)
        return wrappers

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                path = tuple(name for tag, name, _ in self.open if tag in CONTAINERS)
                around = next((a for tag, _, a in reversed(self.open) if a is not None), ())
                self.found.append((path, text, around, any(tag in HEADINGS for tag, _, _ in self.open)))
            self.text = []

    def is_aside(self, tag: str, about: dict[str, str | None]) -> bool:
        if tag in BESIDE:
            return True
        if tag in ("html", "body", *ARTICLES):
            return False
        # Headings have ids made from their texts.
        keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        if tag != "header" and not any(about.get(k) for k in keys):
            return False
        within = any(t in ARTICLES for t, _, _ in self.open)
        return names(about, keys, ASIDE_WORDS) or (not within and (tag == "header" or names(about, keys, frozenset(["header"]))))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.end_block()
            # A new block ends an open paragraph, a new item the one before.
            ended = CLOSING.get(tag, set()) | {"p"}
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    del self.open[i:]
                    break
                if self.open[i][0] in CONTAINERS | {"ul", "ol", "dl"}:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        about = dict(attrs)
        around = self.open[-1][2] if self.open else ()
        if tag in SKIPPED or "hidden" in about:
            around = None
        elif around is not None and self.is_aside(tag, about):
            if tag in INLINE:
                around = None
            else:
                self.asides.append(tag == "form" or tag not in BESIDE | {"header"})
                around = (*around, len(self.asides))
        if tag in ARTICLES and around is not None and not names(about, ("class", "id", "role"), ASIDE_WORDS):
            self.articles.append(around)
        self.open.append((tag, ".".join([tag, *sorted({re.sub(r"\d+", "0", c) for c in (about.get("class") or "").lower().split()})]), around))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in INLINE:
                    del self.open[i]
                else:
                    self.end_block()
                    del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2] is not None:
            self.text.append(data)


def held(blocks: list[tuple[tuple[str, ...], str]], container: tuple[str, ...]) -> list[str]:
    """The blocks of text in a container."""
    return [text for path, text in blocks if path[: len(container)] == container]


def best_container(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """The innermost container that holds most of the text around it."""
    best: tuple[str, ...] = ()
    while True:
        scores: Counter[tuple[str, ...]] = Counter()
        for path, text in blocks:
            if len(path) > len(best) and path[: len(best)] == best:
                scores[path[: len(best) + 1]] += len(text)
        inner, score = max(scores.items(), key=lambda item: item[1], default=((), 0))
        if not score or score < LEAST_SHARE * sum(map(len, held(blocks, best))):
            return best
        best = inner


def outermost(container: tuple[str, ...]) -> int:
    """How far outwards the text can be looked for: to the marked article that
    the container is in, else to the whole page."""
    return next((i + 1 for i, name in enumerate(container) if name.split(".")[0] in ARTICLES), 0)


def digest(texts: list[str]) -> int | None:
    return xxhash.xxh64_intdigest("\n".join(texts).encode("utf-8", "replace")) >> 1 if texts else None


def votes(page: Page) -> list[dict[str, str | int | None]]:
    """The page's best container and those around it, innermost first: path,
    hash of the text that each adds to the one before (None if nothing), and
    hash of the best container's text. None for a page without text."""
    if not page.blocks:
        return []
    best = best_container(page.blocks)
    inner = held(page.blocks, best)
    main, found = digest(inner), [{"path": " ".join(best), "added": None, "main": digest(inner), "best": True}]
    for size in range(len(best) - 1, outermost(best) - 1, -1):
        added = [text for path, text in page.blocks if path[:size] == best[:size] and path[: size + 1] != best[: size + 1]]
        found.append({"path": " ".join(best[:size]), "added": digest(added), "main": main, "best": False})
    return found


VOTE = StructType().add("path", StringType()).add("added", LongType()).add("main", LongType()).add("best", BooleanType())


@F.arrow_udf(ArrayType(VOTE))
def page_votes(html: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("added", pa.int64()), ("main", pa.int64()), ("best", pa.bool_())]))
    return pa.array([votes(Page(page)) for block in blocks(html) for page in strings(block)], kind)


@F.arrow_udf(StringType())
def text_at(html: pa.Array, winners: pa.Array) -> pa.Array:
    """A page's text at its host's path, or in its own best container if that
    holds much more or there is no such path; one line per block."""

    def read(html: str, winner: str | None) -> str:
        found = Page(html).blocks
        best = best_container(found)
        path = tuple(winner.split()) if winner is not None else ()
        agreed = held(found, path) if winner is not None else []
        # Beside the host's path, the container with more text counts.
        least = AGREEING if path[: len(best)] == best else 1
        if sum(map(len, agreed)) < least * sum(map(len, held(found, best))) or not agreed:
            agreed = held(found, best[: outermost(best)])
        return "\n".join(agreed)

    paths = iter(winners)
    return pa.array([read(page, next(paths).as_py()) for block in blocks(html) for page in strings(block)], pa.string())


def winning_paths(found: DataFrame) -> DataFrame:
    """``_host`` and ``_winner``, the path that its pages are to be read at.

    Copies of a page vote once. Text is repeated if it stands beside several
    different main texts; a path is climbed to unless most of the pages that
    it would add text to would get such text."""
    texts = found.groupBy("_host", "path", "best", "added", "main").count().groupBy("_host", "path", "best", "added").agg(F.sum("count").alias("n"), F.count("*").alias("mains"))
    repeated = F.sum(F.when(F.col("added").isNotNull() & (F.col("mains") >= REPEATED), F.col("n")).otherwise(0))
    fresh = F.sum(F.when(F.col("added").isNotNull() & (F.col("mains") < REPEATED), F.col("n")).otherwise(0))
    paths = texts.groupBy("_host", "path").agg(F.sum(F.when(F.col("best"), F.col("mains")).otherwise(0)).alias("votes"), (repeated > fresh).alias("stops"))
    first = paths.where("votes > 0").groupBy("_host").agg(F.max(F.struct("votes", "path"))["path"].alias("first"))
    names = F.filter(F.split("first", " "), lambda name: name != "")
    # Every path from the winner outwards, with its length, down to the marked article if there is one.
    least = F.array_position(F.transform(names, lambda name: F.split_part(name, F.lit("."), F.lit(1)).isin(*ARTICLES)), F.lit(True)).cast("int")
    around = first.select("_host", F.explode(F.transform(F.sequence(least, F.size(names)), lambda n: F.struct(n.alias("size"), F.array_join(F.slice(names, F.lit(1), n), " ").alias("path")))).alias("at"), F.size(names).alias("deepest"))
    known = around.select("_host", "at.*", "deepest").join(paths.select("_host", "path", "stops"), ["_host", "path"], "left")
    # The longest path that may not be climbed to ends the way.
    ends = known.groupBy("_host").agg(F.max(F.when(F.col("stops") & (F.col("size") < F.col("deepest")), F.col("size"))).alias("end"))
    open_paths = known.join(ends, "_host").where("end IS NULL OR size > end")
    return open_paths.groupBy("_host").agg(F.min(F.struct("size", "path"))["path"].alias("_winner"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` (replaced if there is one): the main
    text's blocks in page order, one per line, white space within a block turned
    into single spaces.

    Pages without a host are read at their own container, and at all that is
    around it. NULL, empty and textless pages give an empty text; repeated pages
    stay. Hosts of any size are read by many tasks: each row goes with one of
    ``SALTS`` copies of its host's path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("_host")
    found = pages.select(host, F.explode(page_votes(html)).alias("_at")).where("_host != ''").select("_host", "_at.*")
    winners = winning_paths(found).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(url, html), F.lit(SALTS)).cast("int").alias("_salt")
    rows = pages.select(F.struct(*[c for c in pages.columns if c != "text"]).alias("_row"), F.col(html).alias("_html"), host, salt)
    read = rows.join(winners, ["_host", "_salt"], "left")
    return read.select("_row.*", text_at("_html", "_winner").alias("text"))
