"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of blocks: each has a path of elements and a text. Pages of a host are
aligned one after another into a wrapper, a regular expression without alternatives. Where two
streams differ, the wrapper grows:

* equal neighbours, or equal runs of neighbours, become one repeated part;
* a part that only some pages have becomes optional;
* a text that differs between pages becomes a slot. What never became a slot is the host's own
  wording.

Parts inside navigation, notices, adverts, forms, comments and the like are never text. Of the
others, a page's text are those in its article or, on pages that mark none, the slots that
aren't links.

Pages come to the tasks by host. Hosts with very much text are split, and every task infers a
wrapper from the first pages that it sees of a host, in a random order that is the same in every
run. The remaining pages stream past it, so a task holds few pages at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape
from itertools import chain, groupby, islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that a wrapper is inferred from.
WRAPPER_PAGES = 64
#: Pages that must agree on a text before it counts as the host's own wording.
AGREEING_PAGES = 10
#: Blocks of the longest run that is looked for as a repeated part.
LONGEST_RUN = 4
#: Where more than this part of a slot's text is links, it is a menu.
MOST_LINKED = 0.5

#: Text of one host in one task, in bytes. It grows with the table so that at most
#: LARGE_HOSTS hosts are split, and their list stays small.
PART_BYTES, LARGE_HOSTS = 2_000_000, 100_000

#: Where a block stands; the highest zone on a page holds its text.
CLUTTER, PAGE, MAIN, ARTICLE = range(4)

#: Elements whose content is never text, and those without content.
SILENT = "script|style|noscript|template|textarea|select|svg|math|iframe|object|canvas|audio|video"
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul"}

#: Elements that end where one of the same kind begins, and what keeps them apart.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Elements, roles and words in class names and ids that mark what isn't the page's text.
CLUTTER_ELEMENTS = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "fieldset", "button"}
CLUTTER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
CLUTTER_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "copyright", "disclaimer", "disqus", "footer", "gdpr",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification",
    "overlay", "pager", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar",
    "topbar", "widget", "widgets"}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]{0,5000}+"|'[^']{0,5000}+')*+|[^>]*)(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""display\s*:\s*none|(?:^|\s)hidden(?:\s|=|$)""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text with the path of its elements, the part of it that is links, and its zone."""

    path: str
    text: str
    linked: float
    zone: int


@lru_cache(maxsize=4096)
def _element(name: str, attributes: str) -> tuple[str, int]:
    """An element's label in paths, and the zone that it opens (PAGE: the one around it)."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    words = {word.lower() for one in names if not one.startswith(("has-", "no-", "with-"))
             for word in NAME_WORDS.findall(one)}
    label = ".".join([name, *sorted({re.sub(r"\d+", "", one) for one in names})])
    if name in ("html", "body"):
        return label, PAGE
    if (name in CLUTTER_ELEMENTS or words & CLUTTER_WORDS or found.get("role") in CLUTTER_ROLES
            or HIDDEN.search(ATTRIBUTE.sub("", attributes)) or HIDDEN.search(found.get("style", ""))):
        return label, CLUTTER
    if name == "article" or found.get("itemprop") == "articleBody":
        return label, ARTICLE
    return label, MAIN if name == "main" or found.get("role") == "main" else PAGE


def _end_siblings(open_elements: list[tuple], name: str) -> None:
    """Close what the start of a block element ends without an end tag."""
    if open_elements[-1][0] == "p":
        open_elements.pop()
    same, around = SIBLINGS.get(name, ((), ()))
    for i in range(len(open_elements) - 1, 0, -1):
        if open_elements[i][0] in around:
            break
        if open_elements[i][0] in same:
            del open_elements[i:]
            break


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page, with character references decoded and white space as one space."""
    root = ("", "", PAGE)
    found, around, texts, links, in_link, last = [], [root], [], 0, False, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(texts)).split())
        if text:
            found.append(Block(around[-1][1], text, min(1.0, links / len(text)), around[-1][2]))
        texts.clear()
        links = 0

    for token in TOKEN.finditer(html):
        if token.start() > last:
            texts.append(html[last:token.start()])
            links += in_link * len(texts[-1])
        last = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            texts.append(" ")
        elif name in BLOCKS:
            end_block()
            if token[2]:
                at = next((i for i in range(len(around) - 1, 0, -1) if around[i][0] == name), None)
                if at:
                    del around[at:]
            elif name == "body":
                around, in_link = [root], False
            elif name not in EMPTY:
                _end_siblings(around, name)
                label, zone = _element(name, token[4])
                if name == "header" and around[-1][2] < ARTICLE or around[-1][2] == CLUTTER:
                    zone = CLUTTER
                around.append((name, f"{around[-1][1]}/{label}", zone and max(zone, around[-1][2])))
    texts.append(html[last:])
    end_block()
    return found


# ----------------------------------------------------------------------------- wrappers


@dataclass(frozen=True)
class Part:
    """One part of a wrapper: a block or a run of parts. ``text`` is None for a slot."""

    key: object
    text: str | None = None
    linked: float = 0.0
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    run: tuple[Part, ...] = ()


def _met(one: Part, other: Part, **changed) -> Part:
    """The part that both are cases of."""
    return replace(one, text=one.text if one.text == other.text else None, linked=max(one.linked, other.linked),
                   pages=one.pages + other.pages, optional=one.optional or other.optional,
                   repeated=one.repeated or other.repeated, run=tuple(map(_met, one.run, other.run)), **changed)


def _keys(parts: Iterable[Part]) -> tuple:
    return tuple(part.key for part in parts)


def fold_repeats(parts: list[Part], known: set = frozenset()) -> list[Part]:
    """Equal neighbours as one repeated part; also single runs that are ``known`` to repeat."""
    for size in range(1, LONGEST_RUN + 1):
        folded, i = [], 0
        while i < len(parts):
            run, end = parts[i:i + size], i + size
            keys = _keys(run)
            while len(run) == size and _keys(parts[end:end + size]) == keys:
                run = [replace(_met(a, b), pages=1) for a, b in zip(run, parts[end:end + size])]
                end += size
            if end == i + size and keys not in known or len(run) < size:
                folded.append(parts[i])
                i += 1
            else:
                folded.append(replace(run[0], repeated=True, text=None) if size == 1 else
                              Part(keys, repeated=True, run=tuple(run)))
                i = end
        parts = folded
    return parts


def align(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """The wrapper grown so that it covers ``page`` as well."""
    grown = []
    for same, a, b, c, d in SequenceMatcher(None, _keys(wrapper), _keys(page), autojunk=False).get_opcodes():
        if same == "equal":
            grown += map(_met, wrapper[a:b], page[c:d])
        else:
            grown += [replace(part, optional=True) for part in (*wrapper[a:b], *page[c:d])]
    return grown


def infer_wrapper(pages: Iterable[list[Block]]) -> list[Part]:
    """The wrapper of these pages. Pages with the same longest text count once."""
    different = {max((block.text for block in page), key=len, default=""): page for page in pages}

    def cover(wrapper: list[Part] | None, page: list[Block]) -> list[Part]:
        parts = [Part(block.path, block.text, block.linked) for block in page]
        if wrapper is None:
            return fold_repeats(parts)
        return align(wrapper, fold_repeats(parts, {part.key for part in wrapper if part.run}))

    return reduce(cover, different.values(), None) or []


def _leaves(parts: Iterable[Part]) -> Iterator[Part]:
    for part in parts:
        yield from _leaves(part.run) if part.run else (part,)


@dataclass(frozen=True)
class Template:
    """What a wrapper says of a host: its own wording, and slots that hold links."""

    wording: frozenset[tuple[str, str]]
    menus: frozenset[str]

    @classmethod
    def of(cls, wrapper: list[Part]) -> Template:
        leaves = list(_leaves(wrapper))
        linked = Counter(part.key for part in leaves if part.linked > MOST_LINKED)
        return cls(frozenset((part.key, part.text) for part in leaves
                             if part.text is not None and part.pages >= AGREEING_PAGES),
                   frozenset(path for path, n in linked.items() if n == sum(part.key == path for part in leaves)))

    def main_text(self, page: list[Block]) -> str:
        """The page's own text, one block a line."""
        zone = max((block.zone for block in page), default=PAGE)
        return "\n".join(block.text for block in page if block.zone == zone != CLUTTER and (
            zone == ARTICLE or (block.path, block.text) not in self.wording
            and block.path not in self.menus and block.linked <= MOST_LINKED))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))

    def extracted() -> Iterator[tuple]:
        for _, pages in groupby(rows, key=lambda row: (row.host, row.part)):
            read = ((row.page_id, row.url, read_blocks(row.html)) for row in pages)
            first = list(islice(read, WRAPPER_PAGES))
            template = Template.of(infer_wrapper(page for _, _, page in first))
            for page_id, url, page in chain(first, read):
                yield page_id, url, template.main_text(page)

    found = extracted()
    while some := list(islice(found, 1000)):
        yield pd.DataFrame(some, columns=["page_id", "url", "text"]).astype({"page_id": "Int64"})


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` of every row of ``pages``.

    A null or empty page has an empty text. Pages without a host share a wrapper; rows that
    repeat an id or a whole page each have their text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    sizes = rows.groupBy("host").agg(F.sum(F.octet_length("html")).alias("bytes"))
    limit = max(PART_BYTES, (sizes.agg(F.sum("bytes")).first()[0] or 0) // LARGE_HOSTS)
    large = sizes.where(F.col("bytes") > limit).select("host", F.ceil(F.col("bytes") / limit).alias("parts"))
    order = F.xxhash64("page_id", "url")
    dealt = (rows.join(F.broadcast(large), "host", "left")
             .withColumn("part", F.pmod(order, F.coalesce("parts", F.lit(1)))).drop("parts")
             .repartition("host", "part").sortWithinPartitions("host", "part", order))
    return dealt.mapInPandas(_texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
