"""The main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a host's pages: a tree of
elements with text slots, in which an element may be optional or repeated. It is inferred
by aligning one page after another with what the earlier ones have given. An element that
is met again where another was expected makes a repeated group, one that is missing on some
pages is optional, and a text that differs between pages becomes a slot for data. A text that
stands at the same place on a large share of the host's pages belongs to the template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import packed
from tidemark.llm.graph import stored

# A task hands on its wrappers after this many pages.
PAGES = 5000
# A text of the template is the same on this many different pages of a host, and on this share of them.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.5

# A tag that another one begins in is text. So an unclosed tag is read once, however many follow.
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<![^<>]*>|<\?[^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that a text flows through; all others end a block of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template svg".split())
_BLOCKS_END_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                          "header hr main menu nav ol p pre section table ul".split())
# Elements, and whole names in class, id or role, that mark what isn't the article.
_SIDE_TAGS = _RAW | frozenset("aside button canvas datalist dialog footer form head menu nav object select".split())
_SIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer form login masthead menu modal nav navbar navigation newsletter "
    "notice notification pagination pager popup promo promoted related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget "
    "ad-container ad-slot ad-wrapper adsbygoogle author-box comment-form comment-list comment-respond comments-area "
    "cookie-banner cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-links nav-menu "
    "navbar-nav newsletter-signup page-footer post-navigation related-articles related-posts share-buttons "
    "sidebar-left sidebar-right site-footer site-navigation skip-link social-links social-share widget-area".split())
_HEADERS = frozenset("header page-header site-header".split())
_MAIN_TAGS = frozenset(("article", "main"))
_NEVER_SIDE = _MAIN_TAGS | {"", "html", "body"}


@dataclass
class Element:
    """A page's element, or what a wrapper knows of one.

    key: the tag with its classes; '#' for text. n: how often it was met, in a wrapper on how
    many pages. text: a digest of a text that was always the same, null once it differs. many:
    it may be repeated. texts: on how many pages each text stood here. names: a page's names
    in class, id and role. holds_main: an article or main element lies inside.
    """

    key: str
    n: int = 1
    many: bool = False
    text: int | None = None
    kids: list[Element] = field(default_factory=list)
    words: str = ""
    texts: Counter[int] = field(default_factory=Counter)
    names: frozenset[str] = frozenset()
    holds_main: bool = False

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]


def digest(text: str, place: int = 0) -> int:
    data = place.to_bytes(8, "little", signed=True) + text.encode("utf-8", "replace")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def parsed(page: str) -> Element:
    """The page as a tree. Unclosed elements end with their parent, or before the next block for p."""
    root = Element("")
    open_elements, tags, at, raw = [root], [""], 0, None

    def add_text(text: str) -> None:
        last = open_elements[-1].kids[-1:]
        if last and last[0].key == "#":
            last[0].words += text
        elif text:
            open_elements[-1].kids.append(Element("#", words=text))

    for token in _TOKEN.finditer(page):
        closing, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if raw and not (closing and tag == raw):
            continue  # inside a script or the like, tags are only text
        if not raw:
            add_text(page[at:token.start()])
        at, raw = token.end(), None
        if not tag:
            continue
        if closing:
            if tag in tags:
                cut = len(tags) - 1 - tags[::-1].index(tag)
                del tags[cut:], open_elements[max(cut, 1):]
                if not tags:
                    tags.append("")
            continue
        if tag in _BLOCKS_END_P and "p" in tags[-4:]:
            cut = len(tags) - 1 - tags[::-1].index("p")
            del tags[cut:], open_elements[max(cut, 1):]
        names = {kind.lower(): "".join(values).lower().split() for kind, *values in _NAMES.findall(attributes)}
        # What names a single page, such as an id or the classes of its body, is no part of the key.
        classes = [] if tag in _NEVER_SIDE else sorted(set(names.get("class", ())))
        element = Element(" ".join((tag, *classes)), names=frozenset(x for some in names.values() for x in some))
        open_elements[-1].kids.append(element)
        if tag in _MAIN_TAGS:
            for outer in reversed(open_elements):
                if outer.holds_main:
                    break
                outer.holds_main = True
        if tag not in _VOID and not attributes.endswith("/"):
            tags.append(tag)
            open_elements.append(element)
            raw = tag if tag in _RAW else None
    if not raw:
        add_text(page[at:])
    return root


def find(kids: list[Element], at: int, key: str) -> int:
    """Place of the next element with this key from ``at`` on, else of the last before it, else -1."""
    ahead = next((i for i in range(at, len(kids)) if kids[i].key == key), -1)
    return ahead if ahead >= 0 else next((i for i in range(min(at, len(kids)) - 1, -1, -1) if kids[i].key == key), -1)


def align(wrapper: Element, page: Element) -> None:
    """Generalise the wrapper so that it fits ``page`` too, a page or another wrapper."""
    at, used = 0, -1
    for kid in page.kids:
        place = find(wrapper.kids, at, kid.key)
        if place < 0:
            # Unknown here: an optional element, as it is met less often than its parent.
            place = used + 1
            wrapper.kids.insert(place, Element(kid.key, 0, kid.many, kid.text))
        elif place <= used:
            # Back to an element that was read before: from there on the group repeats.
            for again in wrapper.kids[place:used + 1]:
                again.many = True
        own = wrapper.kids[place]
        own.n, own.many = own.n + kid.n, own.many or kid.many
        own.texts.update(kid.texts)
        if own.text != kid.text:
            own.text = None
        align(own, kid)
        at, used = place + (not own.many), place


def learned(page: Element) -> Element:
    """The page as a wrapper of its own, with digests in place of texts."""
    wrapper = Element(page.key, page.n)

    def digests(x: Element) -> None:
        for kid in x.kids:
            if kid.key == "#":
                kid.text = digest(" ".join(kid.words.split())) if kid.text is None else kid.text
                kid.texts = Counter((kid.text,))
            digests(kid)

    def once(x: Element) -> None:
        for kid in x.kids:
            kid.n, kid.texts = 1, Counter(set(kid.texts))
            once(kid)

    digests(page)
    align(wrapper, page)
    once(wrapper)
    return wrapper


def is_side(x: Element, in_main: bool, clear: set[str]) -> bool:
    """Whether an element holds something other than the article; a header inside it is its title.

    clear: which of article and main the page has outside of all such elements. Without a clear
    article, an element around one is no side element, whatever its names. Menus and the like
    are, if there is a clear main element.
    """
    tag = x.tag
    if tag in _NEVER_SIDE:
        return False
    if x.holds_main and "article" not in clear and (not clear or tag == "form" or tag not in _SIDE_TAGS):
        return False
    return tag in _SIDE_TAGS or not _SIDE_NAMES.isdisjoint(x.names) or (
        not in_main and (tag == "header" or not _HEADERS.isdisjoint(x.names)))


def clear_main(page: Element) -> set[str]:
    """Which of article and main the page has outside of side elements."""
    found, todo = set(), [(page, False)]
    while todo:
        x, in_main = todo.pop()
        if x.tag in _MAIN_TAGS:
            found.add(x.tag)
            in_main = True
        if x.holds_main:
            todo.extend((k, in_main) for k in x.kids if (k.holds_main or k.tag in _MAIN_TAGS)
                        and not is_side(k, in_main, {"article"}))
    return found


def blocks(page: Element) -> list[tuple[int, str]]:
    """(place, text) of the blocks that can belong to the article, in page order.

    A place is a digest of the keys from the root down. Where a page has an article or main
    element, only what lies inside counts.
    """
    clear = clear_main(page) if page.holds_main else set()
    found: list[tuple[int, str]] = []
    words: list[str] = []
    # An element's end is a null with the place of its text.
    todo: list[tuple[Element | None, int, bool]] = [(None, 0, False), (page, 0, not page.holds_main)]
    while todo:
        x, place, counts = todo.pop()
        if x is not None and x.key == "#":
            if counts:
                words.append(html.unescape(x.words))
            continue
        inline = x is not None and x.tag in _INLINE
        if x is not None and not inline and x.tag in _VOID:
            words.append(" ")  # a line break or picture parts words, not blocks
            continue
        if not inline:
            if text := " ".join("".join(words).split()):
                found.append((place, text))
            words.clear()
        if x is None or is_side(x, counts and page.holds_main, clear):
            continue
        own = place if inline or not x.key else digest(x.key, place)
        if not inline:
            todo.append((None, own, counts))
        todo.extend((k, own, counts or x.tag in _MAIN_TAGS) for k in reversed(x.kids))
    return found


def main_text(page: Element, template: set[int]) -> str:
    """The article's blocks in page order, joined by one space, without those of the template."""
    return " ".join(text for place, text in blocks(page) if digest(text, place) not in template)


def templates(pages: DataFrame, host: Column, page: Column) -> DataFrame:
    """(host, template): digests of the texts that the wrapper of each host has fixed.

    ``host`` is a number. Pages with the same text count once. Each task aligns pages to
    wrappers, and what these know of each text is summed up over all tasks, so no task gets
    all pages of a host. Only texts that stand on a large share of the pages are kept, which
    are no more than a few pages have.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [[x for place, text in blocks(parsed(value.as_py())) for x in (place, digest(text, place))]
                     for value in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int64()))], ["host", "outline"])

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Element] = {}

        def batch() -> pa.RecordBatch:
            rows = [(name, None, x.n) for name, x in known.items()]
            rows += [(name, text, n) for name, x in known.items() for block in x.kids for text, n in block.kids[0].texts.items()]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ((), (), ()))],
                                              ["host", "text", "n"])

        seen = 0
        for rows in batches:
            for name, items in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                found = learned(Element("", kids=[Element(str(place), kids=[Element("#", text=text)])
                                                  for place, text in zip(items[::2], items[1::2])]))
                if (own := known.setdefault(name, found)) is not found:
                    own.n += found.n
                    align(own, found)
                seen += 1
                if seen % PAGES == 0:
                    yield batch()
                    known.clear()
        yield batch()

    outlines = (pages.select(host.alias("host"), page.alias("page")).dropna()
                .mapInArrow(outline, "host long, outline array<long>").distinct())
    met = stored(outlines.mapInArrow(infer, "host long, text long, n long").groupBy("host", "text")
                 .agg(F.sum("n").alias("n")).where(F.col("n") >= TEMPLATE_PAGES), "templates")
    all_pages = met.where("text is null").select("host", F.col("n").alias("pages"))
    return (met.where("text is not null").join(all_pages, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def with_main_text(pages: DataFrame, host: Column, page: Column) -> DataFrame:
    """``pages`` with a column main_text, which replaces one of that name.

    White space inside a block becomes one space and character references are decoded. A null
    or empty page has an empty text. A page without a host is read without a wrapper.
    """
    number = F.when(host.isNotNull(), F.xxhash64(host))
    # Once stored, the table has a known size, and Spark sends it to the pages if it is small.
    found = stored(templates(pages, number, page), "templates")

    @F.arrow_udf("string")
    def read(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([main_text(parsed(text.as_py() or ""), set(template.as_py() or ()))
                         for text, template in zip(texts, known)], pa.string())

    rows = pages.select(packed(pages, "main_text").alias("own"), number.alias("host"), page.alias("page"))
    return rows.join(found, "host", "left").select("own.*", read("page", "template").alias("main_text"))
