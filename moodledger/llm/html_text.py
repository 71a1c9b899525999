"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, raised when few of them
are links. The element whose children have the largest sum of densities holds
the article or a part of it. The lowest density on the path from there to the
body is the threshold that tells how far up the article reaches. Elements that
name themselves as menus, notices, adverts, comments and the like are taken out
first, unless the article lies in them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A comment, a declaration, or the start of a tag with its name.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)", re.DOTALL)
# The rest of a tag; a value quoted after "=" may hold ">".
ATTRIBUTES = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>")
# One attribute with its value, so that a search goes on behind the value.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rp rt s samp small span"
    " strike strong sub sup time tt u var wbr img"
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msup msub msubsup munder mover munderover".split()
)

# Elements that never hold the article, and words that say the same in class, id or role if a name has no others
# but words for frames. Names that also have a word for the article say so by its readers' comments and the like alone.
NOT_CONTENT = RAW | set(
    "head nav header footer aside form template svg annotation canvas object audio video select button fieldset dialog menu".split()
)
NOT_CONTENT_WORDS = set(
    "ad ads adv advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer form gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo promoted related replies reply respond search share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
FRAME_WORDS = set(
    "area bar block body bottom box button buttons container content global icons inner item items left links list main outer"
    " panel posts primary right secondary section site slot thread top unit wrap wrapper".split()
)
ARTICLE_WORDS = set("article entry page post story".split())
ARTICLE_PARTS = set("alert banner footer form header masthead media search social".split())
WORD = re.compile(r"[a-z]+")

# A start tag that closes an open element of one of these names.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("html body article section main div table ul ol dl td th blockquote".split())
ARTICLES = {"article", "main"}

# Elements that show by themselves, or by headings in them, that article text lies there.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | set(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption section".split()
)
# Elements that hold text even if all of it is links.
NOT_MENUS = INLINE | HEADINGS | set("p blockquote pre td th dd dt li figcaption".split())
# What tells a dateline above the title from the name of the site.
DATE = re.compile(r"\b[0-9]{4}\b|\b[0-9]{1,2}[./][0-9]{1,2}\b")
# Characters between links that are no text of their own.
SEPARATORS = " \t\r\n\f\xa0|/·•›»"


class Page:
    """The elements of a page in document order, as parallel lists, and its pieces of text."""

    def __init__(self, source: str):
        self.tag, self.parent, self.dropped, self.named = ["body"], [-1], [False], [False]
        self.pieces: list[tuple[int, str]] = []  # element and text
        self.open = [0]
        self.places: dict[str, list[int]] = {}  # where in ``open`` the elements of each name are
        self.scopes = [0]  # where in ``open`` containers are
        at, tags_end, quotes = 0, source.rfind(">"), True
        while found := MARKUP.search(source, at):
            name, attributes, end = found["name"], "", found.end()
            if name:
                if end > tags_end:  # a tag that never ends is text
                    break
                # Once a quoted value has hidden every end of a tag, quotes have no meaning in the rest of the page.
                rest = ATTRIBUTES.match(source, end) if quotes else None
                quotes = rest is not None
                close = rest.end() - 1 if rest else source.index(">", end)
                attributes, end = source[end:close], close + 1
            self._text(source[at : found.start()])
            at = end
            if not name:
                continue
            name = name.lower()
            if found["end"]:
                self._end(name)
            else:
                self._start(name, attributes)
                if name in RAW:
                    close = re.compile(rf"</{name}(?=[\s/>]|\Z)[^>]*>?", re.IGNORECASE).search(source, at)
                    at = close.end() if close else len(source)
                    self._end(name)
        self._text(source[at:])
        self._drop_named()

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name not in INLINE:
            self.pieces.append((self.open[-1], " "))
            self._close(CLOSED_BY.get(name, set()) | ({"p"} if name != "br" else set()))
        if name in VOID:
            return
        self.tag.append(name)
        self.parent.append(self.open[-1])
        hidden, named = marks(attributes) if attributes else (False, False)
        self.dropped.append(self.dropped[self.open[-1]] or name in NOT_CONTENT or hidden)
        self.named.append(named)
        self.places.setdefault(name, []).append(len(self.open))
        if name in SCOPES:
            self.scopes.append(len(self.open))
        self.open.append(len(self.tag) - 1)

    def _leave(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        while len(self.open) > place:
            name = self.tag[self.open.pop()]
            self.places[name].pop()
            if name in SCOPES:
                self.scopes.pop()

    def _last(self, name: str) -> int:
        """Where in ``open`` the last element of a name is; 0 if there is none."""
        places = self.places.get(name)
        return places[-1] if places else 0

    def _close(self, names: set[str]) -> None:
        """Close the nearest open element of these names, unless another container lies between."""
        place = max(map(self._last, names), default=0)
        if place and place >= self.scopes[-1]:
            self._leave(place)

    def _end(self, name: str) -> None:
        if name not in INLINE:
            self.pieces.append((self.open[-1], " "))
        place = self._last(name)
        if place and (name not in INLINE or place > self.scopes[-1]):
            self._leave(place)

    def _drop_named(self) -> None:
        """Drop what is named as something else than the article, unless it is or holds the article.

        That is an article element outside of others, or an element around the
        first one; on pages without any, an element with most of the text.
        """
        if not any(self.named):
            return
        n = len(self.tag)
        kept, in_article, first = [False] * n, [False] * n, {}
        for i in range(1, n):
            above = self.parent[i]
            in_article[i] = in_article[above] or self.tag[above] == "article"
            if self.tag[i] in ARTICLES and not self.dropped[i]:
                kept[i] = not in_article[i]
                first.setdefault(self.tag[i], i)
        for i in first.values():
            while i > 0:
                kept[i] = True
                i = self.parent[i]
        if not first:
            chars = [0] * n
            for i, text in self.pieces:
                chars[i] += 0 if self.dropped[i] else len(text.strip())
            for i in range(n - 1, 0, -1):
                chars[self.parent[i]] += chars[i]
            kept = [2 * c > chars[0] for c in chars]
        for i in range(1, n):
            self.dropped[i] = self.dropped[i] or self.dropped[self.parent[i]] or (self.named[i] and not kept[i])


def marks(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes say that it is hidden, and whether they name it as no part of an article."""
    named = False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, named
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return True, named
        elif name in ("class", "id", "role"):
            named = named or any(map(is_named, value.split()))
    return False, named


def is_named(value: str) -> bool:
    """Whether a class, id or role names something beside an article, such as ``comment-list`` or ``ad-slot``."""
    words = set(WORD.findall(value))
    telling = words & NOT_CONTENT_WORDS
    others = words - telling - FRAME_WORDS
    return bool(telling) and (not others or others <= ARTICLE_WORDS and not telling <= ARTICLE_PARTS)


class Densities:
    """For each element of a page: characters, those in links, links, density, and the sum of its children's densities."""

    def __init__(self, page: Page):
        n = len(page.tag)
        self.chars, self.link_chars, self.links, tags = ([0] * n for _ in range(4))
        self.density, self.sums = [0.0] * n, [0.0] * n
        chars, link_chars, links = self.chars, self.link_chars, self.links
        for i, text in page.pieces:
            chars[i] += len(text.strip(SEPARATORS))
        for i in range(n - 1, -1, -1):  # children come after their parent
            if page.dropped[i]:
                continue
            if page.tag[i] == "a":
                link_chars[i], links[i] = chars[i], links[i] + 1
            if (above := page.parent[i]) >= 0:
                chars[above] += chars[i]
                tags[above] += tags[i] + 1
                link_chars[above] += link_chars[i]
                links[above] += links[i]
        for i in range(n - 1, -1, -1):
            if page.dropped[i] or not chars[i]:
                continue
            plain, linked, t, link_t = (max(1, x) for x in (chars[i] - link_chars[i], link_chars[i], tags[i], links[i]))
            base = log(chars[i] / plain * linked + link_chars[0] / chars[0] * chars[i] + e)
            self.density[i] = chars[i] / t * max(0.0, log(chars[i] / linked * t / link_t) / log(base))
            if page.parent[i] >= 0:
                self.sums[page.parent[i]] += self.density[i]


def main_text(source: str | None) -> str:
    """The article of a page as plain text; empty if there is none.

    The article is the subtree that ``article_root`` finds, without lists of
    links in it and without what ``drop_beside`` takes for parts of the site.
    """
    page = Page(source or "")
    found = Densities(page)
    best = max(range(len(page.tag)), key=found.sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    floor = min(found.density[i] for i in path)
    path = path[: article_root(page, path, found, floor) + 1]
    top = path[-1]
    if page.tag[top] != "article":
        drop_beside(page, path, found, floor)
    inside = [i == top for i in range(len(page.tag))]
    for i in range(top + 1, len(page.tag)):
        menu = found.links[i] > 1 and found.link_chars[i] == found.chars[i] and page.tag[i] not in NOT_MENUS
        inside[i] = inside[page.parent[i]] and not page.dropped[i] and not menu
    return " ".join("".join(text for i, text in page.pieces if inside[i]).split())


def article_root(page: Page, path: list[int], found: Densities, floor: float) -> int:
    """The place on ``path``, which leads from the densest children to the body, of the element that holds the article.

    It is the last one before the density falls to ``floor``, the lowest on the
    path, or a later one with the title or blocks as dense as that beside the
    path. An article element on the path is neither cut nor left, and a main
    element isn't left.
    """
    tags = [page.tag[i] for i in path]
    if "article" in tags:
        return tags.index("article")
    last = tags.index("main") if "main" in tags else len(path) - 1
    place = 0
    while place < last and found.density[path[place + 1]] > floor:
        place += 1
    title = next((i for i, tag in enumerate(page.tag) if tag == "h1" and not page.dropped[i]), 0)
    titled = {title}
    while title:
        title = page.parent[title]
        titled.add(title)
    places = {element: at for at, element in enumerate(path) if place < at <= last}
    for i in range(1, len(page.tag)):
        at = places.get(page.parent[i], 0)
        if at > place and path[at - 1] != i and not page.dropped[i] and page.tag[i] not in INLINE:
            if i in titled or found.density[i] >= floor and 2 * found.link_chars[i] <= found.chars[i]:
                place = at
    return place


def drop_beside(page: Page, path: list[int], found: Densities, floor: float) -> None:
    """Drop blocks of links beside ``path``, and above the title sparse labels other than datelines."""
    on_path = set(path)
    headed = [tag in HEADINGS for tag in page.tag]
    dated = [tag == "time" for tag in page.tag]
    for i, text in page.pieces:
        dated[i] = dated[i] or DATE.search(text) is not None
    for i in range(len(headed) - 1, 0, -1):
        headed[page.parent[i]] |= headed[i] and not page.dropped[i]
        dated[page.parent[i]] |= dated[i]
    title = next((i for i, tag in enumerate(page.tag) if tag == "h1" and i > path[-1] and not page.dropped[i]), 0)
    for i in range(1, len(page.tag)):
        tag = page.tag[i]
        if page.parent[i] not in on_path or i in on_path or tag in INLINE or tag in HEADINGS:
            continue
        if 2 * found.link_chars[i] > found.chars[i] and (tag not in NOT_MENUS or found.links[i] > 1):
            page.dropped[i] = True
        elif i < title and tag not in TEXT_BLOCKS and not headed[i] and not dated[i] and found.density[i] < floor:
            page.dropped[i] = True


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, and ``n_chars``, its length, to every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. NULL or empty html
    gives an empty text. Input columns named ``text`` or ``n_chars`` are
    replaced; ``html`` is left out. An empty table stays empty.
    """
    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars", "html")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py()) for source in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*kept, "text", "n_chars"],
            )

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select("html", *kept).mapInArrow(extract, schema)


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
