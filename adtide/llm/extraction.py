"""Main text of web pages by tree scoring.

Each block of text passes points to the elements around it: one, one per comma and up to three for
its length, discounted by the share of its text that is links. The element with the most points is
the article's container, or the article or main element around it. What stands beside the container
is kept too unless it is mostly links, however short it is. Menus, page headers,
footers, sidebars, notices, adverts, forms, comments, scripts and styles never count. They are known by
their tag or by a whole name in class, id or role, unless the element so named holds the article or
most of the text. Comments and teasers of other pages are none of that, also if they are articles.

White space inside a block becomes one space and blocks are joined by line breaks, in page order.
A null or empty page, or one without text, gives an empty string. Broken markup (unclosed or
unmatched tags, unclosed comments) is read as a browser would: as far as it makes sense.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)"""
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_DISCUSSION = r"comments?|disqus|replies"
_TEASERS = r"related|recommended|promo[a-z]*|sponsor[a-z]*"
_SURROUNDING = (
    r"ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|nav|navbar|navigation|menu|sidebar|complementary|footer|contentinfo"
    r"|breadcrumbs?|cookies?|consent|gdpr|notice|popup|modal|dialog|newsletter|subscribe|social|share|sharing|related"
    rf"|recommended|pagination|pager|toolbar|search|{_DISCUSSION}"
)
#: Words that may stand beside these in a name without changing what it means.
_PLAIN = (
    r"\d+|site|page|main|top|bottom|left|right|first|second|primary|secondary|global|post|posts|article|articles|entry|entries|item|items"
    r"|list|box|block|area|section|container|wrapper|wrap|inner|outer|content|widget|widgets|bar|row|column|col|slot|unit|links|link"
    r"|buttons|button|icons|media|form|field|input|results|message|text|title|header|body|overlay|signup|stories|news|thread|js"
)


def _named(words: str) -> re.Pattern:
    """Matches a name that consists of the words, at least one, and plain ones."""
    return re.compile(rf"(?:^|\s)(?:(?:{_PLAIN})[-_]+)*(?:{words})(?:[-_]+(?:{words}|{_PLAIN}))*[-_]*(?=\s|$)", re.I)


#: Names (class, id or role) that mark an element as not part of the article.
_SURROUNDINGS, _COMMENTS, _PAGE_HEADER = _named(_SURROUNDING), _named(_DISCUSSION), _named("header|masthead")
#: Names of elements whose articles are other texts than the page's own.
_OTHER_TEXTS = _named(f"{_DISCUSSION}|{_TEASERS}")
_ALWAYS_OUT = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
_FORMATTING = {"b", "i", "em", "strong", "u", "s", "small", "font", "big", "sub", "sup", "mark", "abbr", "cite", "code", "q", "time", "label"}
_INLINE = {"a", "span", "ins", "del", "bdi", "bdo", "data", "kbd", "samp", "var", "tt", "picture"}
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dd", "dt", "figcaption"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end when another of the group starts.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_BOUNDS = {"table", "ul", "ol", "dl", "div", "article", "section", "main", "body", "blockquote"}

_ARTICLE_BONUS = 25
#: Elements above a block that get points from it.
_LEVELS = 10


class _Page:
    """Elements with their parents, and the text blocks found in them."""

    def __init__(self) -> None:
        self.tags, self.parents, self.out, self.links, self.inside = ["body"], [0], [False], [False], [False]
        self.open = [0]
        #: Depths of the open elements of each tag.
        self._depths: dict[str, list[int]] = {"body": [0]}
        #: The innermost element around each one that isn't inline.
        self.owners = [0]
        #: Elements that hold other texts than the page's own.
        self.other_texts: set[int] = set()
        #: Elements that are out for their name only.
        self.doubtful: list[int] = []
        self.blocks: list[tuple[int, str, int]] = []
        self._pieces: list[str] = []
        self._linked = 0

    def text(self, piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            self._pieces.append(piece)
            if self.links[self.open[-1]]:
                self._linked += len(piece.strip())

    def flush(self) -> None:
        """Ends the current block."""
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append((self.owners[self.open[-1]], text, self._linked))
            self._pieces, self._linked = [], 0

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        """Closes the innermost element of these tags, unless it lies outside one of the bounds."""
        innermost = lambda names: max((self._depths[name][-1] for name in names if self._depths.get(name)), default=0)
        depth = innermost(tags)
        if depth and depth >= innermost(bounds):
            for element in self.open[depth:]:
                self._depths[self.tags[element]].pop()
            del self.open[depth:]

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self.flush()
            self._close({"p"}, _BOUNDS)
            if tag in _CLOSES:
                self._close(_CLOSES[tag], _BOUNDS)
        parent = self.open[-1]
        inside = self.inside[parent]
        out = tag in _ALWAYS_OUT or (tag == "header" and not inside)
        if attributes and not out and tag not in ("main", "body", "html"):
            # ids of headings and paragraphs are often made from their text
            found = [(kind.lower(), "".join(value)) for kind, *value in _NAMES.findall(attributes)]
            names = " ".join(value for kind, value in found if kind != "id" or tag not in _PARAGRAPHS)
            named = bool(names and (_SURROUNDINGS.search(names) or (not inside and tag not in _HEADINGS and _PAGE_HEADER.search(names))))
            hidden = bool(_HIDDEN.search(attributes))
            out = named or hidden
            if named and not hidden and not _COMMENTS.search(names):
                self.doubtful.append(len(self.tags))
            if named and _OTHER_TEXTS.search(names):
                self.other_texts.add(len(self.tags))
        if out and tag in _INLINE:
            self.flush()
        self._depths.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.tags))
        self.owners.append(self.owners[parent] if tag in _INLINE else len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.out.append(out)
        self.inside.append(inside or tag in ("article", "main"))
        self.links.append(tag == "a" or self.links[parent] and tag in _INLINE)

    def end(self, tag: str) -> None:
        if tag not in _INLINE or self.out[self.open[-1]]:
            self.flush()
        self._close({tag}, _BOUNDS - {tag} if tag in _INLINE or tag == "p" else set())


def _spare_around_article(page: _Page) -> None:
    """What holds the page's own article isn't its surroundings, whatever its name."""
    holds = {i for i, tag in enumerate(page.tags) if tag == "main" or tag == "article" and not page.out[i]}
    main = {i for i in holds if page.tags[i] == "main"}
    for i in range(len(page.tags) - 1, 0, -1):
        if i in main or i in holds and i not in page.other_texts:
            page.out[i] = page.out[i] and page.tags[i] in _ALWAYS_OUT
            holds.add(page.parents[i])
            if i in main:
                main.add(page.parents[i])


def _spare_main_part(page: _Page) -> None:
    """Takes back in what is out for its name only, but holds most of the page's unlinked text.

    Beside an article or main element with text, nothing is taken back.
    """
    unlinked, doubtful = [0] * len(page.tags), set(page.doubtful)
    sure = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        sure[i] = sure[parent] or (page.out[i] and i not in doubtful)
    marked = False
    for owner, text, linked in page.blocks:
        if not sure[owner]:
            unlinked[owner] += max(0, len(text) - linked)
            marked = marked or page.inside[owner]
    for i in range(len(unlinked) - 1, 0, -1):
        unlinked[page.parents[i]] += unlinked[i]
    for i in doubtful:
        if 2 * unlinked[i] > unlinked[0] and (page.inside[i] or not marked):
            page.out[i] = False


def main_text(html: str | None) -> str:
    """The article's text."""
    page, last = _Page(), 0
    for token in _TOKEN.finditer(html or ""):
        page.text(html[last : token.start()])
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            page.text(" ")
        elif not tag or tag in _VOID or tag in _FORMATTING or tag in ("html", "body", "head"):
            if tag in ("hr", "body", "head"):
                page.flush()
        elif token["end"]:
            page.end(tag)
        else:
            page.start(tag, token["attributes"])
    page.text((html or "")[last:])
    page.flush()

    _spare_around_article(page)
    if page.doubtful:
        _spare_main_part(page)
    out = page.out[:1]
    for parent, own in zip(page.parents[1:], page.out[1:]):
        out.append(own or out[parent])
    blocks = [block for block in page.blocks if not out[block[0]]]
    if not blocks:
        return ""

    points = [0.0] * len(page.tags)
    for owner, text, linked in blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        element, share = page.parents[owner] if page.tags[owner] in _PARAGRAPHS else owner, 1
        while True:
            points[element] += worth / share
            if not element or share == _LEVELS:
                break
            element, share = page.parents[element], share + 1
    for i, tag in enumerate(page.tags):
        if tag in ("article", "main") and points[i] > 0:
            points[i] += _ARTICLE_BONUS
    best = around = max(range(len(points)), key=points.__getitem__)
    while around:
        if page.tags[around] in ("article", "main"):
            best = around
        around = page.parents[around]
    kept = {best}
    if best:
        beside = {i for i, parent in enumerate(page.parents) if i and parent == page.parents[best]}
        sizes, links, part = dict.fromkeys(beside, 0), dict.fromkeys(beside, 0), [0]
        for i, parent in enumerate(page.parents[1:], 1):
            part.append(i if i in beside else part[parent])
        for owner, text, linked in blocks:
            if part[owner]:
                sizes[part[owner]] += len(text)
                links[part[owner]] += linked
        kept |= {i for i in beside if 2 * links[i] < sizes[i]}
    within = [i in kept for i in range(len(page.tags))]
    for i in range(1, len(within)):
        within[i] = within[i] or within[page.parents[i]]
    return "\n".join(text for owner, text, _ in blocks if within[owner])


def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(html: Column) -> Column:
    """The page's main text as a string column."""
    return F.arrow_udf(_extract, "string")(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text`` and its length ``n_chars``; columns of these names are replaced."""
    return pages.withColumn("text", extract_text(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
