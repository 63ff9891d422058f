"""Parse a web page into blocks of visible text, each linked to its position in the DOM tree."""

import re
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML element categories: block-level, void (no end tag) and invisible (no body text).
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that identify page sections.
_HEADER_WORDS = {"banner", "header", "masthead"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer legal login menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup "
    "social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_CONTENT_TAGS = {"article", "main"}
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_NAMING_ATTRIBUTES = {"class", "id", "itemprop", "role"}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class MarkupHint(IntEnum):
    """The role suggested by an element's own markup, ordered from weakest to strongest signal."""

    NONE = 0
    CONTENT_BY_NAME = 1
    CONTENT_BY_TAG = 2
    HEADER = 3
    BOILERPLATE = 4


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``number`` is its index in document order."""

    number: int
    tag: str
    parent: "Element | None" = None
    mark: MarkupHint = MarkupHint.NONE
    depth: int = 0
    invisible: bool = False
    in_link: bool = False
    in_article: bool = False
    is_open: bool = True


@dataclass(slots=True)
class Block:
    """A text block. ``box`` is its nearest block-level ancestor, ``home`` the nearest of any kind."""

    text: str
    link_share: float
    box: Element
    home: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and blocks in order. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser rejects unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@lru_cache(maxsize=4096)
def _classify_markup(tag: str, names: str, in_article: bool) -> MarkupHint:
    if tag in ("html", "body"):
        return MarkupHint.NONE
    words = {part.lower() for part in _NAME_PART.findall(names)}
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return MarkupHint.BOILERPLATE
    # An article's header contains its title, so don't classify it as a page header.
    exempt_words = (
        {"header"} if in_article or tag in HEADINGS or words & _ARTICLE_WORDS else set()
    )
    if (words | {tag}) & (_HEADER_WORDS - exempt_words):
        return MarkupHint.HEADER
    if tag in _CONTENT_TAGS:
        return MarkupHint.CONTENT_BY_TAG
    return MarkupHint.CONTENT_BY_NAME if words & _CONTENT_WORDS else MarkupHint.NONE


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element(0, "")
        self.elements, self.blocks = [self._current], []
        self._boxes = [self._current]
        self._open: dict[str, list[Element]] = {}
        self._line_is_empty = False
        self._pieces = []
        self._link_chars = 0
        self._home = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._may_break() and self._boxes[-1].tag in tags_to_close:
                self._close(self._boxes[-1])
            if self._may_break():
                self.end_block()
        if tag == "br" and not self._current.invisible:
            # A single line break is whitespace, but a blank line separates paragraphs.
            if self._line_is_empty:
                self.end_block()
            self._pieces.append(" ")
            self._line_is_empty = True
        if tag not in _VOID_TAGS:
            self._enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if open_elements := self._open.get(tag):
            # A misnested inline end tag, as in <b><p></b>, does not close the blocks opened since.
            inside_block = open_elements[-1].depth > self._boxes[-1].depth
            if (
                inside_block
                or tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
                or tag == "a"
            ):
                self._close(open_elements[-1])

    def handle_data(self, data: str) -> None:
        if self._current.invisible:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._line_is_empty = False
            self._link_chars += len(data.strip()) * self._current.in_link
            self._home = self._home or self._current
            while not self._home.is_open:
                self._home = self._home.parent

    def end_block(self) -> None:
        """Flush the buffered text as a new block, unless it is blank."""
        if self._home and (text := " ".join("".join(self._pieces).split())):
            link_density = min(self._link_chars / len(text), 1)
            self.blocks.append(Block(text, link_density, self._boxes[-1], self._home))
        self._pieces, self._link_chars, self._home = [], 0, None

    def _may_break(self) -> bool:
        """Return whether a block tag can end the current block; it can't from a hidden subtree."""
        return self._current.invisible == self._boxes[-1].invisible

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent, names = self._current, ""
        invisible = parent.invisible or tag in _INVISIBLE_TAGS
        in_link = parent.in_link
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES:
                names += f" {value}"
            elif name == "href" and tag == "a":
                in_link = True
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                invisible = tag not in ("html", "body")
        self._current = Element(
            number=len(self.elements),
            tag=tag,
            parent=parent,
            mark=_classify_markup(tag, names, parent.in_article),
            depth=parent.depth + 1,
            invisible=invisible,
            in_link=in_link,
            in_article=parent.in_article or tag in _CONTENT_TAGS,
        )
        self.elements.append(self._current)
        self._open.setdefault(tag, []).append(self._current)
        if tag in _BLOCK_TAGS:
            self._boxes.append(self._current)

    def _close(self, element: Element) -> None:
        while element.is_open:
            current = self._current
            if current is self._boxes[-1]:
                if not current.invisible:
                    self.end_block()
                self._boxes.pop()
            self._open[current.tag].pop()
            current.is_open, self._current = False, current.parent
