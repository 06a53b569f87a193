"""Parse HTML into text lines and tag counts using the standard library's streaming parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, whose start and end tags both terminate the current line.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps an open element's tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Tag weights inside suspected boilerplate, by increasing confidence: the element's name contains a boilerplate
# keyword among other words, the name could also describe an article section, or the match is unambiguous.
FAINT, DOUBTFUL, CERTAIN = 2, 20, 1_000

# Boilerplate tags, followed by the class, id and role keywords that definitely or possibly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment comments
    complementary contentinfo disqus footer header masthead menubar nav navbar pager popup promo sidebar signup
    sponsored toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert consent cookie cookies copyright dialog foot gdpr menu modal navigation newsletter notice
    pagination recommended related replies reply search share sharing side social sponsor subscribe widget""".split()
)
# Words that only describe position or layout and are ignored when matching keywords.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons column container content form global icons inner item items left
    links list main page panel post posts primary right secondary section site slot stories text thread top unit wrap
    wrapper""".split()
)
# Words indicating that a name describes an element's contents or topic rather than its role.
_QUALIFIERS = frozenset("category has no non tag topic with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` and `block` (nearest block ancestor or self) index into the page's element list.

    `markup` is the weight of tags inside it. `link` marks links and inline boilerplate, whose text counts as markup.
    """

    tag: str
    parent: int
    block: int
    markup: int = 1
    unseen: bool = False
    link: bool = False
    is_article: bool = False


@dataclass(slots=True)
class Line:
    """Text between two block boundaries, with its link character count and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: int


class LineParser(HTMLParser):
    """Collect `lines` and `elements` (parents first), repairing malformed HTML only as needed to split lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0)]
        self.lines = []
        self._current, self._open = 0, Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (block := self.elements[self.elements[self._current].block]).tag, ()
            ):
                self._close(block.tag)
        elif tag == "br":
            self._line_break()
        elif tag == "a" and self.elements[self._current].tag == "a":
            self._close("a")
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        idx = len(self.elements)
        parent = self.elements[self._current]
        element = Element(
            tag, self._current, idx if tag in BLOCK_TAGS else parent.block
        )
        element.unseen, element.is_article = (
            parent.unseen or tag in _HIDDEN_TAGS,
            tag == "article",
        )
        element.link, element.markup = parent.link, (
            CERTAIN if tag in _BOILERPLATE_TAGS else 1
        )
        for name, value in attrs:
            _apply_attribute(element, name, value or "")
        self.elements.append(element)
        self._current = idx
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag] and (
            tag in BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or tag == "a"
            or self._is_open_inline(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.elements[self._current]
        if not element.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class rejects some of its forms."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _is_open_inline(self, tag: str) -> bool:
        """Return whether `tag` is open within the current block, since an inline end tag cannot close a block."""
        element = self.elements[self._current]
        while element.tag != tag and element.tag not in BLOCK_TAGS:
            element = self.elements[element.parent]
        return element.tag == tag

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and a second consecutive one as the end of the line."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self.elements[self._current]
            if element.tag in BLOCK_TAGS:
                self._end_line()
            closed_tag, self._current = element.tag, element.parent
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._link_chars,
                    self._tags,
                    self.elements[self._current].block,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _apply_attribute(element: Element, name: str, value: str) -> None:
    if name == "href":
        element.link |= element.tag == "a"
    elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value)):
        element.unseen = True
    elif name in ("class", "id", "role", "itemprop") and element.tag not in (
        "html",
        "body",
        "main",
    ):
        element.is_article |= value in ("article", "articleBody")
        element.markup = max([element.markup, *map(_markup_weight, value.split())])
        element.link |= element.markup == CERTAIN and element.tag in ("ins", "span")


def _markup_weight(name: str) -> int:
    """Score a class, id or role as boilerplate: `cookie-notice` is high, `video-ad` medium and `side-effects` low."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    keywords = [word for word in words if word not in _LAYOUT_WORDS]
    matches = [
        word in _BOILERPLATE_WORDS or word in _AMBIGUOUS_WORDS for word in keywords
    ]
    if not any(matches):
        return 1
    if all(matches):
        return CERTAIN if len(words) > 1 or words[0] in _BOILERPLATE_WORDS else DOUBTFUL
    return (
        DOUBTFUL
        if keywords[-1] in _BOILERPLATE_WORDS and _QUALIFIERS.isdisjoint(keywords)
        else FAINT
    )
