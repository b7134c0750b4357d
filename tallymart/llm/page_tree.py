"""Lenient single-pass HTML parser that builds a tree of elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

# Tags grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
TEXT_TAGS = PARAGRAPH_TAGS | frozenset("ul ol dl blockquote figure hgroup".split())
BLOCK_TAGS = TEXT_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header hr main menu nav section
    table tbody td tfoot th thead tr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("html head body b big em font i s strong tt u".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICITLY_CLOSED_BY["tr"] = ("td", "th", "tr")

# Keywords in a class, id or role that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    cookie cookies consent gdpr notice alert disclaimer newsletter subscribe signup login popup modal dialog
    nav navbar navigation menu menubar toolbar breadcrumb breadcrumbs pagination pager search
    masthead topbar footer foot contentinfo copyright legal
    sidebar side aside complementary widget related recommended trending share sharing social
    comment comments reply replies respond responses discussion disqus""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names containing these words, such as 'has-sidebar' or 'tag-cookies', do not describe the element itself.
QUALIFYING_WORDS = frozenset("has no with without category tag".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class ElementKind(Enum):
    """Element category inferred from markup. SUSPECT counts as boilerplate (FURNITURE) unless it wraps the page."""

    PLAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    SUSPECT = auto()
    FURNITURE = auto()


class Element:
    """A block-level element. `container` is the element itself, or the nearest container of a paragraph or list."""

    __slots__ = (
        "tag",
        "kind",
        "classes",
        "parent",
        "container",
        "chars",
        "link_chars",
        "own_points",
        "score",
    )

    def __init__(
        self,
        tag: str,
        kind: ElementKind = ElementKind.PLAIN,
        classes: str = "",
        parent: "Element | None" = None,
    ):
        self.tag = tag
        self.kind = kind
        self.classes = classes
        self.parent = parent
        self.container = parent.container if tag in TEXT_TAGS else self
        self.chars = self.link_chars = self.own_points = self.score = 0

    @property
    def is_heading(self) -> bool:
        return self.tag in HEADING_TAGS

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries."""

    owner: Element
    text: str
    link_chars: int


@dataclass(slots=True)
class _OpenTag:
    tag: str
    block: Element
    in_link: bool = False
    muted: bool = False


def parse_html(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (root first) and text blocks, both in document order."""
    builder, offset = _TreeBuilder(), 0
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    for markup in _MARKUP.finditer(html):
        builder.text(html[offset : markup.start()])
        offset = markup.end()
        if (tag := (markup["tag"] or "").lower()) and tag not in IGNORED_TAGS:
            if markup["end"]:
                builder.end(tag)
            else:
                builder.start(tag, markup["attributes"])
    builder.text(html[offset:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.elements, self.blocks = [Element("page")], []
        self._open = [_OpenTag("", self.elements[0])]
        self._open_counts = Counter()
        self._texts, self._link_chars = [], 0

    def text(self, text: str) -> None:
        if text and not self._open[-1].muted:
            self._texts.append(text := unescape(text))
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.end(block_tag)
        if tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or tag in ("svg", "math") and attributes.endswith("/"):
            return
        if tag == "a" and self._open[-1].tag == "a":
            self.end(tag)
        parent, (kind, classes, is_link) = self._open[-1], _classify_element(
            tag, attributes
        )
        open_tag = _OpenTag(tag, parent.block, parent.in_link or is_link, parent.muted)
        if tag in BLOCK_TAGS:
            open_tag.block = Element(tag, kind, classes, parent.block)
            self.elements.append(open_tag.block)
        elif (
            kind is ElementKind.FURNITURE
            or kind is ElementKind.SUSPECT
            and parent.block.tag != "pre"
        ):
            open_tag.muted = True
        self._open.append(open_tag)
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open_counts[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(Block(self._open[-1].block, text, self._link_chars))
            self._texts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[ElementKind, str, bool]:
    """Return an element's kind, its classes, and whether it is a link."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    words = set()
    hint_attrs = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    for name in " ".join(attrs.get(key, "") for key in hint_attrs).split():
        name_words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not name_words & QUALIFYING_WORDS:
            words |= name_words
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if is_hidden or tag in BOILERPLATE_TAGS:
        kind = ElementKind.FURNITURE
    elif tag == "form" or words & BOILERPLATE_WORDS:
        kind = ElementKind.SUSPECT
    elif tag == "header" or "header" in words:
        kind = ElementKind.HEADER
    else:
        kind = (
            ElementKind.CONTENT
            if tag in ("article", "main") or words & CONTENT_WORDS
            else ElementKind.PLAIN
        )
    return kind, attrs.get("class", ""), tag == "a" and "href" in attrs
