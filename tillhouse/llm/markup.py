"""Split a web page into text blocks with a lenient, single-pass, linear-time HTML parser."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple


class Region(IntEnum):
    """Page region implied by the enclosing markup, from least to most likely to be main content."""

    HIDDEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A paragraph, heading, list item or cell. Sibling blocks have the same `parent`."""

    text: str
    link_chars: int
    tag: str
    region: Region
    parent: int


@dataclass
class Page:
    """A page's visible blocks, plus the name and attributes of each link, image and meta tag.

    `wrappers` holds the indices of elements that look like boilerplate but contain a main heading.
    """

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    references: list[tuple[str, str]] = field(default_factory=list)
    wrappers: set[int] = field(default_factory=set)


# HTML tags, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset("audio canvas object svg template video".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_REFERENCE_TAGS = frozenset("a img link meta".split())

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe topbar".split()
)
_PAGE_HEADERS = frozenset("header site-header".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z)
            ((?:[^<]++|<(?!/\1[\s/>]))*+)(?:<[^>]*+>?)?
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | !--.*?(?:(?<=--)>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{3})")
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Classes such as "has-sidebar" or "tag-cookies" describe a page, not the element's purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


def unescape(text: str) -> str:
    """Decode character references, including those that exceed Python's integer digit limit."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(text: str) -> dict[str, str]:
    """Parse the text after a tag name into a dict of attributes."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }


def _classify_region(
    tag: str, attribute_text: str, parent_region: Region, is_wrapper: bool
) -> Region:
    """Determine an element's region from its tag, its attributes and `parent_region`."""
    if parent_region is Region.HIDDEN or tag in _HIDDEN_TAGS:
        return Region.HIDDEN
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_header = tag == "header"
    role = tag
    if attribute_text and tag not in ("html", "body", "a"):
        attrs = parse_attributes(_CAMEL_CASE_BOUNDARY.sub("-", attribute_text).lower())
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return Region.HIDDEN
        role = attrs.get("role", tag)
        # Heading ids repeat the heading text, and inline classes are often just syntax highlighting.
        if tag in _BLOCK_TAGS - HEADINGS:
            labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            words = re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", labels))
            is_boilerplate |= not _BOILERPLATE_WORDS.isdisjoint(words)
            is_header |= not _PAGE_HEADERS.isdisjoint(labels.split())
    is_boilerplate &= not is_wrapper
    # A header inside an article contains its title, so it is not boilerplate.
    is_boilerplate |= is_header and parent_region <= Region.UNMARKED
    if role == "main":
        return max(parent_region, Region.MAIN)
    if is_boilerplate:
        return Region.FURNITURE if tag in _BLOCK_TAGS else Region.HIDDEN
    return (
        Region.ARTICLE
        if role == "article" and parent_region is not Region.FURNITURE
        else parent_region
    )


class _Element(NamedTuple):
    """An open element, with the tag, index and parent of its nearest block (self or ancestor)."""

    number: int
    tag: str
    region: Region
    block_tag: str
    block: int
    parent: int


class _PageParser:
    """Tracks open elements and collects the text between block boundaries."""

    def __init__(self, wrappers: Set[int]) -> None:
        self.page = Page()
        self._wrappers = wrappers
        self._stack = [_Element(0, "", Region.UNMARKED, "", 0, 0)]
        self._open: Counter[str] = Counter(a=0, p=0)
        self._pieces: list[str] = []
        self._link_chars = self._opened = 0
        self._after_break = False

    def text(self, text: str) -> None:
        if self._stack[-1].region is not Region.HIDDEN:
            text = unescape(text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._open["a"]:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                *_, region, tag, _, parent = self._stack[-1]
                self.page.blocks.append(
                    Block(text, self._link_chars, tag, region, parent)
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _REFERENCE_TAGS:
            self.page.references.append((tag, attribute_text))
        if tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS and self._stack[-1].region is not Region.HIDDEN:
            self.end_block()
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and attribute_text.endswith("/"):
            return
        parent = self._stack[-1]
        self._opened += 1
        block_context = (
            (tag, self._opened, parent.block) if tag in _BLOCK_TAGS else parent[-3:]
        )
        region = _classify_region(
            tag, attribute_text, parent.region, self._opened in self._wrappers
        )
        if tag == "h1":
            self._note_wrappers()
        self._stack.append(_Element(self._opened, tag, region, *block_context))
        self._open[tag] += 1

    def _note_wrappers(self) -> None:
        for element in reversed(self._stack):
            if (
                element.region is not Region.FURNITURE
                or element.number in self.page.wrappers
            ):
                break
            self.page.wrappers.add(element.number)

    def close(self, tag: str) -> None:
        """Close the innermost `tag` element and its open descendants. Ignore unmatched end tags."""
        if self._open[tag]:
            if tag in _BLOCK_TAGS and self._stack[-1].region is not Region.HIDDEN:
                self.end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._stack.pop().tag
                self._open[closed_tag] -= 1


def parse_page(source: str, wrappers: Set[int] = frozenset()) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace.

    Elements in `wrappers`, taken from a previous parse, are not treated as boilerplate.
    """
    parser = _PageParser(wrappers)
    *parts, tail = _MARKUP.split(source)
    for text, raw_tag, raw_text, closing, tag, attribute_text in zip(
        *[iter(parts)] * 6
    ):
        if text:
            parser.text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attribute_text)
        elif raw_text and not parser.page.title and raw_tag.lower() == "title":
            parser.page.title = " ".join(unescape(raw_text).split())
    parser.text(tail)
    parser.end_block()
    return parser.page
