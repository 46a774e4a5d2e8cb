"""A lenient single-pass HTML parser that extracts text and computes a hash of each element's subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Open elements that each start tag implicitly closes, innermost first. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Used to truncate numeric character references: eight digits already exceed the maximum code point, and Python
# rejects integer strings with thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning `parts[start:end]` of its page. `subtree` hashes its tags and text, excluding attributes."""

    tag: str
    attributes: str
    parent: "Element | None"
    block: "Element | None"
    start: int
    end: int = 0
    subtree: int = 0
    # True if no descendant block element contains text.
    is_leaf: bool = True
    content: list[str] = field(default_factory=list)


class ParsedPage(NamedTuple):
    """Decoded text in document order, with None at block boundaries, and the elements containing text in post-order."""

    parts: list[str | None]
    elements: list[Element]


def parse(html: str) -> ParsedPage:
    """Parse any string in linear time without recursion, ignoring unmatched end tags and inferring missing ones."""
    page, open_tags = ParsedPage([], []), Counter()
    current = Element("", "", None, None, 0)
    current.block = current

    def add_text(text: str) -> None:
        page.parts.append(
            text := (
                unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
        )
        if normalized := " ".join(text.split()):
            current.content.append(normalized)

    def close_through(tags: tuple[str, ...] | frozenset[str]) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.block is closed:
                page.parts.append(None)
            if closed.content:
                digest = xxhash.xxh3_64_intdigest(
                    "\0".join([closed.tag, *closed.content]).encode()
                )
                closed.end, closed.subtree = len(page.parts), digest >> 1
                page.elements.append(closed)
                if current:
                    current.content.append(str(digest))
                    current.is_leaf &= closed.is_leaf and closed.block is not closed
            if closed.tag in tags:
                return

    position = 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        if not (tag := (match["tag"] or "").lower()):
            continue
        if tag in BLOCK_TAGS or tag == "br":
            page.parts.append(None)
        if match["closing"]:
            if open_tags[tag] or (
                tag in HEADING_TAGS and current.block.tag in HEADING_TAGS
            ):
                close_through(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            continue
        for implied_tag in (
            ("p", *IMPLIED_END_TAGS.get(tag, ())) if tag in BLOCK_TAGS else ()
        ):
            if current.block.tag == implied_tag:
                close_through((implied_tag,))
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not match["attributes"].endswith("/")
        ):
            current = Element(
                tag, match["attributes"], current, current.block, len(page.parts)
            )
            current.block = current if tag in BLOCK_TAGS else current.block
            open_tags[tag] += 1
    add_text(html[position:])
    close_through(("",))
    return page
