"""A lenient HTML parser that extracts a page's block elements and the text blocks inside them."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches a comment, an element whose content is not rendered as text, a tag, or a declaration. Each may be truncated.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Prose tags hold running text and may repeat any number of times; layout tags define the page structure.
_PROSE = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
_LAYOUT = set(
    "address article center details div dl fieldset figure main ol section table td th tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_WRAPPERS = {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes, such as "has-sidebar", describe a wrapper and do not indicate boilerplate.
_MODIFIERS = ("has-", "no-", "with-")


@dataclass(eq=False)
class Element:
    """A block element. ``node`` is a hash of its path of tags and names, so it is stable across a site's pages."""

    node: int
    tag: str = ""
    parent: "Element | None" = None
    is_furniture: bool = False
    is_main: bool = False
    layout: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)

    def child(
        self, tag: str, label: str, is_boilerplate: bool, is_main: bool
    ) -> "Element":
        index = self.children[label] = (
            0 if tag in _PROSE else self.children.get(label, 0) + 1
        )
        # An article's own header is not boilerplate, nor is a main element inside a wrapper such as a page-wide form.
        is_boilerplate &= not (self.is_main and tag == "header")
        is_boilerplate |= self.is_furniture and tag != "main"
        return Element(
            stable_hash(f"{label} {index}", self.node),
            tag,
            self,
            is_boilerplate,
            self.is_main or is_main,
        )


class Block(NamedTuple):
    element: Element
    words: list[str]
    is_mostly_links: bool


def stable_hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_blocks(page: str, root: int) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements and text blocks in document order, tolerating missing or unmatched end tags."""
    current = Element(root)
    elements, blocks, open_tags = [current], [], Counter()
    text_parts, link_chars, in_link, position = [], 0, False, 0

    def flush_block() -> None:
        nonlocal link_chars
        if words := "".join(text_parts).split():
            blocks.append(Block(current, words, 2 * link_chars > sum(map(len, words))))
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current
        closed_tag, current = current.tag, current.parent
        open_tags[closed_tag] -= 1
        return closed_tag

    for match in _MARKUP.finditer(page):
        if text := page[position : match.start()]:
            text_parts.append(html.unescape(text))
            link_chars += in_link * len(text.strip())
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _WRAPPERS:
            continue
        if tag == "a":
            in_link = not closing
        if tag in ("br", "hr"):
            flush_block()
        elif closing:
            if open_tags[tag] or tag in _PROSE:
                flush_block()
                in_link = False
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag_info := _classify_tag(tag, attributes):
            flush_block()
            while (
                current.tag == "p" and tag not in _BOILERPLATE_TAGS
            ) or current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            current.layout.append(tag_info[0])
            current = current.child(tag, *tag_info)
            elements.append(current)
            open_tags[tag] += 1
        else:
            current.layout.append(tag)
    text_parts.append(html.unescape(page[position:]))
    flush_block()
    return elements, blocks


@lru_cache(maxsize=1 << 12)
def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, bool] | None:
    """Return ``(label, is_boilerplate, is_main)`` for a start tag, or None if it does not open a block."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = sorted(
        re.sub(
            r"\d", "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        ).split()
    )
    words = {
        word
        for name in names
        if not name.startswith(_MODIFIERS)
        for word in re.split("[-_]", name)
    }
    is_main = tag in ("article", "main") or attrs.get("role") == "main"
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        hidden
        or tag in _BOILERPLATE_TAGS
        or bool(words & ({"comment"} if is_main else _BOILERPLATE_WORDS))
    )
    is_block = tag in _PROSE or tag in _LAYOUT
    if is_block or (
        is_boilerplate and tag not in _VOID and not attributes.endswith("/")
    ):
        return " ".join([tag, *names]), is_boilerplate, is_main
    return None
