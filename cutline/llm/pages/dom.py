"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
ROOT_TAG = "#page"

# Elements that start a new block. All others are treated as inline, so their text merges with the surrounding text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split())
BREAK_TAGS = frozenset({"br", "hr"})
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAMING_ATTRIBUTES = frozenset({"class", "id", "itemprop", "role"})
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Marked sections and overlong numeric character references, both of which make the standard library parser fail.
UNPARSABLE_MARKUP_PATTERN = re.compile(r"<!\[(?!CDATA\[)|&#[0-9]{20,}")


@dataclass
class Dom:
    """Nodes in document order, parents before children. ``names`` joins each element's ``NAMING_ATTRIBUTES`` values."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self, parent: int, tag: str, name: str = "", text: str = "", link_chars: int = 0
    ) -> int:
        self.depths.append(self.depths[parent] + 1 if self.parents else 0)
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(name)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def parse_page(html: str) -> Dom:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace within each block."""
    builder = _DomBuilder()
    builder.feed(
        UNPARSABLE_MARKUP_PATTERN.sub(
            lambda match: "<!x" if match[0] == "<![" else "&#0", html
        )
    )
    builder.close()
    builder.end_block()
    return builder.dom


class _OpenElement(NamedTuple):
    """An open element, with the tag of its innermost block (possibly itself) and the parent node for its text."""

    tag: str
    block: str
    node: int
    mute: bool = False
    in_link: bool = False


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.dom = Dom()
        self._open = [_OpenElement(ROOT_TAG, ROOT_TAG, self.dom.add(-1, ROOT_TAG))]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in BLOCK_TAGS and self._open[-1].block in (
            "p",
            *IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open[-1].block)
        _, block, node, ignored, in_link = self._open[-1]
        if not ignored and (tag in BLOCK_TAGS or tag in BREAK_TAGS):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attr_map = dict(attrs)
        ignored = (
            ignored
            or tag in IGNORED_TAGS
            or "hidden" in attr_map
            or bool(HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
        )
        if tag in BLOCK_TAGS:
            name = " ".join(
                value or "" for key, value in attrs if key in NAMING_ATTRIBUTES
            )
            block = tag
            node = node if ignored else self.dom.add(node, tag, name)
        self._open.append(
            _OpenElement(
                tag, block, node, ignored, in_link or tag == "a" and "href" in attr_map
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].mute:
            self._pieces.append(data)
            self._link_chars += self._open[-1].in_link * len(data)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.dom.add(
                    self._open[-1].node,
                    TEXT_TAG,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS and not element.mute:
            self.end_block()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        return element.tag
