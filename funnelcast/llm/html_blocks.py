"""Parse a page's visible text into blocks, each linked to its DOM element. Tolerates arbitrarily malformed HTML."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple
from zlib import crc32

import zstandard

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their effect on text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre blockquote li dt dd figcaption caption".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """html body main article section div header footer nav aside form fieldset dialog menu address center
    ul ol dl table thead tbody tfoot tr td th figure details summary hgroup hr""".split()
)
_FORMATTING_TAGS = frozenset(
    "b i u s em strong small big sub sup font code mark abbr cite q time head".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button select label svg template object video audio canvas".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tokens in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead banner footer contentinfo
    sidebar complementary widget related recommended share sharing social cookie cookies consent gdpr notice alert
    popup modal dialog newsletter subscribe signup login ad ads adsbygoogle advert adverts advertisement advertising
    sponsor sponsored promo comment comments reply replies discussion""".split()
)
# Tokens that only describe an element's position or structure, as in "comment-list" or "top-banner".
_QUALIFIERS = frozenset(
    """area article articles bar block body box btn button buttons container content entry form group icons inline inner
    item items links list main outer page panel post posts reader readers section site slot stories text thread tools
    unit user wrap wrapper top bottom left right mid js""".split()
)
_COMMENT_NAMES = frozenset("comment comments replies".split())
# Tokens that indicate the article. A header inside such an element contains the headline, not the site's masthead.
_ARTICLE_NAMES = frozenset("article post entry story".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``slot`` identifies its template position by hashing the tags and classes up to the root."""

    tag: str
    parent: Element | None = None
    slot: int = 0
    is_plain: bool = True
    is_furniture: bool = False
    is_muted: bool = False
    in_link: bool = False
    in_content: bool = False
    in_code: bool = False
    # Index range of the blocks it contains, from ``first`` (inclusive) to ``end`` (exclusive).
    first: int = 0
    end: int = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    element: Element
    is_links: bool
    is_furniture: bool = False


@dataclass(slots=True)
class Page:
    """A page's ``blocks`` in document order, with its ``article`` and ``main`` elements in ``declared``."""

    blocks: list[Block]
    declared: list[Element]


class ColumnarPage(NamedTuple):
    """A page in columnar form for fast loading. ``parents`` and ``holders`` (one per block) are element indices."""

    tags: Sequence[str]
    parents: Sequence[int | None]
    slots: Sequence[int]
    is_plain: Sequence[bool]
    firsts: Sequence[int]
    sizes: Sequence[int]
    texts: Sequence[str]
    holders: Sequence[int]
    is_links: Sequence[bool]
    is_furniture: Sequence[bool]
    declared: Sequence[int]

    @classmethod
    def of(cls, page: Page) -> ColumnarPage:
        indices, elements = {None: None}, []
        for element in [*(block.element for block in page.blocks), *page.declared]:
            unindexed = []
            while element not in indices:
                unindexed.append(element)
                element = element.parent
            for node in reversed(unindexed):
                indices[node] = len(elements)
                elements.append(
                    (
                        node.tag,
                        indices[node.parent],
                        node.slot,
                        +node.is_plain,
                        node.first,
                        node.end - node.first,
                    )
                )
        blocks = [
            (block.text, indices[block.element], +block.is_links, +block.is_furniture)
            for block in page.blocks
        ]
        columns = [
            *(list(zip(*elements)) or [()] * 6),
            *(list(zip(*blocks)) or [()] * 4),
        ]
        return cls(*columns, [indices[element] for element in page.declared])

    def page(self) -> Page:
        elements = {None: None}
        for index, (tag, parent, slot, is_plain, first, size) in enumerate(
            zip(*self[:6])
        ):
            elements[index] = Element(
                tag, elements[parent], slot, is_plain, first=first, end=first + size
            )
        blocks = map(
            Block,
            self.texts,
            map(elements.get, self.holders),
            self.is_links,
            self.is_furniture,
        )
        return Page(list(blocks), list(map(elements.get, self.declared)))


def read_page(html: str | None) -> Page:
    """Parse HTML into text blocks and flag boilerplate (menus, ads, comments, etc.) based on the markup alone."""
    parser = _PageParser()
    position = 0
    html = (html or "").removeprefix("\ufeff")
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in _FORMATTING_TAGS:
            if closing:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


def serialize_pages(pages: Iterable[Page]) -> list[bytes]:
    """Serialize each parsed page to compressed JSON, keeping only referenced elements and their ancestors."""
    compressor = zstandard.ZstdCompressor()
    encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    return [
        compressor.compress(encoder.encode(ColumnarPage.of(page)).encode())
        for page in pages
    ]


def deserialize_pages(serialized: Iterable[bytes]) -> list[ColumnarPage]:
    """Deserialize the output of ``serialize_pages`` into columnar pages."""
    decompressor = zstandard.ZstdDecompressor()
    return [
        ColumnarPage(*json.loads(decompressor.decompress(page).decode()))
        for page in serialized
    ]


class _PageParser:
    """Builds a page by tracking open elements and implicitly closing those whose end tag is optional in HTML."""

    def __init__(self) -> None:
        self._current = Element("html")
        self._open_blocks = [self._current]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_linked, self._after_break = 0, False
        self._blocks: list[Block] = []
        self._declared: list[Element] = []
        self._furniture: list[Element] = []

    def add_text(self, raw: str) -> None:
        if not self._current.is_muted:
            self._pieces.append(text := unescape(raw) if "&" in raw else raw)
            self._after_break &= text.isspace()
            if self._current.in_link:
                self._n_linked += sum(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single line break is whitespace; two in a row end a paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or tag in _IMPLIED_END_TAGS.get(open_tag, ()):
                self.close(open_tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag != "a"
            and tag not in _BLOCK_TAGS
        ):
            return
        self._current = element = _build_element(
            tag, attributes, self._current, len(self._blocks)
        )
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        if tag in ("article", "main"):
            self._declared.append(element)
        if element.is_furniture:
            self._furniture.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining, 0):
            self._close_current()

    def finish(self) -> Page:
        while self._current:
            self._close_current()
        marked_until = 0
        for element in self._furniture:
            if element.end > marked_until and not self._wraps_article(element):
                marked_until = element.end
                for block in self._blocks[element.first : element.end]:
                    block.is_furniture = True
        return Page(self._blocks, self._declared)

    def _close_current(self) -> None:
        element = self._current
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        element.end = len(self._blocks)
        self._n_open[element.tag] -= 1
        self._current = element.parent

    def _end_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces).strip()
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                is_link_dense = self._n_linked > 0 and self._n_linked > 0.7 * sum(
                    map(str.isalnum, text)
                )
                self._blocks.append(Block(text, self._open_blocks[-1], is_link_dense))
            self._pieces, self._n_linked = [], 0

    def _wraps_article(self, element: Element) -> bool:
        """Return whether apparent boilerplate, such as a form or class "with-sidebar", actually wraps the article."""
        inner_blocks = self._blocks[element.first : element.end]
        content_tags = {
            node.tag
            for node in self._declared
            if element.first <= node.first < node.end <= element.end
        }
        if "main" in content_tags and not element.parent.in_content:
            return True
        if not any(block.element.tag == "h1" for block in inner_blocks):
            return False
        text_ratio = sum(len(block.text) for block in inner_blocks) / sum(
            len(block.text) for block in self._blocks
        )
        return (
            bool(content_tags)
            or text_ratio > 0.5
            and element.tag not in ("header", "nav", "aside", "footer")
        )


def _build_element(
    tag: str, attribute_text: str, parent: Element, first_block_index: int
) -> Element:
    names, tokens, classes, hidden = [], frozenset(), "", False
    if _RELEVANT_ATTRIBUTE_PATTERN.search(attribute_text):
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        names, classes = _names(tag, attributes), " ".join(
            _NAME_PART_PATTERN.findall(attributes.get("class", ""))
        )
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        tokens = tokens.union(*names)
    in_content = (
        parent.in_content or tag in ("article", "main") or bool(tokens & _ARTICLE_NAMES)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" or "header" in tokens and tag in _BLOCK_TAGS)
        and not in_content
    )
    if tokens & _BOILERPLATE_NAMES and not parent.in_code:
        # In body text, names like "share-price" and "related-work" describe the topic, not the element's role.
        in_text = in_content or tag == "section" or tag not in _BLOCK_TAGS
        is_boilerplate |= not in_text or any(
            set() < name - _QUALIFIERS <= _BOILERPLATE_NAMES for name in names
        )
    return Element(
        tag,
        parent,
        slot=crc32(f"<{tag} {classes}".encode(), parent.slot),
        is_plain=not classes,
        is_furniture=is_boilerplate and tag in _BLOCK_TAGS,
        is_muted=parent.is_muted
        or hidden
        or tag in _NON_TEXT_TAGS
        or is_boilerplate
        and tag not in _BLOCK_TAGS,
        in_link=parent.in_link or tag == "a" and "href" in attribute_text.lower(),
        in_content=in_content,
        in_code=parent.in_code or tag == "pre",
        first=first_block_index,
    )


def _names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Return a token set for each class, role and id that may indicate the element's purpose."""

    def tokenize(attribute: str) -> list[set[str]]:
        return [
            set(map(str.lower, _NAME_PART_PATTERN.findall(name)))
            for name in attributes.get(attribute, "").split()
        ]

    if tag in ("html", "body"):
        return []
    # Headings and sections often get their id from their title, which says nothing about their role.
    ids = [
        name
        for name in tokenize("id")
        if tag not in HEADING_TAGS and (tag != "section" or name & _COMMENT_NAMES)
    ]
    return tokenize("class") + tokenize("role") + ids
