"""Parse an HTML page into a list of text blocks, each with its tag path from the root."""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = (
    frozenset("article center div main section td".split()) | _BOILERPLATE_TAGS
)
_PROSE_TAGS = frozenset(
    "address blockquote details figcaption figure hgroup hr p pre summary".split()
)
_LIST_TAGS = frozenset(
    "caption dd dl dt fieldset li ol table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = HEADING_TAGS | _LAYOUT_TAGS | _PROSE_TAGS | _LIST_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that suggest an element is boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe widget
    """.split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """The path of block-level tags from the root to ``tag``. Layout elements are also distinguished by class.

    ``doubts`` counts the elements on the path that look like boilerplate, and ``furniture`` is the innermost one.
    """

    tag: str = ""
    parent: "TagPath | None" = field(default=None, repr=False)
    is_furniture: bool = False

    def __post_init__(self) -> None:
        parent, self._children = self.parent, {}
        self.in_article = self.tag == "article" or bool(parent and parent.in_article)
        self.in_main = self.tag in ("article", "main") or bool(
            parent and parent.in_main
        )
        self.doubts = parent.doubts + self.is_furniture if parent else 0
        self.furniture = self if self.is_furniture else parent and parent.furniture
        # An article is a single section, excluding its boilerplate. Elsewhere, each layout element starts a new one.
        inherits_section = (
            parent
            and not self.is_furniture
            and (parent.in_article or self.tag not in _LAYOUT_TAGS)
        )
        self.section = parent.section if inherits_section else self

    def child(self, tag: str, attributes: dict[str, str]) -> "TagPath":
        name = (
            attributes.get("class") or attributes.get("id", "")
            if tag in _LAYOUT_TAGS
            else ""
        )
        child_key = (
            tag,
            re.sub(r"\d+", "", name),
            _has_boilerplate_name(tag, attributes, self),
        )
        if child_key not in self._children:
            self._children[child_key] = TagPath(tag, self, child_key[2])
        return self._children[child_key]

    def upwards(self) -> Iterator["TagPath"]:
        """Yield this path and its ancestors."""
        path = self
        while path:
            yield path
            path = path.parent

    def downwards(self) -> set["TagPath"]:
        """Return this path and its descendants."""
        subtree = [self]
        for path in subtree:
            subtree.extend(path._children.values())
        return set(subtree)


class Element:
    """A block-level element covering the block indices from ``start`` to ``stop``."""

    def __init__(self, tag: str, parent: "Element | None", start: int):
        self.parent = parent
        self.start = start
        self.stop = sys.maxsize
        self.layout = parent.layout if parent and tag not in _LAYOUT_TAGS else self


class Block(NamedTuple):
    path: TagPath
    text: str
    # Number of characters inside links.
    linked: int
    # ID of the enclosing section.
    box: int
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    # IDs of the sections enclosing the element's own text and its nested blocks, respectively.
    boxes: tuple[int, int]
    element: Element
    is_shown: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    return parser.blocks


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str], parent: TagPath
) -> bool:
    def get_attribute_words(*attr_names: str) -> set[str]:
        return {
            word.lower()
            for name in attr_names
            for word in _NAME_WORD.findall(attributes.get(name, ""))
        }

    if tag in HEADING_TAGS or not attributes and tag not in _BOILERPLATE_TAGS:
        return False
    words = get_attribute_words("class", "role")
    # In the main content, ids are anchors generated from headings, so they can contain any word.
    if (
        not parent.in_main
        and tag != "section"
        or get_attribute_words("id") <= _BOILERPLATE_WORDS
    ):
        words |= get_attribute_words("id")
    boilerplate_signals = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if parent.in_main or words & _ARTICLE_WORDS:
        # An article's own header contains its title, so it is not boilerplate.
        boilerplate_signals.discard("header")
    return bool(boilerplate_signals)


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks, tolerating unclosed tags, stray tags and arbitrarily deep nesting."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", TagPath(), (0, 0), Element("", None, 0), True)]
        self._n_open = Counter()
        self._box_numbers = count(1)
        self._pieces, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].path.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        _, path, section_ids, element, is_visible = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            is_visible = False
        if tag in _BLOCK_TAGS:
            path = path.child(tag, attributes)
            element = Element(tag, element, len(self.blocks))
            section_ids = section_ids[1], (
                next(self._box_numbers) if path.section is path else section_ids[1]
            )
        self._open.append(_OpenElement(tag, path, section_ids, element, is_visible))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._open[-1].element.stop = len(self.blocks)
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_shown:
            self._pieces.append(data)
            self._linked += len(" ".join(data.split())) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            current = self._open[-1]
            self.blocks.append(
                Block(
                    current.path, text, self._linked, current.boxes[0], current.element
                )
            )
        self._pieces, self._linked = [], 0
