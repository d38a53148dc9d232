"""Minimal DOM tree and selector matching built on the standard library's HTML parser."""

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

Test = Callable[["Element"], bool]


class Element:
    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []

    def descendants(self) -> Iterator["Element"]:
        for child in self.content:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def ancestors(self) -> list["Element"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def all(self, *predicates: Test) -> list["Element"]:
        return [
            element
            for element in self.descendants()
            if any(predicate(element) for predicate in predicates)
        ]

    def first(self, *predicates: Test) -> "Element":
        return next(iter(self.all(*predicates)), EMPTY_ELEMENT)

    def __getitem__(self, attribute: str) -> str | None:
        return self.attributes.get(attribute)

    def __bool__(self) -> bool:
        return self is not EMPTY_ELEMENT

    @property
    def text(self) -> str | None:
        fragments = (
            child.strip() if isinstance(child, str) else child.text
            for child in self.content
        )
        return (
            " ".join(fragment for fragment in fragments if fragment) if self else None
        )


EMPTY_ELEMENT = Element("", {}, None)


def match_selector(
    selector: str, inside: Test | None = None, has: str | None = None
) -> Test:
    """Return a predicate that matches elements against a ``tag.class.class`` selector.

    If given, ``inside`` must match an ancestor and ``has`` names a required attribute.
    """
    tag, *classes = selector.split(".")
    return lambda element: (
        tag in ("", element.tag)
        and set(classes) <= set((element["class"] or "").split())
        and (has is None or has in element.attributes)
        and (inside is None or any(map(inside, element.ancestors())))
    )


def match_any_selector(*selectors: str) -> Test:
    return lambda element: any(
        match_selector(selector)(element) for selector in selectors
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.current
        )
        self.current.content.append(element)
        if tag not in ("meta", "img", "br", "hr", "input", "link"):
            self.current = element

    def handle_endtag(self, tag):
        for element in [self.current, *self.current.ancestors()]:
            if element.tag == tag:
                self.current = element.parent
                return

    def handle_data(self, data):
        self.current.content.append(data)


def parse(source: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(source or "")
    builder.close()
    return builder.root
