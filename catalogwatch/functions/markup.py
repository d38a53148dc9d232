"""Extract raw attribute values and text from HTML, for which Spark has no built-in function.

:func:`extract_elements` converts a page to an array of structs, one per matching element. Choosing
between the values and interpreting them is left to column expressions. Pages are processed in
batches, so each distinct tag is parsed once per batch and selector matching is vectorized.

Selectors are a subset of CSS: ``tag``, ``.class``, ``[attr]``, ``[attr=value]``, ``:not([attr])``,
descendant combinators and selector lists, plus ``[attr~=regex]``.
"""

import html
import html.entities
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from catalogwatch.functions.text import WHITESPACE, ColumnOrName

# Limit batch size, as parsed HTML uses many times the memory of its source. Larger pages are still parsed in full.
MAX_BATCH_BYTES = 1024 * 1024
PAGES_AT_A_TIME = 1024

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Comments, scripts and styles, which contribute no elements or text.
IGNORED_MARKUP_PATTERN = r"<!--.*?(?:-->|\Z)|<script[\s>].*?(?:</script\s*>|\Z)|<style[\s>].*?(?:</style\s*>|\Z)"

_MARKUP_PATTERN = re.compile(
    rf"""{IGNORED_MARKUP_PATTERN}|<[!?][^>]*>|<(/?[a-z](?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>|</?[a-z].*""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)
_SELECTOR_PART_PATTERN = re.compile(
    r"(\.?[\w-]+)|(:not\()?\[([\w-]+)(?:(~?)=([^\]]*))?\]\)?"
)


def decode_text(text: str) -> str:
    """Decode HTML entities, replacing quotes first because JSON payloads contain dozens of them."""
    try:
        return html.unescape(text.replace("&quot;", '"')) if "&" in text else text
    except ValueError:
        # Raised for a numeric reference with thousands of digits; one bad page must not fail the batch.
        return text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value, leaving query parameters such as ``&copy=1`` unchanged."""
    return (
        decode_text(entity[0])
        if entity[1][0] == "#" or entity[1] in html.entities.html5
        else entity[0]
    )


class Tag(NamedTuple):
    """A parsed markup token. ``depth`` is 1 if it opens an element, -1 if it closes one, and 0 otherwise."""

    name: str
    depth: int
    attributes: dict[str, str] | None = None


def _parse_tag(source: str | None) -> Tag:
    if source is None:
        return Tag("", 0)
    parts = _ATTRIBUTE_PATTERN.findall(source)
    name = parts[0][0].lower()
    if source[0] == "/":
        return Tag(name, -1)
    is_self_closing = name in VOID_TAGS or (
        source[-1] == "/" and not parts[-1][3].endswith("/")
    )
    return Tag(
        name,
        0 if is_self_closing else 1,
        {key.lower(): a or b or c for key, a, b, c in parts[1:]},
    )


def _find_element_ends(name_ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each element's end index. Tag name IDs are positive for start tags and negative for end tags.

    An end tag closes the nearest open element with the same name, along with its open descendants. Any
    elements still open are closed at the end of the page.
    """
    ends = np.arange(len(name_ids))
    is_root = np.zeros(len(name_ids), bool)
    is_root[roots] = True
    # Match adjacent start/end pairs in vectorized passes, innermost first, leaving mainly misnested markup.
    unmatched = np.flatnonzero(is_root | (name_ids != 0))
    while True:
        unmatched_ids = name_ids[unmatched]
        starts = np.flatnonzero(
            (unmatched_ids[:-1] > 0) & (unmatched_ids[:-1] == -unmatched_ids[1:])
        )
        if len(starts) * 50 <= len(unmatched_ids):
            break
        ends[unmatched[starts]] = unmatched[starts + 1]
        unmatched = np.delete(unmatched, np.concatenate([starts, starts + 1]))

    for page_tokens, page_end in zip(
        np.split(unmatched, unmatched.searchsorted(roots[1:])),
        [*roots[1:], len(name_ids)],
    ):
        element_stack, name_stack = [], []
        for index, name_id in zip(page_tokens.tolist(), name_ids[page_tokens].tolist()):
            if name_id >= 0:
                element_stack.append(index)
                name_stack.append(name_id)
            elif -name_id in name_stack:
                ends[element_stack.pop()] = index
                while name_stack.pop() != -name_id:
                    ends[element_stack.pop()] = index
        ends[element_stack] = page_end
    return ends


class PageBatch:
    """A batch of tokenized HTML pages, stored as arrays indexed by token position.

    An element is identified by the index of its start tag and spans the tokens up to its entry in ``ends``.
    ``roots`` holds the start index of each page, ``texts`` the text nodes, and ``text_places`` the index of
    the token preceding each text node.
    """

    def __init__(self, sources: list[str | None]):
        parts, roots = [], []
        for source in sources:
            roots.append(len(parts) // 2)
            parts.append(None)
            parts += _MARKUP_PATTERN.split(source or "")
        tokens, text_nodes = parts[::2], parts[1::2]
        token_codes = defaultdict(count().__next__)
        name_ids = defaultdict(count(1).__next__)
        self.roots = np.array(roots, int)
        self.codes = np.fromiter(map(token_codes.__getitem__, tokens), int, len(tokens))
        self.tags = list(map(_parse_tag, token_codes))
        self.ends = _find_element_ends(
            np.array([name_ids[tag.name] * tag.depth for tag in self.tags])[self.codes],
            self.roots,
        )
        self.texts = [
            decode_text(node).strip(WHITESPACE) for node in filter(None, text_nodes)
        ]
        self.text_places = np.fromiter(compress(count(), text_nodes), int)
        self._labelled = defaultdict(list)
        for code, tag in enumerate(self.tags):
            if tag.attributes is not None:
                self._labelled[tag.name].append(code)
                for class_name in tag.attributes.get("class", "").split():
                    self._labelled[f".{class_name}"].append(code)

    @cached_property
    def owners(self) -> np.ndarray:
        """The innermost open element after each token, i.e. the last one opened at that depth."""
        is_start = self.ends > np.arange(len(self.ends))
        depths = np.cumsum(is_start - np.bincount(self.ends[is_start])[:-1])
        depth_order = np.argsort(depths, kind="stable")
        owners = np.empty_like(depth_order)
        owners[depth_order] = depth_order[is_start[depth_order]][
            is_start[depth_order].cumsum() - 1
        ]
        return owners

    def parents(self, elements: np.ndarray) -> np.ndarray:
        """Return each element's parent. A page root is its own parent."""
        return np.where(
            np.isin(elements, self.roots), elements, self.owners[elements - 1]
        )

    def matching(self, selector: str) -> np.ndarray:
        """Return a boolean mask of the elements that match a selector."""
        matches = np.zeros(len(self.codes), bool)
        for chain in selector.split(","):
            *ancestor_masks, target_mask = map(self._fitting, chain.split())
            is_descendant = True
            for ancestor_mask in ancestor_masks:
                max_ends = np.maximum.accumulate(
                    np.where(ancestor_mask & is_descendant, self.ends, 0)
                )
                is_descendant = np.concatenate([[0], max_ends[:-1]]) > np.arange(
                    len(max_ends)
                )
            matches |= target_mask & is_descendant
        return matches

    def _fitting(self, compound_selector: str) -> np.ndarray:
        codes = None
        for (
            tag_or_class,
            negated,
            name,
            is_regex,
            value,
        ) in _SELECTOR_PART_PATTERN.findall(compound_selector):
            if tag_or_class:
                codes = (
                    set(self._labelled[tag_or_class])
                    if codes is None
                    else codes.intersection(self._labelled[tag_or_class])
                )
                continue
            predicate = (
                re.compile(value).search if is_regex or not value else value.__eq__
            )
            matching_codes = (
                code
                for code in (range(len(self.tags)) if codes is None else codes)
                if (attributes := self.tags[code].attributes)
                and name in attributes
                and predicate(attributes[name])
            )
            codes = codes.difference(matching_codes) if negated else set(matching_codes)
        tag_mask = np.zeros(len(self.tags), bool)
        tag_mask[list(codes)] = True
        return tag_mask[self.codes]


# A CSS selector, or a function that returns the indices of the selected elements in ascending order.
Selector = str | Callable[[PageBatch], np.ndarray]


class Field(NamedTuple):
    """An extractor that reads one Arrow value of type ``kind`` per element."""

    read: Callable[[PageBatch, np.ndarray], pa.Array]
    kind: pa.DataType = pa.string()


def tag_field(value: Callable[[Tag], str | None]) -> Field:
    """Build a string field from the element's start tag, calling ``value`` once per distinct tag."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        unique_codes, inverse = np.unique(pages.codes[elements], return_inverse=True)
        return pa.array(
            [value(pages.tags[code]) for code in unique_codes.tolist()], pa.string()
        ).take(inverse)

    return Field(read)


def attribute(name: str, decode_again: bool = False) -> Field:
    """Build a field for an attribute's value: empty if the attribute has no value, null if it is absent."""

    def get_value(tag: Tag) -> str | None:
        text = (tag.attributes or {}).get(name)
        if text and "&" in text:
            text = _ENTITY_PATTERN.sub(
                _decode_attribute_entity, text.replace("&quot;", '"')
            )
            return decode_text(text) if decode_again else text
        return text

    return tag_field(get_value)


def _read_texts(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    starts, ends = pages.text_places.searchsorted(
        [elements, pages.ends[elements]]
    ).tolist()
    return pa.array(
        [
            " ".join(filter(None, pages.texts[start:end]))
            for start, end in zip(starts, ends)
        ],
        pa.string(),
    )


# An element's text content: its trimmed, non-empty text nodes joined with spaces.
TEXT = Field(_read_texts)
TAG_NAME = tag_field(lambda tag: tag.name)


def struct_field(**fields: Field) -> Field:
    """Combine several fields into a struct field."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [field.read(pages, elements) for field in fields.values()], list(fields)
        )

    return Field(read, pa.struct({name: field.kind for name, field in fields.items()}))


def _find_descendants(
    pages: PageBatch, elements: np.ndarray, selector: Selector
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all selector matches, plus the start offset and count of the matches inside each given element."""
    selected = (
        selector(pages)
        if callable(selector)
        else np.flatnonzero(pages.matching(selector))
    )
    starts = selected.searchsorted(elements, "left" if callable(selector) else "right")
    return (
        selected,
        starts,
        (selected.searchsorted(pages.ends[elements]) - starts).clip(0),
    )


def first(selector: str, field: Field = TEXT) -> Field:
    """Read ``field`` from the first matching descendant, or null if there is none."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        selected, starts, counts = _find_descendants(pages, elements, selector)
        has_match = counts > 0
        return field.read(pages, selected[starts[has_match]]).take(
            pa.array(has_match.cumsum() - 1, mask=~has_match)
        )

    return Field(read, field.kind)


def every(selector: Selector, field: Field) -> Field:
    """Read ``field`` from all matching descendants into an array."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        selected, starts, counts = _find_descendants(pages, elements, selector)
        offsets = np.concatenate([[0], counts.cumsum()])
        descendants = selected[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        ]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), field.read(pages, descendants)
        )

    return Field(read, pa.list_(field.kind))


def closest(selector: str, max_levels: int, field: Field) -> Field:
    """Read ``field`` from the nearest matching ancestor-or-self within ``max_levels``, else from the element itself."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        matches = pages.matching(selector)
        nearest = elements
        for _ in range(max_levels):
            nearest = np.where(matches[nearest], nearest, pages.parents(nearest))
        return field.read(pages, np.where(matches[nearest], nearest, elements))

    return Field(read, field.kind)


def _iter_batches(
    sources: pa.Array, max_pages: int, max_bytes: int
) -> Iterator[pa.Array]:
    """Split pages into consecutive batches, each smaller than ``max_bytes`` excluding its last page."""
    sizes = pc.binary_length(sources).fill_null(0).to_numpy()
    batch_ids = (sizes.cumsum(dtype=np.int64) - sizes) // max_bytes + np.arange(
        len(sizes)
    ) // max_pages
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (sources[start:end] for start, end in pairwise([*starts, len(sizes)]))


def extract_elements(
    source: ColumnOrName, selector: Selector, fields: Mapping[str, Field]
) -> Column:
    """Extract an array with one struct of ``fields`` per matching element. Null HTML yields an empty array."""
    elements = every(selector, struct_field(**fields))

    def read_batch(sources: pa.Array) -> pa.Array:
        pages = PageBatch(sources.to_pylist())
        return elements.read(pages, pages.roots)

    def read_pages(sources: pa.Array) -> pa.Array:
        html_strings = (
            sources.cast(pa.string()) if sources.type == pa.null() else sources
        )
        return pa.concat_arrays(
            list(
                map(
                    read_batch,
                    _iter_batches(html_strings, PAGES_AT_A_TIME, MAX_BATCH_BYTES),
                )
            )
        )

    return F.arrow_udf(read_pages, from_arrow_type(elements.kind))(source)
