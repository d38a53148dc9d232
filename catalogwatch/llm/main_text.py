"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a few tag paths with high text and punctuation density per block. Boilerplate such as
menus, bylines and notices lies on other paths, where both are low. The path of every visible block is scored from
these ratios. Element names in the markup only weight that score, so pages without such hints are handled the same way.
"""

import re
from collections import defaultdict
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogwatch.llm.page_blocks import (
    HEADING_TAGS,
    Block,
    TagPath,
    extract_text_blocks,
)

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।。，、；：！？]")
_MAX_LINK_DENSITY = 0.7

# The fraction of an enclosing section's ratios that a section inherits, and the depth limit for that lookup.
_FROM_ENCLOSING_SECTION, _ENCLOSING_TAGS = 0.8, 8
_WEIGHT_OUTSIDE_MAIN = 0.02
_WEIGHT_OF_FURNITURE = 0.05
_WEIGHT_WITH_TITLE = 10
# Boost text between the title and the start of the body, and penalize text outside their common ancestor.
_WEIGHT_BELOW_TITLE = 3
_WEIGHT_APART_FROM_TITLE = 0.5
# The score of about 500 characters of prose. A boilerplate notice can reach this, so only the excess counts for
# text whose markup or position suggests boilerplate.
_BOILERPLATE_NOTICE_SCORE = 150

THRESHOLD = 0.4

Scores = dict[TagPath, float]


class DensityRatios(NamedTuple):
    """Non-link characters per block, punctuation marks per block, and non-link characters per layout element."""

    text: float
    punctuation: float
    mass: float

    def fused(self) -> float:
        return (self.text * (1 + self.punctuation)) ** 0.25 * self.mass**0.5


def main_text(html: Column, threshold: float = THRESHOLD) -> Column:
    """Extract a page's article text: its blocks in order, with whitespace collapsed, joined by two newlines.

    A block is kept if its path scores at least ``threshold`` times the page's highest score. Only content that a
    browser does not render as text is dropped before scoring. A null or empty page, or one without an article, returns
    the empty string; malformed markup is parsed on a best-effort basis. Rows are processed independently, so duplicate
    rows get the same text and empty input stays empty. A task holds the blocks of one page in memory at a time.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        decoded_pages = (
            (page.as_py() or b"").decode(errors="replace") for page in pages
        )
        return pa.array(
            [extract(page, threshold) for page in decoded_pages], pa.string()
        )

    return extract_main_text(html.cast("binary"))


def extract(html: str, threshold: float = THRESHOLD) -> str:
    blocks = extract_text_blocks(html)
    scores = score_paths(blocks) if blocks else {}
    max_score = max(scores.values(), default=0)
    return "\n\n".join(
        block.text
        for block in blocks
        if max_score and scores[block.path] >= threshold * max_score
    )


def compute_path_ratios(blocks: list[Block]) -> dict[TagPath, DensityRatios]:
    ratios = {}
    for path, group in _group_by_path(blocks).items():
        n_chars = sum(max(len(block.text) - block.linked, 1) for block in group)
        n_punctuation = sum(len(_PUNCTUATION.findall(block.text)) for block in group)
        ratios[path] = DensityRatios(
            n_chars / len(group),
            n_punctuation / len(group),
            n_chars / len({block.box for block in group}),
        )
    return ratios


def score_paths(blocks: list[Block]) -> Scores:
    """Score each path by its smoothed, fused ratios, weighted by markup hints, link density and title proximity."""
    ratios = compute_path_ratios(blocks)
    base_scores, menu_paths = _smooth_and_fuse(ratios), _find_menu_paths(blocks)
    penalties = _count_boilerplate_ancestors(blocks, base_scores)

    def apply_weights() -> Scores:
        return {
            path: _weighted_score(
                path, base_scores[path], penalties[path] + (path in menu_paths)
            )
            for path in base_scores
        }

    content_indices = [
        i
        for i, block in enumerate(blocks)
        if not penalties[block.path] and block.path not in menu_paths
    ]
    if not (
        title_and_body := _find_title_and_body(blocks, content_indices, apply_weights())
    ):
        return _with_heading_scores(
            apply_weights(), [blocks[i].path for i in content_indices]
        )

    # An article is contiguous, so paths under the common ancestor of its title and body are smoothed separately.
    (title_idx, body_idx), ancestor = title_and_body, blocks[title_and_body[0]].element
    while ancestor.stop <= body_idx:
        ancestor = ancestor.parent
    inside_ratios = {
        block.path: ratios[block.path]
        for block in blocks[ancestor.start : ancestor.stop]
    }
    outside_scores = _smooth_and_fuse(
        {
            path: path_ratios
            for path, path_ratios in ratios.items()
            if path not in inside_ratios
        }
    )
    base_scores = _smooth_and_fuse(inside_ratios) | {
        path: _WEIGHT_APART_FROM_TITLE * _score_above_notice(outside_scores[path])
        for path in outside_scores
    }
    scores = apply_weights()
    for path in {blocks[i].path for i in content_indices if title_idx <= i < body_idx}:
        scores[path] = min(
            _WEIGHT_BELOW_TITLE * scores[path],
            max(scores[path], scores[blocks[body_idx].path]),
        )
    if blocks[title_idx].path.in_main == blocks[body_idx].path.in_main:
        scores[blocks[title_idx].path] = scores[blocks[body_idx].path]
    return _with_heading_scores(scores, [blocks[i].path for i in content_indices])


def _group_by_path(blocks: list[Block]) -> dict[TagPath, list[Block]]:
    by_path = defaultdict(list)
    for block in blocks:
        by_path[block.path].append(block)
    return by_path


def _smooth_and_fuse(ratios: dict[TagPath, DensityRatios]) -> Scores:
    """Average each path's ratios with its section's mean, then fuse them into a single score.

    An enclosing section's mean is used instead if it has much more text. As a result, lists, captions and quotes score
    similarly to the surrounding paragraphs.
    """
    ratios_by_section = defaultdict(list)
    for path, path_ratios in ratios.items():
        ratios_by_section[path.section].append(path_ratios)
    means = {
        section: _pool_ratios(section_ratios)
        for section, section_ratios in ratios_by_section.items()
    }

    scores = {}
    for path, path_ratios in ratios.items():
        # Containers directly under <body> are separate from its text, so only table cells inherit from the root.
        ancestors = islice(path.section.upwards(), 1, _ENCLOSING_TAGS)
        enclosing = [
            means[ancestor]
            for ancestor in ancestors
            if ancestor in means and (ancestor.parent or path.section.tag == "td")
        ]
        inherited = (
            DensityRatios(*(_FROM_ENCLOSING_SECTION * value for value in mean))
            for mean in enclosing
        )
        mean = max(
            [means[path.section], *inherited], key=lambda candidate: candidate.mass
        )
        scores[path] = DensityRatios(
            (path_ratios.text + mean.text) / 2,
            (path_ratios.punctuation + mean.punctuation) / 2,
            mean.mass,
        ).fused()
    return scores


def _pool_ratios(ratios: list[DensityRatios]) -> DensityRatios:
    mass = sum(ratio.mass for ratio in ratios)
    text = sum(ratio.text * ratio.mass for ratio in ratios) / mass
    return DensityRatios(
        text, sum(ratio.punctuation * ratio.mass for ratio in ratios) / mass, mass
    )


def _score_above_notice(base_score: float) -> float:
    return max(base_score - _BOILERPLATE_NOTICE_SCORE, 0)


def _path_weight(path: TagPath, n_penalties: int) -> float:
    """Return a weight that shrinks with each boilerplate penalty, and outside the main content if the page marks it."""
    return _WEIGHT_OF_FURNITURE**n_penalties * (
        1 if path.in_main else _WEIGHT_OUTSIDE_MAIN
    )


def _weighted_score(path: TagPath, base_score: float, n_penalties: int) -> float:
    return _path_weight(path, n_penalties) * (
        _score_above_notice(base_score) if n_penalties else base_score
    )


def _find_menu_paths(blocks: list[Block]) -> set[TagPath]:
    """Return paths with high link density, except those following text in the same container, such as reference lists."""
    link_heavy_paths = {
        path
        for path, group in _group_by_path(blocks).items()
        if sum(block.linked - _MAX_LINK_DENSITY * len(block.text) for block in group)
        > 0
        and not (path.tag in HEADING_TAGS and path.in_main)
    }
    menu_paths, containers_with_text = set(), set()
    for block in blocks:
        if block.path not in link_heavy_paths:
            containers_with_text.add(block.element.layout)
        elif (
            block.element.layout not in containers_with_text
            or not block.element.layout.parent
        ):
            menu_paths.add(block.path)
    return menu_paths


def _count_boilerplate_ancestors(
    blocks: list[Block], base_scores: Scores
) -> dict[TagPath, int]:
    """Count each path's ancestors with boilerplate-like names, excluding those that wrap the article itself.

    Pages are often wrapped in forms, or in containers named after their header or sidebar. The best path's ancestors
    are therefore exempt if it is marked as main content, outscores a notice, or has two of three weaker article signals.
    """
    title_wrappers = {path.furniture for path in base_scores if path.tag == "h1"}

    def candidate_score(path: TagPath) -> float:
        return (
            base_scores[path]
            * _path_weight(path, path.doubts)
            * (_WEIGHT_WITH_TITLE if path.furniture in title_wrappers else 1)
        )

    best_path = max(base_scores, key=candidate_score)
    counts = {path: path.doubts for path in base_scores}
    if not best_path.furniture:
        return counts
    wrapped_paths = best_path.furniture.downwards()
    fills_page = (
        sum(len(block.text) * ((block.path in wrapped_paths) - 0.9) for block in blocks)
        >= 0
    )
    n_signals = (
        (best_path.furniture in title_wrappers)
        + (best_path.section is not best_path.furniture)
        + fills_page
    )
    if not (
        best_path.in_main
        or _score_above_notice(base_scores[best_path])
        or n_signals >= 2
    ):
        return counts
    exempt_counts = {path: path.doubts for path in best_path.upwards()}
    for path in counts:
        visited = []
        for ancestor in path.upwards():
            if ancestor in exempt_counts:
                exempt_counts |= dict.fromkeys(visited, exempt_counts[ancestor])
                break
            visited.append(ancestor)
    return {path: counts[path] - exempt_counts[path] for path in counts}


def _find_title_and_body(
    blocks: list[Block], content_indices: list[int], scores: Scores
) -> tuple[int, int] | None:
    """Return the indices of the title and of the first high-scoring block after it, among ``content_indices``.

    Text in the title's container counts as the body regardless of length, unless that high-scoring block is a
    paragraph or outscores a notice.
    """
    title_idx = next(
        (i for i in content_indices if blocks[i].path.tag == "h1"), len(blocks)
    )
    after_title = [i for i in content_indices if i > title_idx]
    min_score = THRESHOLD * max(scores.values())
    if not after_title:
        return None
    container = blocks[title_idx].element.layout
    first_idx = after_title[0]
    body_idx = next(
        (i for i in after_title if scores[blocks[i].path] >= min_score), None
    )
    is_notice = body_idx is None or scores[
        blocks[body_idx].path
    ] <= _BOILERPLATE_NOTICE_SCORE * _path_weight(blocks[title_idx].path, 0)
    if (
        container.parent
        and first_idx < container.stop
        and is_notice
        and (body_idx is None or blocks[body_idx].path.tag != "p")
    ):
        body_idx = first_idx
    return None if body_idx is None else (title_idx, body_idx)


def _with_heading_scores(scores: Scores, paths: list[TagPath]) -> Scores:
    """Raise each heading's score to that of the text after it, since headings are too short to score well alone."""
    for next_path, path in pairwise(reversed(paths)):
        if path.tag in HEADING_TAGS and path.in_main == next_path.in_main:
            scores[path] = max(scores[path], scores[next_path])
    return scores
