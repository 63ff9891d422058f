"""Features, markup hints and graph edges for classifying HTML blocks as content or boilerplate."""

import math
from dataclasses import dataclass
from itertools import pairwise

from creditmart.llm.html_blocks import HEADINGS, Block, Element, MarkupHint, parse_page

# Block features and their prior weights before fitting, in log-odds of the block being content.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "log_length": 0.4,
    "link_share": -6.0,
    "ends_a_sentence": 0.7,
    "is_paragraph": 0.8,
    "is_heading": 0.8,
    "is_title": 2.0,
    "sounds_like_a_notice": -2.0,
    "prose_around": 3.5,
}

# Log-odds per markup hint. Boilerplate hints outweigh block features; content hints fall just short.
_MARKUP_LOG_ODDS = {
    MarkupHint.BOILERPLATE: -12.0,
    MarkupHint.CONTENT_BY_TAG: 3.0,
    MarkupHint.CONTENT_BY_NAME: 1.5,
}
_OUTSIDE_CONTENT_LOG_ODDS = -2.5
_CONTENT_HINTS = (MarkupHint.CONTENT_BY_NAME, MarkupHint.CONTENT_BY_TAG)
# Minimum share of the page's prose for an element's content hint to apply. This excludes teasers.
_MIN_CONTENT_SHARE = 0.3

# Edge weights: the penalty, in log-odds, for assigning different labels to two blocks.
_NEIGHBOUR_TIE = 0.2
_CLOSE_IN_TREE_TIE = 1.0
_SIBLING_TIE = 0.8
_TREE_STEPS = 6

_NOTICE_CHARS = 250
_NOTICE_CUES = (
    "©",
    "all rights reserved",
    "advertisement",
    "cookies",
    "newsletter",
    "sponsored",
)
_SENTENCE_ENDS = tuple('.!?:"”»。！？')


@dataclass(frozen=True)
class PageEvidence:
    """A page's block features (``shape``), ``markup`` log-odds and weighted edges (``ties``)."""

    blocks: list[Block]
    shape: list[tuple[float, ...]]
    markup: list[float]
    marks: list[MarkupHint]
    ties: list[tuple[int, int, float]]

    @classmethod
    def of(cls, html: str) -> "PageEvidence":
        """Parse an HTML page and extract its block features, markup hints and edges."""
        elements, blocks = parse_page(html)
        is_boilerplate = _propagate_boilerplate(elements, blocks)
        prose_lengths = [
            0 if is_boilerplate[block.home.number] else _non_link_length(block)
            for block in blocks
        ]
        content_hints = _propagate_content_hints(elements, blocks, prose_lengths)
        hints = [
            (
                MarkupHint.BOILERPLATE
                if is_boilerplate[block.home.number]
                else content_hints[block.home.number]
            )
            for block in blocks
        ]
        default_log_odds = (
            _OUTSIDE_CONTENT_LOG_ODDS
            if content_hints.count(MarkupHint.NONE) < len(content_hints)
            else 0.0
        )
        markup_log_odds = [
            _MARKUP_LOG_ODDS.get(hint, default_log_odds) for hint in hints
        ]
        features = list(
            map(_block_features, blocks, _nearby_prose_shares(blocks, prose_lengths))
        )
        return cls(blocks, features, markup_log_odds, hints, _build_edges(blocks))


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _subtree_totals(
    elements: list[Element], blocks: list[Block], values: list[float]
) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    totals = [0.0] * len(elements)
    for block, value in zip(blocks, values):
        totals[block.home.number] += value
    for element in elements[:0:-1]:
        totals[element.parent.number] += totals[element.number]
    return totals


def _propagate_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Propagate boilerplate hints to descendant elements.

    An element containing an ``h1`` and much of the prose is a page wrapper, such as a page-wide
    form or a ``div`` with class ``has-sidebar``. Its hint is ignored unless it is a header.
    """
    prose_totals = _subtree_totals(
        elements, blocks, list(map(_non_link_length, blocks))
    )
    title_counts = _subtree_totals(
        elements, blocks, [block.box.tag == "h1" for block in blocks]
    )
    is_boilerplate = [False]
    for element in elements[1:]:
        is_wrapper = (
            title_counts[element.number]
            and prose_totals[element.number] > _MIN_CONTENT_SHARE * prose_totals[0]
        )
        is_flagged = element.mark is MarkupHint.HEADER or (
            element.mark is MarkupHint.BOILERPLATE and not is_wrapper
        )
        is_boilerplate.append(is_flagged or is_boilerplate[element.parent.number])
    return is_boilerplate


def _propagate_content_hints(
    elements: list[Element], blocks: list[Block], prose_lengths: list[float]
) -> list[MarkupHint]:
    """Propagate content hints down from elements with enough prose, preferring tag to name hints.

    The element containing the title and article body counts as content. Its ancestors also contain
    unrelated blocks, so their hints move to that element unless they are ``article`` elements.
    """
    prose_totals = _subtree_totals(elements, blocks, prose_lengths)
    min_prose_length = _MIN_CONTENT_SHARE * prose_totals[0]
    direct_hints = {
        element: element.mark
        for element in elements
        if element.mark in _CONTENT_HINTS
        and prose_totals[element.number] >= min_prose_length
    }
    if article := _find_article_element(blocks, prose_lengths, prose_totals):
        candidate_hints = [direct_hints.get(article, MarkupHint.CONTENT_BY_NAME)]
        ancestor = article
        while ancestor := ancestor.parent:
            if ancestor.tag != "article" and ancestor in direct_hints:
                candidate_hints.append(direct_hints.pop(ancestor))
        direct_hints[article] = max(candidate_hints)
    hints = [MarkupHint.NONE]
    for element in elements[1:]:
        hints.append(
            max(
                hints[element.parent.number], direct_hints.get(element, MarkupHint.NONE)
            )
        )
    return hints


def _find_article_element(
    blocks: list[Block], prose_lengths: list[float], prose_totals: list[float]
) -> Element | None:
    """Find the deepest parent or grandparent of an ``h1`` that holds enough of the other prose."""
    candidates = []
    for block, length in zip(blocks, prose_lengths):
        if length and block.box.tag == "h1":
            for ancestor in filter(None, [block.box.parent, block.box.parent.parent]):
                if prose_totals[ancestor.number] - length >= _MIN_CONTENT_SHARE * (
                    prose_totals[0] - length
                ):
                    candidates.append(ancestor)
    article = max(candidates, key=lambda element: element.depth, default=None)
    # An element spanning the whole page does not separate content from boilerplate.
    return (
        article
        if article
        and not all(_contains(article, blocks[index].home) for index in (0, -1))
        else None
    )


def _contains(outer: Element, inner: Element) -> bool:
    while inner.depth > outer.depth:
        inner = inner.parent
    return inner is outer


def _nearby_prose_shares(
    blocks: list[Block], prose_lengths: list[float]
) -> list[float]:
    """Return each block's highest prose share directly under an ancestor, discounted by distance."""
    length_by_parent: dict[Element | None, float] = {}
    for block, length in zip(blocks, prose_lengths):
        length_by_parent[block.box.parent] = (
            length_by_parent.get(block.box.parent, 0) + length
        )
    total, shares = sum(prose_lengths) or 1, []
    for block in blocks:
        ancestor, max_length = block.box, 0.0
        for discount in (1.0, 0.7, 0.5, 0.4):
            ancestor = ancestor and ancestor.parent
            max_length = max(max_length, discount * length_by_parent.get(ancestor, 0))
        shares.append(max_length / total)
    return shares


def _block_features(block: Block, prose_around: float) -> tuple[float, ...]:
    """Return the block's feature vector in ``PRIOR_WEIGHTS`` order."""
    return (
        1.0,
        math.log(len(block.text)),
        block.link_share,
        block.text.endswith(_SENTENCE_ENDS),
        block.box.tag == "p",
        block.box.tag in HEADINGS,
        block.box.tag == "h1",
        len(block.text) < _NOTICE_CHARS
        and any(cue in block.text.lower() for cue in _NOTICE_CUES),
        prose_around,
    )


def _build_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Connect each block to the next, weighted by DOM proximity, and its next same-tag sibling."""
    edges = [
        (
            index,
            index + 1,
            _NEIGHBOUR_TIE + _CLOSE_IN_TREE_TIE * _tree_proximity(left.box, right.box),
        )
        for index, (left, right) in enumerate(pairwise(blocks))
    ]
    last_index = {}
    for index, block in enumerate(blocks):
        sibling_key = block.box.parent, block.box.tag
        if sibling_key in last_index:
            edges.append((last_index[sibling_key], index, _SIBLING_TIE))
        last_index[sibling_key] = index
    return edges


def _tree_proximity(left: Element, right: Element) -> float:
    """Return 1 for siblings, halved for each additional step, or 0 beyond ``_TREE_STEPS``."""
    for distance in range(_TREE_STEPS + 1):
        if left is right:
            return min(2.0 ** (2 - distance), 1.0)
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return 0.0
