"""Main text extraction (boilerplate removal) for web pages, using minimum-cut labelling.

Each block of a page is a graph node. Its source and sink capacities are the classifier's costs for
labelling it boilerplate and content, respectively. Edges connect blocks that are consecutive or
close in the DOM tree. The minimum cut is the lowest-cost labelling of the whole page, so a short
line between two paragraphs is kept, while a long line surrounded by menus is dropped.

Pages are independent, so extraction is a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import Batches
from creditmart.llm.block_evidence import PRIOR_WEIGHTS, PageEvidence
from creditmart.llm.flat_trees import sigmoid
from creditmart.llm.frames import text_or_empty
from creditmart.llm.html_blocks import MarkupHint
from creditmart.llm.min_cut import source_side

DEFAULT_WEIGHTS = tuple(PRIOR_WEIGHTS.values())

# Per-example L2 regularization towards the prior weights, since markup provides only weak labels.
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 25
_MAX_FEATURE_LOG_ODDS = 4.0
_CAPACITY_UNITS = 100


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit logistic regression weights on block features, using markup hints as labels.

    Weights learned from pages that mark up their articles and menus also apply to pages that do
    not. Training uses a hash-based sample of up to ``max_blocks`` blocks from up to ``max_pages``
    pages. Returns ``DEFAULT_WEIGHTS`` if no sampled block has a markup hint.
    """

    def extract_examples(batches: Batches) -> Batches:
        for batch in batches:
            for page in map(PageEvidence.of, _decode_html(batch["html"])):
                examples = [
                    [
                        *map(float, block_features),
                        float(hint is not MarkupHint.BOILERPLATE),
                    ]
                    for block_features, hint in zip(page.shape, page.marks)
                    if hint is not MarkupHint.NONE
                ]
                yield pa.record_batch(
                    {"example": pa.array(examples, pa.list_(pa.float64()))}
                )

    hashed_pages = pages.select("html", F.xxhash64("html").alias("draw")).dropna()
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    sample = (
        hashed_pages.join(F.broadcast(sampled_hashes), "draw").select("html").distinct()
    )
    blocks = sample.mapInArrow(extract_examples, "example array<double>")
    examples = blocks.orderBy(F.xxhash64("example")).take(max_blocks)
    if not examples:
        return DEFAULT_WEIGHTS

    features, labels = np.hsplit(np.array([row.example for row in examples]), [-1])
    # Use an upper bound instead of the exact Hessian so that Newton steps cannot diverge.
    hessian_bound = features.T @ features / (
        4 * len(labels)
    ) + _PRIOR_STRENGTH * np.eye(len(DEFAULT_WEIGHTS))
    weights = np.array(DEFAULT_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        gradient = (
            features.T @ (labels.ravel() - sigmoid(features @ weights)) / len(labels)
        )
        weights += np.linalg.solve(
            hessian_bound, gradient - _PRIOR_STRENGTH * (weights - DEFAULT_WEIGHTS)
        )
    return tuple(weights.tolist())


def main_text(html: str, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> str:
    """Return a page's content blocks in document order, one per line."""
    page = PageEvidence.of(html)
    feature_log_odds = np.array(page.shape, float).reshape(-1, len(weights)) @ weights
    # The log-odds of content equal the boilerplate label's cost minus the content label's cost.
    log_odds = (
        feature_log_odds.clip(-_MAX_FEATURE_LOG_ODDS, _MAX_FEATURE_LOG_ODDS)
        + page.markup
    )
    net_capacity = (log_odds * _CAPACITY_UNITS).astype(int).tolist()
    edges = [(u, v, int(cut_cost * _CAPACITY_UNITS)) for u, v, cut_cost in page.ties]
    content_mask = source_side(net_capacity, edges)
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def extract_main_text(
    pages: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Replace the ``html`` column with the full page's main ``text``, overwriting any ``text``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Null, empty and all-boilerplate pages give an empty string.
    Other columns, nulls and duplicate rows are preserved.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in _decode_html(html)], pa.string()
        )

    return pages.withColumn("text", extract(text_or_empty("html"))).drop("html")


def _decode_html(html: pa.Array) -> list[str]:
    return [
        page.decode(errors="replace")
        for page in html.cast(pa.large_binary()).to_pylist()
    ]
