"""Exact Shapley values of a tree model's log-odds, using the feature means as the baseline.

Shapley values are additive over leaves. A hybrid of a row and the baseline reaches a leaf when it
uses the row's values for the ``p`` features whose path conditions only the row satisfies, and the
baseline's for the ``q`` that only the baseline satisfies. This game has a closed form (Lundberg et
al., 2020): the ``p`` features share ``1 / C(p + q, p)`` of the leaf value, and the ``q`` features
share the negative of that amount. Each batch therefore needs only a few vectorised operations per
leaf, without enumerating feature subsets.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions.sql_text import quoted
from creditmart.ml.bank import Node, TreeModel
from creditmart.ml.scaler import standardise_sql
from creditmart.operators.cleaning import require_columns
from creditmart.schemas import DOUBLE, TEXT, build_schema

# Tolerances for treating an effect as rounding noise and as tied with the maximum, respectively.
_NOISE, _TIE = 1e-12, 1e-9


def explain(
    df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    keep: Sequence[str] = ("customer_id", "snapshot_date"),
) -> DataFrame:
    """Decompose each ``margin`` into ``baseline_margin`` and one ``<feature>_effect`` per feature.

    ``features`` must include all model features. ``top_reason`` is the feature that increases risk
    the most, with ties going to the first listed, or null if no feature increases it.
    """
    require_columns(df, model.features, f"the input of {model.name}")
    if missing_features := set(model.features) - set(features):
        raise ValueError(
            f"{model.name} also uses {', '.join(sorted(missing_features))}"
        )
    scaled = [
        f"{standardise_sql(*entry)} AS {quoted(entry.feature)}"
        for entry in model.inputs
    ]
    inputs = df.select(
        *keep, F.lit(model.name).alias("model_name"), *map(F.expr, scaled)
    )
    id_cols = [*keep, "model_name"]
    names = pa.array(features)
    numeric_cols = [
        "baseline_margin",
        "margin",
        *[f"{name}_effect" for name in features],
    ]
    schema = build_schema(
        inputs.select(id_cols).schema,
        **dict.fromkeys(numeric_cols, DOUBLE),
        top_reason=TEXT,
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in model.features
            }
            margins, effects = shapley_values(model, values, features, len(batch))
            effects[np.abs(effects) < _NOISE] = 0
            is_top = (effects > 0) & (effects >= effects.max(axis=0) - _TIE)
            top_reason = names.take(
                pa.array(is_top.argmax(axis=0), mask=~is_top.any(axis=0))
            )
            columns = [*batch.select(id_cols).columns, *margins, *effects, top_reason]
            yield pa.record_batch(columns, schema.names)

    return inputs.mapInArrow(explain_batches, schema)


def shapley_values(
    model: TreeModel,
    values: dict[str, np.ndarray],
    features: Sequence[str],
    n_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the baseline and row margins, and per-feature Shapley values, for scaled rows."""
    margins = np.full((2, n_rows), model.base_margin)
    effects = np.zeros((len(features), n_rows))
    counts = range(len(features) + 1)
    weights = np.array(
        [[1 / math.comb(p + q, p) / max(p, 1) for q in counts] for p in counts]
    )
    # Prepend the baseline as an extra row so that it is evaluated in the same traversal.
    with_baseline = {name: np.append(0.0, column) for name, column in values.items()}
    for tree in model.trees.values():
        for leaf_value, path_masks in _iter_leaves(tree, with_baseline):
            masks = np.array([*path_masks.values()], bool).reshape(-1, n_rows + 1)
            baseline_mask = masks[:, :1]
            row_mask = masks[:, 1:]
            margins[0] += leaf_value * baseline_mask.all()
            margins[1] += leaf_value * row_mask.all(axis=0)
            row_only = row_mask & ~baseline_mask
            baseline_only = ~row_mask & baseline_mask
            p, q = row_only.sum(axis=0), baseline_only.sum(axis=0)
            reachable_value = leaf_value * (row_mask | baseline_mask).all(axis=0)
            gain = reachable_value * weights[p, q]
            loss = reachable_value * weights[q, p]
            for name, is_row_only, is_baseline_only in zip(
                path_masks, row_only, baseline_only
            ):
                effects[features.index(name)] += (
                    is_row_only * gain - is_baseline_only * loss
                )
    return margins, effects


def _iter_leaves(
    tree: dict[int, Node], values: dict[str, np.ndarray]
) -> Iterator[tuple[float, dict[str, np.ndarray]]]:
    """Yield each reachable leaf's value and per-feature masks of the rows satisfying its path."""
    stack = [(tree[0], {})]
    while stack:
        node, path_masks = stack.pop()
        if node.leaf_value is not None:
            yield node.leaf_value, path_masks
            continue
        value = values[node.feature]
        next_nodes = np.where(value < node.threshold, node.low_node, node.high_node)
        next_nodes[np.isnan(value)] = node.missing_node
        for child in dict.fromkeys([node.low_node, node.high_node, node.missing_node]):
            mask = (next_nodes == child) & path_masks.get(node.feature, True)
            if mask.any():
                stack.append((tree[child], path_masks | {node.feature: mask}))
