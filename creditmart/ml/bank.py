"""Tree model format for the model bank, which stores one model and its scaler per row."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditmart.schemas import MODEL_BANK
from creditmart.session import create_small_df

_MODELS_PER_READ = 64


class ModelInput(NamedTuple):
    """A model feature and the statistics used to standardise it."""

    feature: str
    mean: float
    std: float


class Node(NamedTuple):
    """A tree node: a leaf if ``leaf_value`` is set, otherwise a split on a standardised feature.

    A split routes missing values to ``missing_node``, values below the threshold to ``low_node``,
    and all other values to ``high_node``.
    """

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    low_node: int | None = None
    high_node: int | None = None
    missing_node: int | None = None
    leaf_value: float | None = None


class TreeShape(NamedTuple):
    """A tree's maximum depth, measured in splits, and its number of root-to-leaf paths."""

    depth: int
    ways: int


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


@dataclass(frozen=True)
class TreeModel:
    """A boosted tree ensemble whose leaf values and ``base_margin`` sum to the log-odds of default.

    The model is validated on construction and raises ``ValueError`` if malformed.
    """

    name: str
    train_date: date
    base_margin: float
    inputs: tuple[ModelInput, ...]
    nodes: tuple[Node, ...]

    def __post_init__(self) -> None:
        self._require(
            bool(self.name) and self.train_date is not None,
            "it needs a name and a date",
        )
        self._require(_is_finite(self.base_margin), "its base margin is not a number")
        self._require(
            len(set(self.features)) == len(self.inputs), "a feature is scaled twice"
        )
        for feature, mean, std in self.inputs:
            is_valid = (
                bool(feature) and _is_finite(mean) and _is_finite(std) and std > 0
            )
            self._require(is_valid, f"{feature} cannot be scaled")
        node_ids = {node[:2] for node in self.nodes if None not in node[:2]}
        self._require(
            len(node_ids) == len(self.nodes), "its nodes are not numbered uniquely"
        )
        for tree_no in self.trees:
            self.shape(tree_no)

    @property
    def features(self) -> list[str]:
        """The names of the required feature columns."""
        return [entry.feature for entry in self.inputs]

    @cached_property
    def trees(self) -> dict[int, dict[int, Node]]:
        """The nodes indexed by tree number (ascending), then node number. Node 0 is the root."""
        trees: dict[int, dict[int, Node]] = {}
        for node in sorted(self.nodes, key=lambda node: node.tree_no):
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return trees

    def split_count(self, feature: str) -> int:
        """Count the splits on a feature."""
        return sum(
            node.feature == feature and node.leaf_value is None for node in self.nodes
        )

    @classmethod
    def from_row(cls, row: Row) -> "TreeModel":
        """Deserialise a model from a model bank row."""
        if None in (row.scaler, row.nodes) or None in (*row.scaler, *row.nodes):
            raise ValueError(
                f"model {row.model_name} is malformed: scaler or nodes are missing"
            )
        inputs = tuple(ModelInput(**entry.asDict()) for entry in row.scaler)
        nodes = tuple(Node(**node.asDict()) for node in row.nodes)
        return cls(row.model_name, row.train_date, row.base_margin, inputs, nodes)

    def to_row(self) -> tuple:
        """Serialise the model to a tuple in model bank column order."""
        scaler, nodes = (
            [item._asdict() for item in items] for items in (self.inputs, self.nodes)
        )
        return self.name, self.train_date, self.base_margin, scaler, nodes

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with the model bank schema."""
        return create_small_df(spark, [self.to_row()], MODEL_BANK)

    def shape(self, tree_no: int) -> TreeShape:
        """Compute a tree's depth and path count, visiting each node once and rejecting cycles."""
        shapes: dict[int, TreeShape] = {}
        visited, stack = {0}, [0]
        while stack:
            children = self._children(tree_no, stack[-1])
            if pending := [child for child in children if child not in shapes]:
                self._require(pending[0] not in visited, f"tree {tree_no} loops")
                visited.add(pending[0])
                stack.append(pending[0])
            else:
                depth = max((shapes[child].depth + 1 for child in children), default=0)
                shapes[stack.pop()] = TreeShape(
                    depth, sum(shapes[c].ways for c in children) or 1
                )
        return shapes[0]

    def _children(self, tree_no: int, node_no: int | None) -> set[int | None]:
        node = self.trees[tree_no].get(node_no)
        location = f"node {node_no} of tree {tree_no}"
        self._require(node is not None, f"{location} does not exist")
        if node.leaf_value is not None:
            self._require(
                _is_finite(node.leaf_value), f"{location} has no usable value"
            )
            return set()
        self._require(
            node.feature in self.features, f"{location} splits on an unknown feature"
        )
        has_threshold = node.threshold is not None and not math.isnan(node.threshold)
        self._require(has_threshold, f"{location} has no threshold")
        return {node.low_node, node.high_node, node.missing_node}

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise ValueError(f"model {self.name} is malformed: {message}")


def load_models(bank: DataFrame, names: Sequence[str] | None = None) -> list[TreeModel]:
    """Load the named models (all by default), sorted by training date and name."""
    if names is None:
        names = [name for (name,) in bank.select("model_name").collect()]
    models = []
    for batch in itertools.batched(dict.fromkeys(names), _MODELS_PER_READ):
        rows = bank.filter(F.col("model_name").isin(*batch)).collect()
        found_names = [row.model_name for row in rows]
        for name in batch:
            if found_names.count(name) != 1:
                raise LookupError(
                    f"the bank holds {found_names.count(name)} models named {name!r}"
                )
        models += map(TreeModel.from_row, rows)
    return sorted(models, key=lambda model: (model.train_date, model.name))


def load_model(bank: DataFrame, name: str) -> TreeModel:
    """Load one model by name, raising an error if it is missing, duplicated or malformed."""
    return load_models(bank, [name])[0]
