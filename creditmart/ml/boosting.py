"""Train gradient-boosted trees with MLlib and convert them to the model bank format."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.sql_text import double, number
from creditmart.functions.stats import sigmoid
from creditmart.ml.bank import ModelInput, Node, TreeModel
from creditmart.ml.scaler import Scaler
from creditmart.ml.scoring import margin_columns, with_margins
from creditmart.ml.splits import SHUFFLE_INDEX_COL, SEED, shuffle
from creditmart.scratch import checkpoint, new_scratch_path

_FEATURE_VECTOR_COL = "_inputs"

# MLlib samples rows per partition, so the partition count affects the model just as the seed does.
# Use about one partition per two million training rows.
FIT_PARTITIONS = 4

# The log loss Hessian is at most 1/4 per row, which relates row counts to Hessian sums.
_ROWS_PER_UNIT_HESSIAN = 4


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for gradient-boosted trees.

    ``row_share`` is the row sampling rate per tree and ``feature_share`` the feature sampling rate
    per split. A split must reduce the total log loss by about ``min_split_gain`` and leave each
    child enough rows for a Hessian sum of ``min_child_weight``. MLlib does not regularise leaf
    values, so ``l1`` and ``l2`` must stay unset.
    """

    n_trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_split_gain: float = 0.0
    min_child_weight: float = 1.0
    l1: float | None = None
    l2: float | None = None

    def __post_init__(self) -> None:
        if self.l1 is not None or self.l2 is not None:
            raise ValueError(
                "MLlib's boosted trees support neither an l1 nor an l2 penalty"
            )


DEFAULT_TREE_PARAMS = TreeParams()


def with_feature_vector(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add a vector of standardised features. Missing values are mean-imputed, so they scale to 0.

    Imputing before scaling keeps the vector's expressions distinct from those that scoring aliases
    later. Each matching expression would double the cost of Spark's constraint propagation.
    """
    exprs = []
    for feature, _, mean, scale in scaler.scales:
        centre = double(mean or 0.0)
        exprs.append(
            f"(coalesce({number(feature)}, {centre}) - {centre}) / {double(scale)}"
        )
    return df.withColumn(
        _FEATURE_VECTOR_COL, array_to_vector(F.expr(f"array({', '.join(exprs)})"))
    )


def _with_probability(
    df: DataFrame, model: GBTClassificationModel, output_col: str
) -> DataFrame:
    param_map = {
        model.probabilityCol: "_probabilities",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored = model.transform(df, param_map)
    return scored.withColumn(output_col, vector_to_array("_probabilities")[1]).drop(
        "_probabilities"
    )


def _collect_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[Row]:
    model_path = new_scratch_path(spark, "trees")
    model.write().session(spark).save(model_path)
    return (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    )


@dataclass(frozen=True)
class FittedTrees:
    """A fitted MLlib model and the scaler fitted on its training data."""

    scaler: Scaler
    settings: TreeParams
    partitions: int
    trees: GBTClassificationModel

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's probability of default."""
        features_df = with_feature_vector(df, self.scaler)
        return _with_probability(features_df, self.trees, output_col).drop(
            _FEATURE_VECTOR_COL
        )

    def to_model(self, spark: SparkSession, name: str, train_date: date) -> TreeModel:
        """Convert the trees to the model bank format, preserving the predicted probabilities."""
        weights = self.trees.treeWeights
        node_rows = _collect_tree_nodes(spark, self.trees)
        nodes = [
            self._node(tree_no, node, weights[tree_no]) for tree_no, node in node_rows
        ]
        inputs = [
            ModelInput(s.feature, s.mean or 0.0, s.scale) for s in self.scaler.scales
        ]
        return TreeModel(name, train_date, 0.0, tuple(inputs), tuple(sorted(nodes)))

    def with_probability(
        self, df: DataFrame, output_col: str, n_trees: int
    ) -> DataFrame:
        """Add the probability from the first ``n_trees`` trees. Requires the feature vector."""
        if n_trees == self.settings.n_trees:
            return _with_probability(df, self.trees, output_col)
        model = self.to_model(df.sparkSession, output_col, date.min)
        truncated_model = replace(
            model,
            inputs=tuple(ModelInput(feature, 0.0, 1.0) for feature in model.features),
            nodes=tuple(node for node in model.nodes if node.tree_no < n_trees),
        )
        vector = vector_to_array(_FEATURE_VECTOR_COL)
        scaled_cols = {feature: vector[i] for i, feature in enumerate(model.features)}
        (margin_col,) = margin_columns([truncated_model])
        margins = with_margins(df.withColumns(scaled_cols), [truncated_model])
        return margins.select(*df.columns, sigmoid(F.col(margin_col)).alias(output_col))

    def _node(self, tree_no: int, node_data: Row, weight: float) -> Node:
        low = node_data.leftChild
        high = node_data.rightChild
        if low < 0:
            # MLlib's tree outputs sum to half the log-odds.
            return Node(
                tree_no, node_data.id, leaf_value=2 * weight * node_data.prediction
            )
        (cutoff,) = node_data.split.leftCategoriesOrThreshold
        # MLlib splits on value <= cutoff, whereas the model bank splits on value < threshold.
        threshold = math.nextafter(cutoff, math.inf)
        feature = self.scaler.features[node_data.split.featureIndex]
        return Node(
            tree_no,
            node_data.id,
            feature,
            threshold,
            low,
            high,
            low if cutoff >= 0 else high,
        )


@dataclass(frozen=True)
class TrainRows:
    """Training data that is scaled and partitioned once for reuse across fits."""

    scaler: Scaler
    rows: DataFrame
    size: int
    partitions: int

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        partitions: int,
        keep: Sequence[str] = (),
    ) -> "TrainRows":
        """Fit the scaler, then repartition and sort the rows by their shuffle index.

        MLlib samples rows by position. This layout is independent of the input partitioning and
        the cluster, so the same data, seed and partition count always produce the same model.
        """
        if partitions < 1:
            raise ValueError("a fit needs at least one partition")
        if SHUFFLE_INDEX_COL not in train_df.columns:
            train_df = shuffle(train_df)
        n_rows, n_defaults = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < n_defaults < n_rows:
            raise ValueError(
                f"training needs both labels, but {n_defaults} of {n_rows} rows have 1"
            )
        scaler = Scaler.fit(train_df, features)
        sorted_df = train_df.repartition(
            partitions, SHUFFLE_INDEX_COL
        ).sortWithinPartitions(SHUFFLE_INDEX_COL)
        df = with_feature_vector(sorted_df, scaler).select(
            "label", _FEATURE_VECTOR_COL, *keep
        )
        return cls(scaler, checkpoint(df), n_rows, partitions)

    def fit(
        self, params: TreeParams = DEFAULT_TREE_PARAMS, seed: int = SEED
    ) -> FittedTrees:
        """Fit a binary gradient-boosted tree classifier with log loss."""
        min_gain, min_rows = self._split_limits(params)
        estimator = GBTClassifier(
            featuresCol=_FEATURE_VECTOR_COL,
            maxIter=params.n_trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_share,
            featureSubsetStrategy=str(float(params.feature_share)),
            minInfoGain=min_gain,
            minInstancesPerNode=min_rows,
            seed=seed,
        )
        return FittedTrees(
            self.scaler, params, self.partitions, estimator.fit(self.rows)
        )

    def limits_met(
        self, fitted: FittedTrees, candidates: Sequence[TreeParams]
    ) -> list[TreeParams]:
        """Return the candidates whose split constraints the first ``n_trees`` fitted trees meet."""
        node_rows = _collect_tree_nodes(self.rows.sparkSession, fitted.trees)

        def allows_all_splits(params: TreeParams) -> bool:
            min_gain, min_rows = self._split_limits(params)
            return all(
                node.rawCount >= min_rows
                and (node.leftChild < 0 or node.gain >= min_gain)
                for tree_no, node in node_rows
                if tree_no < params.n_trees
            )

        return list(filter(allows_all_splits, candidates))

    def _split_limits(self, params: TreeParams) -> tuple[float, int]:
        """Return the minimum split gain per row and the minimum row count per child node."""
        n_sampled = self.size * params.row_share
        return (
            _ROWS_PER_UNIT_HESSIAN * params.min_split_gain / n_sampled,
            max(1, math.ceil(_ROWS_PER_UNIT_HESSIAN * params.min_child_weight)),
        )


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    params: TreeParams = DEFAULT_TREE_PARAMS,
    partitions: int = FIT_PARTITIONS,
    seed: int = SEED,
) -> FittedTrees:
    """Fit a scaler and boosted trees on ``train_df``, which must contain both classes."""
    return TrainRows.prepare(train_df, features, partitions).fit(params, seed)
