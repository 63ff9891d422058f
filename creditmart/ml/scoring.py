"""Batch and streaming inference with stored tree models.

Each model is compiled to one column expression of nested conditions. Scoring is therefore a
projection: it needs no join, shuffle or Python worker, and works on both batch and streaming
DataFrames. Models are scored in batches, one projection each, so that a plan's generated code does
not grow with the size of the model bank.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.sql_text import double, quoted
from creditmart.functions.stats import sigmoid
from creditmart.functions.wide import exclude_from_whole_stage_codegen
from creditmart.ml.bank import Node, TreeModel
from creditmart.ml.scaler import standardise_sql
from creditmart.operators.cleaning import require_columns
from creditmart.operators.joins import union_tables

_NODES_PER_GROUP = 4000

# Trees with more root-to-leaf paths use array lookups, as their nested conditions would not compile.
_MAX_NESTED_PATHS = 128


def batch_models(models: Sequence[TreeModel]) -> list[list[TreeModel]]:
    """Split the models into batches small enough for one projection, preserving order."""
    batches, batch_size = [[]], 0
    for model in models:
        model_size = len(model.nodes) + len(model.inputs)
        if batch_size and batch_size + model_size > _NODES_PER_GROUP:
            batches, batch_size = [*batches, []], 0
        batches[-1].append(model)
        batch_size += model_size
    return batches


def _input_name(model_idx: int, feature: str) -> str:
    return f"_scaled_{model_idx}_{feature}"


def _with_scaled_inputs(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    for model in models:
        require_columns(df, model.features, f"the input of {model.name}")
    return df.selectExpr(
        "*",
        *[
            f"{standardise_sql(*model_input)} AS {quoted(_input_name(model_idx, model_input.feature))}"
            for model_idx, model in enumerate(models)
            for model_input in model.inputs
        ],
    )


def _nested_tree_sql(tree: dict[int, Node], node_id: int, model_idx: int) -> str:
    node = tree[node_id]
    if node.leaf_value is not None:
        return double(node.leaf_value)
    value = quoted(_input_name(model_idx, node.feature))
    threshold = double(node.threshold)
    low, high = (
        _nested_tree_sql(tree, child, model_idx)
        for child in (node.low_node, node.high_node)
    )
    # A comparison with null takes the else branch, which avoids an explicit null check.
    if node.missing_node == node.low_node:
        return f"if({value} >= {threshold}, {high}, {low})"
    split_sql = f"if({value} < {threshold}, {low}, {high})"
    if node.missing_node == node.high_node:
        return split_sql
    return f"if({value} IS NULL, {_nested_tree_sql(tree, node.missing_node, model_idx)}, {split_sql})"


def _tree_traversal_sql(model: TreeModel, tree_id: int, model_idx: int) -> str:
    """Build SQL that iteratively traverses an array-encoded tree whose leaves point to themselves."""
    tree = model.trees[tree_id]
    node_indices = {node_id: idx for idx, node_id in enumerate(tree)}

    def node_lookup_sql(values: Iterable) -> str:
        return f"array({', '.join(map(str, values))})[node]"

    def next_node_sql(field: str) -> str:
        return node_lookup_sql(
            node_indices.get(
                getattr(node, field) if node.leaf_value is None else node_id, 0
            )
            for node_id, node in tree.items()
        )

    feature_indices = {feature: idx for idx, feature in enumerate(model.features)}
    inputs = ", ".join(
        quoted(_input_name(model_idx, feature)) for feature in feature_indices
    )
    value = f"array({inputs})[{node_lookup_sql(feature_indices.get(node.feature, 0) for node in tree.values())}]"
    below_threshold = (
        f"{value} < {node_lookup_sql(double(node.threshold) for node in tree.values())}"
    )
    step_sql = (
        f"CASE {below_threshold} WHEN true THEN {next_node_sql('low_node')} "
        f"WHEN false THEN {next_node_sql('high_node')} ELSE {next_node_sql('missing_node')} END"
    )
    leaf_sql = node_lookup_sql(double(node.leaf_value) for node in tree.values())
    levels_sql = f"sequence(1, {model.shape(tree_id).depth})"
    return f"aggregate({levels_sql}, {node_indices[0]}, (node, step) -> {step_sql}, node -> {leaf_sql})"


def _leaf_value_exprs(model: TreeModel, model_idx: int) -> list[str]:
    """Build one SQL expression per tree that returns a row's leaf value."""
    return [
        (
            _nested_tree_sql(tree, 0, model_idx)
            if model.shape(tree_id).ways <= _MAX_NESTED_PATHS
            else _tree_traversal_sql(model, tree_id, model_idx)
        )
        for tree_id, tree in model.trees.items()
    ]


def _base_margin(model: TreeModel) -> Column:
    return exclude_from_whole_stage_codegen(F.lit(float(model.base_margin)))


def _pairwise_sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms pairwise to keep the expression shallow even with many trees."""
    mid = len(terms) // 2
    return (
        f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _margin(model: TreeModel, model_idx: int) -> Column:
    return _base_margin(model) + F.expr(
        _pairwise_sum_sql(_leaf_value_exprs(model, model_idx) or ["0D"])
    )


def margin_columns(models: Sequence[TreeModel]) -> list[str]:
    """Return the column names added by :func:`with_margins`, in model order."""
    return [f"margin_{model_idx}" for model_idx in range(len(models))]


def with_margins(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Add one column per model with each row's log-odds of default."""
    if not models:
        raise ValueError("there is no model to score with")
    margin_cols = margin_columns(models)
    margins = [
        _margin(model, idx).alias(margin_cols[idx]) for idx, model in enumerate(models)
    ]
    return _with_scaled_inputs(df, models).select(*map(quoted, df.columns), *margins)


def unpivot_margins(
    df: DataFrame, models: Sequence[TreeModel], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the :func:`with_margins` columns to one ``model_name``, ``margin`` row per model."""
    margin_structs = [
        F.struct(F.lit(model.name).alias("model_name"), F.col(name).alias("margin"))
        for model, name in zip(models, margin_columns(models))
    ]
    return df.select(*keep, F.inline(F.array(*margin_structs)))


def predict(
    df: DataFrame,
    models: Sequence[TreeModel],
    keep: Sequence[str] = ("customer_id", "snapshot_date"),
) -> DataFrame:
    """Return the probability of default for each row and model as ``model_predictions``."""
    batches = batch_models(models)
    margins_df = union_tables(
        [unpivot_margins(with_margins(df, batch), batch, keep) for batch in batches]
    )
    return margins_df.select(
        *keep, "model_name", sigmoid(F.col("margin")).alias("model_predictions")
    )


def has_model(models: Sequence[TreeModel]) -> Column:
    """Check whether any model was trained on or before a row's snapshot date."""
    min_train_date = min((model.train_date for model in models), default=None)
    return (F.col("snapshot_date") >= F.lit(min_train_date)).eqNullSafe(True)


def predict_with_latest_model(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Score each row with the latest model as of its snapshot date.

    Ties on training date are broken by model name, descending. Rows that predate the first model
    or have a null snapshot date are dropped.
    """
    sorted_models = sorted(models, key=lambda model: (model.train_date, model.name))
    newest_first = list({model.train_date: model for model in sorted_models}.values())[
        ::-1
    ]
    prediction_dfs = []
    for batch in batch_models(newest_first):
        prediction_dfs.append(
            _predict_with_first_eligible_model(df.filter(has_model(batch)), batch)
        )
        df = df.filter(~has_model(batch))
    return union_tables(prediction_dfs)


def _predict_with_first_eligible_model(
    df: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    model_name = F.when(F.lit(False), "")
    margin = F.when(F.lit(False), 0.0)
    for model_idx, model in enumerate(models):
        is_eligible = F.col("snapshot_date") >= model.train_date
        model_name = model_name.when(is_eligible, model.name)
        margin = margin.when(is_eligible, _margin(model, model_idx))
    return _with_scaled_inputs(df, models).select(
        "customer_id",
        "snapshot_date",
        model_name.alias("model_name"),
        sigmoid(margin).alias("model_predictions"),
    )


def margin_terms(
    df: DataFrame, models: Sequence[TreeModel], keep: Sequence[Column | str]
) -> DataFrame:
    """Select ``keep``, then each model's base margin and one leaf value column per tree."""
    terms = [
        term
        for model_idx, model in enumerate(models)
        for term in (
            _base_margin(model),
            *map(F.expr, _leaf_value_exprs(model, model_idx)),
        )
    ]
    term_cols = [term.alias(f"term_{term_idx}") for term_idx, term in enumerate(terms)]
    return _with_scaled_inputs(df, models).select(*keep, *term_cols)


def ablation_margins(
    df: DataFrame, model: TreeModel, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Compute each row's ``margin`` with one feature at a time replaced by its mean.

    ``muted`` names the ablated feature. It is null for an extra, unmodified baseline copy of the row.
    """
    exploded_df = _with_scaled_inputs(df, [model]).withColumn(
        "muted", F.explode(F.lit([None, *features]).cast("array<string>"))
    )
    ablated_cols = {
        _input_name(0, feature): F.when(F.col("muted") == feature, 0.0).otherwise(
            F.col(quoted(_input_name(0, feature)))
        )
        for feature in features
    }
    return exploded_df.withColumns(ablated_cols).select(
        *keep, "muted", _margin(model, 0).alias("margin")
    )
