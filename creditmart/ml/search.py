"""Cross-validated random hyperparameter search for boosted trees."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.ml.boosting import FIT_PARTITIONS, FittedTrees, TrainRows, TreeParams
from creditmart.ml.metrics import roc_auc
from creditmart.ml.splits import stratified_folds
from creditmart.operators.joins import union_tables
from creditmart.scratch import checkpoint
from creditmart.session import run_concurrently, create_small_df

SEARCH_SEED = 42
CV_METRICS = ("cv_hard_auc", "cv_auc")

# Hyperparameter values that candidates are sampled from.
SEARCH_SPACE = {
    "n_trees": (25, 50),
    "max_depth": (2, 3),
    "learning_rate": (0.01, 0.1),
    "row_share": (0.6, 0.8),
    "feature_share": (0.6, 0.8),
    "min_split_gain": (0.0, 0.1),
    "min_child_weight": (1.0, 3.0, 5.0),
}

_SPLIT_CONSTRAINTS = ("min_split_gain", "min_child_weight")

# Each concurrent fit caches its own copy of the training data, on the order of 100 bytes per row.
_CACHED_ROWS_PER_CORE = 1_500_000

_RESULT_SCHEMA = """
    candidate int, n_trees int, max_depth int, learning_rate double, row_share double,
    feature_share double, min_split_gain double, min_child_weight double, l1 double, l2 double,
    cv_hard_auc double, cv_auc double, is_best boolean
"""


class Trial(NamedTuple):
    """A candidate and its mean validation AUCs for binary predictions and for probabilities."""

    settings: TreeParams
    cv_hard_auc: float
    cv_auc: float


@dataclass(frozen=True)
class SearchResult:
    """All trials in sampling order, and the best candidate refitted on the full training set."""

    trials: tuple[Trial, ...]
    measure: str
    best: FittedTrees

    @property
    def best_score(self) -> float:
        """The best candidate's cross-validation score on the selection metric."""
        return max(getattr(trial, self.measure) for trial in self.trials)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per candidate, numbered from 1."""
        rows = [
            (
                candidate_id,
                *astuple(params),
                hard_auc,
                auc,
                params == self.best.settings,
            )
            for candidate_id, (params, hard_auc, auc) in enumerate(self.trials, start=1)
        ]
        return create_small_df(spark, rows, _RESULT_SCHEMA)


def sample_candidates(
    count: int, space: Mapping[str, Sequence] = SEARCH_SPACE, seed: int = SEARCH_SEED
) -> list[TreeParams]:
    """Sample hyperparameter combinations without replacement, deterministically for a given seed."""
    grid = list(itertools.product(*space.values()))
    if not 1 <= count <= len(grid):
        raise ValueError(
            f"the number of candidates must be from 1 to {len(grid)}, not {count}"
        )
    sampled = random.Random(seed).sample(grid, count)
    return [TreeParams(**dict(zip(space, values))) for values in sampled]


def _fold_sizes(df: DataFrame, folds: int) -> dict[int, int]:
    fold_stats = (
        df.groupBy("fold").agg(F.count("*"), F.min("label") < F.max("label")).collect()
    )
    sizes = {
        fold: size for fold, size, has_both_labels in fold_stats if has_both_labels
    }
    if len(sizes) < folds:
        raise ValueError(
            f"cross-validation needs at least {folds} train rows of each label"
        )
    return sizes


def _score_validation_fold(
    df: DataFrame, models: Mapping[TreeParams, FittedTrees]
) -> DataFrame:
    """Score a validation fold in one pass with every candidate trained on the other folds."""
    probability_cols = [
        f"probability_{candidate_idx}" for candidate_idx in range(len(models))
    ]
    for name, (params, model) in zip(probability_cols, models.items()):
        df = model.with_probability(df, name, params.n_trees)
    return df.select(
        "fold",
        "label",
        F.posexplode(F.array(*probability_cols)).alias("candidate", "score"),
    )


def _mean_aucs(scored_df: DataFrame) -> dict[tuple[int, str], float]:
    """Average the validation AUCs across folds, keyed by candidate and metric."""
    score = F.col("score")
    wide_df = scored_df.withColumns(
        {"cv_hard_auc": (score > 0.5).cast("double"), "cv_auc": score}
    )
    long_df = wide_df.unpivot(
        ["candidate", "fold", "label"], list(CV_METRICS), "measure", "score"
    )
    fold_aucs = defaultdict(list)
    # Safe to collect: only two rows per candidate and fold.
    for row in roc_auc(long_df, "score", ["candidate", "measure", "fold"]).collect():
        fold_aucs[row.candidate, row.measure].append(row.auc)
    return {key: statistics.fmean(aucs) for key, aucs in fold_aucs.items()}


def _group_candidates(
    candidates: Sequence[TreeParams], *ignored_params: str
) -> list[list[TreeParams]]:
    """Group candidates that differ only in ``ignored_params``."""
    groups = defaultdict(list)
    for params in candidates:
        groups[replace(params, **dict.fromkeys(ignored_params, 0))].append(params)
    return list(groups.values())


def _least_constrained_params(family: Sequence[TreeParams]) -> TreeParams:
    constraints = {
        name: min(getattr(params, name) for params in family)
        for name in _SPLIT_CONSTRAINTS
    }
    return replace(max(family, key=lambda params: params.n_trees), **constraints)


def _fit_candidate_group(
    train: TrainRows, family: Sequence[TreeParams]
) -> dict[TreeParams, FittedTrees]:
    """Fit candidates that differ only in tree count and split constraints.

    Constraints only exclude splits. If every split in the least constrained model satisfies a
    candidate's constraints, those splits are still optimal and the trees are identical, so the
    model is reused. The remaining candidates are fitted with their own constraints.
    """
    shared_model = train.fit(_least_constrained_params(family))
    if len(_group_candidates(family, "n_trees")) == 1:
        return dict.fromkeys(family, shared_model)
    models = dict.fromkeys(train.limits_met(shared_model, family), shared_model)
    for stricter_family in _group_candidates(
        [params for params in family if params not in models], "n_trees"
    ):
        models |= _fit_candidate_group(train, stricter_family)
    return models


def _choose_fit_parallelism(train: TrainRows, max_fits: int) -> int:
    """Choose the number of concurrent fits, up to ``max_fits``.

    Larger training sets get fewer concurrent fits, but enough to keep every core busy.
    """
    cores = train.rows.sparkSession.sparkContext.defaultParallelism
    min_fits = math.ceil(cores / train.partitions) + 1
    return min(max_fits, max(min_fits, cores * _CACHED_ROWS_PER_CORE // train.size))


def cross_validate(
    train: TrainRows, candidates: Sequence[TreeParams], folds: int, parallel_fits: int
) -> list[Trial]:
    """Fit every candidate once per held-out ``fold`` and evaluate them all together.

    Candidates that differ only in tree count share the largest ensemble, since the smaller ones
    are prefixes of it. Candidates whose split constraints yield the same trees also share a fit.
    MLlib's ``CrossValidator`` would repeat these fits and reports only one metric.
    """
    spark = train.rows.sparkSession
    fold = F.col("fold")
    fold_sizes = _fold_sizes(train.rows, folds)

    def build_train_set(validation_fold: int) -> TrainRows:
        # Checkpoint once for all candidates. This also truncates the lineage sent with every task.
        train_df = checkpoint(train.rows.filter(fold != validation_fold))
        return replace(
            train, rows=train_df, size=train.size - fold_sizes[validation_fold]
        )

    # Schedule the longest fits first to avoid stragglers.
    families = _group_candidates(candidates, "n_trees", *_SPLIT_CONSTRAINTS)
    families.sort(
        key=lambda family: -max(params.n_trees * params.max_depth for params in family)
    )
    runs = list(itertools.product(families, range(folds)))
    train_sets = run_concurrently(
        spark, [partial(build_train_set, i) for i in range(folds)]
    )
    results = run_concurrently(
        spark,
        [partial(_fit_candidate_group, train_sets[i], family) for family, i in runs],
        _choose_fit_parallelism(train_sets[0], parallel_fits),
    )
    models = {
        (params, i): model
        for (_, i), result in zip(runs, results)
        for params, model in result.items()
    }
    scored_dfs = [
        _score_validation_fold(
            train.rows.filter(fold == i),
            {params: models[params, i] for params in candidates},
        )
        for i in range(folds)
    ]
    mean_aucs = _mean_aucs(union_tables(scored_dfs))
    return [
        Trial(params, *[mean_aucs[candidate_idx, metric] for metric in CV_METRICS])
        for candidate_idx, params in enumerate(candidates)
    ]


def random_search(
    train: DataFrame,
    features: Sequence[str],
    candidates: int = 100,
    metric: str = "cv_hard_auc",
    folds: int = 3,
    space: Mapping[str, Sequence] = SEARCH_SPACE,
    partitions: int = FIT_PARTITIONS,
    parallel_fits: int = 12,
) -> SearchResult:
    """Cross-validate sampled hyperparameters on the same stratified folds and refit the best.

    The best candidate is selected by ``metric``, with ties going to the first sampled.
    'cv_hard_auc' evaluates binary predictions, so it cannot distinguish models whose probabilities
    all stay below 0.5; 'cv_auc' evaluates the ranking.
    """
    if metric not in CV_METRICS:
        raise ValueError(
            f"the measure must be one of {', '.join(CV_METRICS)}, not {metric!r}"
        )
    sampled_params = sample_candidates(candidates, space)
    train_set = TrainRows.prepare(
        stratified_folds(train, folds), features, partitions, ["fold"]
    )
    trials = cross_validate(train_set, sampled_params, folds, parallel_fits)
    best_trial = max(trials, key=lambda trial: getattr(trial, metric))
    return SearchResult(tuple(trials), metric, train_set.fit(best_trial.settings))
