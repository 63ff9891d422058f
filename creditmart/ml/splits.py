"""Build the modelling table: join labels to features and assign periods, splits and folds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.dates import add_months
from creditmart.functions.stats import row_hash
from creditmart.operators.cleaning import (
    filter_date_range,
    feature_columns,
    select_features,
)
from creditmart.operators.joins import WEIGHT, bloom_semi_join, salted_join
from creditmart.operators.ordering import with_row_index
from creditmart.schemas import SPLITS
from creditmart.scratch import checkpoint

SEED = 88
TRAIN_FRACTION = 0.8
PERIODS = ("train_test", "oot")

JOIN_KEYS = ("customer_id", "snapshot_date")
ID_COLUMNS = ("loan_id", *JOIN_KEYS)

# Row index after a seeded shuffle. Also provides a deterministic row order for model fitting.
SHUFFLE_INDEX_COL = "draw_no"


@dataclass(frozen=True)
class TrainingWindow:
    """The months before a training date: a train/test period, then an out-of-time (OOT) period."""

    train_date: date
    train_test_months: int = 12
    oot_months: int = 2

    def __post_init__(self) -> None:
        if self.train_test_months < 1 or self.oot_months < 0:
            raise ValueError(
                "a training window needs a month to fit on and no negative length"
            )

    @property
    def model_version(self) -> str:
        """The name of the model trained on this window."""
        return f"credit_model_{self.train_date:%Y_%m_%d}"

    @property
    def oot_start(self) -> date:
        """The first day of the out-of-time period."""
        return add_months(self.train_date, -self.oot_months)

    @property
    def oot_end(self) -> date:
        """The last day of the out-of-time period."""
        return self.train_date - timedelta(days=1)

    @property
    def train_test_start(self) -> date:
        """The first day of the train/test period."""
        return add_months(self.oot_start, -self.train_test_months)

    @property
    def train_test_end(self) -> date:
        """The last day of the train/test period."""
        return self.oot_start - timedelta(days=1)

    def take(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the train/test or out-of-time period."""
        return filter_date_range(df, self.train_test_start, self.oot_end)


def out_of_time_split(df: DataFrame, window: TrainingWindow) -> DataFrame:
    """Filter to the training window and add a ``period`` column: 'train_test' or 'oot'."""
    period = F.when(F.col("snapshot_date") >= window.oot_start, "oot").otherwise(
        "train_test"
    )
    return window.take(df).withColumn("period", period)


def join_labels_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join labels to features on customer and snapshot date.

    Unmatched labels appear once with null features, and duplicate keys fan out. Features are as of
    the label's month rather than loan origination, so they suit behavioural scoring of existing
    loans but not application scoring.
    """
    joined_df = _left_join_features(labels, features)
    return joined_df.select(
        *ID_COLUMNS, "label", "label_def", *feature_columns(features)
    )


def _left_join_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join labels to features, scanning each input once and pruning unlabelled features first."""
    labels = checkpoint(labels)
    pruned_df = checkpoint(
        bloom_semi_join(select_features(features, JOIN_KEYS), labels, JOIN_KEYS)
    )
    return salted_join(labels, pruned_df, JOIN_KEYS, "left")


def modelling_rows(
    labels: DataFrame, features: DataFrame, window: TrainingWindow
) -> DataFrame:
    """Return the labels in the training window with their features and ``period``."""
    joined_df = join_labels_features(window.take(labels), window.take(features))
    return out_of_time_split(joined_df, window)


def weighted_modelling_rows(
    labels: DataFrame, features: DataFrame, window: TrainingWindow
) -> DataFrame:
    """Return a weighted version of :func:`modelling_rows` for evaluation without loan-level detail.

    Labels are aggregated to one weighted row per customer, date and label value. Each feature row
    then appears at most twice, regardless of how many loans the customer has.
    """
    weighted_df = (
        window.take(labels).groupBy(*JOIN_KEYS, "label").agg(F.count("*").alias(WEIGHT))
    )
    return out_of_time_split(
        _left_join_features(weighted_df, window.take(features)), window
    )


def shuffle(
    df: DataFrame, strata: Sequence[Column | str] = (), seed: int = SEED
) -> DataFrame:
    """Add a ``draw_no`` row index, ordered by stratum and pseudo-randomly within each stratum.

    Rows are sorted by a seeded hash of the ID columns, so the result is independent of input order
    and partitioning, and duplicates of a label row stay adjacent instead of leaking from train into
    test. A full-row hash only breaks ties between those duplicates.
    """
    id_cols = [name for name in ID_COLUMNS if name in df.columns]
    sort_keys = {
        "_draw": F.xxhash64(F.lit(seed), *id_cols),
        "_tie": F.xxhash64(F.lit(seed), row_hash(df.columns)),
    }
    return with_row_index(
        df.withColumns(sort_keys), [*strata, *sort_keys], SHUFFLE_INDEX_COL
    ).drop(*sort_keys)


def holdout_sizes(
    label_counts: Mapping[int, int], train_fraction: float
) -> dict[int, int]:
    """Allocate test rows to each class by the largest remainder method, rounding the total up."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"the train share must lie between 0 and 1, not at {train_fraction}"
        )
    n_rows = sum(label_counts.values())
    n_test = math.ceil(n_rows * (1 - Fraction(str(train_fraction))))
    quotas = {
        label: Fraction(n_test * count, n_rows) for label, count in label_counts.items()
    }
    sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (sizes[label] - quotas[label], label)
    )
    for label in by_remainder[: n_test - sum(sizes.values())]:
        sizes[label] += 1
    return sizes


def stratified_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` and ``draw_no``, assigning exact fractions of each class to 'train' and 'test'.

    Rows whose ``period`` is 'oot' are excluded from sampling and assigned to the 'oot' split.
    """
    is_oot = F.col("period") == "oot" if "period" in df.columns else F.lit(False)
    shuffled_df = shuffle(df.withColumn("_oot", is_oot), ["_oot", "label"], seed)
    counts = _label_counts(shuffled_df.filter(~F.col("_oot")))
    split, offset = F.when(F.col("_oot"), "oot"), 0
    for label, size in sorted(holdout_sizes(counts, train_fraction).items()):
        split = split.when(
            F.col(SHUFFLE_INDEX_COL).between(offset, offset + size - 1), "test"
        )
        offset += counts[label]
    return shuffled_df.select(
        *df.columns, split.otherwise("train").alias("split"), SHUFFLE_INDEX_COL
    )


def _label_counts(df: DataFrame) -> dict[int, int]:
    counts = dict(df.groupBy("label").count().limit(3).collect())
    if not counts.keys() <= {0, 1}:
        raise ValueError("labels must be 0 or 1")
    return counts


def train_split(df: DataFrame) -> DataFrame:
    """Return the train rows of a :func:`stratified_split`. Scale, tune and fit only on these."""
    return df.filter(F.col("split") == "train")


def stratified_folds(df: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Assign each class's shuffled rows to contiguous ``fold`` blocks, balancing total fold sizes.

    Duplicates of a label row are adjacent after shuffling, so they share a fold unless they span a
    fold boundary. Otherwise a model would be validated on copies of its training rows.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    shuffled_df = shuffle(df.drop(SHUFFLE_INDEX_COL), ["label"], seed)
    bounds = [0]
    for _, count in sorted(_label_counts(shuffled_df).items()):
        # Each block gets as many rows as round-robin assignment would give its fold.
        indices = range(bounds[-1], bounds[-1] + count)
        for fold in range(folds):
            bounds.append(
                bounds[-1] + len(indices[(fold - indices.start) % folds :: folds])
            )
    block_idx = sum(
        ((F.col(SHUFFLE_INDEX_COL) >= bound).cast("int") for bound in bounds[1:]),
        F.lit(0),
    )
    return shuffled_df.withColumn("fold", block_idx % folds)


def split_stats(df: DataFrame) -> DataFrame:
    """Return each split's size and label rate (rounded to 2 decimals), including empty splits."""
    count_structs = [
        F.struct(
            F.lit(split).alias("split"),
            F.count_if(F.col("split") == split).alias("n_rows"),
            F.count_if((F.col("split") == split) & (F.col("label") == 1)).alias(
                "n_defaults"
            ),
        )
        for split in SPLITS
    ]
    return (
        df.agg(F.array(*count_structs).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("label_rate", F.bround(F.try_divide("n_defaults", "n_rows"), 2))
    )
