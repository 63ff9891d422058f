"""Streaming jobs on the clickstream: statistics, scoring and labelled training rows."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmart.dates import DateLike
from creditmart.jobs.run_log import log
from creditmart.ml.bank import TreeModel
from creditmart.ml.scoring import has_model, predict_with_latest_model
from creditmart.ml.splits import JOIN_KEYS
from creditmart.operators.cleaning import (
    collect_snapshot_dates,
    filter_snapshot_dates,
    add_constant_columns,
)
from creditmart.operators.joins import (
    TILE,
    salted_join,
    split_by_bloom_filter,
    skew_join,
    union_tables,
)
from creditmart.operators.labels import (
    DEFAULT_LABEL_DEFINITION,
    LabelDefinition,
    label_statements,
)
from creditmart.operators.moments import entity_stats
from creditmart.schemas import CLICKSTREAM_FEATURES
from creditmart.session import run_concurrently, create_small_df
from creditmart.sources.datamart import Datamart
from creditmart.streaming.runtime import (
    batch_number,
    start_foreach_batch,
    start_upsert_stream,
)

# Sentinel batch name for training rows that have no matching features yet.
UNMATCHED = "unmatched"


def start_stats_stream(
    clickstream: DataFrame, mart: Datamart, every: str | None = None
) -> StreamingQuery:
    """Maintain means and standard deviations with fixed-size state per non-null customer ID."""
    stats = entity_stats(
        clickstream.filter(F.col("customer_id").isNotNull()),
        also=[
            F.count("*").alias("n_rows"),
            F.max("snapshot_date").alias("last_snapshot"),
        ],
    )
    return start_upsert_stream(
        stats, mart.live_clickstream_stats, mart, "clickstream_stats", every
    )


def start_scoring_stream(
    clickstream: DataFrame,
    mart: Datamart,
    models: Sequence[TreeModel],
    every: str | None = None,
) -> StreamingQuery:
    """Score each incoming row with the latest model trained as of its snapshot date.

    Rows with no eligible model are counted in ``mart.scoring_tallies``.
    """

    def record_counts(batch_df: DataFrame, batch: str) -> None:
        counts = batch_df.agg(F.count("*"), F.count_if(~has_model(models))).first()
        log.info("%s: of %d rows, %d were not scored", batch, *counts)
        counts_df = create_small_df(
            mart.spark, [counts], "n_rows bigint, n_unscored bigint"
        )
        mart.scoring_tallies.write_batch(counts_df, batch, clustered=True)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_concurrently(
            mart.spark,
            [
                lambda: mart.live_predictions.write_batch(
                    predict_with_latest_model(batch_df, models), batch
                ),
                lambda: record_counts(batch_df, batch),
            ],
        )

    return start_foreach_batch(clickstream, process_batch, mart, "scoring", every)


def find_new_matches(
    mart: Datamart, months: Sequence[date], batch: str, tile: int = TILE
) -> DataFrame:
    """Return the joined label and feature rows whose later side arrived in this batch.

    Earlier rows are pruned with a Bloom filter on the batch's join keys before any shuffle. Keys
    that are skewed on both streams are salted.
    """
    labels = mart.arrived_labels
    features = mart.arrived_features
    new_labels, new_features = (
        table.read(snapshot_date=months, batch=[batch]) for table in (labels, features)
    )
    candidate_features, _ = split_by_bloom_filter(
        features.read(snapshot_date=months), new_labels, JOIN_KEYS
    )
    old_labels = labels.read(snapshot_date=months).filter(F.col("batch") != batch)
    candidate_labels, _ = split_by_bloom_filter(old_labels, new_features, JOIN_KEYS)
    join_inputs = [(new_labels, candidate_features), (candidate_labels, new_features)]
    joins = [
        partial(salted_join, left, right.drop("batch"), JOIN_KEYS, tile=tile)
        for left, right in join_inputs
    ]
    return union_tables(run_concurrently(mart.spark, joins))


def _refresh_unmatched_labels(
    mart: Datamart, months: Sequence[date], batch: str
) -> None:
    """Write the given months' unmatched labels as training rows with null features.

    Only pending and new labels are checked. Each batch stores its own snapshot of the pending
    labels, so that a replay starts from the same state as the first attempt.
    """
    batch_partitions = {"snapshot_date": months, "batch": [batch]}
    pending_table = mart.waiting_labels
    months_by_batch = defaultdict(list)
    for month in months:
        if previous_batches := set(pending_table.batches(snapshot_date=[month])) - {
            batch
        }:
            months_by_batch[max(previous_batches, key=batch_number)].append(month)
    pending_dfs = [
        pending_table.read(snapshot_date=dates, batch=[name])
        for name, dates in months_by_batch.items()
    ]
    candidate_labels = union_tables(
        [mart.arrived_labels.read(**batch_partitions), *pending_dfs]
    )
    matched_keys = (
        mart.live_training_rows.read(**batch_partitions).select(*JOIN_KEYS).distinct()
    )
    unmatched_labels = skew_join(candidate_labels, matched_keys, JOIN_KEYS, "left_anti")
    pending_table.replace(
        add_constant_columns(unmatched_labels, batch=batch), **batch_partitions
    )

    null_features = dict.fromkeys(CLICKSTREAM_FEATURES, F.lit(None).cast("int"))
    training_df = add_constant_columns(
        pending_table.read(**batch_partitions).withColumns(null_features),
        batch=UNMATCHED,
    )
    mart.live_training_rows.replace(
        training_df, clustered=True, snapshot_date=months, batch=[UNMATCHED]
    )


def start_training_rows_stream(
    statements: DataFrame,
    clickstream: DataFrame,
    mart: Datamart,
    months: Sequence[DateLike],
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally join labels to their clickstream rows, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark and cannot retract an unmatched label row
    if its match arrives later. Both sides are therefore persisted by month as they arrive. Each
    batch appends only its new matches and rewrites the few unmatched labels for its months, which
    are stored in separate partitions.
    """
    is_label = F.col("label").isNotNull()

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        affected_months, *_ = run_concurrently(
            mart.spark,
            [
                lambda: collect_snapshot_dates(batch_df),
                lambda: mart.arrived_labels.write_batch(
                    batch_df.filter(is_label), batch
                ),
                lambda: mart.arrived_features.write_batch(
                    batch_df.filter(~is_label), batch
                ),
            ],
        )
        mart.live_training_rows.write_batch(
            find_new_matches(mart, affected_months, batch), batch
        )
        _refresh_unmatched_labels(mart, affected_months, batch)

    combined_df = union_tables(
        [
            label_statements(statements, months, definition),
            filter_snapshot_dates(clickstream, months),
        ]
    )
    return start_foreach_batch(combined_df, process_batch, mart, "training_rows", every)
