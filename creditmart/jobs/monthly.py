"""Monthly job that loads new snapshots into the loan, label and prediction stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date, as_dates
from creditmart.jobs.labels import read_labels, run_layers
from creditmart.jobs.scoring import read_predictions, score_dates
from creditmart.operators.joins import union_tables
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.session import run_concurrently
from creditmart.sources.datamart import Datamart
from creditmart.sources.raw import RawSources


def run_months(
    sources: RawSources,
    model_bank_df: DataFrame,
    mart: Datamart,
    months: Sequence[DateLike],
    model_name: str,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> None:
    """Label and score the given firsts of month, side by side. Other dates are left alone."""
    snapshot_dates = as_dates(months)
    if any(snapshot_date.day != 1 for snapshot_date in snapshot_dates):
        raise ValueError("the monthly routine takes only firsts of month")
    loans_df = sources.loans()
    clickstream_df = sources.clickstream()
    run_concurrently(
        mart.spark,
        [
            lambda: run_layers(loans_df, mart, snapshot_dates, [definition]),
            lambda: score_dates(
                clickstream_df, model_bank_df, mart, snapshot_dates, [model_name]
            ),
        ],
    )


def month_report(
    mart: Datamart,
    month: DateLike,
    model_name: str,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Return each store's new and total row counts and the month's mean dpd, label or score."""
    is_new = F.col("snapshot_date") == as_date(month)
    stores = {
        "bronze": (mart.bronze_loans.read(), F.lit(None).cast("double")),
        "silver": (mart.silver_loans.read(), F.col("dpd")),
        "labels": (read_labels(mart, definition), F.col("label")),
        "predictions": (read_predictions(mart, model_name), F.col("model_predictions")),
    }
    return union_tables(
        [
            df.agg(
                F.lit(name).alias("store_name"),
                F.count_if(is_new).alias("new_rows"),
                F.count("*").alias("total_rows"),
                F.avg(F.when(is_new, metric_col)).alias("new_mean"),
            )
            for name, (df, metric_col) in stores.items()
        ]
    )
