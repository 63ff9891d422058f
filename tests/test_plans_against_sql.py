"""Tests that every plan with a reference SQL query matches it on edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from creditmart.plans.catalog import PLANS
from creditmart.sources import raw
from tests.support import SQL_BY_PLAN, assert_matches_sql

# Plans that must return a fixed-shape result or write tables even when the input is empty.
EMPTY_INPUT_PLANS = (
    "label_backfill",
    "label_against_outcome",
    "feature_store_build",
    "feature_histograms",
    "feature_density_curves",
    "feature_quantiles",
    "default_recoveries",
    "clickstream_correlations",
    "delinquency_projection",
    "source_key_audit",
    "source_column_profile",
    "split_stats",
    "scaler_fit",
    "feature_auc_ranking",
    "feature_importance",
    "stream_bad_rate",
)

CASES = [
    *[(name, "messy") for name in SQL_BY_PLAN],
    *[(name, "empty") for name in EMPTY_INPUT_PLANS],
]

# Physical operators that evaluate a Cartesian product or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_scalable(df: DataFrame) -> None:
    physical_plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        operator for operator in FORBIDDEN_OPERATORS if operator in physical_plan
    ]


def check(spark, name: str, folder: str) -> None:
    result = PLANS[name](spark, folder)
    assert_matches_sql(result, SQL_BY_PLAN[name], folder)
    assert_scalable(result)


@pytest.fixture(scope="module")
def every_step_inspected(spark):
    """Check the physical plan at each checkpoint and write, since the final plan omits them."""
    dataframe_class = type(spark.range(0))
    checkpoint = dataframe_class.checkpoint
    write = dataframe_class.write.fget

    def wrap_with_plan_check(method):
        return lambda df: assert_scalable(df) or method(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "checkpoint", wrap_with_plan_check(checkpoint))
        patch.setattr(dataframe_class, "write", property(wrap_with_plan_check(write)))
        yield


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return an input directory in which every table except the model bank is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in raw.SCHEMAS:
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        pq.write_table(
            table if name == raw.MODEL_BANK else table[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_dir, empty_dir, every_step_inspected):
    """Run the selected cases concurrently, since one small plan leaves most cores idle."""
    input_dirs = {"messy": messy_dir, "empty": empty_dir}
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            check, spark, case["name"], input_dirs[case["inputs"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "inputs"), CASES)
def test_plan_matches_sql(outcomes, name, inputs):
    outcomes[name, inputs].result()
