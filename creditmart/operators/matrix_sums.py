"""Sums of matrix products over a DataFrame, such as covariances and Hessians.

As SQL aggregates, the pairwise products of 20 columns need 210 expressions, which are slower to
plan and execute than one matrix multiplication per Arrow batch.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions.sql_text import quoted


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays of the given shape.

    Each batch is passed as a matrix of doubles with the columns of ``df``. Each task computes a
    partial sum and Spark aggregates the partial sums, so only one array is collected to the driver.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            totals += batch_fn(np.column_stack(columns)).ravel()
        yield pa.record_batch({"place": np.arange(size), "part": totals})

    doubles_df = df.selectExpr(
        *[f"double({name}) AS {name}" for name in map(quoted, df.columns)]
    )
    partial_sums_df = doubles_df.mapInArrow(sum_partition, "place bigint, part double")
    totals = dict(partial_sums_df.groupBy("place").agg(F.sum("part")).collect())
    return np.array([totals.get(index, 0.0) for index in range(size)]).reshape(shape)
