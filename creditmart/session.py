"""SparkSession creation and helper functions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# No result depends on these settings, so any other session works too.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because per-loan and per-customer streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, local if ``local_cores`` is set, else on the spark-submit master."""
    conf = dict(DEFAULT_SPARK_CONF)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            # Small runs otherwise spend much of their time recompiling the same generated code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # On a local disk, listing partitions on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    conf |= conf_overrides or {}
    return SparkSession.builder.appName("creditmart").config(map=conf).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, thread_targets))
