"""Helpers to read a directory as a stream, start streaming queries and replay stored tables.

Every job checkpoints to the datamart and writes each micro-batch under its batch ID. If Spark
reprocesses a batch after a restart, it overwrites the earlier output, so rows are neither lost nor
duplicated. No job uses a watermark, because statements must be processed however late they arrive.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditmart.scratch import new_scratch_path
from creditmart.session import run_concurrently, create_small_df
from creditmart.sources import files
from creditmart.sources.datamart import Datamart
from creditmart.sources.tables import KeyedTable


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories with the given schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_location
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    mart: Datamart,
    stream_name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a batch name that is stable across replays.

    If ``every`` is a trigger interval such as '5 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """

    def process_named_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, f"{stream_name}-{batch_id}")

    return _start_query(
        stream_df,
        process_named_batch,
        mart.progress_folder(stream_name),
        "append",
        every,
    )


def batch_number(batch: str) -> int:
    """Parse the batch ID from a batch name generated by :func:`start_foreach_batch`."""
    return int(batch.rsplit("-", 1)[1])


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    mart: Datamart,
    stream_name: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch of a streaming aggregation into ``table``."""
    return _start_query(
        aggregated_df, table.upsert, mart.progress_folder(stream_name), "update", every
    )


def replay(
    tables: Sequence[DataFrame],
    start_stream: Callable[..., StreamingQuery],
    n_chunks: int = 2,
) -> None:
    """Replay entire stored tables through a streaming job, as in a backfill.

    Each table is hash-partitioned into chunks, regardless of date order. After each chunk lands,
    ``start_stream`` is called with one stream per table; the query resumes from its checkpoint,
    processes the available data and stops.
    """
    spark = tables[0].sparkSession
    scratch_dirs = [new_scratch_path(spark, "replay") for _ in tables]

    def stage_chunks(df: DataFrame, scratch_dir: str) -> None:
        chunked_df = df.withColumn("delivery", F.pmod(F.xxhash64("*"), F.lit(n_chunks)))
        chunked_df.write.parquet(f"{scratch_dir}/staged", partitionBy="delivery")

    def publish_chunk(df: DataFrame, scratch_dir: str, chunk_id: int) -> DataFrame:
        staged_path = f"{scratch_dir}/staged/delivery={chunk_id}"
        inbox_path = f"{scratch_dir}/inbox/{chunk_id}"
        if files.exists(spark, staged_path):
            files.move(spark, staged_path, inbox_path)
        else:
            create_small_df(spark, [], df.schema).write.parquet(inbox_path)
        return read_parquet_stream(spark, f"{scratch_dir}/inbox", df.schema)

    run_concurrently(
        spark, [partial(stage_chunks, *pair) for pair in zip(tables, scratch_dirs)]
    )
    for chunk_id in range(n_chunks):
        start_stream(
            *[publish_chunk(*pair, chunk_id) for pair in zip(tables, scratch_dirs)]
        ).awaitTermination()
