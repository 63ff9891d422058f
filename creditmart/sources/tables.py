"""Parquet tables that support full overwrite, partition overwrite or upsert by key."""

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.functions.wide import exclude_from_whole_stage_codegen
from creditmart.operators.cleaning import conform_to_schema, require_columns
from creditmart.session import create_small_df
from creditmart.sources import files

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Marker file that Spark adds to a directory once a write is committed.
_SUCCESS_MARKER = "_SUCCESS"

# Marker file for a partition that was written with no rows.
_EMPTY = "_EMPTY"


def _write_with_success_marker(rows: DataFrame, path: str) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode="overwrite")


@dataclass(frozen=True)
class Table:
    """A table that is fully overwritten on each write. Columns outside the schema are preserved."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the last write was committed."""
        return files.exists(self.spark, f"{self.path}/{_SUCCESS_MARKER}")

    def read(self) -> DataFrame:
        """Read the table with its declared schema, raising an error if a column is missing."""
        return conform_to_schema(
            self.spark.read.parquet(self.path), self.schema, self.path
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        observation = Observation()
        observed_df = conform_to_schema(rows, self.schema, self.path).observe(
            observation, F.count("*").alias("n")
        )
        _write_with_success_marker(observed_df, self.path)
        return observation.get["n"]


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose partitions can be read and overwritten independently.

    Methods select partitions by keyword, with a list of values per partition column. Every
    combination of the values is selected: ``read(label_def=["30dpd_6mob"], snapshot_date=months)``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def read(self, **partitions: Sequence) -> DataFrame:
        """Read the whole table, or list and scan only the given partitions.

        A table or partition that was never written is treated as empty.
        """
        paths = [
            path for path in self._folders(partitions) if files.exists(self.spark, path)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def require_written(self, **partitions: Sequence) -> None:
        """Raise if a given partition was never written. Partitions written empty are accepted."""
        missing = [
            path.removeprefix(f"{self.path}/")
            for path in self._folders(partitions)
            if not self._any_file(path)
            and not files.exists(self.spark, f"{path}/{_EMPTY}")
        ]
        if missing:
            raise FileNotFoundError(
                f"{self.path} was never built for {', '.join(missing)}"
            )

    def batches(self, **partitions: Sequence) -> list[str]:
        """List the batch names directly under the given partitions."""
        partition_paths = self._folders(partitions)
        batch_paths = [
            files.list_matches(self.spark, f"{parent}/batch=*")
            for parent in partition_paths
        ]
        return sorted(
            {unquote(path.rsplit("=", 1)[1]) for path in itertools.chain(*batch_paths)}
        )

    def check_columns(self, **partitions: Sequence) -> None:
        """Raise if a sample file lacks a declared column, which would otherwise read as nulls."""
        sample_file = next(
            filter(None, map(self._any_file, self._folders(partitions))), None
        )
        if sample_file:
            required_columns = [
                name for name in self.schema.names if name not in self.partition_by
            ]
            require_columns(
                self.spark.read.parquet(sample_file), required_columns, self.path
            )

    def write(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Rebalancing sends each small partition to a single task and splits large ones.
        ``clustered`` skips that shuffle when rows are already clustered by the partition columns.
        """
        rows = conform_to_schema(rows, self.schema, self.path).select(
            *self.schema.names
        )
        if not clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

    def replace(
        self, rows: DataFrame, clustered: bool = False, **partitions: Sequence
    ) -> None:
        """Overwrite the given partitions with their matching ``rows``, emptying any with none."""
        if set(partitions) != set(self.partition_by):
            raise ValueError(
                f"name the partitions to replace by {', '.join(self.partition_by)}"
            )
        for column, values in partitions.items():
            rows = rows.filter(F.col(column).isin(list(values)))
        if paths := self._folders(partitions):
            self._replace_folders(paths, rows, clustered)

    def write_batch(self, rows: DataFrame, batch: str, clustered: bool = False) -> None:
        """Write a batch, overwriting any of that name. ``batch`` is the last partition column."""
        batch_glob = files.escape_glob(_format_partition_dir("batch", batch))
        pattern = "/".join(
            [self.path, *["*=*"] * (len(self.partition_by) - 1), batch_glob]
        )
        existing_paths = files.list_matches(self.spark, pattern)
        self._replace_folders(
            existing_paths, rows.withColumn("batch", F.lit(batch)), clustered
        )

    def _replace_folders(
        self, paths: Sequence[str], rows: DataFrame, clustered: bool
    ) -> None:
        """Write ``rows`` and truncate any partition in ``paths`` that receives no rows.

        Dynamic partition overwrite skips such partitions. An existing one is detected by a leftover
        file and overwritten with an empty Parquet file. A new one gets an ``_EMPTY`` marker.
        """
        old_files = {path: self._any_file(path) for path in paths}
        self.write(rows, clustered)
        for path, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                empty_df = create_small_df(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(path, mode="overwrite")
            elif not old_file and not self._any_file(path):
                files.touch(self.spark, f"{path}/{_EMPTY}")

    def _any_file(self, path: str) -> str | None:
        return files.find_first_match(self.spark, f"{path}/*.parquet")

    def _folders(self, partitions: dict[str, Sequence]) -> list[str]:
        leading_columns = self.partition_by[: len(partitions)]
        if set(partitions) != set(leading_columns):
            raise ValueError(
                f"{self.path} is partitioned by {', '.join(self.partition_by)}"
            )
        levels = [
            sorted(
                {_format_partition_dir(column, value) for value in partitions[column]}
            )
            for column in leading_columns
        ]
        return ["/".join((self.path, *names)) for names in itertools.product(*levels)]


def _format_partition_dir(column: str, value: object) -> str:
    if value is None or value == "":
        raise ValueError(f"a partition of {column} needs a value")
    return f"{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by upserts.

    Each write goes to a versioned directory that becomes visible only once Spark commits it, so a
    failed write loses no data and an upsert's cost is proportional to its changes. Reads return the
    latest row per key. After ``max_upserts`` upserts, the next one compacts the table into a full
    snapshot, which bounds both the versions per key and the read cost. Versions older than the
    latest full snapshot are never read again.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    max_upserts: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        version_paths = self._live_folders()
        if not version_paths:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        rows = self.spark.read.parquet(*version_paths.values())
        return (self._newest(rows) if len(version_paths) > 1 else rows).drop("_version")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must have one row per key.

        Streaming jobs pass the batch ID as ``version``, which makes replays idempotent.
        """
        previous_versions = self._live_folders(before=version)
        if version is None:
            version = max(previous_versions, default=-1) + 1
        changes = changes.withColumn("_version", F.lit(version).cast("bigint"))
        if len(previous_versions) > self.max_upserts:
            existing_df = self.spark.read.parquet(*previous_versions.values())
            self._write(
                self._newest(existing_df.unionByName(changes)), version, "whole"
            )
        else:
            self._write(changes, version, "changes" if previous_versions else "whole")

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new full snapshot. They may be derived from the table itself."""
        version = max(self._live_folders(), default=-1) + 1
        self._write(
            rows.withColumn("_version", F.lit(version).cast("bigint")), version, "whole"
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        _write_with_success_marker(rows, f"{self.path}/{version:012d}-{kind}")

    def _newest(self, rows: DataFrame) -> DataFrame:
        # Whole-stage codegen would fuse a wide scan and sort into one method too large to compile.
        rows = rows.withColumn(
            "_version", exclude_from_whole_stage_codegen(F.col("_version"))
        )
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths, starting at the latest full snapshot."""
        version_paths = {}
        for marker in files.list_matches(
            self.spark, f"{self.path}/*-*/{_SUCCESS_MARKER}"
        ):
            path = marker.rsplit("/", 1)[0]
            version, kind = path.rsplit("/", 1)[1].split("-")
            if before is not None and int(version) >= before:
                break
            if kind == "whole":
                version_paths.clear()
            version_paths[int(version)] = path
        return version_paths
