"""Datamart layout: the path, schema and partitioning of each table."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from creditmart import schemas
from creditmart.schemas import DATE, LONG, TEXT, build_schema
from creditmart.sources.tables import KeyedTable, PartitionedTable, Table

_DATE, _BATCH = "snapshot_date", "batch"


class Datamart:
    """Catalog of all tables, each in its own directory under ``root``. Other paths are untouched.

    A ``written_by`` column identifies the run that wrote a row. A ``batch`` column identifies its
    source delivery or micro-batch, so rewriting a batch overwrites its previous output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

        # Loans and their labels
        self.bronze_loans = self._partitioned("bronze/loans", schemas.LOANS, _DATE)
        self.silver_loans = self._partitioned(
            "silver/loans", schemas.SILVER_LOANS, _DATE
        )
        self.labels = self._partitioned(
            "gold/labels",
            build_schema(schemas.LABELS, written_by=TEXT),
            "label_def",
            _DATE,
        )
        self.finished_months = self._partitioned(
            "state/finished_months",
            build_schema(label_def=TEXT, snapshot_date=DATE, written_by=TEXT),
            "label_def",
            _DATE,
        )

        # Late-arriving corrections
        self.corrected_loans = self._partitioned(
            "bronze/corrected_loans", schemas.CORRECTED_LOANS, _DATE
        )
        self.correction_log = self._batched(
            "bronze/corrections", build_schema(schemas.CORRECTIONS, month=DATE), "month"
        )
        self.rejected_corrections = self._batched(
            "quarantine/corrections", build_schema(schemas.CORRECTIONS, reason=TEXT)
        )
        self.staged_merge = self._whole("state/staged_merge", schemas.CORRECTED_LOANS)
        self.merge_notes = f"{self.root}/state/merge_notes"

        # CSV exports from branch offices
        self.branch_loans = self._batched("bronze/branch_loans", schemas.LOANS, _DATE)
        self.rejected_lines = self._batched(
            "quarantine/export_lines", schemas.EXPORT_LINES
        )
        self.export_tallies = self._batched(
            "state/export_tallies", schemas.EXPORT_LINE_COUNTS
        )

        # Customers
        self.bronze_customers = {
            "financials": self._whole("bronze/financials", schemas.FINANCIALS),
            "attributes": self._whole("bronze/attributes", schemas.ATTRIBUTES),
            "clickstream": self._whole("bronze/clickstream", schemas.CLICKSTREAM),
        }
        self.silver_customers = {
            "financials": self._whole("silver/financials", schemas.SILVER_FINANCIALS),
            "attributes": self._whole("silver/attributes", schemas.SILVER_ATTRIBUTES),
            "clickstream": self._whole(
                "silver/clickstream", schemas.SILVER_CLICKSTREAM
            ),
        }
        self.rejected_customers = {
            name: self._whole(
                f"quarantine/{name}", build_schema(bronze.schema, reason=TEXT)
            )
            for name, bronze in self.bronze_customers.items()
            if name != "clickstream"
        }
        self.gold_features = self._whole("gold/features", schemas.GOLD_FEATURES)
        self.profile_history = self._whole(
            "gold/profile_history", schemas.PROFILE_HISTORY
        )
        self.customer_profiles = self._keyed("silver/customer_profiles", "customer_id")
        self.clickstream_moments = self._keyed(
            "silver/clickstream_moments", "customer_id"
        )
        self.clickstream_loads = f"{self.root}/state/clickstream_loads"

        # Models and their predictions
        self.model_bank, self.staged_models = (
            self._partitioned(name, schemas.REGISTERED_MODELS, "model_name")
            for name in ("models/bank", "state/staged_models")
        )
        self.promotions = self._partitioned(
            "models/promotions",
            build_schema(schemas.MODEL_COMPARISON, decided_on=DATE),
            "decided_on",
        )
        self.scalers = self._partitioned(
            "models/scalers",
            build_schema(schemas.SCALER, scaler_name=TEXT),
            "scaler_name",
        )
        self.predictions = self._partitioned(
            "gold/predictions",
            build_schema(schemas.PREDICTIONS, written_by=TEXT),
            "model_name",
            _DATE,
        )
        self.explanations = self._partitioned(
            "gold/explanations", schemas.EXPLANATIONS, "model_name", _DATE
        )

        # Tables maintained by streaming jobs
        self.live_loans = self._batched(
            "live/silver_loans", schemas.SILVER_LOANS, _DATE
        )
        self.live_labels = self._batched("live/labels", schemas.LABELS, _DATE)
        self.live_bad_rates = self._keyed("live/bad_rates", _DATE, "mob")
        self.live_first_defaults = self._keyed("live/first_defaults", "loan_id")
        self.live_clickstream_stats = self._keyed(
            "live/clickstream_stats", "customer_id"
        )
        self.live_predictions = self._batched(
            "live/predictions", schemas.PREDICTIONS, "model_name", _DATE
        )
        self.scoring_tallies = self._batched(
            "state/scoring_tallies", build_schema(n_rows=LONG, n_unscored=LONG)
        )
        self.arrived_labels = self._batched(
            "state/arrived_labels", schemas.LABELS, _DATE
        )
        self.waiting_labels = self._batched(
            "state/waiting_labels", schemas.LABELS, _DATE
        )
        self.arrived_features = self._batched(
            "state/arrived_features", schemas.CLICKSTREAM, _DATE
        )
        self.live_training_rows = self._batched(
            "live/training_rows", schemas.LABELLED_FEATURES, _DATE
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/state/streams/{stream_name}"

    def _whole(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def _partitioned(
        self, name: str, schema: StructType, *partition_by: str
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def _batched(
        self, name: str, schema: StructType, *partition_by: str
    ) -> PartitionedTable:
        return self._partitioned(
            name, build_schema(schema, batch=TEXT), *partition_by, _BATCH
        )

    def _keyed(self, name: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", key_columns)
