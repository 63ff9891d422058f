"""Command-line interface with subcommands for jobs, reports and predefined plans."""

import argparse
import itertools
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditmart import schemas
from creditmart.dates import as_date, month_starts
from creditmart.jobs import (
    clickstream,
    corrections,
    exports,
    features,
    labels,
    monthly,
    scoring,
    training,
)
from creditmart.jobs.reports import REPORTS, Reports
from creditmart.jobs.run_log import log
from creditmart.ml.bank import load_models
from creditmart.ml.boosting import FIT_PARTITIONS
from creditmart.ml.search import CV_METRICS
from creditmart.ml.splits import SHUFFLE_INDEX_COL, TRAIN_FRACTION, TrainingWindow
from creditmart.operators.cleaning import filter_date_range
from creditmart.operators.customers import silver_attributes
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.plans.catalog import PLANS
from creditmart.session import build_session
from creditmart.sources.csv_files import WRITE_OPTIONS, read_lines
from creditmart.sources.datamart import Datamart
from creditmart.sources.raw import RawSources
from creditmart.streaming import clickstream as clickstream_streams
from creditmart.streaming import loans as loan_streams
from creditmart.streaming.runtime import read_parquet_stream

_DAY = {"type": as_date, "metavar": "YYYY-MM-DD"}

# Reusable option groups, referenced by name in the commands below.
_OPTION_GROUPS = {
    "input": {
        "--input": {"required": True, "help": "folder of raw Parquet or CSV inputs"},
        "--multiline-csv": {
            "action": "store_true",
            "help": "quoted fields may hold line breaks",
        },
    },
    "mart": {"--mart": {"required": True, "help": "root folder of the datamart"}},
    "date": {"--date": {"required": True, **_DAY}},
    "range": {
        "--start": {"required": True, **_DAY},
        "--end": {"required": True, **_DAY},
    },
    "dates": {
        "--date": {"nargs": "+", "help": "these very dates", **_DAY},
        "--start": {"help": "or every first of month from this month on", **_DAY},
        "--end": {"help": "up to and including this day", **_DAY},
    },
    "definition": {
        "--dpd": {
            "type": int,
            "default": DEFAULT_LABEL_DEFINITION.dpd,
            "help": "days past due",
        },
        "--mob": {
            "type": int,
            "default": DEFAULT_LABEL_DEFINITION.mob,
            "help": "month on book",
        },
    },
    "definitions": {
        "--dpd": {"type": int, "nargs": "+", "default": [DEFAULT_LABEL_DEFINITION.dpd]},
        "--mob": {"type": int, "nargs": "+", "default": [DEFAULT_LABEL_DEFINITION.mob]},
    },
    "steps": {
        "--months-per-step": {
            "type": int,
            "default": 12,
            "help": "the most that a stop can cost",
        },
        "--redo": {"action": "store_true", "help": "build finished months again too"},
    },
    "batch": {
        "--batch": {
            "required": True,
            "help": "name of the delivery; reuse it to redo it",
        }
    },
    "files": {"--files": {"required": True, "help": "CSV file, folder or glob"}},
    "tables": {
        "--tables": {
            "nargs": "+",
            "choices": features.TABLES,
            "default": features.TABLES,
        }
    },
    "window": {
        "--train-test-months": {
            "type": int,
            "default": TrainingWindow.train_test_months,
        },
        "--oot-months": {"type": int, "default": TrainingWindow.oot_months},
    },
    "share": {"--train-share": {"type": float, "default": TRAIN_FRACTION}},
    "search": {
        "--candidates": {"type": int, "default": 100},
        "--measure": {"choices": CV_METRICS, "default": CV_METRICS[0]},
    },
    "fit": {
        "--fit-partitions": {
            "type": int,
            "default": FIT_PARTITIONS,
            "help": "about one per two million train rows; like a seed, it affects the model",
        }
    },
    "scorer": {
        "--model": {"help": "default: the model promoted by the first date to score"}
    },
    "models": {"--models": {"nargs": "+", "help": "default: all models of the bank"}},
    "model": {"--model": {"required": True, "help": "name of the model in the bank"}},
    "bank": {
        "--bank": {
            "help": "folder holding model_bank.parquet; default: the datamart's bank"
        }
    },
    "inbox": {
        "--inbox": {"required": True, "help": "folder in which new files appear"},
        "--every": {
            "help": "keep running at this interval, e.g. '5 minutes'; default: catch up"
        },
    },
    "second_inbox": {"--clickstream-inbox": {"required": True}},
    "report": {
        "name": {"choices": REPORTS},
        "--model": {"help": "the model, for reports on predictions"},
        "--baseline": {
            "nargs": 2,
            "help": "first and last day to measure drift from",
            **_DAY,
        },
    },
    "plan": {
        "name": {
            "choices": PLANS,
            "metavar": "NAME",
            "help": "see the command 'plans'",
        },
        "--input": {"required": True, "help": "folder of raw Parquet or CSV inputs"},
    },
    "output": {
        "--output": {
            "help": "new folder for the whole result; default: show the first rows"
        },
        "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    },
}


@dataclass(frozen=True)
class _Call:
    """A command's parsed arguments, exposed as the objects that jobs expect."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def sources(self) -> RawSources:
        return RawSources(self.spark, self.args.input, self.args.multiline_csv)

    @property
    def mart(self) -> Datamart:
        return Datamart(self.spark, self.args.mart)

    @property
    def range(self) -> tuple[date, date]:
        return self.args.start, self.args.end

    @property
    def dates(self) -> list[date]:
        if self.args.date and not any(self.range):
            return self.args.date
        if all(self.range) and not self.args.date:
            return month_starts(*self.range)
        raise ValueError("give either --date or both --start and --end")

    @property
    def definition(self) -> LabelDefinition:
        return LabelDefinition(self.args.dpd, self.args.mob)

    @property
    def definitions(self) -> list[LabelDefinition]:
        return [
            LabelDefinition(*pair)
            for pair in itertools.product(self.args.dpd, self.args.mob)
        ]

    @property
    def bank(self) -> DataFrame:
        if self.args.bank:
            return RawSources(self.spark, self.args.bank).model_bank()
        return self.mart.model_bank.read()

    def scorer(self, as_of_date: date) -> str:
        return self.args.model or scoring.promoted_model(self.mart, as_of_date)

    def window(self, train_date: date) -> TrainingWindow:
        return TrainingWindow(
            train_date, self.args.train_test_months, self.args.oot_months
        )

    def inbox(self, schema: StructType) -> DataFrame:
        return read_parquet_stream(self.spark, self.args.inbox, schema)


_COMMANDS: dict[str, tuple[Callable[[_Call], object], Sequence[str]]] = {}


def _command(*option_groups: str):
    def register(handler: Callable[[_Call], object]):
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (
            handler,
            option_groups,
        )
        return handler

    return register


@_command("input", "mart", "dates")
def _land_loans(call: _Call):
    """Ingest loan snapshots into bronze."""
    labels.land_loans(call.sources.loans(), call.mart, call.dates)


@_command("mart", "dates")
def _refine_loans(call: _Call):
    """Build silver loans from bronze."""
    labels.refine_loans(call.mart, call.dates)


@_command("mart", "dates", "definitions", "output")
def _label_loans(call: _Call):
    """Build labels from silver for every combination of --dpd and --mob."""
    labels.label_loans(call.mart, call.dates, call.definitions)
    return labels.read_labels(call.mart)


@_command("input", "mart", "range", "definition", "steps", "output")
def _backfill_labels(call: _Call):
    """Backfill bronze, silver and gold for a date range, skipping completed months."""
    return labels.backfill_labels(
        call.sources.loans(),
        call.mart,
        *call.range,
        call.definition,
        months_per_step=call.args.months_per_step,
        redo=call.args.redo,
    )


@_command("input", "mart", "range", "definitions")
def _rerun_corrected(call: _Call):
    """Rebuild the label store months affected by late-arriving corrections."""
    loans_df = call.sources.loans()
    corrections_df = call.sources.corrections()
    labels.rerun_corrected_months(
        loans_df, corrections_df, call.mart, *call.range, call.definitions
    )


@_command("mart", "output")
def _preview_labels(call: _Call):
    """Show the first rows and the size of the label store."""
    return labels.preview_labels(call.mart)


@_command("input", "mart")
def _store_statements(call: _Call):
    """Initialize the loan statements table that corrections are merged into."""
    corrections.store_statements(call.sources.loans(), call.mart)


@_command("input", "mart", "batch")
def _merge_corrections(call: _Call):
    """Merge a batch of corrections into the stored statements."""
    corrections.merge_corrections(
        call.sources.corrections(), call.mart, call.args.batch
    )


@_command("files", "mart", "batch", "output")
def _land_exports(call: _Call):
    """Ingest CSV statement exports and quarantine malformed lines."""
    exports.land_exports(
        read_lines(call.spark, call.args.files), call.mart, call.args.batch
    )
    return exports.export_report(call.mart)


@_command("input", "mart", "range", "tables")
def _land_customers(call: _Call):
    """Ingest customer sources into bronze."""
    features.land_customers(call.sources, call.mart, *call.range, call.args.tables)


@_command("mart", "tables")
def _refine_customers(call: _Call):
    """Build silver customer tables from bronze."""
    for table in call.args.tables:
        features.refine_customers(call.mart, table)


@_command("input", "mart", "range", "output")
def _build_features(call: _Call):
    """Build the whole feature store."""
    features.build_feature_store(call.sources, call.mart, *call.range)
    return features.feature_store_summary(call.mart)


@_command("input", "mart", "range")
def _quarantine_customers(call: _Call):
    """Quarantine invalid customer profiles with their rejection reason."""
    features.quarantine_customers(call.sources, call.mart, *call.range)


@_command("input", "mart", "range")
def _upsert_profiles(call: _Call):
    """Upsert the demographic profiles in a date range into the current profiles table."""
    attributes_df = filter_date_range(call.sources.attributes(), *call.range)
    features.upsert_profiles(silver_attributes(attributes_df), call.mart)


@_command("mart")
def _build_profile_history(call: _Call):
    """Build the versioned customer profile history from the silver tables."""
    features.build_profile_history(call.mart)


@_command("input", "mart", "range")
def _load_clickstream(call: _Call):
    """Merge clickstream data for a range of months into the stored statistics."""
    clickstream.load_clickstream(call.sources.clickstream(), call.mart, *call.range)


@_command("input", "mart", "date", "window", "share", "definition", "output")
def _training_set(call: _Call):
    """Build the training set for a training date from the stored labels."""
    window = call.window(call.args.date)
    train_fraction = call.args.train_share
    training_df = training.build_training_set(
        call.sources.clickstream(), call.mart, window, train_fraction, call.definition
    )
    return training_df.drop(SHUFFLE_INDEX_COL)


@_command(
    "input", "mart", "date", "window", "share", "definition", "search", "fit", "output"
)
def _train(call: _Call):
    """Tune, fit, evaluate and register the model for a training date."""
    return training.train_model(
        call.sources.clickstream(),
        call.mart,
        call.window(call.args.date),
        call.args.candidates,
        call.args.measure,
        call.args.train_share,
        call.definition,
        call.args.fit_partitions,
    )


@_command("input", "mart", "dates", "window", "definition", "fit", "output")
def _retrain(call: _Call):
    """Fit and register a model with default hyperparameters for each training date."""
    windows = [call.window(train_date) for train_date in call.dates]
    return training.retrain(
        call.sources.clickstream(),
        call.mart,
        windows,
        definition=call.definition,
        partitions=call.args.fit_partitions,
    )


@_command("mart", "model", "output")
def _provenance(call: _Call):
    """Show a registered model's training configuration and hyperparameter search trials."""
    return training.read_provenance(call.mart, call.args.model)


@_command("input", "mart", "date", "window", "model", "bank", "definition", "output")
def _promote(call: _Call):
    """Record the next scoring model: the given champion or a significantly better challenger."""
    clickstream_df = call.sources.clickstream()
    window = call.window(call.args.date)
    return scoring.promote_model(
        clickstream_df, call.bank, call.mart, call.args.model, window, call.definition
    )


@_command("input", "mart", "range", "model", "bank", "output")
def _explain(call: _Call):
    """Compute and store feature contributions for each of a model's predictions."""
    df = call.sources.clickstream()
    return scoring.backfill_explanations(
        df, call.bank, call.mart, call.args.model, *call.range
    )


@_command("input", "mart", "dates", "scorer", "bank")
def _score(call: _Call):
    """Score clickstream snapshots and write the results to the prediction store."""
    df = call.sources.clickstream()
    model_name = call.scorer(min(call.dates, default=date.max))
    scoring.score_dates(df, call.bank, call.mart, call.dates, [model_name])


@_command("input", "mart", "date", "scorer", "bank", "definition", "output")
def _monthly(call: _Call):
    """Add one month to the loan, label and prediction stores."""
    month = call.args.date
    model_name = call.scorer(call.args.date)
    monthly.run_months(
        call.sources, call.bank, call.mart, [month], model_name, call.definition
    )
    return monthly.month_report(call.mart, month, model_name, call.definition)


@_command("inbox", "mart")
def _stream_exports(call: _Call):
    """Ingest CSV exports as they arrive."""
    lines_df = read_lines(call.spark, call.args.inbox, stream=True)
    return loan_streams.start_export_landing_stream(
        lines_df, call.mart, call.args.every
    )


@_command("inbox", "mart")
def _stream_corrections(call: _Call):
    """Merge corrections into the stored statements as they arrive."""
    df = call.inbox(schemas.CORRECTIONS)
    return loan_streams.start_corrections_stream(df, call.mart, call.args.every)


@_command("inbox", "mart", "range", "definition")
def _stream_labels(call: _Call):
    """Build silver rows and labels from the statement stream."""
    df = call.inbox(schemas.LOANS)
    months = month_starts(*call.range)
    return loan_streams.start_labels_stream(
        df, call.mart, months, call.definition, call.args.every
    )


@_command("inbox", "mart", "range")
def _stream_bad_rates(call: _Call):
    """Incrementally update the bad rate by month and month on book."""
    df = call.inbox(schemas.LOANS)
    months = month_starts(*call.range)
    return loan_streams.start_bad_rates_stream(
        df, call.mart, months, every=call.args.every
    )


@_command("inbox", "mart", "range")
def _stream_first_defaults(call: _Call):
    """Track when each loan first defaulted."""
    df = call.inbox(schemas.LOANS)
    months = month_starts(*call.range)
    return loan_streams.start_first_defaults_stream(
        df, call.mart, months, every=call.args.every
    )


@_command("inbox", "mart")
def _stream_clickstream_stats(call: _Call):
    """Incrementally update per-customer clickstream statistics."""
    df = call.inbox(schemas.CLICKSTREAM)
    return clickstream_streams.start_stats_stream(df, call.mart, call.args.every)


@_command("inbox", "mart", "bank", "models")
def _stream_scoring(call: _Call):
    """Score each incoming clickstream row with the latest model trained as of its date."""
    df = call.inbox(schemas.CLICKSTREAM)
    models = load_models(call.bank, call.args.models)
    return clickstream_streams.start_scoring_stream(
        df, call.mart, models, call.args.every
    )


@_command("inbox", "second_inbox", "mart", "range", "definition")
def _stream_training_rows(call: _Call):
    """Incrementally join labels from incoming statements to incoming clickstream rows."""
    return clickstream_streams.start_training_rows_stream(
        call.inbox(schemas.LOANS),
        read_parquet_stream(
            call.spark, call.args.clickstream_inbox, schemas.CLICKSTREAM
        ),
        call.mart,
        month_starts(*call.range),
        call.definition,
        call.args.every,
    )


@_command("report", "mart", "range", "definition", "output")
def _report(call: _Call):
    """Report on the stored loans, features or predictions."""
    reports = Reports(
        call.mart, *call.range, call.args.model, call.args.baseline, call.definition
    )
    return REPORTS[call.args.name](reports)


@_command("plan", "output")
def _plan(call: _Call):
    """Run a predefined job or report with default parameters."""
    return PLANS[call.args.name](call.spark, call.args.input)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="creditmart", description="Credit-risk data jobs."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for group in groups:
            for flag, kwargs in _OPTION_GROUPS[group].items():
                subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("plans", help="List the ready-made jobs and reports.")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then show or write its result, or await its streaming query."""
    handler, _ = _COMMANDS[args.command]
    result = handler(_Call(spark, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        options = WRITE_OPTIONS if args.format == "csv" else {}
        result.write.options(**options).save(
            args.output, args.format, mode="errorifexists"
        )
    elif result is not None:
        result.show(40, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    args = parse_arguments(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:28} {plan.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(args.local_cores) as spark:
        try:
            run(spark, args)
        except (ValueError, LookupError, FileNotFoundError) as error:
            print(f"creditmart {args.command}: {error}", file=sys.stderr)
            return 1
    return 0
