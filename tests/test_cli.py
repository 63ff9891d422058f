"""Tests for the CLI, run in-process with the test SparkSession."""

import shlex
from datetime import date

import pytest

from creditmart import cli, schemas
from creditmart.jobs.labels import read_labels
from creditmart.operators.cleaning import filter_date_range
from creditmart.plans.catalog import PLANS
from creditmart.plans.standard import MODEL_NAME
from creditmart.sources.csv_files import read_csv, write_csv
from tests.odd_rows import clicks, make_correction, make_statement
from tests.support import to_multiset, make_df


@pytest.fixture
def run(spark):
    return lambda command: cli.run(spark, cli.parse_arguments(shlex.split(command)))


def test_layer_commands_build_the_label_store(run, messy, messy_dir, mart):
    common_args = f"--mart {mart.root} --start 2023-07-01 --end 2023-08-01"
    run(f"land-loans --input {messy_dir} {common_args}")
    run(f"refine-loans --mart {mart.root} --date 2023-07-01 2023-08-01")
    run(f"label-loans {common_args}")
    assert to_multiset(read_labels(mart)) == to_multiset(
        filter_date_range(messy.labels(), "2023-07-01", "2023-08-01")
    )


def test_score_loads_model_from_specified_model_bank(run, messy_dir, mart):
    command = f"score --input {messy_dir} --mart {mart.root} --date 2024-09-01 --model {MODEL_NAME}"
    with pytest.raises(LookupError):
        run(command)
    run(f"{command} --bank {messy_dir}")
    assert mart.predictions.read().count() > 0


def test_plan_exports_result_and_fails_if_output_exists(
    spark, run, small_dir, tmp_path
):
    command = f"plan bad_rate_by_mob --input {small_dir} --output {tmp_path}/curve --format csv"
    run(command)
    expected_df = PLANS["bad_rate_by_mob"](spark, small_dir)
    assert to_multiset(read_csv(spark, f"{tmp_path}/curve")) == to_multiset(expected_df)
    with pytest.raises(Exception, match="already exists"):
        run(command)


def test_remaining_batch_commands_populate_tables(
    run, messy_dir, mart, tmp_path, capsys
):
    (tmp_path / "north.csv").write_text("a,,,,,,,,,,2024-03-01")
    io_args = f"--input {messy_dir} --mart {mart.root}"
    date_args = "--start 2024-03-01 --end 2024-03-31"
    for command, table in {
        f"backfill-labels {io_args} {date_args}": mart.labels,
        f"backfill-labels {io_args} {date_args} --redo": mart.finished_months,
        f"rerun-corrected {io_args} {date_args} --mob 3 6": mart.labels,
        f"merge-corrections {io_args} --batch a": mart.corrected_loans,
        f"land-exports --mart {mart.root} --files {tmp_path}/*.csv --batch a": mart.branch_loans,
        f"land-customers {io_args} {date_args} --tables attributes": mart.bronze_customers[
            "attributes"
        ],
        f"refine-customers --mart {mart.root} --tables attributes": (
            mart.silver_customers["attributes"]
        ),
        f"build-features {io_args} {date_args}": mart.gold_features,
        f"quarantine-customers {io_args} {date_args}": mart.rejected_customers[
            "financials"
        ],
        f"build-profile-history --mart {mart.root}": mart.profile_history,
        f"explain {io_args} {date_args} --model {MODEL_NAME} --bank {messy_dir}": mart.explanations,
        f"promote {io_args} --date 2024-04-01 --model {MODEL_NAME} --bank {messy_dir}": (
            mart.promotions
        ),
        f"score {io_args} --date 2024-05-01 --bank {messy_dir}": mart.predictions,
        f"upsert-profiles {io_args} {date_args}": mart.customer_profiles,
        f"load-clickstream {io_args} {date_args}": mart.clickstream_moments,
    }.items():
        run(command)
        assert table.read().count() > 0, command
    capsys.readouterr()
    for command, column in {
        f"preview-labels --mart {mart.root}": "store_rows",
        f"training-set {io_args} --date 2024-09-01": "split",
        f"report portfolio_delinquency --mart {mart.root} {date_args}": "loan_share",
    }.items():
        run(command)
        assert column in capsys.readouterr().out, command


def test_streaming_commands_populate_tables(spark, run, messy_dir, mart, tmp_path):
    day = date(2024, 3, 1)
    input_dfs = {
        "loans": make_df(
            spark, [make_statement("a", day, overdue_amt=300.0)], schemas.LOANS
        ),
        "clicks": make_df(spark, [clicks(snapshot_date=day)], schemas.CLICKSTREAM),
        "late": make_df(spark, [make_correction(1, 1, "upsert")], schemas.CORRECTIONS),
    }
    for name, df in input_dfs.items():
        df.write.parquet(str(tmp_path / name))
    write_csv(input_dfs["loans"], str(tmp_path), "lines")
    date_args = f"--start {day} --end {day}"
    for command, table in {
        "exports --inbox {}/lines.csv": mart.branch_loans,
        "corrections --inbox {}/late": mart.corrected_loans,
        "labels --inbox {}/loans " + date_args: mart.live_labels,
        "bad-rates --inbox {}/loans " + date_args: mart.live_bad_rates,
        "first-defaults --inbox {}/loans " + date_args: mart.live_first_defaults,
        "clickstream-stats --inbox {}/clicks": mart.live_clickstream_stats,
        "scoring --inbox {}/clicks --bank " + messy_dir: mart.live_predictions,
        "training-rows --inbox {0}/loans --clickstream-inbox {0}/clicks "
        + date_args: (mart.live_training_rows),
    }.items():
        run(f"stream-{command.format(tmp_path)} --mart {mart.root}")
        assert table.read().count() == 1, command


def test_rejects_invalid_date_arguments(run, mart):
    with pytest.raises(SystemExit):
        run(f"refine-loans --mart {mart.root} --date 2023-02-30")
    with pytest.raises(ValueError, match="either --date"):
        run(f"refine-loans --mart {mart.root} --start 2023-02-01")


def test_lists_every_plan_with_description(capsys):
    assert cli.main(["plans"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(PLANS)
    assert "None" not in [description for _, description in entries]
