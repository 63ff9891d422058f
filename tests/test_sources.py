"""Tests for raw source readers and table storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from creditmart import scratch
from creditmart.schemas import DATE, INT, TEXT, build_schema
from creditmart.session import create_small_df
from creditmart.sources import raw
from creditmart.sources.csv_files import read_csv, write_csv
from creditmart.sources.raw import RawSources
from creditmart.sources.tables import KeyedTable, PartitionedTable, Table
from tests.odd_rows import make_statement
from tests.support import to_multiset

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
SCHEMA = build_schema(name=TEXT, snapshot_date=DATE, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ("name", "snapshot_date")
    )


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.write(
        create_small_df(spark, [("a", JAN, 1), ("a", FEB, 2), ("b", FEB, 3)], SCHEMA)
    )
    updates_df = create_small_df(
        spark, [("a", FEB, 20), ("a", MAR, 30), ("b", FEB, 99)], SCHEMA
    )
    table.replace(updates_df, name=["a"], snapshot_date=[FEB, MAR])
    assert to_multiset(table.read()) == to_multiset(
        [("a", JAN, 1), ("a", FEB, 20), ("a", MAR, 30), ("b", FEB, 3)]
    )


@pytest.mark.parametrize("name", ["plain", "007", "a/../b=c: 100% [x]*{y}"])
def test_replace_with_empty_input_clears_partition(spark, table, name):
    table.write(create_small_df(spark, [(name, JAN, 1), (name, FEB, 2)], SCHEMA))
    table.replace(create_small_df(spark, [], SCHEMA), name=[name], snapshot_date=[JAN])
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(name=[name]))
        == to_multiset([(name, FEB, 2)])
    )


@pytest.mark.parametrize("batch", ["monday", "m*{y}"])
def test_rewriting_batch_replaces_all_its_previous_rows(spark, tmp_path, batch):
    partition_cols = ("snapshot_date", "batch")
    table = PartitionedTable(
        spark, str(tmp_path / "table"), build_schema(SCHEMA, batch=TEXT), partition_cols
    )
    table.write_batch(create_small_df(spark, [("other", JAN, 0)], SCHEMA), "may")
    table.write_batch(
        create_small_df(spark, [("a", JAN, 1), ("a", None, 2)], SCHEMA), batch
    )
    table.write_batch(create_small_df(spark, [("a", FEB, 3)], SCHEMA), batch)
    assert to_multiset(table.read()) == to_multiset(
        [("other", JAN, 0, "may"), ("a", FEB, 3, batch)]
    )


def test_read_prunes_unselected_partitions(spark, table):
    assert table.read().collect() == []
    table.write(
        create_small_df(spark, [("a", JAN, 1), ("a", FEB, 2), ("a", None, 3)], SCHEMA)
    )
    pruned_df = table.read(name=["a"], snapshot_date=[FEB, FEB, MAR])
    assert to_multiset(pruned_df) == to_multiset([("a", FEB, 2)])
    assert len(pruned_df.inputFiles()) == 1
    assert ("a", None, 3) in to_multiset(table.read())


def test_incomplete_partition_spec_raises(spark, table):
    with pytest.raises(ValueError):
        table.read(snapshot_date=[JAN])
    with pytest.raises(ValueError):
        table.replace(create_small_df(spark, [], SCHEMA), name=["a"])


def test_full_replace_preserves_extra_columns_and_returns_row_count(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), build_schema(name=TEXT))
    assert table.replace(create_small_df(spark, [("a", JAN, 1)] * 2, SCHEMA)) == 2
    assert table.read().columns == SCHEMA.names
    assert table.replace(create_small_df(spark, [], SCHEMA)) == 0
    assert table.read().collect() == []


def test_upsert_keeps_latest_row_per_key_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ("name",), max_upserts=2)
    expected = {}
    for step, names in enumerate([["a", None], ["b"], ["a"], [None, "c"], ["b"]]):
        table.upsert(
            create_small_df(spark, [(name, JAN, step) for name in names], SCHEMA)
        )
        expected |= dict.fromkeys(names, step)
        assert dict(table.read().select("name", "value").collect()) == expected
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_uncommitted_upsert_is_ignored_and_overwritten_on_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ("name",))
    for version in (0, 1):
        table.upsert(create_small_df(spark, [("a", JAN, version)], SCHEMA), version)
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert to_multiset(table.read()) == to_multiset([("a", JAN, 0)])
    for _ in range(2):
        table.upsert(create_small_df(spark, [("b", JAN, 1)], SCHEMA), 1)
    assert to_multiset(table.read()) == to_multiset([("a", JAN, 0), ("b", JAN, 1)])


@pytest.mark.parametrize(
    "name", [raw.LOANS, raw.CORRECTIONS, raw.CLICKSTREAM, raw.FINANCIALS]
)
def test_csv_matches_parquet_with_empty_strings_as_null(spark, messy, tmp_path, name):
    write_csv(messy.read(name), str(tmp_path), name)
    csv_df = RawSources(spark, str(tmp_path)).read(name)
    assert csv_df.dtypes == messy.read(name).dtypes
    assert to_multiset(csv_df) == to_multiset(messy.read(name).replace("", None))


def test_csv_types_are_inferred_without_a_schema(spark, messy, tmp_path):
    source_df = messy.clickstream().replace("", None)
    inferred_df = read_csv(spark, write_csv(source_df, str(tmp_path), raw.CLICKSTREAM))
    assert inferred_df.dtypes == source_df.dtypes and to_multiset(
        inferred_df
    ) == to_multiset(source_df)


def test_multiline_csv_reads_quoted_newlines(spark, messy, tmp_path):
    write_csv(messy.attributes(), str(tmp_path), raw.ATTRIBUTES)
    csv_df = RawSources(spark, str(tmp_path), multiline_csv=True).attributes()
    assert to_multiset(csv_df) == to_multiset(messy.attributes().replace("", None))


def test_csv_columns_resolve_by_name_ignoring_order_and_case(spark, tmp_path):
    fields = make_statement(tenure="10.0", balance="n/a") | {"note": "kept"}
    header = [name.replace("customer_id", "Customer_ID") for name in reversed(fields)]
    lines = [",".join(header), ",".join(map(str, reversed(fields.values())))]
    (tmp_path / f"{raw.LOANS}.csv").write_text("\n".join(lines))
    row = RawSources(spark, str(tmp_path)).loans().first()
    assert row.asDict() == make_statement(balance=None) | {"note": "kept"}


def test_missing_input_or_column_raises(spark, messy, tmp_path):
    sources = RawSources(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        sources.loans()
    messy.loans().drop("balance").write.parquet(str(tmp_path / f"{raw.LOANS}.parquet"))
    with pytest.raises(ValueError, match="balance"):
        sources.loans()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "test").startswith(f"{checkpoint_dir}/")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
