"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from creditmart.plans.standard import StandardInputs
from creditmart.session import build_session
from creditmart.sources.datamart import Datamart
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    with build_session(os.cpu_count(), settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Inputs with enough labels to train a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    """The small inputs plus edge-case rows, extra nulls, duplicates and skewed keys."""
    output_dir = tmp_path_factory.mktemp("messy")
    odd_rows.write_messy_inputs(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def messy(spark, messy_dir) -> StandardInputs:
    return StandardInputs(spark, messy_dir)


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    return Datamart(spark, str(tmp_path / "mart"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
