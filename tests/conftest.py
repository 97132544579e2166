import os
from pathlib import Path

import pytest

from fairday.config import CALENDAR
from fairday.jobs.training import train_quickly
from fairday.models.store import ModelStore
from fairday.session import build_session
from fairday.sources.tables import SCHEMAS, read_table, create_small_dataframe

JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.broadcast.blockSize": "512k",
        "spark.buffer.pageSize": "4m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory containing the medium-sized input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def make(spark):
    """Return a factory that builds a DataFrame from dicts, given an input table name or a schema."""
    return lambda schema, rows: create_small_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def days(spark, tables):
    return read_table(spark, tables, "daily_weather")


@pytest.fixture(scope="session")
def training_days(days):
    return days.filter(CALENDAR.is_training())


@pytest.fixture(scope="session")
def store(spark, days, tmp_path_factory) -> ModelStore:
    """Return a model store with one quickly trained version of each of the four models."""
    model_store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    train_quickly(days, model_store)
    return model_store
