import os
from pathlib import Path

import pytest

from tallyhouse.jobs.books import open_books
from tallyhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tests import shop
from tests.unruly import DirtyDataGenerator, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a non-UTC time zone that must not affect results."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # Use small Arrow batches to exercise state that is carried across batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(settings):
    """Lower the skew threshold so that a key with only a few rows is split across tasks."""
    settings({MIN_SLICE_ROWS_SETTING: 4})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("unruly"), DirtyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("shop"), shop.TABLES)


@pytest.fixture
def books(spark, shop_dir, tmp_path) -> Store:
    """Return a new state store initialised from the small shop dataset."""
    return open_books(spark, shop_dir, str(tmp_path / "books"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty state store."""
    return Store(spark, str(tmp_path / "state"))
