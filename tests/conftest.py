import os
from contextlib import chdir
from pathlib import Path

import pytest

from seriesflow.domain import SERIES_COLUMN_NAMES
from seriesflow.operators.skew import HOT_GROUP_SETTING
from seriesflow.session import build_session
from seriesflow.sources.store import Store
from tests.builders import DataFrameFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which are faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "300",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster without it installed.
    with chdir(work_dir):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def frames(spark) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def ready_store(store, frames) -> Store:
    """Return a store with an empty fact table and a dimension seeded with the headline series plus ``A`` and ``B``."""
    store.dimension.replace(frames.dimension("A", "B", *SERIES_COLUMN_NAMES))
    store.create_if_absent()
    return store


@pytest.fixture
def tiny_hot_groups(spark):
    """Treat every group of more than four rows as hot, so small inputs exercise the skew-handling paths."""
    spark.conf.set(HOT_GROUP_SETTING, "4")
    yield
    spark.conf.unset(HOT_GROUP_SETTING)
