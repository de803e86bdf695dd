import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, spark_conf
from tieout.session import session_builder
from tieout.storage import scratch
from tieout.storage.scratch import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tieout-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def scratch_root(monkeypatch, tmp_path) -> Path:
    """Redirect all scratch tables to a per-test temporary directory."""
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    return tmp_path / "scratch"


@pytest.fixture
def as_if_large(spark):
    with spark_conf(spark, LARGE_DATA_CONF):
        yield
