import os
from pathlib import Path

import pytest

from dictdock.session import build_session
from tests.naive.formats import LandingData
from tests.support.awkward import write_edge_case_landing
from tests.support.builders import arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset and daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> LandingData:
    return LandingData(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> LandingData:
    return LandingData(
        write_edge_case_landing(tmp_path_factory.mktemp("awkward"), seed=1)
    )


@pytest.fixture(scope="session", params=["awkward", "sample"])
def landing(request) -> LandingData:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with the schema of the named landing table."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))
