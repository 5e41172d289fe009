"""Tests for name pattern, code page, schema limit and database settings, using synthetic files."""

import pytest

from dictdock import cli
from dictdock.settings import CONF_PREFIX, SETTINGS
from tests.support.builders import at, dbf

PADDING = f"<!--{'x' * 300_000}-->"


@pytest.fixture(autouse=True)
def restore_settings(spark):
    yield
    for name in SETTINGS:
        spark.conf.unset(CONF_PREFIX + name)


def test_database_option_is_rejected_when_command_uses_no_database(spark, awkward):
    with pytest.raises(SystemExit, match="uses no database"):
        cli.main(
            ["--database", "unread.toml", "report", "package_scan", awkward.folder],
            spark,
        )
