from pathlib import Path

import pytest

from dayloom.session import build_session
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing
from tests.support import land_empty_zone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Skip the optimising JIT compiler: it doesn't pay off for thousands of tiny one-off plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path):
    """A landing zone with the two lookup tables populated and all other tables empty."""
    land_empty_zone(tmp_path / "landing")
    return tmp_path / "landing"


@pytest.fixture
def opened(monkeypatch):
    """Record the files that jobs read through ``Landing.files``, as ``<table>/<file stem>``."""

    def files_spy(landing, table_name, uris):
        opened_files.update(f"{table_name}/{Path(uri).stem}" for uri in uris)
        return original_files(landing, table_name, uris)

    opened_files = set()
    original_files = Landing.files
    monkeypatch.setattr(Landing, "files", files_spy)
    return opened_files
