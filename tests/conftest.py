import os
from pathlib import Path

import pytest

from pagemill.scratch import clear_scratch
from pagemill.session import build_session
from tests.awkward_crawl import write_edge_case_crawl
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with task retries and an unusual time zone to expose time zone dependencies."""
    session = build_session(
        "pagemill-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Return dataset directories by name: a realistic sample, an edge-case dataset and an empty dataset."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_edge_case_crawl(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
