import os
import tempfile

import pytest

from spendcast.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
            "spark.driver.memory": "8g"}
    probe = build_session("local[8]", "spendcast-tests", conf)
    if not probe.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="spendcast-tests-")
        probe.conf.set("spark.checkpoint.dir", root)
        probe.sparkContext.setCheckpointDir(root)
    yield probe
    probe.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="spendcast-test-")
