"""Shared fixtures: one local Spark session and the test-data folders.

Test data lives under the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01, sf0.1 and odd). The session gets its own
fresh shared folder and warehouse under a new temporary directory, since a
test machine has no cluster storage.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def data_dir():
    def pick(name: str) -> str:
        return os.path.join(data_root(), name)

    return pick


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cargoline-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cargoline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
