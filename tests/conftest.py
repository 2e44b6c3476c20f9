"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; it has no default.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from motionlake import session as ml_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[8]")
        .appName("motionlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # A thousand old query plans, kept by default, would fill the memory of a long test run.
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        shared = str(tmp_path_factory.mktemp("shared"))
        spark.sparkContext.setCheckpointDir(shared)
        spark.conf.set("spark.checkpoint.dir", shared)
    ml_session.prepare(spark)
    yield spark


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf001(request) -> str:
    """A small table folder: the 0.01 scale and, when present, the copy
    with nulls, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")
