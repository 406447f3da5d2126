"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="roamcart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roamcart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def enriched_orders(spark, data_dir, tmp_path_factory):
    """The folder of a scale's enriched orders (from rows updated before a time, if given), written once."""
    from roamcart.jobs.common import Models

    written = {}

    def path(scale: str, before: str | None = None) -> str:
        if (scale, before) not in written:
            folder = f"{tmp_path_factory.mktemp('enriched')}/orders_enriched"
            Models(spark, f"{data_dir}/{scale}", before).enriched.write.parquet(folder)
            written[scale, before] = folder
        return written[scale, before]

    return path
