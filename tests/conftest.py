"""Shared fixtures: one local Spark session for the whole run, and the
folder of test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# The package is imported from this checkout, wherever pytest is started.
ROOT = str(Path(__file__).resolve().parents[1])
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
session = import_module("sitepulse.session")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sitepulse-tests-")
    spark = (SparkSession.builder.master("local[*]")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.ui.enabled", "false")
             .config("spark.driver.memory", "4g")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not session.checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(scratch)
    session.prepare(spark)
    yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return str(data_root / "sf0.01")
