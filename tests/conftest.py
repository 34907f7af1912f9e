"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy with nulls and repeated keys).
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

from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="gridlake-test-ckpt-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]")
         .appName("gridlake-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.driver.memory", "6g")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="gridlake-test-", dir="/tmp")
