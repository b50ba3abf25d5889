import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def folder(name: str) -> str:
    return f"{DATA.rstrip('/')}/{name}"


def odd_folder() -> str | None:
    path = os.path.join(os.path.dirname(DATA.rstrip("/")), "odd")
    alt = os.path.join(DATA, "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    return None
