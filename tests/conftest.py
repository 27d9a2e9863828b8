import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCHEMAS = __import__("marketflow.schemas", fromlist=["SCHEMAS"]).SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small hand-built tables under a fresh data folder."""

    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS.get(name)).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write
