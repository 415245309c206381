import os
import shutil
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from wattweave.operators.ordered import MAX_GROUP_ROWS_KEY
from wattweave.session import build_session
from wattweave.sources.parquet import ParquetSource
from wattweave.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # On small test data, the optimising JIT compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a large, fractional UTC offset with DST to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def first_warehouse(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("first")))


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Treat every group of more than eight rows as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_KEY, "8")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_KEY)
