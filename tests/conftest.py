"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample warehouses."""

import os

import pytest

from shelfsmith import Warehouse, build_session
from shelfsmith.streaming.loads import read_loads
from tests.support.expected import ExpectedResults
from tests.support.tables import table, write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def warehouse(spark, data_dir, tmp_path_factory):
    """A sample warehouse with injected nulls, duplicates, unusual strings and skewed keys."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    write_corrupted_copy(f"{data_dir}/sf0.01", warehouse_dir)
    return Warehouse(spark, str(warehouse_dir))


@pytest.fixture(scope="session")
def expected(warehouse):
    """The expected results for ``warehouse``."""
    return ExpectedResults.of_folder(warehouse.folder)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def land(spark, tmp_path):
    """Write each batch of rows as one Parquet file and return a stream over all batches so far."""

    def write_batches(table_name, *batches):
        for rows in batches:
            table(spark, table_name, *rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / table_name)
            )
        return read_loads(
            spark, table_name, str(tmp_path / table_name), files_per_batch=1
        )

    return write_batches


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
