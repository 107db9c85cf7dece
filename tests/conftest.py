import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from talentlake.session import WAREHOUSE_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="talentlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (SparkSession.builder.master("local[*]").appName("talentlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
