import os
from pathlib import Path
from uuid import uuid4

import pytest

from tests.odd_shop import write_shop_tables
from tillhouse.session import build_session
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.paths import StoragePath

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("odd"), Path(small_data), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("empty"), Path(small_data), seed=None
    )


@pytest.fixture(params=["medium", "odd", "empty"])
def any_data(request) -> str:
    """Parametrize a test over the regular, edge-case and empty shop datasets."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def folder(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, tmp_path)


@pytest.fixture
def lakehouse(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lakehouse"))


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of a new in-memory Derby database. It runs in the Spark JVM, so no server is needed."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"
