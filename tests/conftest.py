import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pytest

from tests.tables import make_edge_case_tables, write_tables
from tillwise.session import get_or_create_session
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(supplied_tables) -> str:
    return str(supplied_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(supplied_tables) -> str:
    return str(supplied_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(request, outcomes) -> Callable[[Callable[..., Any]], Any]:
    """Run a check concurrently for all selected parametrizations of the current test.

    Spark jobs on tiny tables spend most of their time waiting, so this is much faster than running
    them sequentially. Each test case still reports its own result or failure.
    """

    def run(check: Callable[..., Any]) -> Any:
        if request.node.nodeid not in outcomes:
            test_cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(8) as pool:
                for item in test_cases:
                    outcomes[item.nodeid] = pool.submit(check, **item.callspec.params)
        return outcomes[request.node.nodeid].result()

    return run
