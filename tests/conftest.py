import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from doorpulse.cluster import build_session, get_checkpoint_dir

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "doorpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def limit(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Lower the library's size limits for one test, so that small inputs exercise the large-input query plans."""
    overridden_keys = []

    def set_limits(**limits: int) -> None:
        for name, value in limits.items():
            overridden_keys.append(f"spark.doorpulse.{name}")
            spark.conf.set(overridden_keys[-1], str(value))

    yield set_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def outcomes() -> dict[tuple[Callable, Callable], Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes: dict
) -> Callable[[Callable], None]:
    """Run all selected cases of a test parametrised by ``query`` concurrently, and report each result separately.

    On small tables, Spark planning and job startup dominate a query's runtime, so this saves minutes.
    """
    test_func = request.function

    def run_concurrently(check: Callable[[Callable], None]) -> None:
        case_key = test_func, request.node.callspec.params["query"]
        if case_key not in outcomes:
            get_checkpoint_dir(spark)
            selected_queries = [
                item.callspec.params["query"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(5) as pool:
                outcomes.update(
                    {
                        (test_func, query): pool.submit(check, query)
                        for query in selected_queries
                    }
                )
        outcomes[case_key].result()

    return run_concurrently
