import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession
from tallyloom.plans.sizing import ROWS_PER_TASK
from tallyloom.plans.staging import OUTPUT_DIR
from tallyloom.session import build_session
from tallyloom.sources.folders import Folder
from tests.crawl.brute_force import Capture, group_by_run, load_captures
from tests.crawl.odd_pages import edge_case_captures
from tests.support import write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny jobs, so codegen and bookkeeping overhead dominate the runtime.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    # A time zone far from UTC, with daylight saving, exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "Australia/Adelaide",
}

# Force small inputs through the large-input code paths: many partitions, split keys and no broadcast joins.
LARGE_INPUT_SETTINGS = {
    ROWS_PER_TASK: "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]", {**SETTINGS, OUTPUT_DIR: str(tmp_path_factory.mktemp("output"))}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    for key, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test with and without the large-input settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def crash_before_write(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes the n-th subsequent ``Folder.publish`` call fail, simulating a job crash."""
    original_publish = Folder.publish

    def inject_failure(fail_on_call: int) -> None:
        call_counter = count(1)

        def failing_publish(folder: Folder, *args: object) -> Folder:
            if next(call_counter) == fail_on_call:
                raise OSError("killed for the test")
            return original_publish(folder, *args)

        monkeypatch.setattr(Folder, "publish", failing_publish)

    return inject_failure


@pytest.fixture(scope="session")
def odd_crawl(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("crawl"), captures=edge_case_captures())


@pytest.fixture(
    scope="module",
    params=[("spark", "data_dir"), ("large_spark", "odd_crawl")],
    ids=["samples", "odd"],
)
def crawl(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return a session and data directory: sample captures, then edge-case captures with large-input settings."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="module")
def captures(crawl: tuple[SparkSession, str]) -> list[Capture]:
    return load_captures(crawl[1])


@pytest.fixture(scope="module")
def runs(captures: list[Capture]) -> dict[str, list[Capture]]:
    return group_by_run(captures)
