import os
from pathlib import Path

import pytest

from feedops import settings
from feedops.session import DEFAULTS, build_session, get_shared_dir
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.concurrency import OUTCOME_KEY, spark_tests_running
from tests.helpers import create_session_with_options
from tests.plan_guard import install_plan_guards

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.retainedJobs": "100000",
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    get_shared_dir(session)
    with pytest.MonkeyPatch.context() as patch:
        install_plan_guards(patch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def plain(spark):
    """Return a session with Spark's defaults instead of the library's, as a caller might supply."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, DEFAULTS):
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a non-UTC session that forces small inputs through the large-data code paths."""
    options = {
        settings.SLICE_ROWS.key: 6,
        settings.TILE_ROWS.key: 24,
        settings.BROADCAST_BYTES.key: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.crossJoin.enabled": False,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return create_session_with_options(spark, options)


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(sample, awkward, empty) -> dict[str, Path]:
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="session", autouse=True)
def running_tests(request):
    with spark_tests_running(request):
        yield


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already submitted to the thread pool instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
