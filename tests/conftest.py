import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import write_tables
from tests.odd_tables import make_edge_case_tables
from trendrank.operators.hot_keys import HOT_KEY_ROWS_SETTING

# The tests run thousands of tiny Spark jobs, too short to benefit from the optimising JIT compiler.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving to check that no result depends on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=3))


@pytest.fixture(scope="module")
def split_hot_keys(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling plans."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "5")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(scope="module")
def run_side_by_side(request):
    """Run the jobs for a test's selected cases concurrently and return their futures by name.

    On small tables, single-threaded query planning dominates, so running jobs sequentially is slow.
    """

    def run_all(test_func, run_job):
        cases = (item for item in request.session.items if item.function is test_func)
        names = [case.callspec.params["name"] for case in cases]
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {name: pool.submit(run_job, name) for name in names}

    return run_all
