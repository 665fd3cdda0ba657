import os

import pytest
from pyspark.sql import DataFrameWriter

from cartilha.session import build_session
from cartilha.sources.lake import Lake
from tests.hostile_data import write_hostile_tables

pytest.register_assert_rewrite("tests.support")

# The tests run many short jobs that finish before the optimising JIT compiler would pay off.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Keep even tiny tables in multiple partitions, so that groups are actually split across tasks.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins, so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to files."""
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hostile")
    write_hostile_tables(folder)
    return str(folder)


@pytest.fixture
def folder(request):
    """Resolve the source folder fixture named by an indirect test parameter."""
    return request.getfixturevalue(request.param)
