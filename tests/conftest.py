import os
from pathlib import Path

import pytest

from closebook.plans.warehouse import warehouse_build
from closebook.session import LOCAL_JVM_OPTIONS, get_session
from tests.support import messy_books, small_books
from tests.support.tables import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs thousands of tiny jobs, so fast JIT compilation matters more than optimised code.
    jvm_options = f"{LOCAL_JVM_OPTIONS} -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = get_session(4, {"spark.driver.extraJavaOptions": jvm_options})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large tables by disabling auto-broadcast joins and partition coalescing and lowering skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    """Return the path to the sample dataset, which covers a chain of about 80 stores."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write small tables with many nulls, ties, duplicates and malformed values, and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("messy"), messy_books.tables())


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Write a financial close dataset that passes every check and can be verified by hand, and return its directory."""
    return write_inputs(tmp_path_factory.mktemp("small"), small_books.TABLES)


@pytest.fixture(scope="session")
def small_warehouse(spark, small_dir, tmp_path_factory) -> str:
    """Build a warehouse from the small dataset and return its directory."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_build(spark, small_dir, warehouse_dir)
    return warehouse_dir
