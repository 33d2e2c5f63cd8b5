"""Fixtures shared by all tests."""

import pytest

from tests.odd_market import generate_edge_case_tables
from tests.support import write_archive
from tickloom.operators.series import ROWS_PER_SLICE_CONF
from tickloom.session import build_session
from tickloom.sources.folders import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "3g",
        # On small datasets, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        # Retaining the default 1,000 completed query plans would fill the heap.
        "spark.sql.ui.retainedExecutions": "10",
        # Use a large, fractional UTC offset to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Small enough that every series spans multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def slice_size(spark):
    """Yield a function that overrides the rows-per-slice setting for the current test."""
    yield lambda num_rows: spark.conf.set(ROWS_PER_SLICE_CONF, str(num_rows))
    spark.conf.unset(ROWS_PER_SLICE_CONF)


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )
