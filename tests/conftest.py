"""Shared fixtures for the Spark session and input tables."""

import itertools
import os

import pyarrow.parquet as pq
import pytest
from tickloom.session import build_session
from tickloom.sources.tables import table_path


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # `rows_read` needs metrics for every stage; above this limit Spark evicts even recent stages.
        "spark.ui.retainedStages": "100000",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_data_dir(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Return a function that runs a predefined query on test DataFrames, passed by table name."""

    def run_query(query, **tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(table_path(str(input_dir), name))
        return query(spark, str(input_dir))

    return run_query


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the rows Spark reads from files and checkpoints during an action."""
    sc = spark.sparkContext._jsc.sc()

    def count_input_records(action):
        first_stage_id = sc.dagScheduler().nextStageId()
        action()
        sc.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
        return sum(
            sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records
