"""Shared pytest fixtures, including the Spark session and input data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables
from trackerlake.session import build_session
from trackerlake.sources.batches import BatchLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Fail on implicit cross joins so that missing join keys are caught in every job under test.
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopped_while_writing(monkeypatch):
    """Return a context manager that fails a write to the given table, leaving data files but no _SUCCESS marker."""

    @contextmanager
    def inject_write_failure(table_name: str):
        original_write = BatchLog.write

        def write_then_fail(log, df, batch):
            if f"/{table_name}/" not in f"{log.path}/":
                return original_write(log, df, batch)
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.parquet(f"{log.path}/batch={batch}", "overwrite")
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(BatchLog, "write", write_then_fail)
            yield

    return inject_write_failure


@pytest.fixture
def scratch_tables(spark):
    """Return a function that counts the scratch directories created by the test and not yet removed."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    return lambda: len(set(checkpoint_dir.iterdir()) - initial_paths)


@pytest.fixture
def bytes_read(spark):
    """Return a function that measures the bytes Spark reads from local files while running a callable."""

    def get_total_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    def measure_bytes_read(func) -> int:
        bytes_before = get_total_bytes_read()
        func()
        return get_total_bytes_read() - bytes_before

    return measure_bytes_read
