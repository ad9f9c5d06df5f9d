import os
from functools import cache

import duckdb
import pytest

from changeflow.session import build_session
from changeflow.sinks import console
from changeflow.sources.dataset import SCHEMAS
from changeflow.storage.workspace import Workspace
from changeflow.streaming.runner import JobOptions
from tests.helpers import as_dicts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a half-hour offset to expose time zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture
def options(tmp_path):
    return JobOptions(str(tmp_path / "checkpoint"), drain=True, restart_delay_seconds=0)


@pytest.fixture
def printed(tmp_path, monkeypatch):
    """Redirect executor console output to a file and return a function that reads its lines."""
    path = tmp_path / "console.txt"

    def write(text):
        with path.open("ab", buffering=0) as file:
            file.write(text.encode())

    monkeypatch.setattr(console, "write_out", write)
    return lambda: path.read_text("utf-8").splitlines()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs DuckDB SQL on the test dataset and returns rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

        def run_query(statement):
            result = connection.execute(statement)
            column_names = [column[0] for column in result.description]
            return [
                dict(zip(column_names, row, strict=True)) for row in result.fetchall()
            ]

        yield run_query


@pytest.fixture(scope="session")
def result_of(spark, data_dir):
    """Return a function that collects a query on the test dataset as dicts, cached per session."""
    return cache(lambda query: as_dicts(query(spark, data_dir)))
