import os

import duckdb
import pytest

from changeflow.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_sql():
    """Return a function that runs DuckDB SQL on a directory's corpus tables and returns tuples."""

    def run_query(sf_dir, statement):
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'"
                )
            return connection.execute(statement).fetchall()

    return run_query
