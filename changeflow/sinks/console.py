"""Console sink for inspecting the output of a running stream."""

from __future__ import annotations

import fcntl
import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from changeflow.functions.json_values import to_json

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def console_sink(df: DataFrame) -> None:
    """Print each row as a JSON line. A DataFrame with only one string column is printed as is.

    Each task prints its own rows, so nothing is collected to the driver or truncated. Output goes
    to the executor logs, or to the terminal's stderr in local mode.
    """
    is_json = [dtype for _, dtype in df.dtypes] == ["string"]
    lines = df if is_json else df.select(to_json(struct("*"), keep_nulls=True))
    line_counts = lines.toDF("line").mapInArrow(
        partial(_print_batches, write_out), "n_lines BIGINT"
    )
    line_counts.write.format("noop").mode("append").save()


def write_out(text: str) -> None:
    """Write complete lines to stdout under a lock, since an executor's workers share one pipe."""
    with open(1, "wb", closefd=False) as out:
        fcntl.lockf(out, fcntl.LOCK_EX)
        try:
            out.write(text.encode())
            out.flush()
        finally:
            fcntl.lockf(out, fcntl.LOCK_UN)


def _print_batches(
    write: Callable[[str], None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        write("".join(f"{line}\n" for line in batch["line"].to_pylist()))
        yield pa.record_batch({"n_lines": [len(batch)]})
