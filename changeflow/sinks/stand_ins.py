"""Stub webhook transports for dry runs and outage simulation without network access."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def accept_everything(url: str, body: bytes, timeout: float) -> int:
    return 200


def fail_by_row_id(url: str, body: bytes, timeout: float) -> int:
    """Simulate failures by row ID: a timeout for multiples of 17, HTTP 500 for multiples of 10."""
    row_id = json.loads(json.loads(body)["text"]["content"]).get("id")
    if type(row_id) is not int:
        return 200
    if row_id % 17 == 0:
        raise TimeoutError(f"no answer within {timeout} seconds")
    return 500 if row_id % 10 == 0 else 200
