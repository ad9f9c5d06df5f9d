"""Webhook sink that posts messages from the executors and records each delivery outcome."""

from __future__ import annotations

import http.client
import math
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from ssl import SSLEOFError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, bytes, float], int]
"""A callable that posts a body to a URL with a timeout in seconds and returns the HTTP status."""

OUTCOME_SCHEMA = "outcome STRING, status INT, error STRING"

# Headers sent with every request.
HEADERS = {
    "Content-Type": "application/json; charset=utf-8",
    "Accept": "application/json",
}


class HttpTransport:
    """An HTTP transport that reuses one keep-alive connection per host and thread."""

    def __init__(self) -> None:
        self._connections: dict[tuple, http.client.HTTPConnection] = {}

    def __call__(self, url: str, body: bytes, timeout: float) -> int:
        scheme, host, path, query, _ = urlsplit(url)
        key = (scheme, host, threading.get_ident())
        target = (path or "/") + (query and f"?{query}")
        if key in self._connections:
            # The server may have closed the idle connection, which is only detected on reuse.
            with suppress(ConnectionError, SSLEOFError):
                return self._exchange(key, target, body)
        connection_cls = (
            http.client.HTTPSConnection
            if scheme == "https"
            else http.client.HTTPConnection
        )
        self._connections[key] = connection_cls(host, timeout=timeout)
        return self._exchange(key, target, body)

    def _exchange(self, key: tuple, target: str, body: bytes) -> int:
        connection = self._connections[key]
        try:
            connection.request("POST", target, body, HEADERS)
            response = connection.getresponse()
            response.read()
        except Exception:
            self._connections.pop(key).close()
            raise
        return response.status


@dataclass(frozen=True)
class Webhook:
    """Configuration for a webhook endpoint.

    Each task sends about ``posts_per_task`` messages, with up to ``concurrency`` in flight.
    The URL usually contains a secret key, so it is never printed or persisted.
    """

    url: str = field(repr=False)
    timeout: float = 10.0
    concurrency: int = 1
    transport: Transport = field(default_factory=HttpTransport)
    posts_per_task: int = 1_000


def post_messages(messages: DataFrame, webhook: Webhook) -> DataFrame:
    """Post each ``body`` once and add its ``outcome``, HTTP ``status`` and ``error`` type.

    The outcome is ``delivered``, ``refused``, ``timeout`` or ``failed``; a failure does not stop
    other requests. The input is counted first, so it should be materialized or cached. Every
    evaluation of the result resends the requests, so write it once and read the saved output.
    """
    outcome_schema = StructType.fromDDL(OUTCOME_SCHEMA)
    post = partial(_post_once, webhook.transport, webhook.url, webhook.timeout)
    # Size tasks by message count: latency does not depend on payload size, and a retried task
    # resends all its requests. The shuffle also completes all upstream work first, so upstream
    # failures cannot cause duplicate requests.
    n_partitions = max(math.ceil(messages.count() / webhook.posts_per_task), 1)
    return messages.repartition(n_partitions).mapInArrow(
        partial(_post_batches, post, webhook.concurrency),
        StructType([*messages.schema, *outcome_schema]),
    )


def _post_once(
    transport: Transport, url: str, timeout: float, body: str
) -> tuple[str, int | None, str | None]:
    try:
        status = transport(url, body.encode("utf-8"), timeout)
    except Exception as exc:
        reason = getattr(exc, "reason", None)
        cause = reason if isinstance(reason, Exception) else exc
        outcome = "timeout" if isinstance(cause, TimeoutError) else "failed"
        return outcome, None, type(cause).__name__
    return "delivered" if 200 <= status < 300 else "refused", status, None


def _post_batches(
    post: Callable[[str], tuple], concurrency: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    outcome_type = pa.struct(
        {"outcome": pa.string(), "status": pa.int32(), "error": pa.string()}
    )
    with ThreadPoolExecutor(concurrency) as pool:
        map_fn = pool.map if concurrency > 1 else map
        for batch in batches:
            results = pa.array(
                list(map_fn(post, batch["body"].to_pylist())), outcome_type
            )
            yield pa.record_batch(
                [*batch.columns, *results.flatten()],
                names=[*batch.schema.names, *outcome_type.names],
            )
