"""Calling the remote catalogue service from executors.

A *caller* maps a DataFrame of requests ``(load_ts, endpoint, movie_id|page, path,
attempt)`` to a DataFrame of responses with ``status``, ``body`` and ``fetched_at``
added. :func:`http_caller` issues real HTTP requests inside ``mapInPandas`` tasks:
requests are spread over ``tasks`` partitions, each task paces itself so the total
rate stays under ``max_requests_per_second``, and the transport is built on the
executor, so tokens never travel inside rows or plans.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


class UrlTransport:
    """Plain HTTPS GET with a bearer token read from an environment variable on the
    executor. Network errors become status 599 with the error text as body."""

    def __init__(self, base_url: str, token_env: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token_env = token_env
        self.timeout = timeout

    def get(self, path: str) -> tuple[int, str | None]:
        import os
        import urllib.error
        import urllib.request

        req = urllib.request.Request(f"{self.base_url}/{path.lstrip('/')}")
        if self.token_env and os.environ.get(self.token_env):
            req.add_header("Authorization", f"Bearer {os.environ[self.token_env]}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except Exception as err:
            return 599, str(err)


#: Answers that a task holds before it hands them on.
SLICE = 100


def http_caller(transport_factory: Callable[[], object], tasks: int = 8,
                max_requests_per_second: float = 40.0, key: str = "path") -> Callable[[DataFrame], DataFrame]:
    """A caller issuing one GET per request row from ``tasks`` concurrent tasks."""
    interval = tasks / max_requests_per_second if max_requests_per_second > 0 else 0.0

    def call(requests: DataFrame) -> DataFrame:
        schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)

        def fetch(batches):
            import pandas as pd

            transport = transport_factory()
            last = 0.0
            slices = (pdf.iloc[i : i + SLICE] for pdf in batches for i in range(0, len(pdf), SLICE))
            for pdf in slices:
                statuses, bodies, stamps = [], [], []
                for path in pdf["path"]:
                    wait = last + interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    status, body = transport.get(path)
                    statuses.append(status)
                    bodies.append(body)
                    stamps.append(datetime.now(timezone.utc).replace(tzinfo=None))
                yield pdf.assign(status=pd.Series(statuses, dtype="int32"), body=bodies,
                                 fetched_at=pd.to_datetime(stamps))

        return requests.repartition(tasks, key).mapInPandas(fetch, schema)

    return call
