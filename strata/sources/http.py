"""Sending API requests from Spark tasks and logging every attempt.

:func:`fetch_responses` maps a table of requests to a table of attempts with
``mapInPandas``: each task opens one transport (one HTTP session) for its
partition and works through its requests, so connections are reused and the
work spreads over the cluster. A request is tried up to ``retries`` times
with exponential back-off; transport errors, timeouts and 5xx or 429
answers are retried, other 4xx answers are final. Every attempt becomes one
row, so the log keeps the whole story.

Spark may run a task again (executor loss, speculation), which would send
its requests again, so only GET requests are retried and methods other than
GET need ``allow_unsafe=True`` at all.

A transport is any callable ``(request: dict, timeout: float) -> (status,
body)`` that raises on transport failure; :func:`urllib_transport` is the
default, and tests pass their own.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[dict, float], tuple]
TransportFactory = Callable[[], Transport]

ATTEMPT_SCHEMA = ("request_id long, attempt int, status_code int, body string, error string, "
                  "elapsed_ms long, received_at timestamp")


def urllib_transport() -> Transport:
    """A plain HTTP transport from the standard library."""
    def send(request: dict, timeout: float):
        data = request.get("body")
        req = urllib.request.Request(request["url"], method=request.get("method") or "GET",
                                     data=data.encode("utf-8") if data is not None else None,
                                     headers=dict(request.get("headers") or {}))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return send


def _retryable(status) -> bool:
    return status is None or status >= 500 or status == 429


def _attempts(rows: Iterator[pd.DataFrame], factory: TransportFactory, retries: int, backoff: float,
              timeout: float, allow_unsafe: bool, sleep) -> Iterator[pd.DataFrame]:
    transport = factory()
    for batch in rows:
        out = []
        for request in batch.to_dict("records"):
            method = (request.get("method") or "GET").upper()
            if method != "GET" and not allow_unsafe:
                out.append((request["request_id"], 1, None, None, f"{method} not sent: unsafe to repeat",
                            0, pd.Timestamp.now(tz="UTC")))
                continue
            tries = retries if method == "GET" else 1
            for attempt in range(1, tries + 1):
                start = time.perf_counter()
                status, body, error = None, None, None
                try:
                    status, body = transport(request, timeout)
                except Exception as exc:  # any transport failure is logged, not raised
                    error = f"{type(exc).__name__}: {exc}"
                elapsed = int((time.perf_counter() - start) * 1000)
                out.append((request["request_id"], attempt, status, body, error, elapsed,
                            pd.Timestamp.now(tz="UTC")))
                if error is None and not _retryable(status):
                    break
                if attempt < tries:
                    sleep(backoff * (2 ** (attempt - 1)))
        yield pd.DataFrame(out, columns=["request_id", "attempt", "status_code", "body", "error",
                                         "elapsed_ms", "received_at"]).astype(
            {"status_code": "Int32", "attempt": "int32", "elapsed_ms": "int64"})


def fetch_responses(requests: DataFrame, factory: TransportFactory = urllib_transport, retries: int = 3,
                    backoff: float = 0.3, timeout: float = 10.0, allow_unsafe: bool = False,
                    sleep=time.sleep) -> DataFrame:
    """One row per attempt for every request (``request_id, method, url`` and
    optional ``headers`` map and ``body``), with a ``response_id``."""
    out = requests.mapInPandas(
        lambda it: _attempts(it, factory, retries, backoff, timeout, allow_unsafe, sleep), ATTEMPT_SCHEMA)
    return out.select(F.xxhash64("request_id", "attempt").alias("response_id"), "*")
