"""Fetching documents over HTTP: a table of requests becomes a table of responses.

Requests are spread over tasks by request id; each task fetches its rows
with a small pool of concurrent requests and a per-request timeout, and
returns a row per request:
HTTP status and body, or the transport error. Nothing is raised for a
failed request, so retries can be decided from the table afterwards.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("request_id long, attempt int, status int, body string, error string, "
                   "received_at timestamp, elapsed_ms int")

# (url, timeout seconds) -> (status, body); raises on transport failure.
Transport = Callable[[str, float], tuple[int, str]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP errors return their status."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetcher(transport: Transport, timeout: float, attempt: int, in_flight: int):
    import pandas as pd

    def one(request_id, url):
        start = time.monotonic()
        status = body = error = None
        try:
            status, body = transport(url, timeout)
        except Exception as exc:  # a failed request is a row, not a crash
            error = f"{type(exc).__name__}: {exc}"
        elapsed = int((time.monotonic() - start) * 1000)
        return (request_id, attempt, status, body, error, pd.Timestamp.now(tz="UTC"), elapsed)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=in_flight) as pool:
            for batch in batches:
                out = list(pool.map(one, batch["request_id"], batch["url"]))
                yield pd.DataFrame(out, columns=["request_id", "attempt", "status", "body",
                                                 "error", "received_at", "elapsed_ms"])
    return fetch


def fetch_documents(requests: DataFrame, transport: Transport | None = None,
                    timeout: float = 5.0, attempt: int = 1,
                    parallelism: int | None = None, in_flight: int = 8) -> DataFrame:
    """GET every request's ``url``; one response row per request.

    ``transport`` defaults to a standard-library HTTP GET and can be replaced
    (for example by a test double or a client with connection pooling). Each
    task keeps up to ``in_flight`` requests open at once, since fetching is
    bound by waiting, not by the CPU.
    """
    transport = transport or urllib_transport
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select("request_id", "url").repartition(n, F.col("request_id"))
    return spread.mapInPandas(_fetcher(transport, timeout, attempt, in_flight), RESPONSE_SCHEMA)
