"""Executor-side code for service lookups: one rate-limited GET request per row."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus

import pyarrow as pa

# Takes a URL and a timeout in seconds. Returns the status and body, or raises if no response is received.
Transport = Callable[[str, float], tuple[int, str | None]]

_RESPONSE_COLUMNS = (
    ("status", pa.int32()),
    ("body", pa.string()),
    ("error", pa.string()),
)


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request and return the status and body, even for HTTP errors. This is the default transport."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class RateLimitedFetcher:
    """Callable for `mapInArrow` that fetches each row's `url` and adds `status`, `body` and `error`."""

    transport: Transport
    interval: float
    timeout: float
    throttle_pause: float
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [self._ask(url) for url in batch.column("url").to_pylist()]
            for index, (name, data_type) in enumerate(_RESPONSE_COLUMNS):
                batch = batch.append_column(
                    name,
                    pa.array([response[index] for response in responses], data_type),
                )
            yield batch

    def _ask(self, url: str) -> tuple[int | None, str | None, str | None]:
        status = body = error = None
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout)
        except Exception as exc:
            error = str(exc) or type(exc).__name__
        remaining_interval = self.interval - (time.monotonic() - start_time)
        self.sleep(
            max(
                remaining_interval,
                self.throttle_pause if status == HTTPStatus.TOO_MANY_REQUESTS else 0.0,
            )
        )
        return status, body, error
