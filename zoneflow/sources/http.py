"""Minimal HTTP client for ingestion tasks, with retries, rate limiting and error classification."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = HTTPStatus.OK.value
UNAUTHORIZED = HTTPStatus.UNAUTHORIZED.value
TOO_MANY_REQUESTS = HTTPStatus.TOO_MANY_REQUESTS.value
UNAVAILABLE = HTTPStatus.SERVICE_UNAVAILABLE.value

TIMEOUT_SECONDS = 120


class ServiceError(Exception):
    """The service returned an HTTP status other than 200."""

    def __init__(self, status: int) -> None:
        super().__init__(status)
        self.status = status


class TooManyRequestsError(ServiceError):
    """The service's rate limit was reached."""


class ServiceUnavailableError(ServiceError):
    """The service is temporarily unavailable."""


@dataclass(frozen=True)
class Request:
    """A GET request, or a POST if it has a body. Headers are omitted from the repr because they contain tokens."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = None


class Response(NamedTuple):
    """An HTTP response with any status code."""

    status: int
    text: str | None

    def raise_for_status(self) -> None:
        """Raise the matching :class:`ServiceError` if the status is not 200."""
        if self.status != OK:
            errors = {
                TOO_MANY_REQUESTS: TooManyRequestsError,
                UNAVAILABLE: ServiceUnavailableError,
            }
            raise errors.get(self.status, ServiceError)(self.status)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings with exponential backoff for rate limits, outages and connection errors."""

    max_attempts: int = 3
    first_wait_seconds: float = 12.0
    max_wait_seconds: float = 300.0
    statuses: tuple[int, ...] = (TOO_MANY_REQUESTS, UNAVAILABLE)

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def waits(self) -> list[float]:
        """Return the backoff delay in seconds before each retry."""
        delays = (
            self.first_wait_seconds * 2**retry for retry in range(self.max_attempts - 1)
        )
        return [min(delay, self.max_wait_seconds) for delay in delays]


def send_over_network(request: Request) -> Response:
    """Send a request with urllib (the default transport). Request headers are not forwarded on redirects."""
    prepared = urllib.request.Request(
        request.url, None if request.body is None else request.body.encode("utf-8")
    )
    for name, value in request.headers.items():
        prepared.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(prepared, timeout=TIMEOUT_SECONDS) as response:
            return Response(response.status, response.read().decode("utf-8"))
    except urllib.error.HTTPError as response:
        return Response(response.code, response.read().decode("utf-8", "replace"))


@dataclass
class HttpClient:
    """An HTTP client with retries and rate limiting.

    Each of the ``max_parallel`` tasks gets its own copy, throttled to its share of ``requests_per_second``.
    """

    transport: Callable[[Request], Response] = send_over_network
    retry: RetryPolicy = RetryPolicy()
    max_parallel: int = 4
    requests_per_second: float | None = None
    _next_request_at: float = field(default=0.0, init=False, repr=False)

    def send(self, request: Request) -> Response:
        """Send a request with retries. Return the final attempt's response or propagate its error."""
        for delay in self.retry.waits():
            with suppress(OSError, HTTPException):
                response = self._send_paced(request)
                if response.status not in self.retry.statuses:
                    return response
            time.sleep(delay)
        return self._send_paced(request)

    def _send_paced(self, request: Request) -> Response:
        if self.requests_per_second:
            now = time.time()
            scheduled_at = max(self._next_request_at, now)
            # Measure from the scheduled send time so that oversleeping does not delay all later requests.
            self._next_request_at = (
                scheduled_at + self.max_parallel / self.requests_per_second
            )
            time.sleep(scheduled_at - now)
        return self.transport(request)


def response_failure_reason(is_parseable: Column) -> Column:
    """Return a response's failure reason, or null if ``http_status`` is 200 and ``is_parseable`` is true."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_reply")
        .when(status == TOO_MANY_REQUESTS, "too_many_requests")
        .when(status == UNAVAILABLE, "unavailable")
        .when(status != OK, "error")
        .when(~is_parseable, "malformed")
    )


def successful_payload() -> Column:
    """Return ``payload`` if ``http_status`` is 200, otherwise null."""
    return F.when(F.col("http_status") == OK, F.col("payload"))
