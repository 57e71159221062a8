"""HTTP client for the meter service API."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import scratch
from zoneflow.meters.replies import (
    DETAILS_ENDPOINT,
    METER_LIST_ENDPOINT,
    TOKEN_ENDPOINT,
)
from zoneflow.meters.rollups import GRAINS
from zoneflow.sources.calls import FunctionService, Page, call_per_row
from zoneflow.sources.http import (
    UNAUTHORIZED,
    HttpClient,
    Request,
    Response,
    ServiceError,
)

# API endpoint paths.
TOKEN_PATH = "/api/token"
METER_LIST_PATH = "/api/meteringpoints/meteringpoints"
DETAILS_PATH = "/api/meteringpoints/meteringpoint/getdetails"
TIME_SERIES_PATH = "/api/meterdata/gettimeseries"

# Access tokens expire after 24 hours.
TOKEN_RENEWAL_SECONDS = 23 * 3600


@dataclass(frozen=True)
class FileTokenStore:
    """Refresh tokens stored one file per account in a directory all executors can read, such as a mounted secret."""

    folder: str

    def __call__(self, account: str) -> str:
        return (
            Path(self.folder, quote(account, safe=""))
            .read_text(encoding="utf-8")
            .strip()
        )


@dataclass
class _AccountSession:
    """Cached access token and meter IDs for the account a task is processing."""

    account: str
    token: str = field(repr=False)
    renew_at: float
    meter_ids: list[str] | None = None


@dataclass
class MeterService:
    """A :class:`~zoneflow.plans.window_load.WindowService` whose sources are accounts.

    ``stored_token`` looks up an account's long-lived refresh token. It runs on the executors, and access
    tokens stay in task memory, so neither token appears in a row, query plan or log.
    """

    base_url: str
    stored_token: Callable[[str], str]
    client: HttpClient = field(default_factory=HttpClient)
    grain: str = "Actual"
    meters_per_request: int = 10
    token_renewal_seconds: float = TOKEN_RENEWAL_SECONDS
    _login: _AccountSession | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"the grain must be one of {GRAINS}, not {self.grain!r}")

    def __getstate__(self) -> dict[str, object]:
        return {**self.__dict__, "_login": None}

    @property
    def max_parallel(self) -> int:
        """The maximum number of concurrent fetch tasks."""
        return self.client.max_parallel

    def fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch the time series for all windows, running the requests on the executors."""
        return FunctionService(self.get_time_series, self.max_parallel).fetch(windows)

    def fetch_accounts(self, accounts: DataFrame) -> DataFrame:
        """Fetch each ``account``'s meter list and details in the schema :mod:`~zoneflow.meters.replies` expects."""
        response_schema = "reply_no INT, endpoint STRING, fetched_at TIMESTAMP, http_status INT, payload STRING"
        accounts = accounts.select("account").distinct()
        responses = call_per_row(
            accounts,
            self._numbered_account_replies,
            response_schema,
            self.client.max_parallel,
        )
        response_id = F.xxhash64("account", "fetched_at", "reply_no").alias(
            "response_id"
        )
        responses_with_id = (
            responses.fillna(METER_LIST_ENDPOINT, "endpoint")
            .select(response_id, "*")
            .drop("reply_no")
        )
        return scratch.materialize(responses_with_id, "account-replies")

    def data_token(self, account: str) -> str:
        """Return a valid access token, exchanging the refresh token for a new one only when needed."""
        return self._logged_in(account).token

    def meter_ids(self, account: str) -> list[str]:
        """Return the account's meter IDs. Raises :class:`~zoneflow.sources.http.ServiceError` if a request fails."""
        meter_ids = self._logged_in(account).meter_ids
        if meter_ids is None:
            meter_ids = self._logged_in(account).meter_ids = _parse_meter_ids(
                self._send(account, METER_LIST_PATH)
            )
        return meter_ids

    def get_time_series(
        self, start: datetime, end: datetime, source: str
    ) -> list[Page]:
        """Fetch an account's readings between two dates, returning one page per batch of meters."""
        path = f"{TIME_SERIES_PATH}/{start:%Y-%m-%d}/{end:%Y-%m-%d}/{self.grain}"
        try:
            return list(self._post_meters(source, path, self.meter_ids(source)))
        except ServiceError as error:
            return [Page(0, error.status, None)]

    def _numbered_account_replies(self, account: str) -> list[tuple]:
        responses = enumerate(self._account_replies(account))
        return [
            (index, endpoint, datetime.now(UTC), *response)
            for index, (endpoint, response) in responses
        ]

    def _account_replies(self, account: str) -> Iterator[tuple[str, Response]]:
        try:
            list_response = self._send(account, METER_LIST_PATH)
        except ServiceError as error:
            yield TOKEN_ENDPOINT, Response(error.status, None)
            return
        yield METER_LIST_ENDPOINT, list_response
        try:
            meter_ids = _parse_meter_ids(list_response)
        except (ServiceError, LookupError, TypeError, ValueError):
            return
        if meter_ids:
            for page in self._post_meters(account, DETAILS_PATH, meter_ids):
                yield DETAILS_ENDPOINT, Response(page.http_status, page.payload)

    def _post_meters(
        self, account: str, path: str, meter_ids: list[str]
    ) -> Iterator[Page]:
        for offset in range(0, max(len(meter_ids), 1), self.meters_per_request):
            body = {
                "meteringPoints": {
                    "meteringPoint": meter_ids[
                        offset : offset + self.meters_per_request
                    ]
                }
            }
            yield Page(offset, *self._send(account, path, json.dumps(body)))

    def _send(self, account: str, path: str, body: str | None = None) -> Response:
        """Send an authenticated request, retrying once with a new access token on HTTP 401."""
        response = self.client.send(self._request(path, self.data_token(account), body))
        if response.status == UNAUTHORIZED:
            self._login = None
            response = self.client.send(
                self._request(path, self.data_token(account), body)
            )
        return response

    def _logged_in(self, account: str) -> _AccountSession:
        has_session = self._login is not None and self._login.account == account
        if not has_session or time.time() >= self._login.renew_at:
            response = self.client.send(
                self._request(TOKEN_PATH, self.stored_token(account))
            )
            response.raise_for_status()
            token = json.loads(response.text)["result"]
            renew_at = time.time() + self.token_renewal_seconds
            self._login = _AccountSession(
                account, token, renew_at, self._login.meter_ids if has_session else None
            )
        return self._login

    def _request(self, path: str, token: str, body: str | None = None) -> Request:
        headers = {
            "Authorization": f"Bearer {token}",
            "Content-Type": "application/json",
        }
        return Request(self.base_url + path, headers, body)


def _parse_meter_ids(response: Response) -> list[str]:
    response.raise_for_status()
    return sorted(
        {meter.get("meteringPointId") for meter in json.loads(response.text)["result"]}
        - {None}
    )
