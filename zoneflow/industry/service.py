"""Client for the live consumption API."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame

from zoneflow.sources.calls import FunctionService, Page
from zoneflow.sources.http import OK, HttpClient, Request, Response


@dataclass
class ConsumptionService:
    """A :class:`~zoneflow.plans.window_load.WindowService` that treats each API dataset as a source.

    The API interprets window bounds in ``time_zone``: ``dk`` for Danish days, or ``utc`` for intraday windows.
    """

    base_url: str
    client: HttpClient = field(default_factory=HttpClient)
    page_size: int | None = None
    time_zone: str = "dk"

    @property
    def max_parallel(self) -> int:
        """The maximum number of concurrent fetch tasks."""
        return self.client.max_parallel

    def fetch(self, windows_df: DataFrame) -> DataFrame:
        """Fetch all windows, sending the requests from the executors."""
        return FunctionService(self.get_pages, self.max_parallel).fetch(windows_df)

    def get_pages(self, start: datetime, end: datetime, source: str) -> list[Page]:
        """Paginate through a dataset between two wall-clock times, up to the total reported by the first page.

        If an empty page arrives before that total is reached, it is returned with no status so that the window fails.
        """
        pages, offset, total = [], 0, None
        while True:
            response = self.client.send(self._request(start, end, source, offset))
            n_records, reported_total = _parse_page_size_and_total(response)
            total = reported_total if total is None else total
            if n_records == 0 and offset < total:
                return [*pages, Page(offset, None, None)]
            pages.append(Page(offset, *response))
            if n_records is None or offset + n_records >= total:
                return pages
            offset += n_records

    def _request(
        self, start: datetime, end: datetime, dataset: str, offset: int
    ) -> Request:
        bounds = {"start": f"{start:%Y-%m-%dT%H:%M}", "end": f"{end:%Y-%m-%dT%H:%M}"}
        params = {"offset": offset, **bounds, "timezone": self.time_zone}
        if self.page_size:
            params["limit"] = self.page_size
        return Request(
            f"{self.base_url}/dataset/{quote(dataset, safe='')}?{urlencode(params)}"
        )


def _parse_page_size_and_total(response: Response) -> tuple[int | None, int]:
    """Return the page's record count (``None`` for a failed or malformed response) and its reported total."""
    try:
        body = json.loads(response.text) if response.status == OK else None
    except (TypeError, ValueError):
        body = None
    match body:
        case {"records": list(records), "total": int(total)}:
            return len(records), total
        case {"records": list(records)}:
            return len(records), 0
    return None, 0
