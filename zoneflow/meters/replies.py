"""Parse meter service responses, which all have the form ``{"result": [...]}``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.expressions import bind, once
from zoneflow.functions.json import parse_object
from zoneflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    QUARTER_HOUR_SECONDS,
    parse_offset_timestamp,
)
from zoneflow.operators.keyed import latest_per_key
from zoneflow.operators.parallelism import spread_for_parsing
from zoneflow.sources.http import (
    OK,
    RetryPolicy,
    successful_payload,
    response_failure_reason,
)
from zoneflow.sources.recorded import RESPONSE_ORDER, get_final_attempts

REQUEST_KEY = ["account", "window_day"]

# Endpoint names for token, meter list and meter details requests.
TOKEN_ENDPOINT = "token"
METER_LIST_ENDPOINT = "meteringpoints"
DETAILS_ENDPOINT = "getdetails"

# Interval length of each resolution the service uses.
RESOLUTION_SECONDS = {
    "PT15M": QUARTER_HOUR_SECONDS,
    "PT1H": HOUR_SECONDS,
    "P1D": DAY_SECONDS,
}

_POINT_SCHEMA = "STRUCT<position: STRING, quantity: STRING, quality: STRING>"
_PERIOD_SCHEMA = f"STRUCT<resolution: STRING, timeInterval: STRUCT<start: STRING>, Point: ARRAY<{_POINT_SCHEMA}>>"
_DOCUMENT_SCHEMA = (
    f"STRUCT<TimeSeries: ARRAY<STRUCT<mRID: STRING, Period: ARRAY<{_PERIOD_SCHEMA}>>>>"
)
_DOCUMENT_HEADER_SCHEMA = "STRUCT<mRID: STRING>"
_METER_SCHEMA = "STRUCT<meteringPointId: STRING, typeOfMP: STRING, gridArea: STRING, postcode: STRING>"


def parse_result(payload: Column, element: str = _DOCUMENT_HEADER_SCHEMA) -> Column:
    """Parse the ``result`` array, returning null unless the payload is a JSON object containing one.

    The default schema checks that documents are well formed but discards their content.
    """
    return parse_object(payload, f"result ARRAY<{element}>")["result"]


def with_points(responses: DataFrame) -> DataFrame:
    """Add ``points``: all time series points in payload order, or null if the response is unusable."""

    def extract_period_points(meter_id: Column, period: Column) -> Column:
        start = F.unix_seconds(parse_offset_timestamp(period.timeInterval.start))
        metadata = F.struct(
            meter_id.alias("meter_id"),
            period.resolution.alias("resolution"),
            start.alias("start"),
        )
        return bind(
            metadata,
            lambda meta: F.transform(
                period.Point, lambda point: point.withField("period", meta)
            ),
        )

    def extract_series_points(series: Column) -> Column:
        return _flat_map(
            series.Period, lambda period: extract_period_points(series.mRID, period)
        )

    points = _flat_map(
        parse_result(successful_payload(), _DOCUMENT_SCHEMA),
        lambda doc: _flat_map(doc.TimeSeries, extract_series_points),
    )
    return spread_for_parsing(responses).withColumn("points", once(points))


def explode_points(
    responses: DataFrame, keep_columns: Sequence[str], outer: bool = False
) -> DataFrame:
    """Explode ``points`` into one row per point. With ``outer``, a response with no points yields a row of nulls.

    Each timestamp is derived from the point's own position, so a missing point does not shift the others.
    """
    exploded = responses.select(
        *keep_columns,
        (F.posexplode_outer if outer else F.posexplode)("points").alias(
            "index", "point"
        ),
    )
    point = F.col("point")
    position = F.when(
        point.position.rlike(r"\A[0-9]{1,6}\z"), point.position.try_cast("int")
    )
    is_valid_quantity = point.quantity.rlike(r"\A-?[0-9]{1,15}(\.[0-9]{1,3})?\z")
    offset_seconds = (position.cast("long") - 1) * step_seconds(point.period.resolution)
    return exploded.select(
        *keep_columns,
        (F.col("index") + 1).alias("point_no"),
        point.period.meter_id.alias("meter_id"),
        point.period.resolution.alias("resolution"),
        position.alias("point_position"),
        F.timestamp_seconds(point.period.start + offset_seconds).alias("reading_ts"),
        F.when(is_valid_quantity, point.quantity.try_cast("decimal(18,3)")).alias(
            "quantity"
        ),
        point.quality.alias("quality"),
    )


def step_seconds(
    resolution: Column, known: Sequence[str] = tuple(RESOLUTION_SECONDS)
) -> Column:
    """Return a resolution's interval length in seconds, or null if the resolution is not in ``known``."""
    return F.coalesce(
        *(F.when(resolution == name, RESOLUTION_SECONDS[name]) for name in known)
    )


def compute_fetch_outcomes(
    responses: DataFrame, retry_policy: RetryPolicy
) -> DataFrame:
    """Compute each time series request's outcome under the retry policy, replaying responses without backoff."""
    n_documents = F.array_size(parse_result(successful_payload())).alias("n_documents")
    attempts = spread_for_parsing(responses).select(
        *REQUEST_KEY, *RESPONSE_ORDER, "http_status", n_documents
    )
    final_attempts = get_final_attempts(attempts, REQUEST_KEY, retry_policy)
    outcome = F.coalesce(
        response_failure_reason(F.col("n_documents").isNotNull()), F.lit("ok")
    ).alias("outcome")
    return final_attempts.select(
        *REQUEST_KEY, "n_attempts", "response_id", "http_status", outcome, "n_documents"
    )


def parse_meter_lists(account_responses: DataFrame) -> DataFrame:
    """Return one row per listed meter. A response with no meters yields a row with ``entry_no`` 0 and its ``outcome``.

    A failed token request counts as a response with no meters. Token payloads are never parsed.
    """
    is_meter_list = F.col("endpoint") == METER_LIST_ENDPOINT
    is_token_failure = (F.col("endpoint") == TOKEN_ENDPOINT) & (
        F.col("http_status") != OK
    )
    meters = F.col("meters")
    outcome = F.when(~is_meter_list, "no_token").otherwise(
        F.coalesce(
            response_failure_reason(meters.isNotNull()),
            F.when(F.array_size(meters) == 0, "empty").otherwise("ok"),
        )
    )
    return (
        account_responses.filter(is_meter_list | is_token_failure)
        .withColumn(
            "meters",
            once(
                parse_result(F.when(is_meter_list, successful_payload()), _METER_SCHEMA)
            ),
        )
        .select(
            "response_id",
            "account",
            outcome.alias("outcome"),
            F.posexplode_outer(meters).alias("index", "meter"),
        )
        .select(
            "response_id",
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_no"),
            "account",
            F.col("meter.meteringPointId").alias("meter_id"),
            "outcome",
        )
    )


def get_latest_details(account_responses: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest meter details per ``key``, which is ``meter_id`` and optionally ``account``."""
    meters = F.posexplode(parse_result(successful_payload(), _METER_SCHEMA)).alias(
        "index", "meter"
    )
    details = (
        account_responses.filter(F.col("endpoint") == DETAILS_ENDPOINT)
        .select("account", *RESPONSE_ORDER, meters)
        .select(
            *("account", *RESPONSE_ORDER, "index"),
            F.col("meter.meteringPointId").alias("meter_id"),
            F.col("meter.typeOfMP").alias("meter_type"),
            F.col("meter.gridArea").alias("grid_area"),
            "meter.postcode",
        )
    )
    latest = latest_per_key(details, key, [*RESPONSE_ORDER, "index"])
    return latest.select(
        *key,
        "meter_type",
        "grid_area",
        "postcode",
        F.col("fetched_at").alias("details_at"),
    )


def listed_meters_with_details(account_responses: DataFrame) -> DataFrame:
    """Return every meter ever listed for an account, with the latest details fetched for that account, if any."""
    join_key = ["account", "meter_id"]
    listed_meters = (
        parse_meter_lists(account_responses).select(*join_key).dropna().distinct()
    )
    return listed_meters.join(
        get_latest_details(account_responses, join_key), join_key, "left"
    )


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and flatten the results, skipping null arrays."""
    return F.flatten(
        F.filter(F.transform(items, func), lambda array: array.isNotNull())
    )
