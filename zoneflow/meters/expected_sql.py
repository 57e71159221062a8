"""DuckDB reference SQL defining the expected results of the meter queries."""

from zoneflow.expected_sql import (
    CURRENT_CURSORS_CTE,
    danish_date,
    danish_midnight,
    dates,
    floor_timestamp,
    response_array,
    utc_date,
)

KWH = "CAST(sum(quantity) AS DECIMAL(28,3))"
HOUR_START = floor_timestamp("reading_ts", 3600)
_FAILURE = """WHEN http_status = 429 THEN 'too_many_requests' WHEN http_status = 503 THEN 'unavailable'
    WHEN http_status <> 200 THEN 'error' WHEN result IS NULL THEN 'malformed'"""

CURRENT_READINGS = """current_readings AS (
    SELECT * FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC, reading_id DESC) = 1
)"""

RESPONSES = f"""replies AS (
    SELECT *, {response_array("result")} AS result FROM meter_responses
), answers AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (PARTITION BY account, window_day ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

_POINTS = r"""documents AS (
    SELECT response_id, unnest(result) AS item, [generate_subscripts(result, 1)] AS place FROM replies
), series AS (
    SELECT response_id, unnest(items) AS item, place || [generate_subscripts(items, 1)] AS place
    FROM (SELECT response_id, place, json_extract(item, '$.TimeSeries[*]') AS items FROM documents)
), periods AS (
    SELECT response_id, meter_id, unnest(items) AS item, place || [generate_subscripts(items, 1)] AS place
    FROM (
        SELECT response_id, place, item ->> 'mRID' AS meter_id, json_extract(item, '$.Period[*]') AS items FROM series
    )
), raw_points AS (
    SELECT response_id, meter_id, resolution, period_start, unnest(items) AS item,
        place || [generate_subscripts(items, 1)] AS place
    FROM (
        SELECT response_id, place, meter_id, item ->> 'resolution' AS resolution,
            TRY_CAST(item ->> '$.timeInterval.start' AS TIMESTAMPTZ) AS period_start,
            json_extract(item, '$.Point[*]') AS items
        FROM periods
    )
), points AS (
    SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY place) AS INTEGER) AS point_no,
        meter_id, resolution,
        CASE WHEN regexp_full_match(item ->> 'position', '[0-9]{1,6}') THEN CAST(item ->> 'position' AS INTEGER) END
            AS point_position,
        period_start + to_minutes(
            CAST(point_position - 1 AS BIGINT)
            * CASE resolution WHEN 'PT15M' THEN 15 WHEN 'PT1H' THEN 60 WHEN 'P1D' THEN 1440 END
        ) AS reading_ts,
        CASE WHEN regexp_full_match(item ->> 'quantity', '-?[0-9]{1,15}(\.[0-9]{1,3})?')
            THEN CAST(item ->> 'quantity' AS DECIMAL(18,3)) END AS quantity,
        item ->> 'quality' AS quality
    FROM raw_points
)"""

_ACCOUNT_RESPONSES = f"""account_replies AS (
    SELECT *, {response_array("result")} AS result FROM account_responses
), entries AS (
    SELECT *, entry ->> 'meteringPointId' AS meter_id
    FROM (
        SELECT response_id, account, endpoint, fetched_at, unnest(result) AS entry,
            generate_subscripts(result, 1) AS entry_no
        FROM account_replies
    )
)"""
_LAST_ENTRY_FIRST = "ORDER BY fetched_at DESC, response_id DESC, entry_no DESC"

METER_LIST_SCAN = f"""
WITH {_ACCOUNT_RESPONSES}
SELECT response_id, CAST(coalesce(entry_no, 0) AS INTEGER) AS entry_no, reply.account, meter_id,
    CASE WHEN reply.endpoint = 'token' THEN 'no_token' {_FAILURE} WHEN len(result) = 0 THEN 'empty' ELSE 'ok' END
        AS outcome
FROM account_replies AS reply LEFT JOIN entries USING (response_id)
WHERE reply.endpoint = 'meteringpoints' OR (reply.endpoint = 'token' AND http_status <> 200)"""

METER_DETAILS_LOOKUP = f"""
WITH {_ACCOUNT_RESPONSES}, details AS (
    SELECT * FROM entries WHERE endpoint = 'getdetails'
    QUALIFY row_number() OVER (PARTITION BY account, meter_id {_LAST_ENTRY_FIRST}) = 1
)
SELECT account, meter_id, entry ->> 'typeOfMP' AS meter_type, entry ->> 'gridArea' AS grid_area,
    entry ->> 'postcode' AS postcode, fetched_at AS details_at
FROM (SELECT DISTINCT account, meter_id FROM entries WHERE endpoint = 'meteringpoints' AND meter_id IS NOT NULL)
LEFT JOIN details USING (account, meter_id)"""

METER_FETCH_WITH_RETRIES = f"""
WITH {RESPONSES}, attempts AS (
    SELECT *, row_number() OVER so_far AS attempt,
        count(*) FILTER (http_status NOT IN (429, 503)) OVER (so_far ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
            AS n_final_before
    FROM replies WINDOW so_far AS (PARTITION BY account, window_day ORDER BY fetched_at, response_id)
)
SELECT account, window_day, CAST(attempt AS INTEGER) AS n_attempts, response_id, http_status,
    CASE {_FAILURE} ELSE 'ok' END AS outcome, CAST(len(result) AS INTEGER) AS n_documents
FROM attempts WHERE attempt <= 3 AND n_final_before = 0
QUALIFY attempt = max(attempt) OVER (PARTITION BY account, window_day)"""

METER_TIMESERIES_FLATTEN = f"""
WITH {RESPONSES}, {_POINTS}
SELECT response_id, point_no, account, meter_id, resolution, point_position, reading_ts, quantity, quality
FROM points JOIN meter_responses USING (response_id)"""

METER_LANDING_INCREMENTAL_LOAD = f"""
WITH {CURRENT_CURSORS_CTE}, {RESPONSES}, starts AS (
    SELECT DISTINCT account, coalesce({utc_date("delta_state")}, DATE '2023-10-20') AS first_day
    FROM meter_responses
    LEFT JOIN cursors ON from_dataset_name = account AND to_dataset_name = 'meter_timeseries' AND to_layer = 'landing'
), landed AS (
    SELECT account, window_day, payload
    FROM (SELECT account, {dates("first_day", "DATE '2023-11-04'")} AS window_day FROM starts)
    LEFT JOIN answers USING (account, window_day)
    QUALIFY bool_and(result IS NOT NULL) OVER (PARTITION BY account ORDER BY window_day)
)
SELECT account, window_day,
    'electricity_consumption_timeseries_' || strftime(window_day, '%Y%m%dT000000_')
        || strftime(window_day + 1, '%Y%m%dT000000.json') AS file_name,
    payload, max(window_day) OVER (PARTITION BY account) + 1 AS cursor_after
FROM landed"""

_DAILY_CONSUMPTION = f"""
SELECT account, meter_id, {danish_date("reading_ts")} AS local_day, count(*) AS n_points,
    count(*) - count(quantity) AS n_missing, {KWH} AS kwh
FROM (
    SELECT account, meter_id, reading_ts, quantity FROM points JOIN loaded USING (response_id)
    WHERE meter_id IS NOT NULL AND reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, meter_id, reading_ts ORDER BY window_day DESC, point_no DESC) = 1
) GROUP BY ALL"""

METER_LANDING_TO_DAILY_TABLE = f"WITH {RESPONSES}, {_POINTS}, loaded AS (SELECT * FROM answers) {_DAILY_CONSUMPTION}"

METER_DAILY_INCREMENTAL_LOAD = f"""
WITH {RESPONSES}, {_POINTS}, loaded AS (
    SELECT * FROM answers SEMI JOIN ({METER_LANDING_INCREMENTAL_LOAD}) USING (account, window_day)
) {_DAILY_CONSUMPTION}"""

UPSERT_APPEND_SNAPSHOT = """
SELECT meter_id, reading_ts, reading_id, quantity, quality, write_no,
    count(DISTINCT write_no) OVER (PARTITION BY meter_id, reading_ts) AS n_versions
FROM (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2023-11-15 00:00:00+00' THEN 1
        WHEN received_at < TIMESTAMPTZ '2023-12-15 00:00:00+00' THEN 2 ELSE 3 END AS write_no
    FROM meter_readings
)
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC, reading_id DESC) = 1"""

METER_ROLLUP_INTRADAY = f"""
WITH {CURRENT_READINGS}
SELECT grain, meter_id, bucket_start, count(*) AS n_readings, {KWH} AS kwh
FROM (
    SELECT 'Actual' AS grain, reading_ts AS bucket_start, * FROM current_readings
    UNION ALL SELECT 'Quarter', {floor_timestamp("reading_ts", 900)}, * FROM current_readings
    UNION ALL SELECT 'Hour', {HOUR_START}, * FROM current_readings
) GROUP BY ALL"""

METER_ROLLUP_CALENDAR = f"""
WITH {CURRENT_READINGS}
SELECT grain, meter_id, CAST(date_trunc(grain, {danish_date("reading_ts")}) AS DATE) AS period_start,
    count(*) AS n_readings, count(*) - count(quantity) AS n_missing, {KWH} AS kwh
FROM (SELECT *, unnest(['Day', 'Month', 'Year']) AS grain FROM current_readings) GROUP BY ALL"""

METER_CONSUMPTION_BY_GRID_AREA = f"""
WITH {CURRENT_READINGS}, {_ACCOUNT_RESPONSES}, details AS (
    SELECT meter_id, entry ->> 'gridArea' AS area FROM entries WHERE endpoint = 'getdetails'
    QUALIFY row_number() OVER (PARTITION BY meter_id {_LAST_ENTRY_FIRST}) = 1
)
SELECT coalesce(area, 'unknown') AS grid_area, {danish_date("reading_ts")} AS local_day,
    count(DISTINCT meter_id) AS n_meters, count(*) AS n_readings, {KWH} AS kwh
FROM current_readings LEFT JOIN details USING (meter_id) GROUP BY ALL"""

ACCOUNT_PEAK_LOAD = f"""
WITH {CURRENT_READINGS}, hours AS (
    SELECT account, {HOUR_START} AS hour_start, {KWH} AS load
    FROM current_readings WHERE quantity IS NOT NULL GROUP BY ALL
)
SELECT account, CAST(date_trunc('month', {danish_date("hour_start")}) AS DATE) AS local_month,
    count(*) AS n_hours, CAST(sum(load) AS DECIMAL(28,3)) AS kwh, max(load) AS peak_kwh,
    first(hour_start ORDER BY load DESC, hour_start) AS peak_hour,
    CASE WHEN max(load) > 0 THEN CAST(sum(load) AS DOUBLE) / (count(*) * CAST(max(load) AS DOUBLE)) END AS load_factor
FROM hours GROUP BY ALL"""

METER_READING_GAPS = f"""
WITH {CURRENT_READINGS}
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (
    SELECT meter_id,
        lag(reading_ts + to_minutes(if(resolution = 'PT1H', 60, 15))) OVER (PARTITION BY meter_id ORDER BY reading_ts)
            AS gap_start,
        reading_ts AS gap_end
    FROM current_readings WHERE quantity IS NOT NULL AND resolution IN ('PT15M', 'PT1H')
) WHERE gap_end > gap_start"""

METER_REFETCH_WINDOWS = f"""
WITH {CURRENT_READINGS}, gaps AS ({METER_READING_GAPS}), days AS (
    SELECT account, meter_id, gap_start, gap_end,
        {dates(danish_date("gap_start"), danish_date("gap_end"))} AS window_day
    FROM gaps JOIN current_readings USING (meter_id) WHERE reading_ts = gap_end
), parts AS (
    SELECT *, epoch_us(least(gap_end, {danish_midnight("window_day + 1")}))
        - epoch_us(greatest(gap_start, {danish_midnight("window_day")})) AS micros
    FROM days
)
SELECT account, window_day, count(DISTINCT meter_id) AS n_meters, CAST(sum(micros // 1000000) AS BIGINT) AS gap_seconds
FROM parts WHERE micros > 0 GROUP BY ALL"""

METER_OUTLIER_READINGS = f"""
WITH {CURRENT_READINGS}, ranked AS (
    SELECT *, 100 * count(*) OVER (of_meter ORDER BY quantity) >= 95 * count(*) OVER of_meter AS is_high
    FROM current_readings WHERE quantity IS NOT NULL WINDOW of_meter AS (PARTITION BY meter_id, resolution)
), levels AS (
    SELECT meter_id, reading_ts, quantity,
        min(quantity) FILTER (is_high) OVER (PARTITION BY meter_id, resolution) AS usual_high
    FROM ranked
)
SELECT *, if(quantity < 0, 'negative', 'spike') AS reason
FROM levels WHERE quantity < 0 OR (usual_high > 0 AND quantity > 5 * CAST(usual_high AS DECIMAL(28,3)))"""

FORECAST_BASELINE_AND_ACTUALS = f"""
WITH {CURRENT_READINGS}, hours AS (
    SELECT meter_id, {HOUR_START} AS hour_start, {KWH} AS kwh
    FROM current_readings WHERE quantity IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT meter_id, avg(CAST(kwh AS DOUBLE)) AS baseline_kwh,
        TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(unnest(range(168))) AS hour_start
    FROM hours WHERE hours.hour_start < TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY meter_id HAVING count(*) >= 168
)
SELECT meter_id, hour_start, baseline_kwh, kwh AS actual_kwh FROM wanted LEFT JOIN hours USING (meter_id, hour_start)"""

DAILY_SHAPES = f"""
WITH {CURRENT_READINGS}, hours AS (
    SELECT meter_id, {HOUR_START} AS hour_start, {KWH} AS kwh FROM current_readings WHERE quantity >= 0 GROUP BY ALL
), means AS (
    SELECT meter_id, hour(hour_start AT TIME ZONE 'Europe/Copenhagen') AS clock_hour,
        avg(CAST(kwh AS DOUBLE)) AS mean, count(*) AS n
    FROM hours GROUP BY ALL
)
SELECT meter_id, CAST(sum(n) AS BIGINT) AS n_hours, list(mean / total ORDER BY clock_hour) AS shape
FROM (SELECT *, sum(mean) OVER (PARTITION BY meter_id) AS total FROM means)
WHERE total > 0 GROUP BY meter_id HAVING count(*) = 24"""
