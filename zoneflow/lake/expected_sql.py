"""DuckDB reference SQL defining the expected results of the cursor, request and catalog queries."""

from zoneflow.datasets import SCHEMAS
from zoneflow.expected_sql import (
    CURRENT_CURSORS_CTE,
    danish_day_hours,
    danish_midnight,
    dates,
    utc_date,
)

_CURSOR_KEY = "from_dataset_name, to_dataset_name, to_layer"

_REACHABILITY_CTE = """links AS (
    SELECT DISTINCT from_dataset_name AS src, to_dataset_name AS dst FROM cursor_log WHERE src <> dst
), names AS (
    SELECT from_dataset_name AS name FROM cursor_log UNION SELECT to_dataset_name FROM cursor_log
), reaches(src, dst) AS (
    SELECT name, name FROM names
    UNION SELECT reaches.src, links.dst FROM reaches JOIN links ON links.src = reaches.dst
)"""


def _parse_schema_columns(dataset: str) -> list[list[str]]:
    return [
        column_ddl.lower().split(" ") for column_ddl in SCHEMAS[dataset].split(", ")
    ]


def _column_profile_sql(dataset: str, col_name: str, data_type: str) -> str:
    numeric_expr, text_expr = "NULL", col_name
    if data_type in ("int", "bigint", "double"):
        numeric_expr, text_expr = col_name, "NULL"
    elif data_type.startswith("timestamp"):
        timestamp_expr = (
            col_name
            if data_type == "timestamp_ntz"
            else f"{col_name} AT TIME ZONE 'UTC'"
        )
        text_expr = f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S')"
    return f"""
    SELECT '{dataset}' AS table_name, '{col_name}' AS column_name, count(*) AS n_rows,
        count(*) - count(value) AS n_nulls, count(DISTINCT value) AS n_distinct,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
        median(number) AS median_value, stddev_samp(number - least_number) AS stddev_value,
        min(text) AS min_text, max(text) AS max_text
    FROM (
        SELECT {col_name} AS value, CAST({numeric_expr} AS DOUBLE) AS number, CAST({text_expr} AS VARCHAR) AS text,
            min(number) OVER () AS least_number
        FROM {dataset}
    )"""


CURSOR_GET_OR_INIT = f"""
WITH {CURRENT_CURSORS_CTE}, wanted({_CURSOR_KEY}, delta_state) AS (
    SELECT dataset, dataset, 'bronze', TIMESTAMPTZ '2023-09-15 00:00:00+00' FROM industry_responses
    UNION SELECT account, 'meter_timeseries', 'landing', TIMESTAMPTZ '2023-10-20 00:00:00+00' FROM meter_responses
)
SELECT *, false AS created FROM cursors
UNION ALL SELECT *, true FROM wanted ANTI JOIN cursors USING ({_CURSOR_KEY})"""

CURSOR_SET_REWIND = f"""
WITH {CURRENT_CURSORS_CTE}, steps AS (
    SELECT {_CURSOR_KEY}, max(delta_state) < lag(max(delta_state)) OVER (PARTITION BY {_CURSOR_KEY} ORDER BY written_at) AS fell
    FROM cursor_log GROUP BY {_CURSOR_KEY}, written_at
)
SELECT {_CURSOR_KEY}, delta_state AS state_before,
    if(to_layer = 'silver', least(delta_state, TIMESTAMPTZ '2023-11-01 00:00:00+00'), delta_state) AS state_after,
    count(*) FILTER (fell) AS n_earlier_rewinds
FROM cursors JOIN steps USING ({_CURSOR_KEY}) GROUP BY {_CURSOR_KEY}, delta_state"""

PLAN_INTRADAY_WINDOWS = f"""
WITH {CURRENT_CURSORS_CTE}, planned AS (
    SELECT {_CURSOR_KEY}, generate_series(
        delta_state AT TIME ZONE 'UTC' + INTERVAL 6 HOUR, TIMESTAMP '2023-11-13', INTERVAL 6 HOUR
    ) AS ends
    FROM cursors WHERE to_layer = 'landing'
)
SELECT {_CURSOR_KEY}, CAST(generate_subscripts(ends, 1) AS INTEGER) AS window_no,
    unnest(ends) - INTERVAL 6 HOUR AS window_start, unnest(ends) AS window_end
FROM planned"""

STALLED_CURSORS = f"""
WITH {CURRENT_CURSORS_CTE}, steps AS (
    SELECT {_CURSOR_KEY}, written_at, max(delta_state) AS state,
        lag(max(delta_state)) OVER (PARTITION BY {_CURSOR_KEY} ORDER BY written_at) AS former
    FROM cursor_log GROUP BY {_CURSOR_KEY}, written_at
)
SELECT {_CURSOR_KEY}, delta_state, max(written_at) FILTER (state IS DISTINCT FROM former) AS moved_at,
    count(*) FILTER (state < former) AS n_rewinds,
    CAST(DATE '2023-11-13' - {utc_date("delta_state")} AS INTEGER) AS days_behind
FROM cursors JOIN steps USING ({_CURSOR_KEY}) GROUP BY {_CURSOR_KEY}, delta_state
HAVING moved_at < TIMESTAMPTZ '2023-11-10 00:00:00+00'"""

PLAN_LOAD_WINDOWS = f"""
WITH {CURRENT_CURSORS_CTE}, spans AS (
    SELECT {_CURSOR_KEY}, {utc_date("delta_state")} AS first_day,
        DATE '2023-11-19' - CASE to_layer WHEN 'landing' THEN 1 WHEN 'bronze' THEN 9 WHEN 'stage' THEN 13 END
            AS last_day
    FROM cursors
)
SELECT {_CURSOR_KEY}, CAST(day - first_day + 1 AS INTEGER) AS window_no,
    strftime(day, '%Y-%m-%dT00:00') AS start_text, strftime(day + 1, '%Y-%m-%dT00:00') AS end_text,
    {danish_midnight("day")} AS start_utc, {danish_day_hours("day")} AS n_hours
FROM (SELECT *, {dates("first_day", "last_day")} AS day FROM spans)"""

DATASET_LINEAGE_CLOSURE = f"""
WITH RECURSIVE {_REACHABILITY_CTE}, paths(names) AS (
    SELECT [src, dst] FROM links
    UNION ALL SELECT names || [dst] FROM paths JOIN links ON src = names[-1] WHERE NOT list_contains(names, dst)
)
SELECT names[1] AS upstream_name, names[-1] AS downstream_name, CAST(min(len(names)) - 1 AS INTEGER) AS n_hops
FROM paths GROUP BY ALL"""

DATASET_UPSTREAM_FRESHNESS = f"""
WITH RECURSIVE {CURRENT_CURSORS_CTE}, {_REACHABILITY_CTE}, own AS (
    SELECT to_dataset_name AS name, min(delta_state) AS state FROM cursors GROUP BY ALL
)
SELECT own.name AS dataset_name, own.state AS own_cursor, min(upstream.state) AS effective_cursor,
    first(upstream.name ORDER BY upstream.state, upstream.name) AS held_back_by
FROM own JOIN reaches ON dst = own.name JOIN own AS upstream ON upstream.name = src
GROUP BY own.name, own.state"""

DATASET_RELOAD_ORDER = f"""
WITH RECURSIVE {_REACHABILITY_CTE}, members AS (
    SELECT there.src AS dataset_name, min(there.dst) AS group_name, count(*) AS group_size
    FROM reaches AS there JOIN reaches AS back ON back.src = there.dst AND back.dst = there.src GROUP BY there.src
), group_links AS (
    SELECT DISTINCT giver.group_name AS src, taker.group_name AS dst
    FROM links
    JOIN members AS giver ON giver.dataset_name = links.src
    JOIN members AS taker ON taker.dataset_name = links.dst
    WHERE giver.group_name <> taker.group_name
), depths(group_name, depth) AS (
    SELECT group_name, 0 FROM members
    UNION SELECT dst, depth + 1 FROM depths JOIN group_links ON src = group_name
)
SELECT dataset_name, group_name, group_size, max(depth) AS wave
FROM members JOIN depths USING (group_name) GROUP BY ALL"""

API_OUTAGE_SPANS = """
WITH requests AS (
    SELECT 'industry' AS service, dataset AS source_name, response_id, fetched_at, http_status FROM industry_responses
    UNION ALL SELECT 'meter', account, response_id, fetched_at, http_status FROM meter_responses
), numbered AS (
    SELECT *, row_number() OVER in_order AS place, lead(fetched_at) OVER in_order AS next_at
    FROM requests WINDOW in_order AS (PARTITION BY service, source_name ORDER BY fetched_at, response_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY service, source_name ORDER BY place) AS run
    FROM numbered WHERE http_status <> 200
)
SELECT service, source_name, min_by(response_id, place) AS first_response_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at, count(*) AS n_failures,
    count(*) FILTER (http_status = 429) AS n_rate_limited, count(*) FILTER (http_status = 503) AS n_unavailable
FROM failures GROUP BY service, source_name, run"""

LIST_CATALOG_SCHEMAS = """
SELECT 'spark_catalog' AS catalog_name, schema_name, CAST(n_tables AS BIGINT) AS n_tables, n_rows
FROM (
    VALUES ('zone_bronze', 2, (SELECT count(*) FROM trade_changes) + (SELECT count(*) FROM industry_records)),
        ('zone_silver', 1, (SELECT count(*) FROM people)),
        ('zone_gold', 0, 0),
        ('zone_utility', 1, (SELECT count(*) FROM cursor_log))
) AS schemas(schema_name, n_tables, n_rows)"""

BRONZE_CATALOG_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{schema}' AS schema_name, '{dataset}' AS table_name, '{col_name}' AS column_name,
        {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS n_rows FROM {dataset}"""
    for schema, dataset in (
        ("bronze", "trade_changes"),
        ("bronze", "industry_records"),
        ("bronze", "meter_readings"),
        ("bronze_hr", "people"),
    )
    for ordinal, (col_name, data_type) in enumerate(
        _parse_schema_columns(dataset), start=1
    )
)

BRONZE_CATALOG_PROFILE = " UNION ALL ".join(
    _column_profile_sql(dataset, col_name, data_type)
    for dataset in ("trade_changes", "industry_records", "people")
    for col_name, data_type in _parse_schema_columns(dataset)
)
