"""DuckDB expressions shared by the ``expected_sql`` modules.

Those modules provide a reference implementation of each predefined query in simple SQL that is not
meant to scale. Tests compare the two results. The SQL reads each dataset from a view of the same name.
"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def danish_date(timestamp: str) -> str:
    """Return SQL for the date of a timestamp in Danish local time."""
    return f"CAST({timestamp} AT TIME ZONE 'Europe/Copenhagen' AS DATE)"


def danish_midnight(day: str) -> str:
    """Return SQL for the timestamp at the start of ``day`` in Danish local time."""
    return f"(CAST({day} AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen')"


def danish_day_hours(day: str) -> str:
    """Return SQL for the number of hours in a Danish calendar day, accounting for DST."""
    return f"CAST((epoch({danish_midnight(f'{day} + 1')}) - epoch({danish_midnight(day)})) / 3600 AS INTEGER)"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def dates(start_date: str, end_date: str) -> str:
    """Return SQL that generates one row per date from ``start_date`` to ``end_date``, inclusive."""
    return f"{start_date} + CAST(unnest(generate_series(0, {end_date} - {start_date})) AS INTEGER)"


def response_array(field: str) -> str:
    """Return SQL that extracts an array field as a list, or null unless a valid HTTP 200 response contains it."""
    return f"""CASE WHEN http_status = 200 AND json_valid(payload) THEN
        CASE WHEN json_type(payload, '$.{field}') = 'ARRAY' THEN json_extract(payload, '$.{field}[*]') END END"""


def json_type_name(json_type: str) -> str:
    """Return a SQL aggregate that infers a data type from a group's JSON types, or null if they are all null."""
    non_null_filter = f"FILTER ({json_type} <> 'NULL')"
    return f"""CASE
        WHEN count(*) {non_null_filter} = 0 THEN NULL
        WHEN bool_and({json_type} IN ('BIGINT', 'UBIGINT')) {non_null_filter} THEN 'bigint'
        WHEN bool_and({json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')) {non_null_filter} THEN 'double'
        WHEN bool_and({json_type} = 'BOOLEAN') {non_null_filter} THEN 'boolean'
        WHEN bool_and({json_type} = 'OBJECT') {non_null_filter} THEN 'struct'
        WHEN bool_and({json_type} = 'ARRAY') {non_null_filter} THEN 'array'
        ELSE 'string' END"""


CURRENT_CURSORS_CTE = """cursors AS (
    SELECT from_dataset_name, to_dataset_name, to_layer, delta_state FROM cursor_log
    QUALIFY row_number() OVER (
        PARTITION BY from_dataset_name, to_dataset_name, to_layer ORDER BY written_at DESC, delta_state DESC
    ) = 1
)"""
