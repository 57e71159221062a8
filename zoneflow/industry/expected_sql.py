"""DuckDB SQL that computes the expected results of the industry consumption queries."""

from zoneflow.expected_sql import (
    CURRENT_CURSORS_CTE,
    danish_date,
    danish_day_hours,
    dates,
    json_type_name,
    response_array,
    utc_date,
)

RECORD_KEY = "dataset, hour_utc, dk19_code, dk36_code"
COMPLETE_KEY_PREDICATE = (
    "(hour_utc IS NOT NULL AND dk19_code IS NOT NULL AND dk36_code IS NOT NULL)"
)


def _parse_timestamp_sql(field: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}"
    text = f"record ->> '{field}'"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


_TYPED_RECORD_COLUMNS = f"""
    {_parse_timestamp_sql("HourUTC")} AT TIME ZONE 'UTC' AS hour_utc,
    {_parse_timestamp_sql("HourDK")} AS hour_dk,
    CASE WHEN json_type(record, '$.DK19Code') = 'VARCHAR' THEN record ->> 'DK19Code' END AS dk19_code,
    CASE WHEN json_type(record, '$.DK36Code') = 'VARCHAR' THEN record ->> 'DK36Code' END AS dk36_code,
    CASE WHEN json_type(record, '$.Consumption_MWh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(record ->> 'Consumption_MWh' AS DOUBLE) END AS consumption_mwh"""


def _latest_responses_cte(predicate: str = "true") -> str:
    return f"""answers AS (
        SELECT *, {response_array("records")} AS records FROM industry_responses WHERE {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY dataset, window_day, page_offset ORDER BY fetched_at DESC, response_id DESC
        ) = 1
    ), good_days AS (
        SELECT dataset, window_day, sum(len(records)) AS n_records
        FROM answers GROUP BY ALL HAVING bool_and(records IS NOT NULL)
    )"""


def _start_days_cte(layer: str, default_start_day: str) -> str:
    return f"""{CURRENT_CURSORS_CTE}, starts AS (
        SELECT DISTINCT dataset, coalesce({utc_date("delta_state")}, DATE '{default_start_day}') AS first_day
        FROM industry_responses
        LEFT JOIN cursors ON from_dataset_name = dataset AND to_dataset_name = dataset AND to_layer = '{layer}'
    )"""


def _loaded_windows_cte(last_day: str, min_records: int) -> str:
    return f"""due AS (
        SELECT dataset, window_day, n_records,
            bool_and(coalesce(n_records >= {min_records}, false)) OVER (PARTITION BY dataset ORDER BY window_day)
                AS is_loaded
        FROM (SELECT dataset, {dates("first_day", f"DATE '{last_day}'")} AS window_day FROM starts)
        LEFT JOIN good_days USING (dataset, window_day)
    ), loaded_pages AS (
        SELECT answers.* FROM answers JOIN due USING (dataset, window_day) WHERE is_loaded
    ), loaded_records AS (
        SELECT dataset, window_day, page_offset, record_no, {_TYPED_RECORD_COLUMNS}
        FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM loaded_pages)
    )"""


def _scheduled_run_cte(run_no: int, run_day: str, last_day: str) -> str:
    return f"""run_{run_no} AS (
        WITH starts AS (SELECT dataset, cursor_after AS first_day FROM run_{run_no - 1}),
            {_latest_responses_cte(f"fetched_at <= TIMESTAMPTZ '{run_day} 12:00:00+00'")}, {_loaded_windows_cte(last_day, 1)}
        SELECT dataset, {run_no} AS run_no, first_day AS cursor_before,
            coalesce(max(window_day) FILTER (is_loaded) + 1, first_day) AS cursor_after,
            CAST(coalesce(sum(n_records) FILTER (is_loaded), 0) AS BIGINT) AS n_rows,
            coalesce(min_by(if(n_records = 0, 'empty', 'failed'), window_day) FILTER (NOT is_loaded), 'caught_up')
                AS outcome
        FROM starts LEFT JOIN due USING (dataset) GROUP BY dataset, first_day
    )"""


_CURRENT_RECORDS_CTE = f"""current_records AS (
    SELECT *, {danish_date("hour_utc")} AS local_day FROM industry_records WHERE {COMPLETE_KEY_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY batch_day DESC, record_id DESC) = 1
)"""

INDUSTRY_RECORDS_TO_TABLE = f"""
SELECT response_id, CAST(record_no AS INTEGER) AS record_no, dataset, window_day, {_TYPED_RECORD_COLUMNS}
FROM (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT response_id, dataset, window_day, {response_array("records")} AS records FROM industry_responses)
)"""

INDUSTRY_PAGED_FETCH = f"""
WITH RECURSIVE {_latest_responses_cte()}, pages AS (
    SELECT dataset, window_day, page_offset, len(records) AS size,
        CASE WHEN json_type(payload, '$.total') IN ('BIGINT', 'UBIGINT') THEN CAST(payload ->> 'total' AS BIGINT) END
            AS total
    FROM answers WHERE records IS NOT NULL
), chain AS (
    SELECT dataset, window_day, total, size, 1 AS n_pages, size AS n_records FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT dataset, window_day, chain.total, pages.size, n_pages + 1, n_records + pages.size
    FROM chain JOIN pages USING (dataset, window_day)
    WHERE n_records < chain.total AND chain.size > 0 AND page_offset = n_records
)
SELECT dataset, window_day, max(total) AS declared_total, count(chain.n_pages) AS n_pages,
    coalesce(max(chain.n_records), 0) AS n_records,
    CASE WHEN count(chain.n_pages) = 0 THEN 'failed' WHEN max(chain.n_records) < max(total) THEN 'incomplete'
        ELSE 'complete' END AS outcome
FROM (SELECT DISTINCT dataset, window_day FROM industry_responses) LEFT JOIN chain USING (dataset, window_day)
GROUP BY dataset, window_day"""

INDUSTRY_SCHEMA_DRIFT = f"""
WITH {_latest_responses_cte()}, days AS (
    SELECT dataset, window_day, lag(window_day) OVER (PARTITION BY dataset ORDER BY window_day) AS previous_day
    FROM good_days WHERE n_records > 0
), fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name
    FROM (SELECT dataset, window_day AS day, unnest(records) AS record FROM answers)
), types AS (
    SELECT dataset, day, field_name,
        regexp_replace(coalesce({json_type_name("kind")}, 'void'), 'struct|array', 'string') AS type
    FROM (SELECT *, json_type(record, '$."' || field_name || '"') AS kind FROM fields)
    GROUP BY dataset, day, field_name
)
SELECT dataset, window_day, field_name, previous_day,
    coalesce(min(type) FILTER (day = previous_day), 'absent') AS old_type,
    coalesce(min(type) FILTER (day = window_day), 'absent') AS new_type
FROM days JOIN types USING (dataset)
WHERE previous_day IS NOT NULL AND day IN (previous_day, window_day)
GROUP BY dataset, window_day, field_name, previous_day HAVING old_type <> new_type"""

INDUSTRY_STAGE_RAW_LOAD = f"""
WITH {_start_days_cte("stage", "2023-09-15")}, {_latest_responses_cte()}, {_loaded_windows_cte("2023-11-03", 0)}
SELECT dataset, window_day, page_offset, payload, max(window_day) OVER (PARTITION BY dataset) + 1 AS cursor_after
FROM loaded_pages"""

INDUSTRY_BRONZE_APPEND_LOAD = f"""
WITH {_start_days_cte("bronze", "2023-09-15")}, {_latest_responses_cte()}, {_loaded_windows_cte("2023-11-03", 1)}
SELECT * EXCLUDE (page_offset, record_no) FROM loaded_records"""

INDUSTRY_BRONZE_UPSERT_LOAD = f"""
WITH {_start_days_cte("bronze", "2023-09-01")}, {_latest_responses_cte()}, {_loaded_windows_cte("2023-11-04", 1)}
SELECT {RECORD_KEY}, hour_dk, consumption_mwh, window_day FROM loaded_records WHERE {COMPLETE_KEY_PREDICATE}
QUALIFY row_number() OVER (
    PARTITION BY {RECORD_KEY} ORDER BY window_day DESC, page_offset DESC, record_no DESC
) = 1"""

INDUSTRY_SCHEDULED_RUNS_RESUME = f"""
WITH run_0 AS (SELECT DISTINCT dataset, DATE '2023-09-15' AS cursor_after FROM industry_responses),
    {_scheduled_run_cte(1, "2023-10-10", "2023-09-30")},
    {_scheduled_run_cte(2, "2023-10-11", "2023-10-01")},
    {_scheduled_run_cte(3, "2023-11-15", "2023-11-05")}
SELECT * FROM run_1 UNION ALL SELECT * FROM run_2 UNION ALL SELECT * FROM run_3"""

LATEST_PER_KEY = f"""
SELECT batch_day, {RECORD_KEY}, record_id, hour_dk, consumption_mwh, count(*) OVER of_key AS n_candidates
FROM industry_records WHERE {COMPLETE_KEY_PREDICATE}
WINDOW of_key AS (PARTITION BY batch_day, {RECORD_KEY}) QUALIFY record_id = max(record_id) OVER of_key"""

_WRITE_NO_EXPR = "CASE WHEN batch_day < DATE '2023-11-08' THEN 1 WHEN batch_day <= DATE '2023-11-15' THEN 2 ELSE 3 END"

UPSERT_REWRITE = f"""
WITH {_CURRENT_RECORDS_CTE}
SELECT {RECORD_KEY}, record_id, hour_dk, consumption_mwh, {_WRITE_NO_EXPR} AS write_no FROM current_records"""

INDUSTRY_BRONZE_TO_SILVER_CHANGES = f"""
WITH winners AS (
    SELECT *, {_WRITE_NO_EXPR} AS write_no FROM industry_records WHERE {COMPLETE_KEY_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY write_no, {RECORD_KEY} ORDER BY batch_day DESC, record_id DESC) = 1
), steps AS (
    SELECT *, lag(write_no) OVER of_key IS NULL AS is_new, lead(write_no) OVER of_key IS NULL AS is_final,
        lag(consumption_mwh) OVER of_key IS DISTINCT FROM consumption_mwh AS differs
    FROM winners WINDOW of_key AS (PARTITION BY {RECORD_KEY} ORDER BY write_no)
)
SELECT dataset, dk19_code, dk36_code, {danish_date("hour_utc")} AS local_day, count(*) FILTER (is_new) AS n_hours,
    count(*) FILTER (is_final AND consumption_mwh IS NULL) AS n_missing,
    sum(consumption_mwh) FILTER (is_final) AS mwh, count(*) FILTER (differs AND NOT is_new) AS n_revisions,
    max(write_no) FILTER (is_new OR differs) AS last_write_no
FROM steps GROUP BY ALL"""

INDUSTRY_INTRADAY_LANDING_LOAD = """
WITH runs(run_no, first, bound, step) AS (
    VALUES (1, TIMESTAMP '2023-10-15 22:00:00', TIMESTAMP '2023-10-29 10:00:00', INTERVAL 6 HOUR),
        (2, TIMESTAMP '2023-10-29 10:00:00', TIMESTAMP '2023-11-06 01:00:00', INTERVAL 90 MINUTE)
), windows AS (
    SELECT dataset, run_no, step, unnest(generate_series(first, bound - step, step)) AS start
    FROM runs, (SELECT DISTINCT dataset FROM industry_records)
), landed AS (
    SELECT windows.dataset, start AT TIME ZONE 'UTC' AS window_start,
        (start + step) AT TIME ZONE 'UTC' AS window_end, run_no,
        windows.dataset || strftime(start, '_%Y%m%dT%H%M%S') || strftime(start + step, '_%Y%m%dT%H%M%S.json')
            AS file_name,
        count(record_id) AS n_records, sum(consumption_mwh) AS mwh
    FROM windows LEFT JOIN industry_records AS records ON records.dataset = windows.dataset
        AND hour_utc >= start AT TIME ZONE 'UTC' AND hour_utc < (start + step) AT TIME ZONE 'UTC'
    GROUP BY ALL
)
SELECT *, max(window_end) OVER (PARTITION BY dataset) AS cursor_after FROM landed"""

CHANGE_CAPTURE_KEYED = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_day) AS commit_version,
        CAST(batch_day AS TIMESTAMP) AT TIME ZONE 'UTC' AS commit_timestamp
    FROM industry_records
), winners AS (
    SELECT * FROM numbered WHERE {COMPLETE_KEY_PREDICATE}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY batch_day, {RECORD_KEY})
), steps AS (
    SELECT *, row_number() OVER of_key = 1 AS is_new, lag(consumption_mwh) OVER of_key AS old_mwh
    FROM winners WINDOW of_key AS (PARTITION BY {RECORD_KEY} ORDER BY batch_day)
), updates AS (
    SELECT * FROM steps WHERE NOT is_new AND old_mwh IS DISTINCT FROM consumption_mwh
)
SELECT commit_version, commit_timestamp, 'insert' AS change_type, {RECORD_KEY}, consumption_mwh
FROM steps WHERE is_new
UNION ALL SELECT commit_version, commit_timestamp, 'update_preimage', {RECORD_KEY}, old_mwh FROM updates
UNION ALL SELECT commit_version, commit_timestamp, 'update_postimage', {RECORD_KEY}, consumption_mwh FROM updates"""

GENERATED_COLUMN_CHECK = """
SELECT record_id, computed AS hour_dk, CAST(computed AS DATE) AS local_day,
    CASE WHEN supplied IS NULL THEN 'filled' WHEN supplied = computed THEN 'matched' ELSE 'conflict' END AS verdict
FROM (
    SELECT record_id, hour_dk AS supplied, hour_utc AT TIME ZONE 'Europe/Copenhagen' AS computed
    FROM industry_records
)"""

BRONZE_REGISTER_AND_QUERY = """
SELECT dataset, dk19_code, count(*) AS n_rows, count(DISTINCT batch_day) AS n_batches,
    count(DISTINCT hour_utc) AS n_hours, sum(consumption_mwh) AS total_mwh
FROM industry_records GROUP BY ALL"""

INDUSTRY_HOUR_COMPLETENESS = f"""
WITH {_CURRENT_RECORDS_CTE}, days AS (
    SELECT dataset, {dates("min(local_day)", "max(local_day)")} AS local_day FROM current_records GROUP BY dataset
)
SELECT dataset, dk19_code, dk36_code, local_day, {danish_day_hours("local_day")} AS expected_hours,
    count(record_id) AS n_present, count(consumption_mwh) AS n_with_value
FROM (SELECT DISTINCT dataset, dk19_code, dk36_code FROM current_records)
JOIN days USING (dataset)
LEFT JOIN current_records USING (dataset, dk19_code, dk36_code, local_day)
GROUP BY dataset, dk19_code, dk36_code, local_day HAVING n_with_value < expected_hours"""

INDUSTRY_APPEND_UPSERT_RECONCILE = f"""
WITH marked AS (
    SELECT *, {COMPLETE_KEY_PREDICATE} AS complete, complete AND lead(record_id) OVER of_key IS NULL AS is_current,
        first_value(consumption_mwh) OVER of_key AS first_mwh
    FROM industry_records WINDOW of_key AS (PARTITION BY {RECORD_KEY} ORDER BY batch_day, record_id)
)
SELECT dataset, {utc_date("hour_utc")} AS utc_day, count(*) AS n_appended,
    count(*) FILTER (is_current) AS n_upserted, count(*) FILTER (NOT complete) AS n_rejected,
    count(*) FILTER (complete AND NOT is_current) AS n_superseded,
    count(*) FILTER (is_current AND first_mwh IS DISTINCT FROM consumption_mwh) AS n_revised,
    sum(consumption_mwh) AS appended_mwh, sum(consumption_mwh) FILTER (is_current) AS upserted_mwh
FROM marked GROUP BY ALL"""

INDUSTRY_DAILY_SECTOR_SHARE = f"""
WITH {_CURRENT_RECORDS_CTE}, hours AS (
    SELECT dataset, dk19_code, local_day, hour_utc, sum(consumption_mwh) AS hour_mwh
    FROM current_records WHERE consumption_mwh IS NOT NULL GROUP BY ALL
), days AS (
    SELECT dataset, dk19_code, local_day, sum(hour_mwh) AS mwh,
        first(hour_utc ORDER BY round(hour_mwh, 3) DESC, hour_utc) AS peak_hour_utc
    FROM hours GROUP BY ALL
)
SELECT days.dataset, days.dk19_code, days.local_day, days.mwh,
    days.mwh / nullif(sum(days.mwh) OVER (PARTITION BY days.dataset, days.local_day), 0) AS day_share,
    days.peak_hour_utc, earlier.mwh AS mwh_week_before
FROM days LEFT JOIN days AS earlier
    ON earlier.dataset = days.dataset AND earlier.dk19_code = days.dk19_code
    AND earlier.local_day = days.local_day - 7"""
