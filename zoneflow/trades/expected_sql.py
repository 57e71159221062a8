"""What the queries on stock transactions must return, in DuckDB's SQL."""

from zoneflow.expected_sql import dates, utc_date


def _parse_decimal_sql(expr: str, scale: int) -> str:
    pattern = r"-?([0-9]{1,12}|[0-9]{1,3}(\.[0-9]{3}){1,3})(,[0-9]{1,4})?"
    decimal_expr = (
        f"CAST(replace(replace(trim({expr}, ' '), '.', ''), ',', '.') AS DECIMAL(18,4))"
    )
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}')
        THEN CAST(round({decimal_expr}, {scale}) AS DECIMAL(18,{scale})) END"""


SOURCE_FIELDS = "status, instrument_navn, opdateret_den, transaktionstype, antal, total"
_BRONZE_COLUMNS = f"{SOURCE_FIELDS}, dwh_filename, dwh_updated_timestamp"

CHANGE_SIGN = (
    "CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END"
)
UPDATED_ON = """CASE
    WHEN regexp_full_match(opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND opdateret_den NOT LIKE '%0000'
    THEN CAST(try_strptime(opdateret_den, '%d-%m-%Y') AS DATE) END"""
TYPED_FIELDS = f"""
    nullif(trim(instrument_navn, ' '), '') AS instrument_name,
    nullif(trim(transaktionstype, ' '), '') AS transaction_type,
    nullif(trim(status, ' '), '') AS status,
    {UPDATED_ON} AS updated_on,
    {_parse_decimal_sql("antal", 4)} AS quantity,
    {_parse_decimal_sql("total", 2)} AS total"""

LINES_CTE = r"""lines AS (
    SELECT *,
        regexp_replace(file_uri, '^.*\.dfs\.example/', '') AS dwh_filename,
        regexp_extract(file_uri, '/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/[^/]+$', ['y', 'm', 'd'])
            AS folder,
        TRY_CAST(nullif(folder['y'], '0000') || '-' || folder['m'] || '-' || folder['d'] AS DATE) AS folder_date,
        line_no > 1 AND trim(line_text, ' ') <> '' AS is_data,
        [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)]
            AS fields
    FROM trade_drop_lines
), data_lines AS (
    SELECT *, fields[1] AS status, fields[2] AS instrument_navn, fields[3] AS opdateret_den,
        fields[4] AS transaktionstype, fields[5] AS antal, fields[6] AS total
    FROM lines WHERE is_data
), files AS (
    SELECT file_uri, dwh_filename, folder_date, arrived_at, count(*) FILTER (is_data) AS n_rows,
        regexp_replace(min(line_text) FILTER (line_no = 1), '^\x{FEFF}', '') AS header,
        min(fields) FILTER (line_no = 1) AS header_fields
    FROM lines GROUP BY ALL
)"""


def _live_rows_cte(condition: str = "true") -> str:
    return f"""live AS (
        SELECT {_BRONZE_COLUMNS} FROM trade_changes WHERE {condition} AND {CHANGE_SIGN} = 1
        EXCEPT ALL
        SELECT {_BRONZE_COLUMNS} FROM trade_changes WHERE {condition} AND {CHANGE_SIGN} = -1
    ), typed AS (
        SELECT {TYPED_FIELDS}, dwh_filename FROM live
    ), trades AS (
        SELECT * FROM typed
        WHERE status = 'Gennemført' AND transaction_type IN ('Køb', 'Salg')
            AND instrument_name IS NOT NULL AND updated_on IS NOT NULL AND total IS NOT NULL
    )"""


LANDING_FILE_INVENTORY = f"""
WITH {LINES_CTE}
SELECT file_uri, dwh_filename, folder_date,
    CAST({utc_date("arrived_at")} - folder_date AS INTEGER) AS days_late, n_rows AS n_data_lines,
    header = 'Status;Instrument navn;Opdateret den;Transaktionstype;Antal;Total' AS header_ok
FROM files"""

LANDING_DAILY_ROW_COUNTS = f"""
WITH {LINES_CTE}, calendar AS (SELECT {dates("min(folder_date)", "max(folder_date)")} AS folder_date FROM files)
SELECT folder_date, strftime(folder_date, 'year=%Y/month=%m/day=%d') AS folder_path,
    count(file_uri) AS n_files, CAST(coalesce(sum(files.n_rows), 0) AS BIGINT) AS n_rows,
    CASE WHEN count(file_uri) = 0 THEN 'missing' WHEN sum(files.n_rows) = 0 THEN 'empty' ELSE 'filled' END
        AS folder_state
FROM calendar LEFT JOIN files USING (folder_date) GROUP BY folder_date"""

RESENT_DROP_FILES = f"""
WITH {LINES_CTE}, contents AS (
    SELECT file_uri, arrived_at, list(line_text ORDER BY line_text) AS content FROM data_lines GROUP BY ALL
)
SELECT file_uri, first_value(file_uri) OVER (PARTITION BY content ORDER BY arrived_at, file_uri) AS original_uri,
    len(content) AS n_rows
FROM contents QUALIFY file_uri <> original_uri"""

TRADE_DROP_QUARANTINE = f"""
WITH {LINES_CTE}
SELECT file_uri, line_no, line_text, CASE
    WHEN status = 'Status' THEN 'repeated_header'
    WHEN len(fields) < 6 THEN 'too_few_fields'
    WHEN len(fields) > 6 AND len(fields) > len(header_fields) THEN 'too_many_fields'
    WHEN coalesce(trim(instrument_navn, ' '), '') = '' THEN 'no_instrument'
    WHEN {UPDATED_ON} IS NULL THEN 'bad_date'
    WHEN antal IS NOT NULL AND {_parse_decimal_sql("antal", 4)} IS NULL THEN 'bad_quantity'
    WHEN {_parse_decimal_sql("total", 2)} IS NULL THEN 'bad_total' END AS reason
FROM data_lines JOIN files USING (file_uri) WHERE reason IS NOT NULL"""

LATE_DROP_BACKFILL = f"""
WITH RECURSIVE {LINES_CTE}, due AS (
    SELECT * FROM files WHERE n_rows > 0 AND folder_date > DATE '2023-12-01'
), runs(clock, cursor_before, cursor_after) AS (
    SELECT TIMESTAMPTZ '2023-12-01 23:00:00+00', DATE '2023-12-01', DATE '2023-12-01'
    UNION ALL
    SELECT clock + INTERVAL 24 HOURS, cursor_after, coalesce((
        SELECT max(folder_date) FROM due
        WHERE arrived_at <= clock + INTERVAL 24 HOURS
            AND folder_date > cursor_after AND folder_date <= {utc_date("clock")} + 1
    ), cursor_after)
    FROM runs WHERE {utc_date("clock")} <= (SELECT max(greatest(folder_date, {utc_date("arrived_at")})) FROM due)
)
SELECT file_uri, folder_date, arrived_at, n_rows,
    (SELECT max_by(cursor_after, clock) FROM runs WHERE clock < arrived_at) AS cursor_date
FROM due
WHERE NOT EXISTS (
    SELECT 1 FROM runs WHERE arrived_at <= clock AND folder_date > cursor_before AND folder_date <= {utc_date("clock")}
)"""

CHANGE_FEED_SCAN = """
SELECT interval_no, trade_changes.*
FROM trade_changes JOIN (
    VALUES (1, '2023-01-01', '2023-12-01'), (2, '2023-12-01', '2024-02-01'),
        (3, '2024-02-01', '2024-06-01'), (4, '2024-06-01', '2025-01-01')
) AS intervals(interval_no, first, last)
    ON commit_timestamp AT TIME ZONE 'UTC' > CAST(first AS TIMESTAMP)
    AND commit_timestamp AT TIME ZONE 'UTC' <= CAST(last AS TIMESTAMP)"""

COMMIT_ROW_COUNTS = f"""
SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
    count(*) FILTER (change_type = 'insert') AS n_inserted,
    count(*) FILTER (change_type = 'delete') AS n_deleted,
    count(*) FILTER (change_type = 'update_postimage') AS n_updated,
    count(DISTINCT dwh_filename) AS n_files,
    CAST(sum(sum({CHANGE_SIGN})) OVER (ORDER BY commit_version) AS BIGINT) AS n_rows_after
FROM trade_changes GROUP BY commit_version"""

CHANGE_FEED_INTEGRITY = f"""
WITH steps AS (
    SELECT commit_version, count(*) AS n_rows, sum({CHANGE_SIGN}) AS growth,
        sum(CASE change_type WHEN 'update_preimage' THEN 1 WHEN 'update_postimage' THEN -1 ELSE 0 END) AS surplus,
        sum(sum({CHANGE_SIGN})) OVER (PARTITION BY {_BRONZE_COLUMNS} ORDER BY commit_version) AS copies
    FROM trade_changes GROUP BY commit_version, {_BRONZE_COLUMNS}
)
SELECT commit_version, CAST(sum(n_rows) AS BIGINT) AS n_changes,
    CAST(sum(greatest(0, least(0, copies - growth) - least(0, copies))) AS BIGINT) AS n_unbacked,
    CAST(sum(surplus) AS BIGINT) AS n_unpaired
FROM steps GROUP BY commit_version"""

TRADES_SNAPSHOT_AS_OF = f"""
SELECT {_BRONZE_COLUMNS},
    CAST(greatest(0, sum({CHANGE_SIGN}) FILTER (commit_timestamp <= TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS BIGINT)
        AS copies_then,
    CAST(greatest(0, sum({CHANGE_SIGN})) AS BIGINT) AS copies_now
FROM trade_changes GROUP BY {_BRONZE_COLUMNS} HAVING copies_then > 0 OR copies_now > 0"""

TRADES_SILVER_CHANGE_LOAD = f"""
WITH clocks(clock) AS (
    VALUES (TIMESTAMPTZ '2024-01-01 00:00:00+00'), (TIMESTAMPTZ '2024-03-01 00:00:00+00'),
        (TIMESTAMPTZ '2024-03-02 00:00:00+00')
), typed AS (
    SELECT (SELECT min(clock) FROM clocks WHERE clock >= commit_timestamp) AS loaded_until,
        commit_version, change_type, {TYPED_FIELDS}
    FROM trade_changes WHERE commit_timestamp > TIMESTAMPTZ '2023-12-01 00:00:00+00'
)
SELECT loaded_until, commit_version, change_type, status, instrument_name, transaction_type,
    updated_on, quantity, total
FROM typed WHERE loaded_until IS NOT NULL"""

_SINCE_INITIAL_CURSOR = """commit_timestamp > TIMESTAMPTZ '2023-12-01 00:00:00+00'
    AND commit_timestamp <= TIMESTAMPTZ '2024-03-01 00:00:00+00'"""
TRADES_SILVER_FULL_LOAD = f"""
WITH {_live_rows_cte(_SINCE_INITIAL_CURSOR)}
SELECT CAST(year(updated_on) AS INTEGER) AS year, transaction_type, count(*) AS n_rows,
    CAST(sum(total) AS DECIMAL(28,2)) AS total
FROM typed GROUP BY ALL"""

SILVER_TRANSACTIONS = f"""
WITH {_live_rows_cte()}
SELECT md5(instrument_name) AS instrument_key, md5(transaction_type) AS type_key, * FROM typed"""

SILVER_INSTRUMENTS = f"""
WITH {_live_rows_cte()}
SELECT md5(instrument_name) AS instrument_key, instrument_name,
    min(updated_on) AS first_seen, max(updated_on) AS last_seen, count(*) AS n_transactions
FROM typed WHERE instrument_name IS NOT NULL GROUP BY instrument_name"""

SILVER_TRANSACTION_TYPES = f"""
WITH {_live_rows_cte()}
SELECT md5(transaction_type) AS type_key, transaction_type, count(*) AS n_transactions
FROM typed WHERE transaction_type IS NOT NULL GROUP BY transaction_type"""

SILVER_INSTRUMENTS_CHANGE_MERGE = f"""
WITH typed AS (
    SELECT {TYPED_FIELDS}, CASE
        WHEN commit_timestamp <= TIMESTAMPTZ '2023-12-01 00:00:00+00' THEN 1
        WHEN commit_timestamp <= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 2 ELSE 3 END AS run_no
    FROM trade_changes WHERE {CHANGE_SIGN} = 1
)
SELECT instrument_name, min(updated_on) AS first_seen, max(updated_on) AS last_seen, count(*) AS n_changes,
    min(run_no) AS inserted_in, max(run_no) AS updated_in
FROM typed WHERE instrument_name IS NOT NULL GROUP BY instrument_name"""

INSTRUMENT_NAME_VARIANTS = f"""
WITH {_live_rows_cte()}, names AS (
    SELECT instrument_name, count(*) AS n_transactions,
        regexp_replace(lower(nfc_normalize(instrument_name)), ' +', ' ', 'g') AS spelling
    FROM typed WHERE instrument_name IS NOT NULL GROUP BY instrument_name
)
SELECT instrument_name,
    first_value(instrument_name) OVER (PARTITION BY spelling ORDER BY n_transactions DESC, instrument_name)
        AS canonical_name,
    n_transactions
FROM names QUALIFY count(*) OVER (PARTITION BY spelling) > 1"""

INSTRUMENT_RUNNING_POSITIONS = f"""
WITH {_live_rows_cte()}, days AS (
    SELECT instrument_name, updated_on AS trade_date, count(*) AS n_trades,
        CAST(sum(if(transaction_type = 'Køb', quantity, -quantity)) AS DECIMAL(28,4)) AS net_quantity,
        CAST(sum(total) AS DECIMAL(28,2)) AS net_cash
    FROM trades WHERE quantity IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(net_quantity) OVER so_far AS DECIMAL(28,4)) AS quantity_held,
    CAST(sum(net_cash) OVER so_far AS DECIMAL(28,2)) AS cash_balance
FROM days WINDOW so_far AS (PARTITION BY instrument_name ORDER BY trade_date)"""

TOP_INSTRUMENTS_BY_MONTH = f"""
WITH {_live_rows_cte()}, months AS (
    SELECT CAST(date_trunc('month', updated_on) AS DATE) AS trade_month, instrument_name,
        count(*) AS n_trades, CAST(sum(abs(total)) AS DECIMAL(28,2)) AS turnover
    FROM trades GROUP BY ALL
)
SELECT trade_month,
    CAST(row_number() OVER (PARTITION BY trade_month ORDER BY turnover DESC, instrument_name) AS INTEGER) AS rank_no,
    instrument_name, n_trades, turnover,
    CAST(turnover AS DOUBLE) / nullif(CAST(sum(turnover) OVER (PARTITION BY trade_month) AS DOUBLE), 0)
        AS month_share
FROM months QUALIFY rank_no <= 10"""

EXACT_DISTINCT_INSTRUMENTS = f"""
WITH inserts AS (
    SELECT {utc_date("commit_timestamp")} AS day, trim(instrument_navn, ' ') AS name
    FROM trade_changes WHERE change_type = 'insert' AND trim(instrument_navn, ' ') <> ''
)
SELECT load_day, count(*) FILTER (day = load_day) AS n_rows,
    count(DISTINCT name) FILTER (day = load_day) AS approx_day,
    count(DISTINCT name) FILTER (day > load_day - 7) AS approx_week,
    count(DISTINCT name) AS approx_to_date
FROM (SELECT DISTINCT day AS load_day FROM inserts) JOIN inserts ON day <= load_day GROUP BY load_day"""
