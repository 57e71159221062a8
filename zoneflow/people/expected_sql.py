"""Reference DuckDB SQL defining the expected results of the people queries."""

from zoneflow.expected_sql import json_type_name, utc_date

PERSON_FIELDS = "first_name, middle_name, last_name, gender, birth_date, ssn, salary"

LATEST_UPDATES = """latest AS (
    SELECT * FROM people_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

JSON_SCHEMA_INFERENCE = f"""
WITH RECURSIVE fields(field_path, value) AS (
    SELECT CAST(NULL AS VARCHAR), CAST(line_text AS JSON) FROM person_lines WHERE json_valid(line_text)
    UNION ALL
    SELECT concat_ws('.', field_path, name), json_extract(value, '$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields WHERE json_type(value) = 'OBJECT')
)
SELECT field_path, coalesce({json_type_name("kind")}, 'string') AS inferred_type,
    count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null
FROM (SELECT field_path, coalesce(json_type(value), 'NULL') AS kind FROM fields WHERE field_path IS NOT NULL)
GROUP BY field_path"""

PEOPLE_MERGE = f"""
WITH {LATEST_UPDATES}
SELECT id, {PERSON_FIELDS}, 'kept' AS merge_action FROM people ANTI JOIN latest USING (id)
UNION ALL SELECT id, {PERSON_FIELDS}, 'updated' FROM latest SEMI JOIN people USING (id)
UNION ALL SELECT id, {PERSON_FIELDS}, 'inserted' FROM latest ANTI JOIN people USING (id)
UNION ALL SELECT id, {PERSON_FIELDS}, 'inserted' FROM people_updates WHERE id IS NULL"""

PEOPLE_MERGE_CHANGES = f"""
WITH merged AS ({PEOPLE_MERGE})
SELECT CAST(1 AS BIGINT) AS commit_version, 'insert' AS change_type, *, 'kept' AS merge_action FROM people
UNION ALL SELECT 2, 'update_preimage', *, 'kept' FROM people SEMI JOIN people_updates USING (id)
UNION ALL SELECT 2, if(merge_action = 'updated', 'update_postimage', 'insert'), * FROM merged
WHERE merge_action <> 'kept'"""

PEOPLE_MERGE_TO_SILVER_CHANGES = f"""
WITH writes AS (
    SELECT 1 AS write_no, id, {PERSON_FIELDS} FROM people
    UNION ALL
    SELECT CASE WHEN {utc_date("changed_at")} < DATE '2023-12-05' THEN 2
        WHEN {utc_date("changed_at")} < DATE '2023-12-10' THEN 3 ELSE 4 END AS write_no, id, {PERSON_FIELDS}
    FROM people_updates
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY write_no, id ORDER BY changed_at DESC, update_id DESC) = 1
), before AS (
    SELECT new.write_no, old.* EXCLUDE (write_no)
    FROM writes AS new ASOF JOIN writes AS old ON new.id = old.id AND new.write_no > old.write_no
), changes AS (
    SELECT 'update_preimage' AS change_type, * FROM before
    UNION ALL SELECT 'update_postimage', * FROM writes SEMI JOIN before USING (write_no, id)
    UNION ALL SELECT 'insert', * FROM writes ANTI JOIN before USING (write_no, id)
)
SELECT write_no, dense_rank() OVER (ORDER BY write_no) AS commit_version, change_type, id, {PERSON_FIELDS}
FROM changes"""

MERGE_SOURCE_CONFLICTS = f"""
WITH batches AS (
    SELECT {utc_date("changed_at")} AS batch_day, id, count(*) AS n_rows,
        count(DISTINCT json_array({PERSON_FIELDS})) AS n_variants,
        first(update_id ORDER BY changed_at DESC, update_id DESC) AS winning_update_id
    FROM people_updates WHERE id IS NOT NULL GROUP BY ALL
)
SELECT batch_day, id, n_rows, n_variants,
    CASE WHEN id IN (SELECT id FROM people)
        OR id IN (SELECT id FROM batches AS earlier WHERE earlier.batch_day < batches.batch_day)
        THEN 'ambiguous_update' ELSE 'duplicate_insert' END AS effect,
    winning_update_id
FROM batches WHERE n_rows > 1"""

PEOPLE_VERSION_HISTORY = f"""
WITH entries AS (
    SELECT id, {PERSON_FIELDS}, changed_at AS valid_from FROM people_updates WHERE id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY id, changed_at)
    UNION ALL SELECT id, {PERSON_FIELDS}, NULL FROM people
), versions AS (
    SELECT * FROM entries
    QUALIFY json_array({PERSON_FIELDS})
        IS DISTINCT FROM lag(json_array({PERSON_FIELDS})) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, {PERSON_FIELDS}, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)"""

COLUMN_METADATA_HISTORY = """
WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT * RENAME (ssn AS national_id) FROM people))
    ON COLUMNS(*) INTO NAME column_name VALUE n_values
), levels AS (
    SELECT *, CASE column_name WHEN 'salary' THEN ['gold', 'silver', 'bronze', NULL]
        WHEN 'national_id' THEN ['silver', 'bronze', NULL] ELSE ['bronze', NULL] END AS zones
    FROM counts
)
SELECT column_name, CAST(place - 1 AS INTEGER) AS depth, zone,
    CASE WHEN column_name = 'salary' AND zone = 'silver' THEN 'DKK' END AS unit, n_values
FROM (SELECT *, unnest(zones) AS zone, generate_subscripts(zones, 1) AS place FROM levels)"""

CHANGE_CAPTURE_OVERWRITE = f"""
WITH {LATEST_UPDATES}
SELECT CAST(1 AS BIGINT) AS commit_version, 'insert' AS change_type, * FROM people
UNION ALL SELECT 2, 'delete', * FROM people
UNION ALL SELECT 2, 'insert', id, {PERSON_FIELDS} FROM latest"""
