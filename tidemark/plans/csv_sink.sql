-- Records of the overall counts CSV: the header, then one line per count in (name, value) order.
WITH typed AS (
    SELECT row_id, hour_path, landed_at, value AS value_text,
           CASE WHEN name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
           value IS NULL OR value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS value_missing,
           regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') AS value_digits,
           TRY_CAST(trim(value, ' ') AS BIGINT) AS value_int
    FROM hourly_rows
), checked AS (
    SELECT *, value_missing OR (value_digits AND value_int IS NOT NULL) AS valid,
           CASE WHEN value_missing THEN NULL ELSE value_int END AS value
    FROM typed
), counts AS (
    SELECT name, value, count(*) AS count FROM checked
    WHERE valid AND name IS NOT NULL AND value IS NOT NULL GROUP BY name, value
), body AS (
    SELECT row_number() OVER (ORDER BY name, value) + 1 AS line_no,
           CASE WHEN regexp_matches(name, '[,"\r\n]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END
           || ',' || CAST(value AS VARCHAR) || ',' || CAST(count AS VARCHAR) AS line
    FROM counts
)
SELECT CAST(1 AS BIGINT) AS line_no, 'name,value,count' AS line
UNION ALL
SELECT CAST(line_no AS BIGINT), line FROM body
