-- Normal forms (NFC, trimmed, lower-cased) shared by two or more distinct raw names.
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
), names AS (
    SELECT name, count(*) AS n FROM checked WHERE valid AND name IS NOT NULL GROUP BY name
), normal AS (
    SELECT name, n, lower(trim(nfc_normalize(name), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS norm_name
    FROM names
)
SELECT norm_name, list_sort(list(name)) AS variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM normal GROUP BY norm_name HAVING count(*) >= 2
