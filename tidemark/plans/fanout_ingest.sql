-- What each of a year's requests, five a day, brought back.
WITH requests AS (
    SELECT strftime(day, '%Y%m%d') AS dt, param_name, param_value
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day),
         (VALUES (NULL, NULL), ('multiMovieYn', 'Y'), ('multiMovieYn', 'N'), ('repNationCd', 'K'), ('repNationCd', 'F'))
         AS variants(param_name, param_value)
), responses AS (
    SELECT DISTINCT ON (response_id) *,
           CASE WHEN status = 200 AND json_valid(body)
                THEN coalesce(json_type(body, '$.result.items') = 'ARRAY', false) ELSE false END AS usable
    FROM api_responses
), latest AS (
    SELECT *, usable AND row_number() OVER (PARTITION BY dt, param_name, param_value, cur_page, usable
                                            ORDER BY fetched_at DESC, response_id DESC) = 1 AS used
    FROM responses
)
SELECT q.dt, q.param_name, q.param_value, count(r.response_id) AS n_responses,
       count(DISTINCT CASE WHEN r.usable THEN r.cur_page END) AS n_pages,
       CAST(coalesce(sum(CASE WHEN r.used THEN json_array_length(r.body, '$.result.items') END), 0) AS BIGINT) AS n_rows,
       count(CASE WHEN r.usable THEN 1 END) = 0 AS is_missing
FROM requests q LEFT JOIN latest r
  ON r.dt = q.dt AND r.param_name IS NOT DISTINCT FROM q.param_name AND r.param_value IS NOT DISTINCT FROM q.param_value
GROUP BY q.dt, q.param_name, q.param_value
