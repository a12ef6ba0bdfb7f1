-- Every stored response classified as used, superseded, failed or malformed.
WITH dedup AS (
    SELECT response_id, any_value(dt) AS dt, any_value(param_name) AS param_name,
           any_value(param_value) AS param_value, any_value(cur_page) AS cur_page,
           any_value(fetched_at) AS fetched_at, any_value(status) AS status,
           any_value(body) AS body, count(*) AS n_copies
    FROM api_responses GROUP BY response_id
), parsed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body)
                   THEN coalesce(json_type(body, '$.result.items') = 'ARRAY', false)
                   ELSE false END AS usable
    FROM dedup
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt, param_name, param_value, cur_page, usable
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM parsed
)
SELECT response_id, dt,
       CASE WHEN status <> 200 THEN 'failed' WHEN NOT usable THEN 'malformed'
            WHEN rn = 1 THEN 'used' ELSE 'superseded' END AS outcome,
       CASE WHEN usable THEN CAST(json_array_length(body, '$.result.items') AS INTEGER) END AS n_items,
       n_copies
FROM ranked
