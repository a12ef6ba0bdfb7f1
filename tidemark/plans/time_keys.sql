-- Day, hour-path and run-stamp keys of the arrival time in Seoul.
WITH local AS (
    SELECT row_id, make_timestamp(epoch_us(landed_at) + 9 * 3600000000) AS t FROM hourly_rows
)
SELECT row_id, strftime(t, '%Y%m%d') AS day_key, strftime(t, '%Y/%m/%d/%H') AS hour_key,
       strftime(t, '%Y%m%dT%H%M%S') AS run_stamp
FROM local
