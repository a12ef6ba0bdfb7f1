-- Rows that landed more than an hour after their Seoul hour ended (start minus 8 hours, in UTC).
WITH ends AS (
    SELECT row_id, hour_path, landed_at,
           epoch_us(landed_at) - epoch_us(strptime(hour_path, '%Y/%m/%d/%H') - INTERVAL 8 HOUR) AS late_us
    FROM hourly_rows
)
SELECT row_id, hour_path, landed_at, CAST(floor(late_us / 60000000.0) AS BIGINT) AS lateness_minutes
FROM ends WHERE late_us > 3600000000
