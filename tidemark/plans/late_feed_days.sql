-- Per feed day, load range and whole hours from the Seoul day's end (15:00 UTC on dt) to the first load.
WITH per_day AS (
    SELECT dt, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM daily_feed GROUP BY dt
), delays AS (
    SELECT *, CAST(floor((epoch_us(first_loaded_at)
                          - epoch_us(CAST(try_strptime(dt, '%Y%m%d') AS TIMESTAMP) + INTERVAL 15 HOUR))
                         / 3600000000.0) AS BIGINT) AS delay_hours
    FROM per_day
)
SELECT dt, first_loaded_at, last_loaded_at, delay_hours, delay_hours >= 48 AS backfilled FROM delays
