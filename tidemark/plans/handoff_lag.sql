-- Per upstream-done day, the wait until the downstream marker and whether it passed one hour.
WITH up AS (
    SELECT dt, min(marked_at) AS upstream_at FROM done_ledger
    WHERE dataset = 'dailyboxoffice' GROUP BY dt
), waits AS (
    SELECT u.dt, u.upstream_at, min(d.marked_at) AS downstream_at
    FROM up u LEFT JOIN done_ledger d
      ON d.dataset = 'movies_after' AND d.dt = u.dt AND d.marked_at >= u.upstream_at
    GROUP BY u.dt, u.upstream_at
), lags AS (
    SELECT *, CAST(floor((epoch_us(downstream_at) - epoch_us(upstream_at)) / 1000000.0) AS BIGINT) AS lag_seconds
    FROM waits
)
SELECT dt, upstream_at, downstream_at, lag_seconds,
       downstream_at IS NULL OR lag_seconds > 3600 AS timed_out
FROM lags
