-- Per feed day: movies never seen before and the number of known movies after the day.
WITH sightings AS (
    SELECT movieCd, '' AS dt FROM meta_snapshot
    UNION ALL SELECT movieCd, dt FROM daily_feed
), firsts AS (
    SELECT movieCd, min(dt) AS dt FROM sightings GROUP BY movieCd
), per_first AS (
    SELECT dt, count(*) AS n_new FROM firsts GROUP BY dt
), days AS (
    SELECT DISTINCT dt FROM daily_feed
), t AS (
    SELECT coalesce(d.dt, p.dt) AS dt, d.dt IS NOT NULL AS is_day, coalesce(p.n_new, 0) AS n_new
    FROM per_first p FULL OUTER JOIN days d ON p.dt = d.dt
), totals AS (
    SELECT dt, is_day, n_new,
           CAST(sum(n_new) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_total
    FROM t
)
SELECT dt, CAST(n_new AS BIGINT) AS n_new, n_total FROM totals WHERE is_day
