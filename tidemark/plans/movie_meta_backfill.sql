-- Growth report of each day's append over 2024, starting from the stored dimension.
WITH days AS (
    SELECT dt, count(*) AS n_batch FROM daily_feed
    WHERE dt BETWEEN '20240101' AND '20241231' GROUP BY dt
), sightings AS (
    SELECT movieCd, '' AS dt FROM meta_snapshot
    UNION ALL
    SELECT movieCd, dt FROM daily_feed WHERE dt BETWEEN '20240101' AND '20241231'
), firsts AS (
    SELECT movieCd, min(dt) AS dt FROM sightings GROUP BY movieCd
), per_first AS (
    SELECT dt, count(*) AS n_new FROM firsts GROUP BY dt
), merged AS (
    SELECT d.dt, d.n_batch,
           (SELECT count(*) FROM firsts WHERE dt = '')
           + sum(coalesce(p.n_new, 0)) OVER (ORDER BY d.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_merged
    FROM days d LEFT JOIN per_first p ON p.dt = d.dt
), reports AS (
    SELECT dt,
           CAST(coalesce(lag(n_merged) OVER (ORDER BY dt), (SELECT count(*) FROM meta_snapshot)) AS BIGINT) AS n_previous,
           n_batch, CAST(n_merged AS BIGINT) AS n_merged
    FROM merged
)
SELECT dt, n_previous, n_batch, n_merged, n_merged > n_previous AND n_merged > n_batch AS is_valid FROM reports
