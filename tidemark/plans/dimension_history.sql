-- Each movie's attribute pair after every feed day that changed it, starting from the stored dimension.
WITH pooled AS (
    SELECT movieCd, '' AS dt, multiMovieYn, repNationCd FROM meta_snapshot
    UNION ALL
    SELECT movieCd, dt, multiMovieYn, repNationCd FROM daily_feed
), per_day AS (
    SELECT movieCd, dt, max(multiMovieYn) AS m, max(repNationCd) AS r
    FROM pooled GROUP BY movieCd, dt
), running AS (
    SELECT movieCd, dt,
           max(m) OVER (PARTITION BY movieCd ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
           max(r) OVER (PARTITION BY movieCd ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r,
           row_number() OVER (PARTITION BY movieCd ORDER BY dt) AS rn
    FROM per_day
), lagged AS (
    SELECT *, lag(m) OVER (PARTITION BY movieCd ORDER BY dt) AS pm,
              lag(r) OVER (PARTITION BY movieCd ORDER BY dt) AS pr
    FROM running
)
SELECT movieCd, dt AS valid_from, m AS multiMovieYn, r AS repNationCd
FROM lagged
WHERE dt <> '' AND (rn = 1 OR m IS DISTINCT FROM pm OR r IS DISTINCT FROM pr)
