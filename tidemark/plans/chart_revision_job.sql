-- Weekly charts as published on the Monday after the week at 10:10 UTC, beside those with all rows.
WITH figures AS (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS day, movieCd, audiCnt, loaded_at
    FROM daily_feed
    WHERE movieCd IS NOT NULL AND audiCnt IS NOT NULL
      AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), weeks AS (
    SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM figures
), final AS (
    SELECT week_start, movieCd, day, max(audiCnt) AS audience FROM weeks GROUP BY ALL
), early AS (
    SELECT week_start, movieCd, day, max(audiCnt) AS audience FROM weeks
    WHERE epoch_us(loaded_at) <= epoch_us(CAST(week_start AS TIMESTAMP) + INTERVAL 7 DAY + INTERVAL 610 MINUTE) GROUP BY ALL
), totals AS (
    SELECT week_start, movieCd, CAST(sum(e.audience) AS BIGINT) AS published_audience, CAST(sum(f.audience) AS BIGINT) AS audience,
           count(*) FILTER (e.audience IS NULL) AS late_days
    FROM final f LEFT JOIN early e USING (week_start, movieCd, day) GROUP BY ALL
)
SELECT week_start, movieCd, published_audience, audience,
       CASE WHEN published_audience IS NOT NULL THEN 1 + (SELECT count(*) FROM totals o WHERE o.week_start = t.week_start
            AND o.published_audience > t.published_audience) END AS published_rank,
       1 + (SELECT count(*) FROM totals o WHERE o.week_start = t.week_start AND o.audience > t.audience) AS rank, late_days
FROM totals t
