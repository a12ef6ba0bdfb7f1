-- Weekly chart: every movie's audience, sales, rank, rank the week before and audience so far.
WITH daily AS (
    SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS day, movieCd, max(audiCnt) AS audience, max(salesAmt) AS sales
    FROM daily_feed
    WHERE movieCd IS NOT NULL AND audiCnt IS NOT NULL
      AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), weekly AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, movieCd,
           CAST(sum(audience) AS BIGINT) AS audience, CAST(sum(sales) AS BIGINT) AS sales
    FROM daily GROUP BY ALL
), ranked AS (
    SELECT *, 1 + (SELECT count(*) FROM weekly o WHERE o.week_start = w.week_start AND o.audience > w.audience) AS rank
    FROM weekly w
)
SELECT r.week_start, r.movieCd, (SELECT max(movieNm) FROM daily_feed f WHERE f.movieCd = r.movieCd) AS movieNm,
       r.audience, r.sales, r.rank, p.rank AS prev_rank,
       (SELECT CAST(sum(audience) AS BIGINT) FROM daily d WHERE d.movieCd = r.movieCd AND d.day < r.week_start + 7) AS audience_total
FROM ranked r LEFT JOIN ranked p ON p.movieCd = r.movieCd AND p.week_start = r.week_start - 7
