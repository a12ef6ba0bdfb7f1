-- Monthly audience and sales of movies grouped by the attributes of the merged dimension.
WITH dimension AS (
    SELECT movieCd, upper(max(repNationCd)) AS repNationCd, upper(max(multiMovieYn)) AS multiMovieYn
    FROM (SELECT movieCd, repNationCd, multiMovieYn FROM meta_snapshot
          UNION ALL SELECT movieCd, repNationCd, multiMovieYn FROM daily_feed)
    GROUP BY movieCd
), daily AS (
    SELECT dt, movieCd, max(audiCnt) AS audience, max(salesAmt) AS sales
    FROM daily_feed
    WHERE movieCd IS NOT NULL AND audiCnt IS NOT NULL
      AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), monthly AS (
    SELECT substr(dt, 1, 6) AS month, repNationCd, multiMovieYn, count(DISTINCT movieCd) AS n_movies,
           CAST(sum(audience) AS BIGINT) AS audience, CAST(sum(sales) AS BIGINT) AS sales
    FROM daily JOIN dimension USING (movieCd) GROUP BY ALL
)
SELECT *, audience / nullif(sum(audience) OVER (PARTITION BY month), 0) AS audience_share FROM monthly
