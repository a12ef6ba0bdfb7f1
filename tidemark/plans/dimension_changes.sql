-- Keys that folding the whole feed into the stored dimension creates or changes.
WITH old AS (
    SELECT movieCd, max(multiMovieYn) AS m, max(repNationCd) AS r, 1 AS present
    FROM meta_snapshot GROUP BY movieCd
), new AS (
    SELECT movieCd, max(multiMovieYn) AS m, max(repNationCd) AS r
    FROM (SELECT movieCd, multiMovieYn, repNationCd FROM meta_snapshot
          UNION ALL SELECT movieCd, multiMovieYn, repNationCd FROM daily_feed) pooled
    GROUP BY movieCd
)
SELECT n.movieCd,
       CASE WHEN o.present IS NULL THEN 'new' ELSE 'changed' END AS change,
       o.m AS old_multiMovieYn, o.r AS old_repNationCd,
       n.m AS multiMovieYn, n.r AS repNationCd
FROM new n LEFT JOIN old o ON n.movieCd IS NOT DISTINCT FROM o.movieCd
WHERE o.present IS NULL OR n.m IS DISTINCT FROM o.m OR n.r IS DISTINCT FROM o.r
