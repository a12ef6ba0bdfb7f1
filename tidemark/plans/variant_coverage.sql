-- Per feed day, the request variants that delivered rows and those missing.
WITH labelled AS (
    SELECT dt, CASE
        WHEN multiMovieYn IS NULL AND repNationCd IS NULL THEN 'none'
        WHEN repNationCd IS NULL THEN 'multiMovieYn=' || multiMovieYn
        WHEN multiMovieYn IS NULL THEN 'repNationCd=' || repNationCd
        ELSE 'both' END AS v
    FROM daily_feed
), present AS (
    SELECT dt, list(DISTINCT v) AS vs FROM labelled GROUP BY dt
), expected AS (
    SELECT ['multiMovieYn=N', 'multiMovieYn=Y', 'none', 'repNationCd=F', 'repNationCd=K'] AS ev
)
SELECT dt,
       CAST(len(list_filter(ev, lambda x: list_contains(vs, x))) AS INTEGER) AS n_variants,
       list_sort(list_filter(ev, lambda x: NOT list_contains(vs, x))) AS missing
FROM present, expected
