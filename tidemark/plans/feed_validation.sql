-- Feed rows that break the feed's form, with the first failing reason.
WITH checked AS (
    SELECT dt, movieCd, multiMovieYn, repNationCd,
           CASE
             WHEN NOT (regexp_full_match(dt, '[0-9]{8}')
                       AND coalesce(strftime(try_strptime(dt, '%Y%m%d'), '%Y%m%d') = dt, false)) THEN 'bad_dt'
             WHEN movieCd IS NULL OR NOT regexp_full_match(movieCd, '[0-9]{8}') THEN 'bad_movie_cd'
             WHEN (multiMovieYn IS NOT NULL AND multiMovieYn NOT IN ('Y', 'N'))
               OR (repNationCd IS NOT NULL AND repNationCd NOT IN ('K', 'F')) THEN 'bad_code'
             WHEN multiMovieYn IS NOT NULL AND repNationCd IS NOT NULL THEN 'two_params'
           END AS reason
    FROM daily_feed
)
SELECT * FROM checked WHERE reason IS NOT NULL
