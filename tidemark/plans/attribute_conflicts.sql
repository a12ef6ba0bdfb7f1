-- Movies given two or more distinct raw values for one attribute.
WITH vals AS (
    SELECT movieCd, 'multiMovieYn' AS attribute, multiMovieYn AS v FROM daily_feed
    WHERE movieCd IS NOT NULL AND multiMovieYn IS NOT NULL
    UNION ALL
    SELECT movieCd, 'repNationCd', repNationCd FROM daily_feed
    WHERE movieCd IS NOT NULL AND repNationCd IS NOT NULL
)
SELECT movieCd, attribute, list_sort(list(DISTINCT v)) AS vals, count(*) AS n_rows
FROM vals GROUP BY movieCd, attribute
HAVING count(DISTINCT v) >= 2
