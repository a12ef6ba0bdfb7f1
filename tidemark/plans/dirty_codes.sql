-- Attribute values outside the documented codes.
WITH vals AS (
    SELECT 'multiMovieYn' AS attribute, multiMovieYn AS raw_value, movieCd FROM daily_feed
    WHERE multiMovieYn IS NOT NULL AND multiMovieYn NOT IN ('Y', 'N')
    UNION ALL
    SELECT 'repNationCd', repNationCd, movieCd FROM daily_feed
    WHERE repNationCd IS NOT NULL AND repNationCd NOT IN ('K', 'F')
)
SELECT attribute, raw_value, count(*) AS n_rows, count(DISTINCT movieCd) AS n_movies
FROM vals GROUP BY attribute, raw_value
