-- Stored dimension reduced to one row per movie.
SELECT movieCd, max(multiMovieYn) AS multiMovieYn, max(repNationCd) AS repNationCd
FROM meta_snapshot
GROUP BY movieCd
