-- One row per (day, movie) with the greatest value of each attribute that day.
SELECT dt, movieCd, max(multiMovieYn) AS multiMovieYn, max(repNationCd) AS repNationCd
FROM daily_feed
GROUP BY dt, movieCd
