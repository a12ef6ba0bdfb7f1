-- Dimension folded from every feed day up to 20240630.
SELECT movieCd, max(multiMovieYn) AS multiMovieYn, max(repNationCd) AS repNationCd
FROM daily_feed
WHERE dt <= '20240630'
GROUP BY movieCd
