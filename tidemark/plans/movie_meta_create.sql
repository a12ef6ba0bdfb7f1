-- A new dimension created from day 20240615's feed rows, kept as they are.
SELECT movieCd, multiMovieYn, repNationCd FROM daily_feed WHERE dt = '20240615'
