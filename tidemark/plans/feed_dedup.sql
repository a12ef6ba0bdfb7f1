-- Distinct feed rows with their number of copies.
SELECT dt, movieCd, movieNm, multiMovieYn, repNationCd, openDt, audiCnt, salesAmt, scrnCnt, showCnt, loaded_at, count(*) AS n_copies FROM daily_feed
GROUP BY dt, movieCd, movieNm, multiMovieYn, repNationCd, openDt, audiCnt, salesAmt, scrnCnt, showCnt, loaded_at
