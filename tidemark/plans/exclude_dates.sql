-- Feed rows except those of the denied days.
SELECT dt, movieCd, movieNm, multiMovieYn, repNationCd, openDt, audiCnt, salesAmt, scrnCnt, showCnt, loaded_at FROM daily_feed WHERE dt NOT IN ('20240110', '20240111')
