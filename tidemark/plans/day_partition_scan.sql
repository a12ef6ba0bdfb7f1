-- Feed rows of days 20240301 to 20240307.
SELECT dt, movieCd, movieNm, multiMovieYn, repNationCd, openDt, audiCnt, salesAmt, scrnCnt, showCnt, loaded_at FROM daily_feed WHERE dt BETWEEN '20240301' AND '20240307'
