-- Feed rows of days the ingest marked done.
SELECT dt, movieCd, movieNm, multiMovieYn, repNationCd, openDt, audiCnt, salesAmt, scrnCnt, showCnt, loaded_at FROM daily_feed
WHERE dt IN (SELECT dt FROM done_ledger WHERE dataset = 'dailyboxoffice')
