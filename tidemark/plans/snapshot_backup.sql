-- The backup copy of the stored dimension.
SELECT movieCd, multiMovieYn, repNationCd FROM meta_snapshot
