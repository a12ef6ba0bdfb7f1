-- Keys stored more than once, with rows and distinct attribute pairs.
SELECT movieCd, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (
    SELECT movieCd, multiMovieYn, repNationCd, count(*) AS n
    FROM meta_snapshot
    GROUP BY movieCd, multiMovieYn, repNationCd
) versions
GROUP BY movieCd
HAVING sum(n) > 1
