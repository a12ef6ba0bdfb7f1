-- Growth report of appending day 20240615 to the stored dimension.
WITH counts AS (
    SELECT (SELECT count(*) FROM meta_snapshot) AS n_previous,
           (SELECT count(*) FROM daily_feed WHERE dt = '20240615') AS n_batch,
           (SELECT count(*) FROM (SELECT DISTINCT movieCd FROM (
                SELECT movieCd FROM meta_snapshot
                UNION ALL SELECT movieCd FROM daily_feed WHERE dt = '20240615') u) d) AS n_merged
)
SELECT n_previous, n_batch, n_merged, n_merged > n_previous AND n_merged > n_batch AS is_valid FROM counts
