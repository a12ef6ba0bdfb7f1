-- Completion markers per (dataset, day) that were repeated, lack an ingest marker or lie outside 2024.
WITH per_day AS (
    SELECT dataset, dt, count(*) AS n_markers, min(marked_at) AS first_marked_at, max(marked_at) AS last_marked_at
    FROM done_ledger GROUP BY dataset, dt
), upstream AS (
    SELECT DISTINCT dt FROM done_ledger WHERE dataset = 'dailyboxoffice'
), flagged AS (
    SELECT p.*, list_filter([
        CASE WHEN n_markers > 1 THEN 'repeated' END,
        CASE WHEN dataset = 'movies_after' AND p.dt NOT IN (SELECT dt FROM upstream) THEN 'downstream_without_upstream' END,
        CASE WHEN NOT (regexp_full_match(p.dt, '[0-9]{8}')
                       AND coalesce(strftime(try_strptime(p.dt, '%Y%m%d'), '%Y%m%d') = p.dt, false)
                       AND p.dt BETWEEN '20240101' AND '20241231') THEN 'outside_schedule' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM per_day p
)
SELECT * FROM flagged WHERE len(issues) > 0
