-- Hours of the span 2025/03/12/00 to 2025/04/10/23 without any hourly row.
SELECT strftime(h, '%Y/%m/%d/%H') AS hour_path
FROM generate_series(TIMESTAMP '2025-03-12 00:00:00', TIMESTAMP '2025-04-10 23:00:00', INTERVAL 1 HOUR) t(h)
WHERE strftime(h, '%Y/%m/%d/%H') NOT IN (SELECT hour_path FROM hourly_rows)
