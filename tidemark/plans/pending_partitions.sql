-- Days of 2024 without a dailyboxoffice completion marker.
SELECT strftime(d, '%Y%m%d') AS dt
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
WHERE strftime(d, '%Y%m%d') NOT IN (SELECT dt FROM done_ledger WHERE dataset = 'dailyboxoffice')
