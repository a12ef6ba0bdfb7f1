-- Raw rows of three named hours.
SELECT row_id, hour_path, name, value, landed_at FROM hourly_rows
WHERE hour_path IN ('2025/03/20/09', '2025/03/20/10', '2025/04/01/00')
