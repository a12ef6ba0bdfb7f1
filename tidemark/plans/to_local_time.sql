-- Arrival instants as Seoul wall-clock time (UTC plus 9 hours).
SELECT row_id,
       make_timestamp(epoch_us(landed_at) + 9 * 3600000000) AS landed_local
FROM hourly_rows
