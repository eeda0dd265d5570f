-- Archived rows per UTC event date.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS row_count
FROM payment_archive
GROUP BY 1
