-- Five-minute key-type counts over every archived row (epoch-aligned windows, start inclusive).
SELECT to_timestamp((epoch_us(event_time) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(event_time) // 300000000) * 300 + 300) AS window_end,
       key_type,
       count(*) AS txn_count
FROM payment_archive
GROUP BY ALL
