-- Serving-time count of every archived row: the newest snapshot (30 s slots, running count of the
-- five-minute window) published at or before the row, if published less than 360 s before it.
WITH e AS (SELECT *, epoch_us(event_time) AS us FROM payment_archive),
     g AS (SELECT key_type, us // 30000000 AS slot, count(*) AS c FROM e GROUP BY ALL),
     s AS (SELECT key_type, (slot + 1) * 30000000 AS published,
                  sum(c) OVER (PARTITION BY key_type, slot // 10 ORDER BY slot) AS n
           FROM g),
     r AS (SELECT txn_id, e.key_type, event_time, is_fraud,
                  CAST(CASE WHEN e.us < s.published + 360000000 THEN n ELSE 0 END AS BIGINT) AS recent_count
           FROM e ASOF LEFT JOIN s ON e.key_type = s.key_type AND e.us >= s.published)
SELECT * FROM r
