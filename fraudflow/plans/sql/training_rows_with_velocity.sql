-- Training rows with the serving-time key-type velocity count of each archived payment.
WITH e AS (SELECT *, epoch_us(event_time) AS us FROM payment_archive),
     g AS (SELECT key_type, us // 30000000 AS slot, count(*) AS c FROM e GROUP BY ALL),
     s AS (SELECT key_type, (slot + 1) * 30000000 AS published,
                  sum(c) OVER (PARTITION BY key_type, slot // 10 ORDER BY slot) AS n
           FROM g)
SELECT txn_id, amount, txn_hour, origin_score, e.key_type,
       CAST(CASE WHEN e.us < s.published + 360000000 THEN n ELSE 0 END AS BIGINT) AS recent_count,
       is_fraud
FROM e ASOF LEFT JOIN s ON e.key_type = s.key_type AND e.us >= s.published
WHERE amount IS NOT NULL AND txn_hour IS NOT NULL AND origin_score IS NOT NULL
  AND is_fraud IS NOT NULL AND CAST(amount AS VARCHAR) <> 'nan'
