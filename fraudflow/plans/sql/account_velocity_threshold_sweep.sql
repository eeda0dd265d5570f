-- Override backtest at thresholds 0..20 with the serving-time count keyed by paying account.
WITH e AS (SELECT *, epoch_us(event_time) AS us FROM payment_archive WHERE account_id IS NOT NULL),
     g AS (SELECT account_id, us // 30000000 AS slot, count(*) AS c FROM e GROUP BY ALL),
     s AS (SELECT account_id, (slot + 1) * 30000000 AS published,
                  sum(c) OVER (PARTITION BY account_id, slot // 10 ORDER BY slot) AS n
           FROM g),
     r AS (SELECT is_fraud,
                  CAST(CASE WHEN e.us < s.published + 360000000 THEN n ELSE 0 END AS BIGINT) AS recent_count
           FROM e ASOF LEFT JOIN s ON e.account_id = s.account_id AND e.us >= s.published),
     t AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(0, 21))
SELECT threshold,
       count(*) FILTER (WHERE recent_count > threshold) AS blocked,
       count(*) FILTER (WHERE recent_count > threshold AND is_fraud = 1) AS blocked_fraud,
       count(*) FILTER (WHERE recent_count > threshold AND is_fraud = 0) AS blocked_legit,
       count(*) FILTER (WHERE recent_count <= threshold AND is_fraud = 1) AS missed_fraud
FROM t CROSS JOIN r
GROUP BY threshold
