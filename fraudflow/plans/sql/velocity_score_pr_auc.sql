-- Exact PR-AUC of the replayed count as a score: trapezoids over distinct scores, high to low,
-- starting at recall 0 with the first point's precision.
WITH e AS (SELECT *, epoch_us(event_time) AS us FROM payment_archive),
     g AS (SELECT key_type, us // 30000000 AS slot, count(*) AS c FROM e GROUP BY ALL),
     s AS (SELECT key_type, (slot + 1) * 30000000 AS published,
                  sum(c) OVER (PARTITION BY key_type, slot // 10 ORDER BY slot) AS n
           FROM g),
     r AS (SELECT txn_id, e.key_type, event_time, is_fraud,
                  CAST(CASE WHEN e.us < s.published + 360000000 THEN n ELSE 0 END AS BIGINT) AS recent_count
           FROM e ASOF LEFT JOIN s ON e.key_type = s.key_type AND e.us >= s.published),
     p AS (SELECT recent_count AS s,
                  count(*) FILTER (WHERE is_fraud = 1) AS pos,
                  count(*) FILTER (WHERE is_fraud <> 1) AS neg
           FROM r WHERE is_fraud IS NOT NULL GROUP BY 1),
     c AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS all_pos
           FROM p WINDOW w AS (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     q AS (SELECT s, tp / (tp + fp) AS prec, CASE WHEN all_pos > 0 THEN tp / all_pos END AS rec, all_pos FROM c),
     z AS (SELECT *, coalesce(lag(rec) OVER (ORDER BY s DESC), 0) AS prev_rec,
                  coalesce(lag(prec) OVER (ORDER BY s DESC), first_value(prec) OVER (ORDER BY s DESC)) AS prev_prec
           FROM q)
SELECT CASE WHEN max(all_pos) > 0 THEN sum((rec - prev_rec) * (prec + prev_prec) / 2) END AS pr_auc FROM z
