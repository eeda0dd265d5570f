-- Distinct decided requests per five-minute window of decision time, normalised action and reason.
WITH d AS (
    SELECT DISTINCT ON (request_id) request_id, decided_at, fraud_alert, recent_count,
           upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
           replace(lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')), ' ', '_') AS reason
    FROM decision_log)
SELECT to_timestamp((epoch_us(decided_at) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(decided_at) // 300000000) * 300 + 300) AS window_end,
       action, reason, count(*) AS decisions
FROM d
GROUP BY ALL
