-- Logged decisions breaking the velocity rule or with an alert flag that disagrees with the action.
WITH d AS (
    SELECT DISTINCT ON (request_id) request_id, decided_at, fraud_alert, recent_count,
           upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
           replace(lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')), ' ', '_') AS reason
    FROM decision_log)
SELECT request_id, decided_at, recent_count, fraud_alert, action, reason
FROM d
WHERE coalesce(recent_count > 10 AND NOT (action = 'BLOCKED' AND reason = 'high_recent_frequency'), false)
   OR (reason = 'high_recent_frequency' AND (recent_count IS NULL OR recent_count <= 10))
   OR (fraud_alert AND action <> 'BLOCKED')
   OR (NOT fraud_alert AND action <> 'APPROVED')
