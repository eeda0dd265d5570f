-- Newest finished version per model name.
SELECT model_name, max(version) AS version,
       arg_max(run_id, version) AS run_id,
       arg_max(pr_auc, version) AS pr_auc,
       arg_max(ended_at, version) AS ended_at
FROM model_runs
WHERE status = 'FINISHED' AND version IS NOT NULL
GROUP BY model_name
