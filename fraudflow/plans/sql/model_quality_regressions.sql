-- Finished model versions whose PR-AUC is below that of the previous finished version of the name.
WITH f AS (
    SELECT model_name, version, pr_auc,
           lag(version) OVER (PARTITION BY model_name ORDER BY version) AS previous_version,
           lag(pr_auc) OVER (PARTITION BY model_name ORDER BY version) AS previous_pr_auc
    FROM model_runs
    WHERE status = 'FINISHED' AND version IS NOT NULL)
SELECT *, previous_pr_auc - pr_auc AS pr_auc_drop FROM f WHERE pr_auc < previous_pr_auc
