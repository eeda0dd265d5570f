-- Trainable rows per label.
SELECT is_fraud, count(*) AS row_count
FROM payment_archive
WHERE amount IS NOT NULL AND txn_hour IS NOT NULL AND origin_score IS NOT NULL
  AND key_type IS NOT NULL AND is_fraud IS NOT NULL AND CAST(amount AS VARCHAR) <> 'nan'
GROUP BY is_fraud
