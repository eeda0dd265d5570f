-- Archived rows whose four inputs and label are present, amount not NaN.
SELECT amount, txn_hour, origin_score, key_type, is_fraud
FROM payment_archive
WHERE amount IS NOT NULL AND txn_hour IS NOT NULL AND origin_score IS NOT NULL
  AND key_type IS NOT NULL AND is_fraud IS NOT NULL AND CAST(amount AS VARCHAR) <> 'nan'
