-- Repeatable 70/30 split of the training rows by payment id; null ids go to the test side.
SELECT txn_id, amount, txn_hour, origin_score, key_type, is_fraud,
       CASE WHEN txn_id IS NOT NULL
                 AND ((((txn_id + 42) % 2147483647) * 1103515245) % 2147483647) % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM payment_archive
WHERE amount IS NOT NULL AND txn_hour IS NOT NULL AND origin_score IS NOT NULL
  AND key_type IS NOT NULL AND is_fraud IS NOT NULL AND CAST(amount AS VARCHAR) <> 'nan'
