-- Last write per cache key (ties: larger count), read as a count, with its expiry.
WITH w AS (
    SELECT feature_key,
           CASE WHEN regexp_full_match(feature_key, 'feature_store:tipo_chave:(-?[0-9]+):qtd_5min')
                     AND 'feature_store:tipo_chave:' || CAST(TRY_CAST(regexp_extract(feature_key, 'feature_store:tipo_chave:(-?[0-9]+):qtd_5min', 1) AS INTEGER) AS VARCHAR) || ':qtd_5min' = feature_key
                THEN TRY_CAST(regexp_extract(feature_key, 'feature_store:tipo_chave:(-?[0-9]+):qtd_5min', 1) AS INTEGER) END AS key_type,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                         THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS BIGINT) END, 0) AS txn_count,
           written_at,
           written_at + to_seconds(ttl_seconds) AS expires_at
    FROM cache_writes)
SELECT feature_key,
       arg_max(key_type, (written_at, txn_count, expires_at)) AS key_type,
       arg_max(txn_count, (written_at, txn_count, expires_at)) AS txn_count,
       max(written_at) AS written_at,
       arg_max(expires_at, (written_at, txn_count, expires_at)) AS expires_at
FROM w
GROUP BY feature_key
