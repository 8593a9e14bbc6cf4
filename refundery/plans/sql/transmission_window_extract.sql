WITH last_batch AS (SELECT max(batch_date) AS last_day FROM bronze_claims),
windows AS (
    SELECT 'rolling' AS window_name, last_day - 2 AS first_day, last_day FROM last_batch
    UNION ALL
    SELECT 'history', DATE '2010-01-01', last_day FROM last_batch
)
SELECT window_name, record_id, numero_perdcomp, filed AS data_transmissao
FROM typed_silver JOIN windows ON filed BETWEEN first_day AND last_day
